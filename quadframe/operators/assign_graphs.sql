WITH f AS (
  SELECT DISTINCT file, split_part(file, '/', 1) AS dataset, regexp_extract(file, '^[^/]*/(.*)$', 1) AS rel
  FROM nt_lines
),
m AS (
  SELECT DISTINCT dataset, dataset_pos, row_pos, pattern, graph, '^' || replace(replace(replace(replace(replace(replace(regexp_replace(pattern, '([.+(){}\[\]^$|\\])', '\\\1', 'g'), '?', '[^/]'), '**/', chr(1)), '**', chr(2)), '*', '[^/]*'), chr(1), '(?:.*/)?'), chr(2), '.*') || '$' AS regex
  FROM graph_map WHERE pattern IS NOT NULL
)
SELECT f.file, f.dataset, m.row_pos, m.pattern, m.graph
FROM f JOIN m ON m.dataset = f.dataset AND regexp_matches(f.rel, m.regex)
