WITH f AS (
  SELECT DISTINCT file, split_part(file, '/', 1) AS dataset, regexp_extract(file, '^[^/]*/(.*)$', 1) AS rel
  FROM nt_lines
),
m AS (
  SELECT DISTINCT dataset, dataset_pos, row_pos, pattern, graph, '^' || replace(replace(replace(replace(replace(replace(regexp_replace(pattern, '([.+(){}\[\]^$|\\])', '\\\1', 'g'), '?', '[^/]'), '**/', chr(1)), '**', chr(2)), '*', '[^/]*'), chr(1), '(?:.*/)?'), chr(2), '.*') || '$' AS regex
  FROM graph_map WHERE pattern IS NOT NULL AND graph IS NOT NULL
),
pairs AS (SELECT DISTINCT dataset, graph FROM m)
SELECT p.dataset, p.graph,
       CAST((SELECT count(*) FROM m JOIN f ON f.dataset = m.dataset AND regexp_matches(f.rel, m.regex)
             WHERE m.dataset = p.dataset AND m.graph = p.graph) AS BIGINT) AS file_count
FROM pairs p
