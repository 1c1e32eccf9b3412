WITH f AS (SELECT DISTINCT dataset, "group", version, path FROM dataset_files),
loc AS (SELECT row_number() OVER () AS id, dataset, "group", include, exclude FROM fetch_locations),
pats AS (
  SELECT id, 'inc' AS kind, unnest(include) AS pat FROM loc
  UNION ALL
  SELECT id, 'exc' AS kind, unnest(exclude) AS pat FROM loc
),
pr AS (
  SELECT id, kind, pat,
         (pat LIKE '%/' AND NOT regexp_full_match(pat, '/.*/i?', 's')) AS is_dir,
         CASE WHEN regexp_full_match(pat, '/(.*)/(i?)', 's') THEN (CASE WHEN regexp_extract(pat, '^/(.*)/(i?)$', 2) = 'i' THEN '(?i)' ELSE '' END) || regexp_extract(pat, '^/(.*)/(i?)$', 1) ELSE '^' || replace(replace(replace(replace(replace(replace(regexp_replace(pat, '([.+(){}\[\]^$|\\])', '\\\1', 'g'), '?', '[^/]'), '**/', chr(1)), '**', chr(2)), '*', '[^/]*'), chr(1), '(?:.*/)?'), chr(2), '.*') || '$' END AS regex
  FROM pats WHERE pat IS NOT NULL
),
j AS (
  SELECT f.*, loc.id, loc.include,
         regexp_extract(f.path, '([^/]*)$', 1) AS base,
         list_slice(string_split(f.path, '/'), 1, len(string_split(f.path, '/')) - 1) AS dirs
  FROM f JOIN loc ON loc.dataset = f.dataset AND loc."group" = f."group"
),
hits AS (
  SELECT j.id, j.dataset, j."group", j.version, j.path, pr.kind
  FROM j JOIN pr ON pr.id = j.id
  WHERE (pr.is_dir AND list_contains(j.dirs, regexp_replace(pr.pat, '/$', '')))
     OR (NOT pr.is_dir AND (regexp_matches(j.path, pr.regex) OR regexp_matches(j.base, pr.regex)))
)
SELECT DISTINCT j.dataset, j."group", j.version, j.path
FROM j
WHERE (j.include IS NULL OR len(j.include) = 0
       OR EXISTS (SELECT 1 FROM hits h WHERE h.id = j.id AND h.version = j.version AND h.path = j.path AND h.kind = 'inc'))
  AND NOT EXISTS (SELECT 1 FROM hits h WHERE h.id = j.id AND h.version = j.version AND h.path = j.path AND h.kind = 'exc')
