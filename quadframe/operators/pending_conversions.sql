WITH src AS (SELECT DISTINCT dataset, "group", version, path FROM dataset_files),
parts AS (
  SELECT *, CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS dir,
         regexp_extract(path, '([^/]*)$', 1) AS basename
  FROM src
),
parts2 AS (
  SELECT *, regexp_extract(basename, '^(.+)(\.[^.]*)$', 2) AS last_ext,
         regexp_extract(regexp_extract(basename, '^(.+)(\.[^.]*)$', 1), '^(.+)(\.[^.]*)$', 2) AS inner_ext
  FROM parts
),
parts3 AS (
  SELECT *, CASE WHEN last_ext IN ('.gz', '.bgz', '.bz2', '.xz') AND inner_ext <> '' THEN inner_ext || last_ext
                 ELSE last_ext END AS ext
  FROM parts2
),
split_paths AS (SELECT *, left(basename, length(basename) - length(ext)) AS stem FROM parts3),
sources AS (
  SELECT * FROM split_paths
  WHERE lower(regexp_replace(ext, '\.(gz|bgz|bz2|xz)$', '')) IN ('.ttl', '.rdf', '.owl', '.xml', '.trig', '.n3')
)
SELECT s.dataset, s."group", s.version, s.path
FROM sources s
WHERE NOT EXISTS (
  SELECT 1 FROM src f
  WHERE f.dataset = s.dataset AND f."group" = s."group" AND f.version = s.version
    AND f.path IN ((CASE WHEN s.dir = '' THEN '' ELSE s.dir || '/' END) || s.stem || '.nt.gz',
                   (CASE WHEN s.dir = '' THEN '' ELSE s.dir || '/' END) || s.stem || '.0.nt.gz'))
