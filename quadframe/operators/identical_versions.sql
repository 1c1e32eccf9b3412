WITH rows AS (
  SELECT DISTINCT dataset, "group", version, path, mtime, md5 FROM dataset_files WHERE regexp_full_match(version, '\d{8}')
),
vs AS (SELECT DISTINCT dataset, "group", version FROM rows),
pairs AS (SELECT *, lag(version) OVER (PARTITION BY dataset, "group" ORDER BY version) AS previous FROM vs)
SELECT p.dataset, p."group", p.version, p.previous,
  (NOT EXISTS (SELECT path, mtime, md5 FROM rows a WHERE a.dataset = p.dataset AND a."group" = p."group" AND a.version = p.version
              EXCEPT SELECT path, mtime, md5 FROM rows b WHERE b.dataset = p.dataset AND b."group" = p."group" AND b.version = p.previous)
   AND NOT EXISTS (SELECT path, mtime, md5 FROM rows a WHERE a.dataset = p.dataset AND a."group" = p."group" AND a.version = p.previous
              EXCEPT SELECT path, mtime, md5 FROM rows b WHERE b.dataset = p.dataset AND b."group" = p."group" AND b.version = p.version)) AS identical
FROM pairs p WHERE p.previous IS NOT NULL
