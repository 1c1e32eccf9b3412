WITH v AS (SELECT * FROM dataset_versions WHERE regexp_full_match(version, '\d{8}')),
g AS (SELECT dataset, "group", max(version) AS new, max(version) FILTER (WHERE is_latest) AS old FROM v GROUP BY 1, 2),
c AS (SELECT * FROM g WHERE old IS NULL OR old <> new),
rows AS (
  SELECT DISTINCT dataset, "group", version, path, mtime, md5 FROM dataset_files WHERE regexp_full_match(version, '\d{8}')
)
SELECT c.dataset, c."group", c.new AS version,
  CASE WHEN EXISTS (SELECT 1 FROM step_results s WHERE s.dataset = c.dataset AND s."group" = c."group"
                      AND strftime(s.finished_at, '%Y%m%d') = c.new AND s.status IN ('failure', 'error')) THEN 'failure'
       WHEN NOT EXISTS (SELECT 1 FROM dataset_files f WHERE f.dataset = c.dataset AND f."group" = c."group"
                          AND f.version = c.new) THEN 'empty'
       WHEN c.old IS NOT NULL AND (NOT EXISTS (SELECT path, mtime, md5 FROM rows a WHERE a.dataset = c.dataset AND a."group" = c."group" AND a.version = c.new
              EXCEPT SELECT path, mtime, md5 FROM rows b WHERE b.dataset = c.dataset AND b."group" = c."group" AND b.version = c.old)
   AND NOT EXISTS (SELECT path, mtime, md5 FROM rows a WHERE a.dataset = c.dataset AND a."group" = c."group" AND a.version = c.old
              EXCEPT SELECT path, mtime, md5 FROM rows b WHERE b.dataset = c.dataset AND b."group" = c."group" AND b.version = c.new)) THEN 'identical'
       ELSE 'promote' END AS decision
FROM c
