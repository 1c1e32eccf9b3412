WITH v AS (SELECT DISTINCT * FROM dataset_versions),
dated AS (SELECT * FROM v WHERE regexp_full_match(version, '\d{8}')),
g AS (SELECT dataset, "group", max(version) AS new, max(version) FILTER (WHERE is_latest) AS old FROM dated GROUP BY 1, 2),
files AS (SELECT DISTINCT dataset, "group", version, path, mtime, md5 FROM dataset_files),
same AS (
  SELECT g.dataset, g."group" FROM g WHERE g.old IS NOT NULL
    AND NOT EXISTS (SELECT path, mtime, md5 FROM files f WHERE f.dataset = g.dataset AND f."group" = g."group" AND f.version = g.new
             EXCEPT SELECT path, mtime, md5 FROM files f WHERE f.dataset = g.dataset AND f."group" = g."group" AND f.version = g.old)
    AND NOT EXISTS (SELECT path, mtime, md5 FROM files f WHERE f.dataset = g.dataset AND f."group" = g."group" AND f.version = g.old
             EXCEPT SELECT path, mtime, md5 FROM files f WHERE f.dataset = g.dataset AND f."group" = g."group" AND f.version = g.new)
),
decided AS (
  SELECT dataset, "group", new,
    EXISTS (SELECT 1 FROM files f WHERE f.dataset = g.dataset AND f."group" = g."group" AND f.version = g.new)
      AND NOT EXISTS (SELECT 1 FROM same WHERE same.dataset = g.dataset AND same."group" = g."group") AS promoted
  FROM g WHERE old IS DISTINCT FROM new
    AND NOT EXISTS (SELECT 1 FROM step_results s WHERE s.dataset = g.dataset AND s."group" = g."group"
                      AND strftime(s.finished_at, '%Y%m%d') = g.new AND s.status IN ('failure', 'error'))
),
placed AS (
  SELECT v.*, new, promoted,
    (SELECT count(DISTINCT d.version) FROM dated d WHERE d.dataset = v.dataset AND d."group" = v."group" AND d.version > v.version) AS newer
  FROM v LEFT JOIN decided ON decided.dataset = v.dataset AND decided."group" = v."group"
)
SELECT dataset, "group", version,
       CASE WHEN promoted THEN version = new ELSE is_latest END AS is_latest,
       CASE WHEN promoted AND version = new THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM placed
WHERE new IS NULL OR (promoted AND (newer < 5 OR NOT regexp_full_match(version, '\d{8}'))) OR (NOT promoted AND version <> new)
