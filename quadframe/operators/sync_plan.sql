WITH v AS (SELECT DISTINCT dataset, "group", version FROM dataset_versions WHERE regexp_full_match(version, '\d{8}')),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, "group" ORDER BY version DESC) AS rk FROM v),
pairs AS (
  SELECT dataset, "group", max(version) FILTER (WHERE rk = 1) AS newest, max(version) FILTER (WHERE rk = 2) AS previous
  FROM r GROUP BY dataset, "group"
),
f AS (SELECT DISTINCT ON (dataset, "group", version, path) dataset, "group", version, path, mtime FROM dataset_files),
rem AS (SELECT f.* FROM f JOIN pairs p ON p.dataset = f.dataset AND p."group" = f."group" AND f.version = p.newest
        WHERE p.previous IS NOT NULL),
loc AS (SELECT f.* FROM f JOIN pairs p ON p.dataset = f.dataset AND p."group" = f."group" AND f.version = p.previous)
SELECT coalesce(rem.dataset, loc.dataset) AS dataset, coalesce(rem."group", loc."group") AS "group",
       coalesce(rem.path, loc.path) AS path,
       CASE WHEN loc.path IS NULL THEN 'new' WHEN rem.path IS NULL THEN 'deleted'
            WHEN rem.mtime > loc.mtime THEN 'newer' ELSE 'unchanged' END AS action
FROM rem FULL OUTER JOIN loc ON rem.dataset = loc.dataset AND rem."group" = loc."group" AND rem.path = loc.path
