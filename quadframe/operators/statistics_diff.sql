WITH r AS (SELECT DISTINCT release FROM release_stats),
k AS (SELECT release, dense_rank() OVER (ORDER BY release DESC) AS rk FROM r),
rows AS (SELECT DISTINCT ON (release, dataset) * FROM release_stats),
m(metric) AS (VALUES ('total_count'), ('uniq_subject_count'), ('uniq_object_count'), ('class_count'), ('property_count')),
long AS (
  SELECT k.rk, rows.dataset, m.metric,
         CAST(CASE m.metric WHEN 'total_count' THEN total_count WHEN 'uniq_subject_count' THEN uniq_subject_count
              WHEN 'uniq_object_count' THEN uniq_object_count WHEN 'class_count' THEN class_count
              ELSE property_count END AS BIGINT) AS v
  FROM rows JOIN k USING (release), m
  WHERE k.rk <= 2
),
ln AS (SELECT * FROM long WHERE rk = 1),
lo AS (SELECT * FROM long WHERE rk = 2),
j AS (
  SELECT coalesce(ln.dataset, lo.dataset) AS dataset, coalesce(ln.metric, lo.metric) AS metric,
         lo.v AS old, ln.v AS new,
         CASE WHEN lo.dataset IS NULL THEN 'added' WHEN ln.dataset IS NULL THEN 'removed' ELSE 'changed' END AS change
  FROM ln FULL OUTER JOIN lo ON ln.dataset = lo.dataset AND ln.metric = lo.metric
)
SELECT dataset, metric, old, new, CASE WHEN change = 'changed' THEN new - old END AS delta, change
FROM j
WHERE change <> 'changed' OR old IS DISTINCT FROM new
