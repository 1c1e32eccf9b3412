WITH rows AS (SELECT DISTINCT endpoint, snapshot, dataset_pos, dataset, files FROM load_manifests),
snaps AS (
  SELECT endpoint, snapshot, dense_rank() OVER (PARTITION BY endpoint ORDER BY snapshot DESC) AS rk
  FROM (SELECT DISTINCT endpoint, snapshot FROM rows)
),
planned AS (SELECT r.* FROM rows r JOIN snaps s USING (endpoint, snapshot) WHERE s.rk = 1),
previous AS (SELECT r.* FROM rows r JOIN snaps s USING (endpoint, snapshot) WHERE s.rk = 2),
j AS (
  SELECT p.endpoint, p.dataset_pos, p.dataset,
         coalesce(q.dataset = p.dataset AND q.files = p.files, false)
           AND p.dataset_pos = row_number() OVER (PARTITION BY p.endpoint ORDER BY p.dataset_pos) - 1 AS ok
  FROM planned p LEFT JOIN previous q ON q.endpoint = p.endpoint AND q.dataset_pos = p.dataset_pos
)
SELECT endpoint, dataset_pos, dataset,
       bool_and(ok) OVER (PARTITION BY endpoint ORDER BY dataset_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reuse
FROM j
