WITH g AS (
  SELECT dataset, "group",
         CASE WHEN bool_or(status = 'skipped') THEN 'skipped'
              WHEN bool_and(status = 'success') THEN 'success'
              WHEN bool_and(status IN ('failure', 'error')) THEN 'failure'
              ELSE 'warning' END AS group_status
  FROM step_results GROUP BY dataset, "group"
),
d AS (
  SELECT dataset,
         CASE WHEN bool_and(status IN ('success', 'skipped')) THEN 'Success'
              WHEN bool_and(status IN ('failure', 'error')) THEN 'Failure'
              ELSE 'Check required' END AS dataset_status
  FROM step_results GROUP BY dataset
)
SELECT g.dataset, g."group", g.group_status, d.dataset_status FROM g JOIN d USING (dataset)
