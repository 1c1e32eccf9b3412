WITH ds AS (SELECT dataset FROM step_results UNION SELECT dataset FROM dataset_files),
st AS (
  SELECT dataset,
         CASE WHEN bool_and(status IN ('success', 'skipped')) THEN 'Success'
              WHEN bool_and(status IN ('failure', 'error')) THEN 'Failure'
              ELSE 'Check required' END AS status
  FROM step_results GROUP BY dataset
),
gr AS (
  SELECT dataset, count(DISTINCT "group") AS groups
  FROM (SELECT dataset, "group" FROM step_results UNION ALL SELECT dataset, "group" FROM dataset_files)
  GROUP BY dataset
),
sz AS (
  SELECT dataset, sum(size) AS bytes
  FROM (SELECT DISTINCT ON (dataset, "group", version, path) * FROM dataset_files) GROUP BY dataset
)
SELECT ds.dataset, st.status, CAST(coalesce(gr.groups, 0) AS BIGINT) AS groups, CAST(coalesce(sz.bytes, 0) AS BIGINT) AS bytes
FROM ds LEFT JOIN st USING (dataset) LEFT JOIN gr USING (dataset) LEFT JOIN sz USING (dataset)
