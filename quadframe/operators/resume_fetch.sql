WITH enabled AS (
  SELECT dataset, dataset_pos FROM endpoint_datasets
  WHERE endpoint = 'primary' AND NOT coalesce(fetch_disable, false)
),
start AS (SELECT min(dataset_pos) AS pos FROM enabled WHERE dataset = 'muke2')
SELECT dataset, dataset_pos FROM enabled, start WHERE start.pos IS NULL OR dataset_pos >= start.pos
