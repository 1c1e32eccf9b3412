SELECT e.dataset, e.dataset_pos
FROM endpoint_datasets e
WHERE e.endpoint = 'primary'
  AND e.dataset NOT IN (
    SELECT dataset FROM load_manifests
    WHERE endpoint = 'primary'
      AND snapshot = (SELECT max(snapshot) FROM load_manifests WHERE endpoint = 'primary'))
