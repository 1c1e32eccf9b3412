SELECT dataset, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS files
FROM (SELECT DISTINCT ON (dataset, "group", version, path) * FROM dataset_files)
GROUP BY dataset
