SELECT dataset, "group", max(version) AS version
FROM dataset_versions WHERE regexp_full_match(version, '\d{8}')
GROUP BY dataset, "group"
HAVING max(version) FILTER (WHERE is_latest) IS NULL OR max(version) > max(version) FILTER (WHERE is_latest)
