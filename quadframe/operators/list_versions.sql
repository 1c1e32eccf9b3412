SELECT dataset, "group", version,
       CAST(row_number() OVER (PARTITION BY dataset, "group" ORDER BY version) AS INTEGER) AS seq
FROM (SELECT DISTINCT dataset, "group", version FROM dataset_versions WHERE regexp_full_match(version, '\d{8}'))
