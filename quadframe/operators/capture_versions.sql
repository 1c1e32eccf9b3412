SELECT dataset, "group", version,
       regexp_extract(version, '^(\d{4})-(\d{2})-(\d{2})', 1) || regexp_extract(version, '^(\d{4})-(\d{2})-(\d{2})', 2)
         || regexp_extract(version, '^(\d{4})-(\d{2})-(\d{2})', 3) AS value
FROM dataset_versions
WHERE regexp_full_match(version, '(\d{4})-(\d{2})-(\d{2})')
