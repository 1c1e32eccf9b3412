SELECT dataset, "group", version,
       (SELECT count(DISTINCT b.version) FROM dataset_versions b
        WHERE b.dataset = a.dataset AND b."group" = a."group" AND regexp_full_match(b.version, '\d{8}')
          AND b.version > a.version) < 5 AS keep
FROM dataset_versions a WHERE regexp_full_match(version, '\d{8}')
