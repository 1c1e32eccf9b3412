SELECT dataset, "group",
  NOT (coalesce(bool_or(version = '20241220'), false)
       OR coalesce(epoch_us(TIMESTAMPTZ '2024-12-20 00:00:00+00') - epoch_us(max(updated_at) FILTER (WHERE is_latest))
                   < CAST(604800000000 AS BIGINT), false)) AS due
FROM dataset_versions
GROUP BY dataset, "group"
