WITH d AS (
  SELECT file, epoch_us(done) - epoch_us(started) AS us FROM load_log
  WHERE state = 2 AND started IS NOT NULL AND done IS NOT NULL
),
r AS (
  SELECT file, us, CASE WHEN us < 0 THEN -1 ELSE 1 END * ((abs(us) + 500) // 1000) AS ms,
         CAST(floor(us / 1000000.0) AS BIGINT) AS t
  FROM d
)
SELECT file, us / 1000000.0 AS seconds,
  CASE WHEN us <= 60000000 THEN
    (CASE WHEN ms < 0 THEN '-' ELSE '' END) || CAST(abs(ms) // 1000 AS VARCHAR) || '.' ||
    coalesce(nullif(rtrim(lpad(CAST(abs(ms) % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0') || 's'
  ELSE
    (CASE WHEN t >= 86400 THEN CAST(t // 86400 AS VARCHAR) || 'd ' ELSE '' END) ||
    printf('%02dh %02dm %02ds', (t // 3600) % 24, (t // 60) % 60, t % 60)
  END AS readable
FROM r
