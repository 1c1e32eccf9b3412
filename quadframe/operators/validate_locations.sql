WITH loc AS (
  SELECT *, coalesce(len(url), 0) AS n, coalesce(recursive, false) AS rec FROM fetch_locations
),
rules AS (
  SELECT dataset, "group", 'bad_scheme' AS rule, u AS url
  FROM (SELECT dataset, "group", unnest(url) AS u FROM loc)
  WHERE NOT coalesce(starts_with(u, 'http://') OR starts_with(u, 'https://') OR starts_with(u, 'ftp://')
                     OR starts_with(u, 'rsync://') OR starts_with(u, 'file://'), false)
  UNION ALL
  SELECT dataset, "group", 'multi_url_output', NULL FROM loc WHERE n > 1 AND output IS NOT NULL
  UNION ALL
  SELECT dataset, "group", 'multi_url_recursive', NULL FROM loc WHERE n > 1 AND rec
  UNION ALL
  SELECT dataset, "group", 'recursive_without_output', NULL
  FROM (SELECT *, count(*) FILTER (WHERE rec) OVER (PARTITION BY dataset, "group") AS nr FROM loc)
  WHERE nr > 1 AND rec AND coalesce(output, '') = ''
  UNION ALL
  SELECT dataset, NULL, 'mixed_groups', NULL FROM loc GROUP BY dataset
  HAVING bool_or("group" = '') AND bool_or("group" <> '')
)
SELECT DISTINCT dataset, "group", rule, url FROM rules
