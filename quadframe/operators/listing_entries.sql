WITH pages AS (SELECT DISTINCT ON (url, fetched_at) url, fetched_at, body FROM remote_listings WHERE kind = 'ftp'),
lines AS (
  SELECT url, fetched_at, list_filter(regexp_split_to_array(body, '\r\n|\n|\r'), lambda x: x <> '') AS names FROM pages
),
e AS (SELECT url, fetched_at, unnest(names) AS line, generate_subscripts(names, 1) AS pos FROM lines),
n AS (SELECT url, fetched_at, pos, regexp_replace(line, '@$', '') AS name FROM e)
SELECT url, fetched_at, CAST(pos AS INTEGER) AS pos, url || name AS entry_url, regexp_replace(name, '/$', '') AS basename,
       CASE WHEN name LIKE '%/' THEN 'directory' ELSE 'file' END AS type
FROM n
