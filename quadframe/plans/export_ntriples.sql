SELECT g, CAST(count(*) AS BIGINT) AS lines, CAST(ceil(count(*) / 10000000.0) AS BIGINT) AS files
FROM (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads)
GROUP BY g
