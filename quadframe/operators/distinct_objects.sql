SELECT g, CAST(count(*) AS BIGINT) AS objects
FROM (SELECT DISTINCT g, o, o_kind, o_datatype, o_lang FROM quads)
GROUP BY g
