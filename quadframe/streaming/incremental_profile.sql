WITH dq AS (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads)
SELECT g, CAST(count(*) AS BIGINT) AS triples, CAST(count(DISTINCT s) AS BIGINT) AS subjects,
       CAST(count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS BIGINT) AS objects
FROM dq GROUP BY g
