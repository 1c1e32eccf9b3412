SELECT g, p AS pred, CAST(count(*) AS BIGINT) AS triples
FROM (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads)
GROUP BY 1, 2
