WITH dq AS (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads),
t AS (
  SELECT DISTINCT g, s, o AS class FROM dq
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
)
SELECT q.g, ts.class AS sclass, q.p AS pred, q.o_datatype AS dtype, CAST(count(*) AS BIGINT) AS triples
FROM dq q
JOIN t ts ON ts.g = q.g AND ts.s = q.s
WHERE q.o_kind = 'literal' AND q.o_lang = ''
GROUP BY 1, 2, 3, 4
