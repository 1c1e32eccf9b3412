WITH dq AS (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads),
t AS (
  SELECT DISTINCT g, s, o AS class FROM dq
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
)
SELECT DISTINCT q.g, q.s, q.p, q.o, ts.class AS sclass, tob.class AS oclass
FROM dq q
JOIN t ts ON ts.g = q.g AND ts.s = q.s
JOIN t tob ON tob.g = q.g AND tob.s = q.o
WHERE q.o_kind IN ('iri', 'bnode')
