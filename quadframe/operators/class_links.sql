WITH t AS (
  SELECT DISTINCT g, s, o AS class FROM quads
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
)
SELECT DISTINCT q.g, ts.class AS sclass, q.p AS pred, tob.class AS oclass
FROM quads q
JOIN t ts ON ts.g = q.g AND ts.s = q.s
JOIN t tob ON tob.g = q.g AND tob.s = q.o
WHERE q.o_kind IN ('iri', 'bnode')
