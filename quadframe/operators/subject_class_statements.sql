WITH dq AS (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads),
t AS (
  SELECT DISTINCT g, s, o AS class FROM dq
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
)
SELECT q.g, q.s, q.p, q.o, q.o_kind, q.o_datatype, q.o_lang, t.class AS sclass
FROM dq q JOIN t ON t.g = q.g AND t.s = q.s
