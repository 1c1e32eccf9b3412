WITH dq AS (
  SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads
  WHERE g NOT IN ('http://www.openlinksw.com/schemas/virtrdf#', 'http://www.w3.org/ns/ldp#',
                  'urn:activitystreams-owl:map', 'http://localhost:8890/sparql',
                  'http://localhost:8890/DAV/', 'http://www.w3.org/2002/07/owl#')
),
t AS (
  SELECT DISTINCT s, o AS class FROM dq
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
)
SELECT ts.class AS sclass, q.p AS pred, tob.class AS oclass, CAST(count(*) AS BIGINT) AS triples
FROM dq q
JOIN t ts ON ts.s = q.s
JOIN t tob ON tob.s = q.o
WHERE q.o_kind IN ('iri', 'bnode')
GROUP BY 1, 2, 3
