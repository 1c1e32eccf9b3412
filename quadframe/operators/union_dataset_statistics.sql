WITH dq AS (
  SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads
  WHERE g NOT IN ('http://www.openlinksw.com/schemas/virtrdf#', 'http://www.w3.org/ns/ldp#',
                  'urn:activitystreams-owl:map', 'http://localhost:8890/sparql',
                  'http://localhost:8890/DAV/', 'http://www.w3.org/2002/07/owl#')
),
t AS (
  SELECT DISTINCT s, o AS class FROM dq
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
),
rel AS (
  SELECT ts.class AS sclass, q.p AS pred
  FROM dq q JOIN t ts ON ts.s = q.s
  WHERE q.o_kind = 'literal'
     OR EXISTS (SELECT 1 FROM t tob WHERE tob.s = q.o AND q.o_kind IN ('iri', 'bnode'))
),
vocab AS (SELECT count(DISTINCT sclass) AS class_count, count(DISTINCT pred) AS property_count, count(*) AS n FROM rel)
SELECT 'primary' AS dataset, CAST((SELECT count(*) FROM dq) AS BIGINT) AS total_count,
       CAST((SELECT count(DISTINCT s) FROM dq) AS BIGINT) AS uniq_subject_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT o, o_kind, o_datatype, o_lang FROM dq)) AS BIGINT) AS uniq_object_count,
       CAST(class_count AS BIGINT) AS class_count, CAST(property_count AS BIGINT) AS property_count,
       DATE '2024-12-20' AS issued_at
FROM vocab WHERE n > 0
