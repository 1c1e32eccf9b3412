WITH dq AS (
  SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads
  WHERE g NOT IN ('http://www.openlinksw.com/schemas/virtrdf#', 'http://www.w3.org/ns/ldp#',
                  'urn:activitystreams-owl:map', 'http://localhost:8890/sparql',
                  'http://localhost:8890/DAV/', 'http://www.w3.org/2002/07/owl#')
)
SELECT CAST(count(*) AS BIGINT) AS triples,
       CAST((SELECT count(DISTINCT s) FROM dq) AS BIGINT) AS subjects,
       CAST((SELECT count(*) FROM (SELECT DISTINCT o, o_kind, o_datatype, o_lang FROM dq)) AS BIGINT) AS objects
FROM dq
