WITH pairs AS (
  SELECT DISTINCT g, o AS class FROM quads
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
)
SELECT g, class, 'http://example.org/ns/' || md5(g) AS graph_node,
       'http://example.org/ns/' || md5('Class:' || 'http://example.org/ns/' || md5(g) || class) AS class_node
FROM pairs
