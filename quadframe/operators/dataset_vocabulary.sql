WITH t AS (
  SELECT DISTINCT g, s, o AS class FROM quads
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
),
rel AS (
  SELECT DISTINCT q.g, ts.class AS sclass, q.p AS pred
  FROM quads q JOIN t ts ON ts.g = q.g AND ts.s = q.s
  WHERE q.o_kind = 'literal'
     OR EXISTS (SELECT 1 FROM t tob WHERE tob.g = q.g AND tob.s = q.o AND q.o_kind IN ('iri', 'bnode'))
),
owners AS (
  SELECT graph, arg_min(dataset, (dataset_pos, dataset)) AS owner
  FROM graph_map WHERE graph IS NOT NULL GROUP BY graph
),
own AS (SELECT r.*, coalesce(o.owner, r.g) AS dataset FROM rel r LEFT JOIN owners o ON o.graph = r.g)
SELECT DISTINCT dataset, 'class' AS kind, sclass AS iri FROM own
UNION
SELECT DISTINCT dataset, 'property' AS kind, pred AS iri FROM own
