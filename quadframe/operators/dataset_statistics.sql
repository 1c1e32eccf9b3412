WITH dq AS (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads),
t AS (
  SELECT DISTINCT g, s, o AS class FROM dq
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
),
rel AS (
  SELECT q.g, ts.class AS sclass, q.p AS pred
  FROM dq q JOIN t ts ON ts.g = q.g AND ts.s = q.s
  WHERE q.o_kind = 'literal'
     OR EXISTS (SELECT 1 FROM t tob WHERE tob.g = q.g AND tob.s = q.o AND q.o_kind IN ('iri', 'bnode'))
),
profiled AS (SELECT DISTINCT g FROM rel),
owners AS (
  SELECT graph, arg_min(dataset, (dataset_pos, dataset)) AS owner
  FROM graph_map WHERE graph IS NOT NULL GROUP BY graph
),
own AS (SELECT p.g, coalesce(o.owner, p.g) AS dataset FROM profiled p LEFT JOIN owners o ON o.graph = p.g),
totals AS (
  SELECT g, count(*) AS triples, count(DISTINCT s) AS subjects,
         count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS objects
  FROM dq GROUP BY g
),
sums AS (
  SELECT own.dataset, sum(triples) AS total_count, sum(subjects) AS uniq_subject_count,
         sum(objects) AS uniq_object_count
  FROM totals JOIN own ON own.g = totals.g GROUP BY own.dataset
),
vocab AS (
  SELECT own.dataset, count(DISTINCT sclass) AS class_count, count(DISTINCT pred) AS property_count
  FROM rel JOIN own ON own.g = rel.g GROUP BY own.dataset
)
SELECT s.dataset, CAST(total_count AS BIGINT) AS total_count, CAST(uniq_subject_count AS BIGINT) AS uniq_subject_count,
       CAST(uniq_object_count AS BIGINT) AS uniq_object_count, CAST(class_count AS BIGINT) AS class_count,
       CAST(property_count AS BIGINT) AS property_count, DATE '2024-12-20' AS issued_at
FROM sums s JOIN vocab v ON v.dataset = s.dataset
