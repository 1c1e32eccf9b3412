WITH dq AS (SELECT DISTINCT g, s, p, o, o_kind, o_datatype, o_lang FROM quads),
t AS (
  SELECT DISTINCT g, s, o AS class FROM dq
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind IN ('iri', 'bnode')
),
crel AS (
  SELECT q.g, ts.class AS subject, q.p AS predicate, tob.class AS object, CAST(NULL AS VARCHAR) AS dtype,
         CAST(count(*) AS BIGINT) AS total
  FROM dq q JOIN t ts ON ts.g = q.g AND ts.s = q.s JOIN t tob ON tob.g = q.g AND tob.s = q.o
  WHERE q.o_kind IN ('iri', 'bnode') GROUP BY 1, 2, 3, 4
),
lits AS (
  SELECT q.g, ts.class AS subject, q.p AS predicate, q.o_lang, q.o_datatype
  FROM dq q JOIN t ts ON ts.g = q.g AND ts.s = q.s WHERE q.o_kind = 'literal'
),
drel AS (
  SELECT g, subject, predicate, CAST(NULL AS VARCHAR) AS object, o_datatype AS dtype, CAST(count(*) AS BIGINT) AS total
  FROM lits WHERE o_lang = '' GROUP BY 1, 2, 3, 5
),
urel AS (
  SELECT g, subject, predicate, CAST(NULL AS VARCHAR) AS object, CAST(NULL AS VARCHAR) AS dtype,
         CAST(count(*) AS BIGINT) AS total
  FROM lits GROUP BY 1, 2, 3 HAVING bool_or(o_lang <> '')
),
rel AS (SELECT * FROM crel UNION ALL SELECT * FROM drel UNION ALL SELECT * FROM urel),
totals AS (
  SELECT g, count(*) AS triples, count(DISTINCT s) AS subjects,
         count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS objects
  FROM dq GROUP BY g
),
cc AS (
  SELECT g, class, count(DISTINCT s) AS total FROM t GROUP BY 1, 2
),
pc AS (SELECT g, p AS predicate, count(*) AS total FROM dq GROUP BY 1, 2),
rc AS (SELECT DISTINCT g, subject FROM rel),
rp AS (SELECT DISTINCT g, predicate FROM rel),
per AS (
  SELECT g, list_sort(list(DISTINCT subject)) AS classes, list_sort(list(DISTINCT predicate)) AS properties,
         list({'subject': subject, 'predicate': predicate, 'object': object, 'dtype': dtype, 'total': total}
              ORDER BY subject NULLS FIRST, predicate NULLS FIRST, object NULLS FIRST, dtype NULLS FIRST, total) AS relations
  FROM rel GROUP BY g
),
ccl AS (
  SELECT cc.g, list({'class': cc.class, 'total': CAST(cc.total AS BIGINT)} ORDER BY cc.class, cc.total) AS class_counts
  FROM cc JOIN rc ON rc.g = cc.g AND rc.subject = cc.class GROUP BY cc.g
),
pcl AS (
  SELECT pc.g, list({'predicate': pc.predicate, 'total': CAST(pc.total AS BIGINT)} ORDER BY pc.predicate, pc.total) AS pred_counts
  FROM pc JOIN rp ON rp.g = pc.g AND rp.predicate = pc.predicate GROUP BY pc.g
)
SELECT per.g, CAST(totals.triples AS BIGINT) AS total_count, CAST(totals.subjects AS BIGINT) AS distinct_subject_count,
       CAST(totals.objects AS BIGINT) AS distinct_object_count, per.classes, per.properties,
       coalesce(ccl.class_counts, []) AS class_counts, coalesce(pcl.pred_counts, []) AS pred_counts, per.relations
FROM per JOIN totals ON totals.g = per.g
LEFT JOIN ccl ON ccl.g = per.g LEFT JOIN pcl ON pcl.g = per.g
