WITH owners AS (
  SELECT graph, arg_min(dataset, (dataset_pos, dataset)) AS owner
  FROM graph_map WHERE graph IS NOT NULL GROUP BY graph
)
SELECT q.g, coalesce(o.owner, q.g) AS dataset
FROM (SELECT DISTINCT g FROM quads) q LEFT JOIN owners o ON o.graph = q.g
