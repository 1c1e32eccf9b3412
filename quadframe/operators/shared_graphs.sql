SELECT graph, list_sort(list(DISTINCT dataset)) AS datasets,
       arg_min(dataset, (dataset_pos, dataset)) AS owner
FROM graph_map
WHERE pattern IS NOT NULL AND graph IS NOT NULL
GROUP BY graph
HAVING count(DISTINCT dataset) > 1
