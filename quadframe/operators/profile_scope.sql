SELECT DISTINCT m.dataset, m.graph
FROM graph_map m
WHERE m.graph IS NOT NULL
  AND m.dataset IN (SELECT dataset FROM endpoint_datasets
                    WHERE endpoint = 'primary' AND NOT coalesce(stat_disable, false))
