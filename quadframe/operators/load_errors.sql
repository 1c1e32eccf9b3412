SELECT file, graph, error, done FROM load_log WHERE error IS NOT NULL
