SELECT file, graph, state, started, done, error FROM load_log WHERE error IS NULL
