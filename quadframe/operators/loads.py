"""Load planning: which file goes to which graph, what each endpoint still has to load.

A source file's path starts with its dataset's directory; graph-map patterns
are globs relative to that directory (``*`` and ``?`` stay within a segment,
``**`` spans segments). Graph maps, dataset lists and load manifests are
configuration-sized tables; files, lines and load logs grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.functions.globs import glob_regex
from quadframe.functions.paths import normalize_segments
from quadframe.functions.text import readable_duration_micros
from quadframe.session import checked_broadcast, fresh_path


def split_dataset(path: Column) -> tuple[Column, Column]:
    """(dataset, relative path): the first path segment and the rest."""
    return F.substring_index(path, "/", 1), F.regexp_extract(path, r"^[^/]*/(.*)$", 1)


def source_files(nt_lines: DataFrame) -> DataFrame:
    """Distinct files of a line table as ``(file, dataset, rel)``."""
    dataset, rel = split_dataset(F.col("file"))
    return nt_lines.select("file").distinct().select("file", dataset.alias("dataset"), rel.alias("rel"))


def unique_graph_map(graph_map: DataFrame) -> DataFrame:
    """Graph-map rows, one per (dataset, row_pos); repeated rows are copies."""
    return graph_map.dropDuplicates(["dataset", "row_pos"])


def _patterns(graph_map: DataFrame) -> DataFrame:
    """Graph-map rows with a pattern and its compiled regex, checked for broadcasting."""
    rows = unique_graph_map(graph_map).filter(F.col("pattern").isNotNull())
    rows = rows.select(
        F.col("dataset").alias("m_dataset"), "dataset_pos", "row_pos", "pattern", "graph",
        glob_regex(F.col("pattern")).alias("regex"), F.regexp_extract("pattern", r"^[^*?]*", 0).alias("start"),
    )
    return checked_broadcast(rows)


def assign_graphs(files: DataFrame, graph_map: DataFrame) -> DataFrame:
    """Every (file, graph-map row) whose pattern selects the file.

    ``files`` has ``(file, dataset, rel)``. A pattern is looked up by its
    literal start, the part before its first wildcard: every file is cut to
    the lengths that such starts have in its dataset, and an equality join
    finds the patterns that begin like it. Only these are tested in full. The
    graph map is broadcast after a size check.
    """
    pats = _patterns(graph_map)
    lengths = pats.groupBy(F.col("m_dataset").alias("l_dataset")).agg(F.collect_set(F.length("start")).alias("lengths"))
    fitting = F.filter("lengths", lambda n: n <= F.length("rel"))
    cut = files.join(checked_broadcast(lengths), F.col("dataset") == F.col("l_dataset")).select(
        "file", "dataset", "rel", F.explode(F.transform(fitting, lambda n: F.left("rel", n))).alias("begins")
    )
    cond = (F.col("dataset") == F.col("m_dataset")) & (F.col("begins") == F.col("start")) & F.expr("rel RLIKE regex")
    return cut.join(pats, cond, "inner").select(
        "file", "dataset", "dataset_pos", "row_pos", "pattern", "graph"
    )


def assign_file_graphs(nt_lines: DataFrame, graph_map: DataFrame) -> DataFrame:
    """``(file, dataset, row_pos, pattern, graph)`` for every pattern matching a file of the lines."""
    return assign_graphs(source_files(nt_lines), graph_map).select("file", "dataset", "row_pos", "pattern", "graph")


def first_graph(matches: DataFrame) -> DataFrame:
    """The graph each file loads into: that of its lowest-``row_pos`` matching pattern."""
    return matches.groupBy("file", "dataset").agg(
        F.min_by("graph", "row_pos").alias("graph"), F.min("row_pos").alias("row_pos")
    )


def unmatched_patterns(nt_lines: DataFrame, graph_map: DataFrame) -> DataFrame:
    """Graph-map rows with a pattern that selects no file of their dataset."""
    matched = assign_graphs(source_files(nt_lines), graph_map).select("dataset", "row_pos").distinct()
    rows = unique_graph_map(graph_map).filter(F.col("pattern").isNotNull())
    return rows.join(matched, ["dataset", "row_pos"], "left_anti").select("dataset", "row_pos", "pattern", "graph")


def load_manifest(nt_lines: DataFrame, graph_map: DataFrame) -> DataFrame:
    """Per graph-map dataset: its position and the sorted files it would load.

    A file appears once per pattern that selects it; a dataset whose patterns
    select nothing has an empty list.
    """
    datasets = unique_graph_map(graph_map).groupBy("dataset").agg(F.min("dataset_pos").alias("dataset_pos"))
    files = assign_graphs(source_files(nt_lines), graph_map).groupBy("dataset").agg(
        F.sort_array(F.collect_list("file")).alias("files")
    )
    return datasets.join(files, "dataset", "left").select(
        "dataset_pos", "dataset", F.coalesce("files", F.array().cast("array<string>")).alias("files")
    )


def load_dry_run(nt_lines: DataFrame, graph_map: DataFrame) -> DataFrame:
    """Files each (dataset, graph) would receive; a file counts once per matching pattern.

    :func:`load_dry_run_totals` reports the totals of this table: graphs
    that would receive files, graphs that would stay empty, and files.
    """
    pairs = (
        unique_graph_map(graph_map)
        .filter(F.col("pattern").isNotNull() & F.col("graph").isNotNull())
        .select("dataset", "graph").distinct()
    )
    counts = (
        assign_graphs(source_files(nt_lines), graph_map)
        .filter(F.col("graph").isNotNull())
        .groupBy("dataset", "graph").agg(F.count(F.lit(1)).alias("file_count"))
    )
    return pairs.join(counts, ["dataset", "graph"], "left").select(
        "dataset", "graph", F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count")
    )


def load_dry_run_totals(dry_run: DataFrame) -> DataFrame:
    """One row: graphs that would receive files, graphs that would stay empty, and file matches."""
    return dry_run.agg(
        F.count_if(F.col("file_count") > 0).alias("nonempty_graphs"),
        F.count_if(F.col("file_count") == 0).alias("empty_graphs"),
        F.coalesce(F.sum("file_count"), F.lit(0)).cast("bigint").alias("files"),
    )


def newest_snapshot(load_manifests: DataFrame, endpoint: str) -> DataFrame:
    """Rows of the endpoint's newest load-manifest snapshot (greatest name)."""
    rows = load_manifests.filter(F.col("endpoint") == endpoint)
    newest = rows.agg(F.max("snapshot").alias("snapshot"))
    return rows.join(newest, "snapshot", "left_semi")


def pending_datasets(endpoint_datasets: DataFrame, load_manifests: DataFrame, endpoint: str = "primary") -> DataFrame:
    """Datasets of the endpoint that its newest load manifest does not name."""
    loaded = newest_snapshot(load_manifests, endpoint).select("dataset")
    return (
        endpoint_datasets.filter(F.col("endpoint") == endpoint)
        .join(loaded, "dataset", "left_anti")
        .select("dataset", "dataset_pos")
    )


def load_errors(load_log: DataFrame) -> DataFrame:
    """Every load-log row with an error, repeats included."""
    return load_log.filter(F.col("error").isNotNull()).select("file", "graph", "error", "done")


def retry_failed_loads(load_log: DataFrame) -> DataFrame:
    """The load log without its failed rows, so that those files are loaded again."""
    return load_log.filter(F.col("error").isNull()).select("file", "graph", "state", "started", "done", "error")


def write_load_log(load_log: DataFrame, dest: str) -> DataFrame:
    """Write a load log (for example the cleared one) to ``dest`` and read it back.

    The log is written as a new table; the log it was derived from stays as
    it is, so a reader switches to the new one only once it is complete.
    """
    spark = load_log.sparkSession
    target = fresh_path(spark, dest)
    load_log.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def load_durations(load_log: DataFrame) -> DataFrame:
    """Elapsed time of every finished load, in seconds and as readable text."""
    done = load_log.filter((F.col("state") == 2) & F.col("started").isNotNull() & F.col("done").isNotNull())
    micros = F.unix_micros(F.col("done")) - F.unix_micros(F.col("started"))
    return done.select(
        "file", (micros / F.lit(1_000_000.0)).alias("seconds"), readable_duration_micros(micros).alias("readable")
    )


def graph_map_resolve(graph_map: DataFrame, root: str = "/data/datasets") -> DataFrame:
    """Graph-map patterns made absolute under ``root/<dataset>``, '.' and '..' folded."""
    rows = unique_graph_map(graph_map).filter(F.col("pattern").isNotNull())
    joined = F.concat(F.lit(root.rstrip("/") + "/"), F.col("dataset"), F.lit("/"), F.col("pattern"))
    path = F.when(F.col("pattern").startswith("/"), F.col("pattern")).otherwise(normalize_segments(joined))
    return rows.select("dataset", "row_pos", "graph", path.alias("path"))


def setup_reuse_plan(load_manifests: DataFrame) -> DataFrame:
    """Which leading entries of each endpoint's newest manifest can reuse the previous snapshot.

    An entry is reusable while every entry from position 0 up to it has an
    entry at the same position in the previous snapshot with the same dataset
    and the same file list (order and repeats included).
    """
    rows = load_manifests.dropDuplicates(["endpoint", "snapshot", "dataset_pos"])
    ranked = rows.select("endpoint", "snapshot").distinct().withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("endpoint").orderBy(F.desc("snapshot")))
    )
    with_rank = rows.join(ranked, ["endpoint", "snapshot"])
    planned = with_rank.filter(F.col("rank") == 1).select("endpoint", "dataset_pos", "dataset", "files")
    previous = with_rank.filter(F.col("rank") == 2).select(
        "endpoint", "dataset_pos", F.col("dataset").alias("prev_dataset"), F.col("files").alias("prev_files")
    )
    same = (
        F.col("prev_dataset").isNotNull()
        & (F.col("dataset") == F.col("prev_dataset"))
        & F.coalesce(F.col("files") == F.col("prev_files"), F.lit(False))
    )
    order = Window.partitionBy("endpoint").orderBy("dataset_pos")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_place = same & (F.col("dataset_pos") == F.row_number().over(order) - 1)
    return (
        planned.join(previous, ["endpoint", "dataset_pos"], "left")
        .withColumn("ok", in_place)
        .select("endpoint", "dataset_pos", "dataset", F.bool_and("ok").over(running).alias("reuse"))
    )


def resume_fetch(endpoint_datasets: DataFrame, endpoint: str, start: str) -> DataFrame:
    """Enabled datasets from ``start`` onward; all enabled ones if ``start`` is not among them."""
    enabled = endpoint_datasets.filter(
        (F.col("endpoint") == endpoint) & ~F.coalesce(F.col("fetch_disable"), F.lit(False))
    ).select("endpoint", "dataset", "dataset_pos")
    start_pos = F.min(F.when(F.col("dataset") == start, F.col("dataset_pos"))).over(Window.partitionBy("endpoint"))
    return enabled.withColumn("start_pos", start_pos).filter(
        F.col("start_pos").isNull() | (F.col("dataset_pos") >= F.col("start_pos"))
    ).select("dataset", "dataset_pos")
