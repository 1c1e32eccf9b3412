"""Loading an endpoint's pending datasets from N-Triples lines into the quad table.

A dataset is pending when the endpoint's newest load manifest does not name
it. Each of its files goes to the graph of the dataset's lowest-``row_pos``
matching graph-map pattern (a line's own fourth term wins); files no
pattern selects are not loaded.

The lines are parsed once, into a staging table under the run folder that
holds every file's distinct statements and its invalid lines. Everything
else reads that table:

* the per-file report (quads, errors) and the set of loaded datasets, those
  none of whose files has an invalid line;
* the quad table, whose loaded datasets are replaced together in one step
  (``quadframe.parts``): readers see the table before the load or after it, a
  dataset reloaded without statements is empty, and one with a failed file
  stays as it was;
* one load-log row per file, and a new load-manifest snapshot that appends
  the loaded datasets, in endpoint order, to the previous snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.operators.loads import newest_snapshot, pending_datasets
from quadframe.parts import read_parts, replace_parts
from quadframe.plans.loading import file_targets
from quadframe.sources.ntriples import ERROR, STATEMENT, parse_lines, scope_blank_nodes, unique_lines
from quadframe.session import checked_broadcast, committed_path, fresh_path, staged_table
from quadframe.vocab import QUAD_COLUMNS, QUAD_KEY, QUAD_SCHEMA


STAGED_SCHEMA = ("file string, kind string, line_no bigint, line string, "
                 + ", ".join(f"{c} string" for c in QUAD_KEY) + ", dataset string")


def read_quads(spark: SparkSession, table: str) -> DataFrame:
    """The quad table as of its newest complete load."""
    return read_parts(spark, table, QUAD_SCHEMA, "dataset", own_folders=True)


def stage_lines(nt_lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct statements per file as quads, plus the invalid lines of each file.

    ``kind`` is 'quad' or 'error'; error rows keep ``line_no`` and ``line``.
    """
    lines = unique_lines(nt_lines).select("file", "line_no", "line").join(
        targets.select("file"), "file", "left_semi")
    parsed = parse_lines(lines).join(targets, "file", "inner")
    statements = (
        parsed.filter(F.col("status") == STATEMENT)
        .withColumn("g", F.coalesce(F.col("g"), F.col("graph")))
        .select("dataset", "file", *QUAD_KEY)
        .distinct()
    )
    statements = scope_blank_nodes(statements, "file").select(
        "dataset", "file", F.lit("quad").alias("kind"), F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("line"), *QUAD_KEY,
    )
    errors = parsed.filter(F.col("status") == ERROR).select(
        "dataset", "file", F.lit("error").alias("kind"), "line_no", "line",
        *[F.lit(None).cast("string").alias(c) for c in QUAD_KEY],
    )
    return statements.unionByName(errors)


def file_report(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per target file: its graph, distinct quads, invalid lines and whether its dataset loads."""
    counts = staged.groupBy("file").agg(
        F.count_if(F.col("kind") == "quad").alias("quad_count"),
        F.count_if(F.col("kind") == "error").alias("error_count"),
    )
    per_file = targets.join(counts, "file", "left").select(
        "dataset", "file", "graph",
        F.coalesce("quad_count", F.lit(0)).cast("bigint").alias("quad_count"),
        F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"),
    )
    loaded = per_file.groupBy("dataset").agg(F.bool_and(F.col("error_count") == 0).alias("dataset_loaded"))
    return per_file.join(loaded, "dataset")


def load_endpoint(nt_lines: DataFrame, graph_map: DataFrame, endpoint_datasets: DataFrame,
                  load_manifests: DataFrame, run: str, table: str, as_of: dt.datetime,
                  endpoint: str = "primary", lists: DataFrame | None = None) -> DataFrame:
    """Load the endpoint's pending datasets into ``table`` and return the per-file report.

    ``lists (dataset, files)`` gives the files that the load manifest names
    for each loaded dataset; by default these are the loaded ones, once each.

    ``nt_lines`` is any ``(file, line_no, line)`` frame whose file paths start
    with the dataset folder, such as the line table or
    ``quadframe.sources.files.read_compressed`` over the datasets root.
    ``run`` is the folder of this run's staging table, load log and manifest.
    A rerun over the same folder reuses the committed staging table and
    report and puts the same quads in place again. ``read_quads`` reads ``table``.
    """
    spark = nt_lines.sparkSession
    run = run.rstrip("/")
    pending = checked_broadcast(pending_datasets(endpoint_datasets, load_manifests, endpoint))
    matched = file_targets(nt_lines, graph_map).join(pending.select("dataset"), "dataset", "left_semi")
    targets = staged_table(spark, f"{run}/targets", lambda: matched)
    staged_at = committed_path(spark, f"{run}/staged")
    if staged_at is None:
        staged_at = fresh_path(spark, f"{run}/staged")
        stage_lines(nt_lines, targets).write.mode("errorifexists").partitionBy("dataset").parquet(staged_at)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staged_at)
    report = staged_table(spark, f"{run}/report", lambda: file_report(staged, targets))

    loaded = report.filter("dataset_loaded").select("dataset").distinct()
    quads = (
        staged.filter(F.col("kind") == "quad")
        .join(checked_broadcast(loaded), "dataset", "left_semi")
        .select(*QUAD_COLUMNS)
        .distinct()
    )
    # Rebalance: adaptive execution splits a dataset holding a large share of
    # the rows over several write tasks and merges small ones. Sorting each
    # file by graph and predicate lets Parquet statistics skip row groups for
    # the filters profiling pushes down (rdf:type rows, scoped graphs).
    replace_parts(quads.hint("rebalance", "dataset").sortWithinPartitions("g", "p", "s"), loaded, table, "dataset", own_folders=True)

    done = F.lit(as_of).cast("timestamp")
    error_text = F.when(F.col("error_count") > 0, F.format_string("%d invalid lines", F.col("error_count")))
    log = report.select(
        "file", "graph", F.lit(2).alias("state"), done.alias("started"), done.alias("done"), error_text.alias("error"))
    log.write.mode("errorifexists").parquet(fresh_path(spark, f"{run}/load_log"))

    snapshot = as_of.strftime("%Y%m%d")
    previous = newest_snapshot(load_manifests, endpoint).select("dataset_pos", "dataset", "files")
    if lists is None:
        lists = report.groupBy("dataset").agg(F.sort_array(F.collect_list("file")).alias("files"))
    failed = report.filter("not dataset_loaded").select("dataset")
    added = lists.join(failed, "dataset", "left_anti").join(pending, "dataset").select("dataset_pos", "dataset", "files")
    manifest = previous.unionByName(added).select(
        F.lit(endpoint).alias("endpoint"), F.lit(snapshot).alias("snapshot"), "dataset_pos", "dataset", "files")
    manifest.orderBy("dataset_pos").coalesce(1).write.mode("errorifexists").parquet(
        fresh_path(spark, f"{run}/load_manifest"))
    return report.select("dataset", "file", "graph", "quad_count", "error_count", "dataset_loaded")
