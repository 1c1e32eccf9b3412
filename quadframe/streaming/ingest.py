"""Streaming ingestion of N-Triples lines into the quad table.

The input is any streaming DataFrame of ``(file, line_no, line)`` rows: a
file stream over text or Parquet, or a message bus. Each micro-batch is
parsed with the same column expressions as the batch loader, placed in the
graph of its file's first matching graph-map pattern (a fourth N-Quads term
wins), and blank-node labels are scoped to their source file.

Exactly-once results come from two sides. The stream's checkpoint records
which input has been committed, so a restarted query resumes after the
last finished batch. A batch that was written but not yet committed runs
again after a restart; it is made harmless by anti-joining its quads (and
invalid lines) against the rows already in the tables, restricted by
partition pruning to the datasets the batch touches and, when the batch
names few graphs, by a pushed-down filter on those graphs (files are sorted
by graph, so Parquet skips the row groups of other graphs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframe.plans.loading import file_targets
from quadframe.sources.ntriples import ERROR, STATEMENT, parse_lines, scope_blank_nodes
from quadframe.session import checked_broadcast, committed
from quadframe.vocab import QUAD_COLUMNS

LINE_SCHEMA = "file string, line_no bigint, line string"
# Largest number of distinct batch rows that is broadcast for deduplication.
BROADCAST_ROWS = 5_000_000
BROADCAST_BYTES = 256 << 20
# Most graph names a batch may carry for the quad-table scan to be filtered by them.
PRUNE_GRAPHS = 1_000
QUAD_TABLE_SCHEMA = ", ".join(f"{c} string" for c in QUAD_COLUMNS)
ERROR_TABLE_SCHEMA = "dataset string, file string, line_no bigint, line string"


def _existing(spark: SparkSession, path: str, schema: str, datasets: DataFrame,
              graphs: list[str] | None = None) -> DataFrame | None:
    """Rows of the table at ``path`` for the given datasets (and graphs); None before its first write.

    The schema is given because an append of no rows leaves no file to read one from.
    """
    if not committed(spark, path):
        return None
    held = spark.read.schema(schema).parquet(path).join(datasets, "dataset", "left_semi")
    return held if graphs is None else held.filter(F.col("g").isin(graphs))


def _batch_graphs(quads: DataFrame) -> list[str] | None:
    """The graph names of a batch's quads, or None when there are more than ``PRUNE_GRAPHS``."""
    named = [r.g for r in quads.select("g").distinct().limit(PRUNE_GRAPHS + 1).collect()]
    return named if len(named) <= PRUNE_GRAPHS and None not in named else None


def _unseen(rows: DataFrame, held: DataFrame | None, keys: list[str]) -> DataFrame:
    """``rows`` whose keys are not in ``held`` (the table so far).

    A micro-batch is small next to the table, so the batch's keys are
    broadcast (after a size check) and the table is only scanned to find the
    ones it already holds; the table itself is never shuffled.
    """
    if held is None:
        return rows
    batch_keys = checked_broadcast(rows.select(*keys).distinct(), BROADCAST_ROWS, BROADCAST_BYTES)
    present = held.select(*keys).join(batch_keys, keys, "left_semi")
    return rows.join(present, keys, "left_anti")


def ingest_batch(batch: DataFrame, graph_map: DataFrame, table: str, errors: str) -> None:
    """Append one micro-batch's new quads to ``table`` and its new invalid lines to ``errors``."""
    spark = batch.sparkSession
    lines = batch.dropDuplicates(["file", "line_no"])
    targets = file_targets(lines, graph_map)
    parsed = parse_lines(lines.join(targets.select("file"), "file", "left_semi")).join(targets, "file")
    parsed = parsed.persist()
    quads = scope_blank_nodes(
        parsed.filter(F.col("status") == STATEMENT).withColumn("g", F.coalesce(F.col("g"), F.col("graph"))),
        "file",
    ).select(*QUAD_COLUMNS).distinct()
    bad = parsed.filter(F.col("status") == ERROR).select("dataset", "file", "line_no", "line").distinct()
    datasets = targets.select("dataset").distinct()

    held = _existing(spark, table, QUAD_TABLE_SCHEMA, datasets, _batch_graphs(quads))
    quads = _unseen(quads, held, list(QUAD_COLUMNS))
    (quads.hint("rebalance", "dataset").sortWithinPartitions("g", "p", "s")
     .write.mode("append").partitionBy("dataset").parquet(table))
    bad = _unseen(bad, _existing(spark, errors, ERROR_TABLE_SCHEMA, datasets), ["dataset", "file", "line_no"])
    bad.write.mode("append").partitionBy("dataset").parquet(errors)
    parsed.unpersist()


def start_ingest(lines: DataFrame, graph_map: DataFrame, table: str, errors: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion query; ``lines`` is a streaming ``(file, line_no, line)`` frame.

    With ``available_now`` the query processes all input present at start in
    one or more batches and stops; otherwise it runs on ``processing_time``.
    """
    writer = (
        lines.select("file", "line_no", "line").writeStream
        .foreachBatch(lambda df, _batch_id: ingest_batch(df, graph_map, table, errors))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_stream(lines: DataFrame, graph_map: DataFrame, table: str, errors: str, checkpoint: str) -> DataFrame:
    """Ingest everything the stream holds now, wait for it, and return the quad table."""
    query = start_ingest(lines, graph_map, table, errors, checkpoint, available_now=True)
    query.awaitTermination()
    spark = lines.sparkSession
    if not committed(spark, table):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in QUAD_COLUMNS))
    return spark.read.schema(QUAD_TABLE_SCHEMA).parquet(table).select(*QUAD_COLUMNS)
