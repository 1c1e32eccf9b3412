"""Writing quads as gzipped N-Triples files of bounded line count, one folder per graph.

Lines of a graph are numbered without ever gathering the graph in one task:
each line falls into one of its graph's hash buckets (their number grows
with the graph, so no bucket exceeds a bounded size), bucket sizes give
every bucket a starting offset, and a line's number is that offset plus its
rank inside the bucket (by text, so it is deterministic and
a recomputed task numbers its lines the same way). Lines are then cut into
chunks of ``max_lines``; each chunk is written by one task, so no file
exceeds the bound and a graph of n lines gets exactly ceil(n / max_lines)
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframe.functions.terms import quad_line
from quadframe.operators.quads import unique_quads
from quadframe.session import checked_broadcast, distinct_rows, materialize

DEFAULT_MAX_LINES = 10_000_000
# Lines ranked together in one task when numbering a graph's lines.
DEFAULT_BUCKET_ROWS = 2_000_000


def ntriples_serialize(quads: DataFrame) -> DataFrame:
    """Each distinct quad with its triple as one N-Triples line."""
    dq = unique_quads(quads)
    return dq.withColumn("line", quad_line())


def graph_lines(quads: DataFrame) -> DataFrame:
    """Distinct ``(g, line)`` pairs: the triples of each graph as N-Triples text.

    Repeated quads have equal lines, so one pass removes both.
    """
    return distinct_rows(quads.select("g", quad_line().alias("line")))


def number_lines(lines: DataFrame, rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``seq``, a 0-based line number within each graph, without a per-graph sort.

    Each graph gets ``ceil(lines / rows_per_bucket)`` hash buckets, so a
    graph holding a large share of all lines is split into many small
    buckets that are ranked in parallel, while a small graph stays in one.
    """
    sizes = lines.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    per_graph = checked_broadcast(sizes.select(
        "g", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(rows_per_bucket))).cast("long").alias("nb")))
    bucketed = lines.join(per_graph, "g").withColumn(
        "bucket", F.pmod(F.xxhash64("line"), F.col("nb"))).drop("nb")
    counts = bucketed.groupBy("g", "bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.withColumn(
        "offset",
        F.sum("n").over(Window.partitionBy("g").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("g", "bucket", F.coalesce("offset", F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("g", "bucket").orderBy("line")) - 1
    return bucketed.join(offsets, ["g", "bucket"]).withColumn("seq", F.col("offset") + rank).drop("offset")


def export_summary(lines: DataFrame, max_lines: int = DEFAULT_MAX_LINES, split: bool = True) -> DataFrame:
    """Per graph: number of distinct triples and of files written for it."""
    files = F.ceil(F.col("lines") / F.lit(max_lines)) if split else F.lit(1)
    return lines.groupBy("g").agg(F.count(F.lit(1)).alias("lines")).select(
        "g", "lines", files.cast("bigint").alias("files")
    )


def export_ntriples(quads: DataFrame, dest: str, max_lines: int = DEFAULT_MAX_LINES, split: bool = True,
                    rows_per_bucket: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Write every graph as gzipped N-Triples under ``dest/graph_id=<md5 of g>/``.

    ``dest/graphs`` (Parquet) maps each graph IRI to its folder id. With
    ``split`` off, each graph goes to a single file. Returns the per-graph
    summary of lines and files. ``dest`` must not hold an export already;
    nothing that is there is replaced. The distinct lines are written once
    to the checkpoint folder and numbered, cut and counted from there.
    """
    spark = quads.sparkSession
    lines = materialize(graph_lines(quads).withColumn("graph_id", F.md5("g")))
    if split:
        numbered = number_lines(lines, rows_per_bucket).withColumn("chunk", F.floor(F.col("seq") / max_lines))
        out = numbered.repartition("graph_id", "chunk").sortWithinPartitions("graph_id", "chunk")
        writer = out.select("graph_id", "line").write.option("maxRecordsPerFile", max_lines)
    else:
        out = lines.repartition("graph_id").sortWithinPartitions("graph_id")
        writer = out.select("graph_id", "line").write.option("maxRecordsPerFile", 0)
    writer.mode("errorifexists").partitionBy("graph_id").option("compression", "gzip").text(f"{dest}/ntriples")
    summary = export_summary(lines, max_lines, split)
    summary.withColumn("graph_id", F.md5("g")).write.mode("errorifexists").parquet(f"{dest}/graphs")
    return spark.read.parquet(f"{dest}/graphs").select("g", "lines", "files")
