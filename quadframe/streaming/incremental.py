"""Per-graph totals kept current while quads stream in, at the cost of the new quads alone.

Every quad stands for three things its graph may now hold for the first
time: the statement, its subject and its object term. The stream's state
remembers a digest of each, spread over all tasks by graph and digest, so a
graph with a third of all quads is no special case. What the state has not
seen is counted, and the running counts of the graphs that gained something
are written under the batch's id. No batch reads earlier quads again.

The checkpoint holds both the input taken so far and the state, version by
version. A batch that runs again after a stop starts from the same state and
writes the same totals under the same id, so the result does not change.
The number of shuffle partitions is fixed by the first batch of a
checkpoint: choose it for the size the state is to reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadframe.functions.terms import text_digest
from quadframe.session import path_exists
from quadframe.vocab import OBJECT_TERM, QUAD_COLUMNS, QUAD_KEY

QUAD_SCHEMA = ", ".join(f"{c} string" for c in QUAD_COLUMNS)
TOTALS = ("triples", "subjects", "objects")
TOTALS_SCHEMA = "g string, triples bigint, subjects bigint, objects bigint"
# Keeps state on executors' disks and in the checkpoint instead of on the heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def running_totals(quads: DataFrame) -> DataFrame:
    """``(g, triples, subjects, objects)`` of a stream of quads, for the update output mode."""
    held = {"triples": QUAD_KEY, "subjects": ("s",), "objects": OBJECT_TERM}
    parts = [F.struct(F.lit(total).alias("total"), text_digest(*columns).alias("digest")) for total, columns in held.items()]
    first_seen = quads.select("g", F.inline(F.array(*parts))).dropDuplicates(["g", "total", "digest"])
    return first_seen.groupBy("g").agg(*[F.count_if(F.col("total") == total).alias(total) for total in TOTALS])


def write_totals(changed: DataFrame, batch_id: int, totals: str) -> None:
    """Append a batch's changed totals; a batch that runs again adds equal rows under its id."""
    changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(totals)


def current_totals(spark: SparkSession, totals: str) -> DataFrame:
    """``(g, triples, subjects, objects)`` as of the latest batch that changed each graph."""
    if not path_exists(spark, totals):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    latest = F.max_by(F.struct(*TOTALS), "batch_id")
    rows = spark.read.schema(TOTALS_SCHEMA + ", batch_id bigint").parquet(totals)
    return rows.groupBy("g").agg(latest.alias("latest")).select("g", "latest.*")


def start_profile(quads: DataFrame, totals: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping totals of the streaming quad frame ``quads``."""
    quads.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = (
        running_totals(quads).writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_totals(changed, batch_id, totals))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def incremental_profile(quads: DataFrame, run: str) -> DataFrame:
    """Process everything the quad stream holds now and return the current totals."""
    run = run.rstrip("/")
    start_profile(quads, f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    return current_totals(quads.sparkSession, f"{run}/totals")
