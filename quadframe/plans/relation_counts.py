"""Class relation counts kept in a table and brought up to date after a reload, at the cost of what changed.

A statement's share in the counts depends on itself and on the classes of its
two ends. It is counted again only if it is new or gone, or if one end gained
or lost a class: changed statements meet all types, and changed types meet
all statements. Graphs with equal quads before and after take no part in any
join, and their stored counts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.operators.profile import class_relation_counts, resource_edges
from quadframe.operators.quads import type_rows, unique_quads, written_quads
from quadframe.parts import read_parts, replace_parts
from quadframe.session import checked_broadcast, materialize
from quadframe.vocab import QUAD_KEY

RELATION = ("g", "sclass", "pred", "oclass")
COUNTS_SCHEMA = "g string, sclass string, pred string, oclass string, triples bigint"


def stored_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current counts ``(g, sclass, pred, oclass, triples)`` of all graphs."""
    return read_parts(spark, table, COUNTS_SCHEMA, "g")


def store_counts(quads: DataFrame, table: str) -> DataFrame:
    """Count the relations of all graphs of ``quads`` into ``table``; returns the distinct quads, written once."""
    dq = written_quads(unique_quads(quads))
    replace_parts(class_relation_counts(dq, dq), dq.select("g").distinct(), table, "g")
    return dq


def changed_graphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Graphs whose sets of quads differ, told by their sizes and sums of two hashes per quad."""
    hashes = [F.xxhash64(*QUAD_KEY), F.xxhash64(F.lit("again"), *QUAD_KEY)]
    sums = [F.sum(value.cast("decimal(20,0)")) for value in hashes]
    prints = [dq.groupBy("g").agg(F.struct(F.count(F.lit(1)), *sums).cast("string").alias("content")) for dq in (before, after)]
    same = prints[0].join(prints[1], ["g", "content"]).select("g")
    return before.select("g").unionByName(after.select("g")).distinct().join(same, "g", "left_anti")


def affected_edges(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statements between resources that may count differently, as they were before and as they are after."""
    sides = before.select(*QUAD_KEY, F.lit(False).alias("new")).unionByName(after.select(*QUAD_KEY, F.lit(True).alias("new")))
    held = materialize(sides.groupBy(*QUAD_KEY).agg(F.bool_or(~F.col("new")).alias("was"), F.bool_or("new").alias("stays")))
    changed = held.where("was != stays")
    nodes = checked_broadcast(type_rows(changed).select("g", "s").distinct())
    same = resource_edges(held.where("was and stays"))
    by_subject = same.join(nodes, ["g", "s"], "left_semi")
    by_object = same.join(nodes, ["g", "s"], "left_anti").join(nodes.withColumnRenamed("s", "o"), ["g", "o"], "left_semi")
    shared = materialize(by_subject.unionByName(by_object))
    return tuple(resource_edges(changed.where(side)).unionByName(shared) for side in ("was", "stays"))


def update_counts(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Bring ``table``, which holds the counts of ``before``, up to date with the quads ``after``.

    Returns the relations whose counts changed, with ``old_triples`` and
    ``new_triples``; a count that was or became nothing is 0. Blank nodes may
    have other labels afterwards: their statements are then taken back under
    the old label and counted under the new one.
    """
    spark = after.sparkSession
    before, after = unique_quads(before), written_quads(unique_quads(after))
    graphs = checked_broadcast(materialize(changed_graphs(before, after)))
    before, after = (dq.join(graphs, "g", "left_semi") for dq in (before, after))
    edges = affected_edges(before, after)
    gone, come = (class_relation_counts(dq, dq, part) for dq, part in zip((before, after), edges, strict=True))
    moves = gone.withColumn("triples", -F.col("triples")).unionByName(come).groupBy(*RELATION).agg(F.sum("triples").alias("change"))

    stored = stored_counts(spark, table).join(graphs, "g", "left_semi")
    counts = materialize(stored.join(moves, list(RELATION), "full").select(
        *RELATION, F.coalesce("triples", F.lit(0)).cast("bigint").alias("old_triples"),
        (F.coalesce("triples", F.lit(0)) + F.coalesce("change", F.lit(0))).cast("bigint").alias("new_triples"),
    ))
    replace_parts(counts.where("new_triples > 0").select(*RELATION, F.col("new_triples").alias("triples")), graphs, table, "g")
    return counts.where("old_triples != new_triples")
