"""Connected components of a link table, without ever gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Each round replaces the lower end of every link by that end's own
    smallest neighbour, then hangs all lower neighbours of a node under the
    smallest of them. The links shrink to stars around the smallest nodes in
    about log2(diameter) rounds. All steps are joins and partial minima, so
    a node with very many links is no special case. Links with a null end
    and links of a node to itself are ignored. Every round is written to the
    shared checkpoint folder, which also cuts the lineage.
    """
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    stars = materialize(links.where(F.col(a).isNotNull() & (F.col(a) != F.col(b))).select(hi, lo).distinct())
    state = None
    while state != (state := _signature(stars)) and state[0]:
        lowest = stars.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("lower"))
        jumped = stars.join(lowest, "lo", "left").select("hi", F.coalesce("lower", "lo").alias("lo")).distinct()
        roots = jumped.groupBy("hi").agg(F.min("lo").alias("root"))
        hung = jumped.join(roots, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("link")
        )
        stars = materialize(hung.select("link.*").where("hi != lo").distinct())
    centres = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(centres)


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free hash sum of a table, which stay equal only when a round changed nothing."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
    return tuple(row)
