"""Nearest neighbours of a query set: pruned directed graphs per shard, searched by beams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframe.llm.proximity import BATCH, Points, PrecisePoints, beam_search, build_graph, nearest_exactly
from quadframe.llm.vectors import DEGREE, Shard, index_shards, search_shards, shard_count, usable
from quadframe.session import materialize

SLACK = 1.15
PROBES = 256
RECALL = 0.98
WIDEST = 64 * DEGREE


def central(points: Points, queries: np.ndarray) -> np.ndarray:
    """Every search enters the graph at its first node."""
    return np.zeros((len(queries), 1), np.int32)


def audited_width(points: PrecisePoints, links: np.ndarray, k: int) -> int:
    """The beam width that finds nearly all of the ``k + 1`` nearest of a probe set; above ``WIDEST`` where none does."""
    at = np.random.default_rng(1).permutation(points.n)[:PROBES]
    probes = points.vectors[at]
    _, truth = nearest_exactly(points, np.arange(points.n), probes, k + 1)
    width = max(4 * DEGREE, k + 1)
    while width <= WIDEST:
        _, away = beam_search(points, links, probes, central(points, probes), width)
        if (away[:, : truth.shape[1]] <= truth[:, -1:] * (1 + 1e-12)).mean() >= RECALL:
            break
        width *= 2
    return width


def nearest_vectors(
    queries: DataFrame, candidates: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding",
    shard_rows: int = 65_536, least_shards: int = 6, block_rows: int = 65_536,
) -> DataFrame:
    """The ``k`` nearest candidates of each query by Euclidean distance, in double precision.

    Each shard gets one directed graph: greedy searches propose neighbours
    of a vector, and relaxed distance pruning keeps the diverse ones. Each
    query searches every shard with the beam width that the shard's audit
    against brute force found; a shard whose graph fails the audit at every
    width is compared with the queries as a whole. Of equal candidates only the ``k + 1`` with
    the smallest ids are carried along, since no more can be in a result.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), ties in order of id. A query is never its own neighbour.
    Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do rows without an id; vectors only meet others of their
    length. Repeated rows count once.
    """

    def usable_rows(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(embedding).alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct().withColumn("dim", F.size("vector"))

    equal = Window.partitionBy("vector").orderBy("id")
    ranked = usable_rows(candidates).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
    members = materialize(ranked.withColumn("first", F.first("id").over(equal)))
    distinct = members.where("place = 1").select("id", "dim", "vector", F.lit(1).cast("bigint").alias("copies"))
    asked = materialize(usable_rows(queries))
    shards = shard_count(distinct.count(), shard_rows, least_shards)

    def build(data: np.ndarray) -> tuple[np.ndarray, int]:
        points = PrecisePoints(data)
        links = build_graph(points, lambda q: central(points, q), DEGREE, 3 * DEGREE, SLACK)
        return links, audited_width(points, links, k)

    def search(shard: Shard, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        points, named, out = PrecisePoints(shard.vectors), np.append(shard.ids, 0), []
        for at in range(0, len(ids), BATCH):
            asked = vectors[at : at + BATCH]
            if shard.width > WIDEST:
                found, away = nearest_exactly(points, shard.ids, asked, k + 1)
            else:
                found, away = beam_search(points, shard.links[0], asked, central(points, asked), shard.width)
            order = np.lexsort((named[found], away))[:, : k + 1]
            found, away = np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)
            row, place = np.nonzero(found < points.n)
            out.append(pd.DataFrame({"query_id": ids[at + row], "first": shard.ids[found[row, place]], "score": away[row, place]}))
        return pd.concat(out)

    index = index_shards(distinct, shards, build)
    found = search_shards(index, asked, shards, block_rows, search, "query_id bigint, first bigint, score double")
    near = found.join(members.select("first", F.col("id").alias("vec_id")), "first").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranks = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranks.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
