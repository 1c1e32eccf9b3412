"""What the vector operators share: usable vectors, shards with a graph each, and blocks of queries for every shard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.session import materialize

DEGREE = 24
# Nodes in one row of an index: a shard is stored and sent in many small rows, none of which weighs on a task.
NODES = 128
ROW_GROUP_BYTES = 16 << 20
INDEX_SCHEMA = "dim int, shard int, part int, width int, ids array<bigint>, copies array<bigint>, vectors binary, links binary"


@dataclass
class Shard:
    """One shard in memory: vectors in random order, the layers of its graph and its audited beam width."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    links: np.ndarray
    width: int


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and every component a finite number."""
    sizes = F.transform(vector, lambda x: F.abs(x.cast("double")))
    finite = F.forall(sizes, lambda x: x.isNotNull() & (x < float("inf")))
    return F.coalesce(finite & F.exists(sizes, lambda x: x > 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def shard_count(rows: int, shard_rows: int, least: int) -> int:
    """Shards of at most about ``shard_rows`` vectors each, and ``least`` of them to keep executors busy."""
    return max(least, math.ceil(rows / shard_rows))


def index_shards(vectors: DataFrame, shards: int, build: Callable[[np.ndarray], tuple[np.ndarray, int]]) -> DataFrame:
    """The shards of ``vectors (id, dim, vector, copies)`` with their graphs and beam widths, ``NODES`` vectors a row.

    Vectors go to shards by a hash of their id, so a shard is bounded and no
    label or cluster makes one shard larger. ``build`` returns the layers of
    a shard's graph and the beam width that its audit asked for.
    """

    def index(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id").sample(frac=1, random_state=0)
        data = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
        links, width = build(data)
        links = links.reshape(-1, len(data) + 1, DEGREE)
        ids, copies, dim, shard = pdf["id"].to_numpy(), pdf["copies"].to_numpy(), pdf["dim"].iloc[0], pdf["shard"].iloc[0]
        rows = []
        for part, at in enumerate(range(0, len(data), NODES)):
            own = slice(at, min(at + NODES, len(data)))
            rows.append((dim, shard, part, width, ids[own], copies[own], data[own].tobytes(), links[:, own].tobytes()))
        return pd.DataFrame(rows, columns=["dim", "shard", "part", "width", "ids", "copies", "vectors", "links"])

    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).repartition(shards, "dim", "shard")
    return materialize(placed.groupBy("dim", "shard").applyInPandas(index, INDEX_SCHEMA), ROW_GROUP_BYTES)


def joined_shard(rows: pd.DataFrame) -> Shard:
    """The shard that the rows of an index hold in parts."""
    ids = np.concatenate(rows["ids"].to_list())
    links = [np.frombuffer(x, np.int32).reshape(-1, len(own), DEGREE) for x, own in zip(rows["links"], rows["ids"], strict=True)]
    padding = np.full((len(links[0]), 1, DEGREE), len(ids), np.int32)
    vectors = np.frombuffer(b"".join(rows["vectors"])).reshape(len(ids), -1)
    return Shard(ids, np.concatenate(rows["copies"].to_list()), vectors, np.concatenate([*links, padding], axis=1), int(rows["width"].iloc[0]))


def search_shards(
    index: DataFrame, queries: DataFrame, shards: int, block_rows: int,
    search: Callable[[Shard, np.ndarray, np.ndarray], pd.DataFrame], schema: str,
) -> DataFrame:
    """``search(shard, ids, vectors)`` of every query ``(id, dim, vector)`` in every shard of its dimension.

    Queries are dealt into blocks of about ``block_rows``, or smaller ones
    where there would be too few tasks. A task reads the rows of one shard
    and then passes the queries of a block through it in batches, so it
    holds one shard and one batch, whatever the number of vectors or queries.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts, shard = None, [], None
        for batch in batches:
            for own, rows in batch.groupby(["dim", "shard", "block"], sort=False):
                if own != key:
                    key, parts, shard = own, [], None
                asked = rows["vectors"].isna()
                if not asked.all():
                    parts.append(rows[~asked])
                if not asked.any() or not (parts or shard):
                    continue
                if shard is None:
                    shard, parts = joined_shard(pd.concat(parts)), []
                found = search(shard, np.concatenate(rows["ids"][asked].to_list()), np.stack(rows["vector"][asked].to_list()).astype(np.float64))
                if len(found):
                    yield found

    cores = queries.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(queries.count() / block_rows), math.ceil(4 * cores / shards))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.select("dim", F.array("id").alias("ids"), "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    keys = ("dim", "shard", "block")
    rows = held.unionByName(asked, allowMissingColumns=True).repartition(2 * shards * blocks, *keys)
    return rows.sortWithinPartitions(*keys, F.asc_nulls_last("part")).mapInPandas(run, schema)
