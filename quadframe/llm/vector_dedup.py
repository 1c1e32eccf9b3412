"""Near-duplicate vectors: layered small-world graphs per shard, searched by every vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.operators.components import connected_components
from quadframe.llm.proximity import BATCH, BLOCK, Points, beam_search, build_graph
from quadframe.llm.vectors import DEGREE, Shard, index_shards, search_shards, shard_count, unit_rows, usable
from quadframe.session import materialize

LAYER_RATIO = 24
PROBES = 512
PROBE_RECALL = 0.995
WIDEST = 16 * DEGREE


def layer_sizes(n: int) -> list[int]:
    """Sizes of the layers from the top down: each holds the first 1/24 of the layer below."""
    sizes = [n]
    while sizes[0] > LAYER_RATIO:
        sizes.insert(0, sizes[0] // LAYER_RATIO)
    return sizes


class SmallWorld:
    """Nested layers of proximity graphs over unit vectors in random order.

    A search starts in the smallest layer and takes the nearest nodes found
    there as its entries into the next one.
    """

    def __init__(self, unit: np.ndarray, layers: np.ndarray | None = None):
        self.unit, self.points, self.layers = unit, Points(unit), [] if layers is None else list(layers)
        if layers is None:
            for size in layer_sizes(len(unit)):
                above = list(self.layers)
                graph = build_graph(self.points, lambda q, above=above: self.entries(q, above), DEGREE, 2 * DEGREE, 1.0, size)
                self.layers.append(graph)

    def entries(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        starts = np.zeros((len(queries), 1), np.int32)
        for links in layers:
            starts, _ = beam_search(self.points, links, queries, starts, 4)
        return starts

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        queries = queries.astype(np.float32)
        return beam_search(self.points, self.layers[-1], queries, self.entries(queries, self.layers[:-1]), width)[0]

    def linked(self, queries: np.ndarray, min_cosine: float, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """The place of each query with all nodes found that have a cosine of at least ``min_cosine``.

        A beam full of links is searched again, twice as wide. Queries whose
        links fill the widest beam are compared with every node, a few at a
        time, so that memory does not grow with a group of near vectors.
        """
        for at in range(0, len(queries), BATCH):
            rows, beam = np.arange(at, min(at + BATCH, len(queries))), width
            while len(rows) and beam <= WIDEST:
                found = self.search(queries[rows], beam)
                cosines = np.einsum("ijk,ik->ij", self.points.vectors[found], queries[rows].astype(np.float32))
                near = (cosines >= min_cosine - 1e-5) & (found < self.points.n)
                full = near.all(axis=1)
                for row, ids, ok in zip(rows[~full], found[~full], near[~full], strict=True):
                    ids = ids[ok]
                    yield row, ids[self.unit[ids] @ queries[row] >= min_cosine]
                rows, beam = rows[full], 2 * beam
            for first in range(0, len(rows), BLOCK):
                part = rows[first : first + BLOCK]
                for row, cosines in zip(part, queries[part] @ self.unit.T, strict=True):
                    yield row, np.flatnonzero(cosines >= min_cosine)


def audited_width(graph: SmallWorld, unit: np.ndarray, min_cosine: float) -> int:
    """The beam width that finds links at the very threshold; above ``WIDEST`` where none does.

    Each probe is a vector of the shard turned away until its cosine with
    the original is ``min_cosine``: the original is then a link that a
    search has to find. The beam doubles until nearly all are found.
    """
    rng = np.random.default_rng(1)
    at = rng.permutation(len(unit))[:PROBES]
    away = rng.normal(size=(len(at), unit.shape[1]))
    away -= np.einsum("ij,ij->i", away, unit[at])[:, None] * unit[at]
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-30)[:, None]
    probes = min_cosine * unit[at] + np.sqrt(1 - min_cosine**2) * away
    width = DEGREE
    while width <= WIDEST:
        if np.mean([at[row] in ids for row, ids in graph.linked(probes, min_cosine - 1e-9, width)]) >= PROBE_RECALL:
            break
        width *= 2
    return width


def joining(parts: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Of the nodes that a query links to, one for each part not yet connected with the others.

    ``parts`` names the part of each node and is updated: the links kept for
    all queries together connect all that their links do.
    """
    own = parts[nodes]
    if (own == own[:1]).all():
        return nodes[:1]
    names, first = np.unique(own, return_index=True)
    parts[np.isin(parts, names)] = names[0]
    return nodes[first]


def near_duplicate_vectors(
    rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = 0.95,
    shard_rows: int = 65_536, least_shards: int = 6, block_rows: int = 65_536,
) -> DataFrame:
    """Classes of vectors linked by a cosine of at least ``min_cosine``, in double precision.

    Equal vectors are first collapsed into one. Each shard gets a layered
    small-world graph; every vector searches every shard with the beam width
    that the shard's audit found, and wider while its beam is full of links.
    Vectors with more links than the widest beam holds, and shards whose
    graph fails the audit at every width, are compared exactly. Cosines are confirmed on the original vectors. A task passes on link
    counts and a spanning forest, never all pairs of a group.

    Returns one row per distinct ``vec_id``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept``. Vectors that are null, zero, or hold null or non-finite
    components, and vectors of different lengths, link with nothing. An id
    that stands on several different vectors has the links of all of them;
    rows without an id are left out. An empty table gives an empty result.
    """
    named = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(embedding).alias("vector")).where("id is not null")
    valid = named.where(usable(F.col("vector"))).distinct()
    distinct = materialize(
        valid.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("dim", F.size("vector"))
    )
    shards = shard_count(distinct.count(), shard_rows, least_shards)

    def build(data: np.ndarray) -> tuple[np.ndarray, int]:
        unit = unit_rows(data)
        graph = SmallWorld(unit)
        return np.stack(graph.layers), audited_width(graph, unit, min_cosine)

    def search(shard: Shard, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        graph, parts, out = SmallWorld(unit_rows(shard.vectors), shard.links), np.arange(len(shard.ids)), []
        for row, nodes in graph.linked(unit_rows(vectors), min_cosine, shard.width):
            nodes = nodes[shard.ids[nodes] != ids[row]]
            if len(nodes):
                out.append((ids[row], shard.copies[nodes].sum(), shard.ids[joining(parts, nodes)]))
        return pd.DataFrame(out, columns=["id", "n_links", "joins"])

    index = index_shards(distinct, shards, build)
    found = materialize(search_shards(index, distinct, shards, block_rows, search, "id bigint, n_links bigint, joins array<bigint>"))
    copies = valid.join(distinct.where("copies > 1").withColumnRenamed("id", "first"), "vector").select("id", "first", "copies")
    own = found.select("id", "n_links").unionByName(
        copies.select("id", F.when(F.col("id") == F.col("first"), F.col("copies") - 1).otherwise(0).alias("n_links"))
    )
    # Further copies of a vector have the links of the first one.
    more = copies.where("id != first")
    shared = own.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    counts = shared.join(more.select("id"), "id", "left_anti").unionByName(
        more.join(shared.withColumnRenamed("id", "first"), "first").select("id", "n_links")
    )
    links = found.select(F.col("id").alias("a"), F.explode("joins").alias("b")).unionByName(more.select(F.col("id").alias("a"), F.col("first").alias("b")))
    component = connected_components(links).withColumnRenamed("node", "id")
    summed = counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    ids = named.select("id").distinct()
    out = ids.join(summed, "id", "left").join(component, "id", "left")
    component_id = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"), (F.col("id") == component_id).alias("kept"),
    )
