"""Near-duplicate documents: similarity sketches, banding, and links confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quadframe.operators.components import connected_components
from quadframe.llm.shingles import band_keys, shingle_set, similarity_sketch
from quadframe.session import checked_broadcast, materialize

BANDS = 32
ROWS_PER_BAND = 6
BLOCK = 512
SKETCH_SCHEMA = "id bigint, n_shingles bigint, content binary, bands array<bigint>"


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Set size, content digest and band keys of every ``docs (id, text)``; texts without words have no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
            bands = [band_keys(similarity_sketch(s, BANDS * ROWS_PER_BAND), BANDS) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, sets), pa.int64()), pa.array([xxh3_128_digest(s.tobytes()) for s in sets]),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "content", "bands"],
            )

    return docs.mapInArrow(run, SKETCH_SCHEMA)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of every ``docs (id, text)``, as ``id`` and ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words).view(np.int64) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])

    return docs.mapInArrow(run, "id bigint, items array<bigint>")


def lead_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs (a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
    return sized.where(F.col("common") * 100 >= percent * (F.col("total") - F.col("common"))).select("a", "b").distinct()


def block_links(percent: int):
    """The function that finds, in one block of a bucket, links between documents not yet connected.

    A pair is compared in the first band that both documents share, and only
    while nothing connects the two, so each comparison is made once and
    only links that connect something new come out.
    """

    def run(block: pd.DataFrame) -> pd.DataFrame:
        bands = np.stack(block["bands"].to_numpy())
        sets = [set(x.tolist()) for x in block["items"]]
        sizes = block["items"].map(len).to_numpy()
        parts = block["part"].to_numpy()
        ids, roots = block["id"].to_numpy(), block["component"].to_numpy().copy()
        i, j = block["i"].iloc[0], block["j"].iloc[0]
        band = int(np.flatnonzero(bands[0] == block["key"].iloc[0])[0])
        found = []
        for k in np.flatnonzero(parts == i):
            others = (roots != roots[k]) & (parts == j) & (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k]))
            if i == j:
                others[: k + 1] = False
            others = np.flatnonzero(others)
            others = others[~(bands[others, :band] == bands[k, :band]).any(axis=1)]
            for other in others:
                if roots[other] != roots[k]:
                    common = len(sets[k] & sets[other])
                    if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                        roots[roots == roots[other]] = roots[k]
                        found.append((ids[k], ids[other]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def near_duplicate_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Classes of documents whose sets of word shingles overlap by at least ``percent`` of their union.

    Equal sets are collapsed first. Sketches are cut into bands, and
    documents with an equal band form a bucket. Every document of a bucket
    is compared with the bucket's first one. Buckets that this leaves in
    several components are compared in full, in blocks of bounded size:
    what connects is passed on, not all pairs. All links are confirmed on
    full sets. At exactly 80 % similarity a pair shares no band with a
    probability of 0.00006.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links, the own one included)
    and ``kept`` (whether the two are equal). A null or empty text has no
    shingles and links with nothing; so does a row without an id, which is
    kept with a null component. An id that stands on several texts has the
    links of all of them.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = materialize(sketches(docs, words))
    named = rows.where("n_shingles > 0 and id is not null")
    equal = named.groupBy("content").agg(F.min("id").alias("first"))
    copies = named.select("id", "content").join(equal, "content").where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    firsts = named.join(equal.withColumnRenamed("first", "id"), ["content", "id"], "left_semi").select("id", "bands")

    members = firsts.select("id", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = materialize(members.join(buckets, "key"))
    pairs = materialize(joined.where("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct())
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(full_sets(docs.join(checked_broadcast(ids), "id", "left_semi"), words))
    links = materialize(lead_links(pairs, sets, percent).unionByName(copies))
    component = connected_components(links)

    known = component.select(F.col("node").alias("id"), "component")
    placed = joined.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = placed.join(spread, "key", "left_semi").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda x: F.struct(F.least("part", x).alias("i"), F.greatest("part", x).alias("j")))
    blocks = dealt.select("key", "id", "component", "part", F.explode(meets).alias("meet")).select("*", "meet.i", "meet.j").drop("meet")
    full = blocks.join(sets, "id").join(firsts, "id")
    more = full.groupBy("key", "i", "j").applyInPandas(block_links(percent), "a bigint, b bigint")
    stars = component.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(stars.unionByName(more)).withColumnRenamed("node", "id")

    out = rows.select("id", "n_shingles").join(final, "id", "left")
    component_id = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias("doc_id"), "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"),
    )
