"""A trie of conversations by shared first turns, with what every subtree holds and what storing it once would save.

Subtrees are summed by the Euler-tour technique: a node is entered once and
left once, the tour of all these arcs is a linked list, and a subtree is the
stretch between its node's two arcs. Ranking the list gives every arc its
place; running totals at two places then give the sum over any subtree,
however deep or wide it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.session import checked_broadcast, materialize

ROOT = "root"
# The arcs of a node are its key with one of these letters behind it.
ENTER, EXIT = "a", "z"
# Bins into which the children of one node are dealt before they are put in order.
BINS = 1_024
# Arcs that one task puts in order, and places over which one task runs a total.
LIST_ROWS, STRETCH = 50_000, 65_536
DIGEST_PARTS = 5


def prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, key, parent, text_bytes)``: every first part of every conversation.

    A key adds up digests of ``(place, role, text)``, 160 bits in parts that
    can't overflow, so that running totals give the keys of all first parts
    in one pass over a sorted conversation, without ever holding it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("depth", F.row_number().over(order).cast("bigint"))
    digest = F.sha1(F.concat_ws("\u0000", "depth", F.sha1(F.col("role").cast("binary")), F.sha1(F.col("text").cast("binary"))).cast("binary"))
    parts = [F.conv(F.substring("digest", 1 + 8 * part, 8), 16, 10).cast("bigint").alias(f"p{part}") for part in range(DIGEST_PARTS)]
    digested = placed.select("conv_id", "depth", F.octet_length("text").cast("bigint").alias("text_bytes"), digest.alias("digest")).select("conv_id", "depth", "text_bytes", *parts)
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = digested.select("conv_id", "depth", "text_bytes", F.md5(F.concat_ws(" ", "depth", *[F.sum(f"p{part}").over(so_far) for part in range(DIGEST_PARTS)]).cast("binary")).alias("key"))
    before = F.lag("key", 1, ROOT).over(Window.partitionBy("conv_id").orderBy("depth"))
    return sums.withColumn("parent", before)


def ends_digest(ends: DataFrame) -> DataFrame:
    """``(key, ends_sha256)``: a digest of the ascending, comma-joined ids of all conversations that end at a node.

    Ids are sorted by ranges, so one node's can spread over many tasks. Each
    task joins its stretch into texts of bounded length; only these pass
    through the one task that digests a node, one after the other.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = rows.assign(text=rows["conv_id"].astype(str)).groupby("key", sort=False).agg(first=("conv_id", "first"), text=("text", ",".join))
            yield texts.reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, running = None, None
        for rows in batches:
            done = []
            for new, text in zip(rows["key"], rows["text"], strict=True):
                if new != key:
                    if running:
                        done.append((key, running.hexdigest()))
                    key, running = new, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if running:
            yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"])

    ordered = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    texts = ordered.mapInPandas(join, "key string, first bigint, text string")
    return texts.repartition("key").sortWithinPartitions("key", "first").mapInPandas(digest, "key string, ends_sha256 string")


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """``(arc, next)``: from every arc of the Euler tour of ``nodes (key, parent, n_children)`` to the one after it.

    Children are dealt into bins, put in order within each bin, and the bins
    of a node are then joined end to end, so that no task sorts all children
    of a node that has very many.
    """
    enter, leave = (lambda key, letter=letter: F.concat(F.col(key), F.lit(letter)) for letter in (ENTER, EXIT))
    in_bin = Window.partitionBy("parent", "bin").orderBy("key")
    children = nodes.where(F.col("key") != ROOT).withColumn("bin", F.pmod(F.xxhash64("key"), F.lit(BINS)))
    children = children.select("parent", "bin", "key", F.lead("key").over(in_bin).alias("following"), F.first("key").over(in_bin).alias("first"))
    bins = Window.partitionBy("parent").orderBy("bin")
    joints = children.where("following is null").select("parent", "key", "first", F.lead("first").over(bins).alias("following"), F.row_number().over(bins).alias("place"))
    arcs = [
        children.where("following is not null").select(leave("key").alias("arc"), enter("following").alias("next")),
        joints.select(leave("key").alias("arc"), F.coalesce(enter("following"), leave("parent")).alias("next")),
        joints.where("place = 1").select(enter("parent").alias("arc"), enter("first").alias("next")),
        nodes.where("n_children = 0").select(enter("key").alias("arc"), leave("key").alias("next")),
    ]
    last = nodes.where(F.col("key") == ROOT).select(leave("key").alias("arc"), F.lit(None).cast("string").alias("next"))
    for part in arcs:
        last = last.unionByName(part)
    return last


def coin(arc: Column, round_: int) -> Column:
    """A fair coin for every arc and round, the same wherever it is thrown."""
    return F.xxhash64(arc, F.lit(round_)) % 2 == 0


def rank_list(links: DataFrame, list_rows: int = LIST_ROWS) -> DataFrame:
    """``(arc, place)`` from 0 for every row of a linked list ``(arc, next)`` whose last row has a null ``next``.

    In each round an arc that throws heads takes in the one after it if that
    one throws tails; about a quarter of the list goes, and no two choices
    clash. Once ``list_rows`` are left, one task follows them. The arcs taken
    in then get their places back, round by round.
    """
    state = materialize(links.withColumn("length", F.lit(1).cast("bigint")))
    rounds = []
    while state.count() > list_rows:
        heads, next_heads = coin(F.col("arc"), len(rounds)), coin(F.col("next"), len(rounds))
        takers = state.where(heads & F.col("next").isNotNull() & ~next_heads)
        stay = state.where(heads & (F.col("next").isNull() | next_heads))
        tails = state.where(~heads).select(F.col("arc").alias("tail"), F.col("next").alias("after"), F.col("length").alias("tail_length"))
        merged = tails.join(takers, F.col("tail") == F.col("next"), "left").select(
            F.coalesce("arc", "tail").alias("arc"), F.col("after").alias("next"), (F.coalesce("length", F.lit(0)) + F.col("tail_length")).alias("length"),
            F.when(F.col("arc").isNotNull(), F.col("tail")).alias("taken"), F.col("length").alias("offset"),
        )
        written = materialize(merged.unionByName(stay, allowMissingColumns=True))
        rounds.append(written.where("taken is not null").select("taken", "arc", "offset"))
        state = written.select("arc", "next", "length")

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        at = pd.Series(np.arange(len(rows)), index=rows["arc"])
        following = at.reindex(rows["next"]).fillna(-1).astype(int).to_numpy()
        first = np.setdiff1d(np.arange(len(rows)), following)
        order = [int(first[0])]
        while (after := following[order[-1]]) >= 0:
            order.append(int(after))
        lengths = rows["length"].to_numpy()[order]
        return pd.DataFrame({"arc": rows["arc"].to_numpy()[order], "place": np.cumsum(lengths) - lengths})

    places = materialize(state.groupBy().applyInPandas(follow, "arc string, place bigint"))
    for taken in reversed(rounds):
        back = taken.join(places, "arc").select(F.col("taken").alias("arc"), (F.col("place") + F.col("offset")).alias("place"))
        places = materialize(places.unionByName(back))
    return places


def subtree_sums(nodes: DataFrame, values: list[str], list_rows: int = LIST_ROWS) -> DataFrame:
    """``(key, *values)`` with each value of ``nodes`` summed over the node and all below it."""
    places = rank_list(tour_arcs(nodes), list_rows).select(
        F.expr("left(arc, length(arc) - 1)").alias("key"), (F.right("arc", F.lit(1)) == EXIT).alias("leaving"), "place"
    )
    weighed = places.join(nodes.select("key", *values), "key").withColumn("stretch", F.floor(F.col("place") / STRETCH))
    gained = [F.when(F.col("leaving"), 0).otherwise(F.col(name)) for name in values]
    running = Window.partitionBy("stretch").orderBy("place")
    totals = materialize(weighed.select("key", "leaving", "stretch", *[F.sum(gain).over(running).alias(name) for gain, name in zip(gained, values, strict=True)], *[gain.alias(f"own_{name}") for gain, name in zip(gained, values, strict=True)]))
    # One row per stretch of places: what all stretches before it add up to.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.groupBy("stretch").agg(*[F.sum(f"own_{name}").alias(f"all_{name}") for name in values])
    starts = starts.select("stretch", *[F.coalesce(F.sum(f"all_{name}").over(earlier), F.lit(0)).alias(f"start_{name}") for name in values])
    at = totals.join(checked_broadcast(starts), "stretch")
    total = lambda name: F.col(name) + F.col(f"start_{name}")
    sums = [F.sum(F.when(F.col("leaving"), total(name)).otherwise(F.col(f"own_{name}") - total(name))).cast("bigint").alias(name) for name in values]
    return at.groupBy("key").agg(*sums)


def with_parent_conversation(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the smallest conversation of the parent; null for the root.

    A parent of more than a thousandth of all nodes is broadcast (there are
    fewer than a thousand of these), so that its children need no shuffle to one task.
    """
    known = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = F.col("n_children") > nodes.count() / 1000
    near = nodes.join(F.broadcast(known.where(wide).drop("n_children")), "parent", "left")
    far = near.where("parent_conv_id is null").drop("parent_conv_id").join(known.where(~wide).drop("n_children"), "parent", "left")
    return near.where("parent_conv_id is not null").unionByName(far)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, list_rows: int = LIST_ROWS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of conversations, from the empty one on.

    ``turns (conv_id, turn, role, text)`` go by ``turn``, null first; a null
    role or text counts as empty. Rows of one turn go by role and text, and
    repeated rows are turns of their own. Further columns don't matter.
    ``conversations (conv_id)`` names conversations that may have no turns.
    Ids are whole numbers; rows without one are left out.

    Columns: ``conv_id`` (the smallest member, which together with ``depth``
    names a node), ``depth``, ``parent_conv_id``, ``n_convs`` (conversations
    that start so), ``n_children``, ``n_leaves`` (nodes without children in
    the subtree), ``saved_tokens`` (UTF-8 bytes of texts that a cache of all
    shared first turns would not store again, over the subtree) and
    ``ends_sha256`` (ascending ids of the conversations that end here).
    Without conversations there are no rows.
    """
    turns = turns.where("conv_id is not null")
    clean = turns.select("conv_id", "turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")])
    steps = materialize(prefixes(clean))
    everyone = steps.select("conv_id") if conversations is None else steps.select("conv_id").unionByName(conversations.select("conv_id").where("conv_id is not null"))
    top = everyone.distinct().select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("bigint").alias("text_bytes"))
    members = steps.unionByName(top)
    ends = members.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    found = members.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count(F.lit(1)).alias("n_convs"), F.first("text_bytes").alias("text_bytes")
    )
    nodes = materialize(found)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "key", "left").select(
        "key", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved_tokens"),
    ))
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"], list_rows)
    nothing = hashlib.sha256().hexdigest()
    return with_parent_conversation(nodes.drop("n_leaves", "saved_tokens")).join(sums, "key").join(ends_digest(ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")
    )
