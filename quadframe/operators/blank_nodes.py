"""Comparing graphs whose blank nodes have other labels.

Blank nodes that are linked to each other form a group. A node's colour is a
digest of its statements in which other blank nodes stand with their own
colours; it is refined round by round until no more nodes can be told apart.
Groups are then equal if their colours are, as long as these tell all nodes
of a group apart or the group has no cycle. Only groups with a cycle and
nodes of one colour are left to an exact search, each in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.functions.terms import text_digest
from quadframe.operators.components import connected_components
from quadframe.session import materialize
from quadframe.vocab import OBJECT_TERM


def order_free(*columns: Column | str) -> list[Column]:
    """Sums of two hashes over all rows of a group: equal for equal sets of rows, in whatever order."""
    return [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]


def digest(*columns: Column | str) -> Column:
    return F.md5(F.concat_ws(" ", *columns).cast("binary"))


def refined(colours: dict[str, str], links: dict[str, list[tuple[str, str]]]) -> dict[str, str]:
    """Colours of one group, refined until no further nodes are told apart."""
    while True:
        seen = {node: repr((colour, sorted((via, colours[other]) for via, other in links[node]))) for node, colour in colours.items()}
        new = {node: hashlib.md5(text.encode()).hexdigest() for node, text in seen.items()}
        if len(set(new.values())) == len(set(colours.values())):
            return new
        colours = new


def canonical_form(colours: dict[str, str], links: dict[str, list[tuple[str, str]]]) -> str:
    """The same text for groups that differ in the names of their nodes only.

    Nodes of one colour are marked in turn and the rest is refined again; the
    least result stands for the group. A node whose first result is known
    already is the mirror image of an earlier one and needs no search of its own.
    """

    def alike(held: dict[str, str]) -> list[str]:
        sizes = Counter(held.values())
        repeated = [(n, colour) for colour, n in sizes.items() if n > 1]
        return sorted(node for node, colour in held.items() if colour == min(repeated)[1]) if repeated else []

    def marked(held: dict[str, str], node: str) -> dict[str, str]:
        return refined(held | {node: held[node] + "*"}, links)

    def first_result(held: dict[str, str]) -> str:
        while nodes := alike(held):
            held = marked(held, nodes[0])
        return " ".join(sorted(held.values()))

    def least(held: dict[str, str]) -> str:
        nodes, known, results = alike(held), set(), []
        for node in nodes:
            after = marked(held, node)
            if (first := first_result(after)) not in known:
                known.add(first)
                results.append(least(after))
        return min(results) if nodes else " ".join(sorted(held.values()))

    return hashlib.md5(least(refined(colours, links)).encode()).hexdigest()


def node_colours(triples: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, colour)`` of every blank node, refined along ``links (node, via, other)`` until stable."""
    inner, outer = F.col("s").startswith("_:"), F.col("o_kind") == "bnode"
    items = [
        triples.where(inner & ~outer).select(F.col("s").alias("node"), text_digest(F.lit("out"), "p", *OBJECT_TERM).alias("item")),
        triples.where(~inner & outer).select(F.col("o").alias("node"), text_digest(F.lit("in"), "p", "s").alias("item")),
        triples.where(inner & outer & (F.col("s") == F.col("o"))).select(F.col("o").alias("node"), text_digest(F.lit("self"), "p").alias("item")),
        # Statements with another blank node count by its colour, round by round.
        links.select("node", F.lit(None).cast("binary").alias("item")),
    ]
    totals = [F.sum(F.when(F.col("item").isNotNull(), F.xxhash64(F.lit(seed), "item").cast("decimal(20,0)"))).alias(f"h{seed}") for seed in (1, 2)]
    found = reduce(DataFrame.unionByName, items).groupBy("node").agg(F.count("item").alias("n"), *totals)
    colours = materialize(found.select("node", digest("n", "h1", "h2").alias("colour")))
    linked = links.select("node").distinct()
    moving, still = materialize(colours.join(linked, "node", "left_semi")), colours.join(linked, "node", "left_anti")
    classes, before = moving.select("colour").distinct().count(), -1
    while classes and classes != before:
        around = links.join(moving.select(F.col("node").alias("other"), F.col("colour").alias("seen")), "other")
        sums = around.groupBy("node").agg(*[total.alias(f"h{k}") for k, total in enumerate(order_free("via", "seen"))])
        moving = materialize(moving.join(sums, "node").select("node", digest("colour", "h0", "h1").alias("colour")))
        classes, before = moving.select("colour").distinct().count(), classes
    return still.unionByName(moving)


def blank_groups(triples: DataFrame) -> DataFrame:
    """``(node, form)``: one row per group of linked blank nodes, named by one of them, with a text that only equal groups share.

    ``triples (s, p, o, o_kind, o_datatype, o_lang)`` are distinct, and equal
    labels mean the same node. Rounds of refinement follow the longest way on
    which blank nodes look alike, which is short unless long chains repeat
    one value.
    """
    triples = triples.where(F.col("s").startswith("_:") | (F.col("o_kind") == "bnode"))
    both = triples.where(F.col("s").startswith("_:") & (F.col("o_kind") == "bnode") & (F.col("s") != F.col("o")))
    ways = F.array(F.struct(F.col("s").alias("node"), F.concat(F.lit(">"), "p").alias("via"), F.col("o").alias("other")),
                   F.struct(F.col("o").alias("node"), F.concat(F.lit("<"), "p").alias("via"), F.col("s").alias("other")))
    links = materialize(both.select(F.inline(ways)))
    colours = materialize(node_colours(triples, links))
    groups = materialize(connected_components(links, "node", "other").withColumnRenamed("component", "group"))
    members = colours.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    pairs = links.where("node < other").select("node", "other").distinct().join(groups, "node").groupBy("group").agg(F.count(F.lit(1)).alias("pairs"))
    forms = materialize(members.groupBy("group").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_distinct("colour").alias("colours"), *[total.alias(f"h{k}") for k, total in enumerate(order_free("colour"))]
    ).join(pairs, "group", "left").select(
        "group", digest("nodes", "h0", "h1").alias("form"), ((F.col("colours") < F.col("nodes")) & (F.col("pairs") >= F.col("nodes"))).alias("unsure")
    ))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        around = defaultdict(list)
        for node, via, other in zip(rows["node"], rows["via"], rows["other"], strict=True):
            around[node].append((via, other))
        return pd.DataFrame({"node": rows["group"].iloc[:1], "form": [canonical_form(dict(zip(rows["node"], rows["colour"], strict=True)), around)]})

    unsure = groups.join(forms.where("unsure").select("group"), "group", "left_semi")
    exact = links.join(unsure, "node").join(colours, "node").groupBy("group").applyInPandas(search, "node string, form string")
    return forms.where("unsure is null or not unsure").select(F.col("group").alias("node"), "form").unionByName(exact)
