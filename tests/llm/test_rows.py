"""Vector, conversation, address and mixing operators against brute force, on small made-up rows with odd ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadframe.llm.chat import format_reply_trees, parse_turns, turn_chains, unescape
from quadframe.operators.components import connected_components
from quadframe.llm.mixing import mix_sources, order_bin
from quadframe.llm.nearest import nearest_vectors
from quadframe.llm.url_filter import Rule, build_trie, judge_urls, longest_match
from quadframe.llm.vector_dedup import WIDEST, SmallWorld, joining, near_duplicate_vectors
from quadframe.llm.vectors import DEGREE, NODES, index_shards, joined_shard, unit_rows


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 16))
    data = [centres[k % 150] + rng.normal(size=16) * (0.02 if k < 300 else 1) for k in range(600)]
    data += [data[0]] * 40
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, []]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(data)] + [(1000 + k, v) for k, v in enumerate(odd)]
    return np.array(data), spark.createDataFrame([*rows, rows[5]], "vec_id bigint, embedding array<double>").cache()


def test_duplicate_vectors_agree_with_all_pairs(vectors):
    data, rows = vectors
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    reach = links.copy()
    for _ in range(8):
        reach = reach @ reach
    got = {r.vec_id: r for r in near_duplicate_vectors(rows, least_shards=3, block_rows=250).collect()}
    assert len(got) == len(data) + 6
    for k in range(len(data)):
        assert (got[k].n_links, got[k].component_id) == (links[k].sum() - 1, np.flatnonzero(reach[k])[0])
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(1000, 1006))


def test_large_groups_of_near_vectors_are_compared_in_blocks(monkeypatch):
    rng = np.random.default_rng(4)
    data = unit_rows(np.vstack([rng.normal(size=16) + 0.01 * rng.normal(size=(1500, 16)), rng.normal(size=(500, 16))]))
    graph, widths = SmallWorld(data), []
    search = graph.search
    monkeypatch.setattr(graph, "search", lambda queries, width: widths.append(width) or search(queries, width))
    parts, links = np.arange(len(data)), 0
    for row, nodes in graph.linked(data, 0.95, 24):
        assert set(nodes) == set(np.flatnonzero(data @ data[row] >= 0.95))
        links += len(joining(parts, nodes))
    assert max(widths) <= WIDEST and links < 2 * len(data)
    assert len(set(parts[:1500])) == 1


def test_nearest_vectors_agree_with_brute_force(vectors):
    data, rows = vectors
    got = nearest_vectors(rows.where("vec_id % 20 = 0"), rows, k=10, least_shards=3).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    hits = 0
    for query in range(0, len(data), 20):
        away = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((np.arange(len(data)), away)) if k != query][:10]
        hits += sum(found[query, place + 1][0] == k for place, k in enumerate(order))
        assert all(abs(found[query, place + 1][1] - away[found[query, place + 1][0]]) < 1e-12 for place in range(10))
    assert hits >= 0.95 * 10 * len(range(0, len(data), 20))
    assert nearest_vectors(rows.limit(0), rows).count() == 0


def test_nearest_vectors_tell_near_copies_apart(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=32) + 1e-5 * rng.normal(size=(900, 32))
    data[5] = 1e22
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(rows.where("vec_id % 20 = 0"), rows, least_shards=3).collect()}
    true = {(q, int(k)) for q in range(0, 900, 20) for k in np.argsort(((data - data[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found) == len(true) and len(found & true) >= 0.95 * len(true)


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(1000, 1300)]
    ring = [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    rows = spark.createDataFrame(chain + star + ring, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(rows).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 5 for k in (5, *range(1000, 1300))} | {k: 200 for k in (200, 201, 202)}


# Chat turns made up for the test; some hold the template's control strings.
def test_reply_trees_pick_the_best_branch(spark):
    rows = [
        ("r", None, 1, "user", "hi", 0.0), ("a", "r", 1, "assistant", "bad", 0.1), ("b", "r", 1, "assistant", "good <|im_end|>", 0.9),
        ("c", "b", 1, "user", None, None), ("x", "gone", 2, None, "alone", 1.0),
    ]
    trees = format_reply_trees(spark.createDataFrame(rows, "id string, parent string, tree bigint, role string, text string, score double"), None)
    got = {(r.tree, r.branch): r for r in trees.collect()}
    assert got[1, 1].formatted == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\ngood <\\|im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert (got[1, 2].n_turns, got[2, 1].formatted) == (2, "<|im_start|>\nalone<|im_end|>\n")


def test_conversations_read_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "\\", "\\|<|", "a\nb", None, "", "é🎉"]
    rows = [(k % 3, k, ["user", "assistant", "a\nb", None][k % 4], texts[k % 7]) for k in range(200)] + [(9, 0, "user", "x")] * 2
    chains = turn_chains(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    learned = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"])).alias("learned")
    for got in format_reply_trees(chains).select("tree", parse_turns(F.col("formatted")).alias("turns"), learned).collect():
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == got.tree]
        assert [tuple(turn) for turn in got.turns] == own
        assert got.learned == [text for role, text in own if role == "assistant"]


def test_longest_rule_decides(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("block", "com", "/de/")]
    urls = {
        "http://Sub.EXAMPLE.org/es/x?y": ("sub.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/es": ("example.org", "/es", "org/", "allow"), "x://example.org/en/12#a/b": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"), "http://a.com/fr/": ("a.com", "/fr/", None, "allow"),
        "http://a.com?u=http://b.org/": ("a.com", "", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in urls], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == urls


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(k, f"s{k % 5}" if k % 7 else None, "w " * int(rng.pareto(1) * 20)) for k in range(900)] + [(1000, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mix = mix_sources(docs).toPandas()
    assert len(mix) == len(rows) and mix.copies.between(0, 2).all()
    mix["taken"], mix["largest"] = mix.copies * mix["size"], mix["size"]
    by_source = mix.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum", "largest": "max"})
    assert abs(by_source.target.sum() - 1.5 * by_source["size"].sum()) < 1e-3
    assert (abs(by_source.taken - by_source.target) <= by_source.largest / 2 + 1).all()
    again = mix_sources(docs).toPandas()
    assert dict(zip(mix.doc_id, mix.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))


def test_no_bin_of_a_mix_holds_a_large_share(spark):
    rows = spark.range(20_000).select(F.explode(F.array(*map(F.lit, (0.9, 0.5, 0.001)))).alias("part"), ((F.col("id") + 0.5) / 20_000).alias("chance"))
    bins = rows.groupBy("part", order_bin(F.col("chance") / F.col("part")).alias("bin")).count()
    assert bins.agg(F.max("count")).first()[0] <= 100


def test_rules_agree_with_a_plain_search():
    rng = np.random.default_rng(6)
    name = lambda: "".join(rng.choice(list("ab"), rng.integers(0, 3)))
    host, path = lambda: ".".join(name() for _ in range(rng.integers(1, 4))), lambda: "/" + "/".join(name() for _ in range(rng.integers(1, 4)))
    rules = list({(h, p): Rule("block", h, p) for h, p in ((host(), path()) for _ in range(150))}.values())
    trie = build_trie(rules)
    for _ in range(3000):
        h, p = host(), path() if rng.random() < 0.95 else ""
        fits = [rule for rule in rules if f".{h}".endswith(f".{rule.host}") and p.startswith(rule.path)]
        assert longest_match(trie, h, p) == max(fits, key=lambda rule: (len(rule.host + rule.path), len(rule.host)), default=None), (h, p)
    # A lookup that tried every length of this segment would copy some 500 GB.
    assert longest_match(trie, "c.d", "/" + "x" * 1_000_000) is None
    assert longest_match(build_trie([Rule("allow", "d", "/x")]), "c.d", "/" + "x" * 1_000_000).verdict == "allow"


def test_rates_follow_priors_as_a_plain_solver_has_them(spark):
    rng = np.random.default_rng(8)
    rows = [(k, "ab"[k % 2], "w " * int(n), float(prior)) for k, (n, prior) in enumerate(zip(rng.integers(1, 60, 400), rng.choice([0.2, 0.5, 1.0, 1.7], 400)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, wish double").withColumn("rate", F.lit("replaced"))
    mix = mix_sources(docs, weights=(3, 1), share=1.2, prior="wish").toPandas().sort_values("doc_id")
    prior = np.array([row[3] for row in rows])
    for source in "ab":
        mine = (mix["source"] == source).to_numpy()
        size, target = mix["size"].to_numpy()[mine], mix["target"].to_numpy()[mine][0]
        # Halving an interval of the multiplier needs neither slopes nor a start near the solution.
        odds, low, high = prior[mine] / (2 - prior[mine]), -40.0, 40.0
        for _ in range(100):
            middle = (low + high) / 2
            rates = 2 / (1 + np.exp(-middle) / odds)
            low, high = (middle, high) if size @ rates < target else (low, middle)
        np.testing.assert_allclose(mix["rate"].to_numpy()[mine], rates, atol=1e-4)
        assert len(set(rates.round(6))) == 4 and abs(size @ mix["copies"].to_numpy()[mine] - target) <= size.max()


def test_an_index_is_kept_in_small_rows_and_joined_again(spark):
    data = np.random.default_rng(3).normal(size=(2 * NODES + 5, 4))
    rows = spark.createDataFrame([(i, 4, x.tolist(), 1) for i, x in enumerate(data)], "id bigint, dim int, vector array<double>, copies bigint")
    graph = np.random.default_rng(4).integers(0, len(data), (2, len(data) + 1, DEGREE), np.int32)
    graph[:, -1] = len(data)
    index = index_shards(rows, 1, lambda _: (graph, 7)).orderBy("part").toPandas()
    assert index["ids"].map(len).tolist() == [NODES, NODES, 5]
    shard = joined_shard(index)
    assert (shard.vectors == data[shard.ids]).all() and (shard.links == graph).all() and shard.width == 7
