"""Toxicity, whitening and prefix tries against plain versions, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadframe.llm.piece_codec import with_ids, with_text
from quadframe.llm.prefix_trie import prefix_trie, rank_list
from quadframe.llm.queries import piece_model
from quadframe.llm.repeated_text import without_repeats
from quadframe.llm.toxicity import BlockMaxIndex, fit_toxicity, weigh, with_toxicity
from quadframe.llm.whitening import leading_components, squared_lengths, tridiagonal, whiten_vectors

# Made-up insults and ordinary words.
STEMS = ("blorg", "snarfel", "quibnok", "dreezle")


def made_up_texts(count: int) -> list[tuple[int, str, int]]:
    rng = np.random.default_rng(3)
    words = [f"word{k}" for k in range(400)]
    rows = []
    for k in range(count):
        text = [words[x] for x in rng.integers(0, len(words), 60)]
        if k % 4 == 0:
            text[5] = STEMS[k // 4 % 4].upper() + words[k % 7][4:]
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    return rows


def test_toxic_texts_are_told_by_their_nearest_examples(spark):
    rows = made_up_texts(800)
    docs = spark.createDataFrame([(k, text) for k, text, _ in rows] + [(-1, None), (-2, ""), (-3, "word1 " * 100_000 + "snarfelling"), (0, rows[0][1])], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, label) for k, _, label in rows if k % 5] + [(7, None), (None, 1), (8, 5)], "doc_id bigint, toxic int")
    found = {row.doc_id: row for row in with_toxicity(docs.withColumn("evidence", F.lit(1)), fit_toxicity(docs, labels, least_evidence=20)).collect()}
    assert all((found[k].score >= 0.5) == bool(label) for k, _, label in rows)
    assert found[-1].score == found[-2].score < 0.1 and found[-1].evidence == []
    assert found[-3].score > 0.5 and found[-3].evidence[0].label == 1
    for row in found.values():
        assert [x.similarity for x in row.evidence] == sorted((x.similarity for x in row.evidence), reverse=True)


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [row.score for row in with_toxicity(docs, fit_toxicity(docs, labels)).collect()] == [0.5, 0.5]
    assert with_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0


def test_block_max_search_is_exact():
    rng = np.random.default_rng(5)
    rarity = rng.uniform(1, 8, 50)
    text = lambda: weigh({int(x): int(rng.integers(1, 5)) for x in rng.choice(50, rng.integers(1, 9), replace=False)}, rarity)
    texts = [text() for _ in range(700)]
    texts += texts[:100]
    dense = np.zeros((len(texts), 50))
    for row, (places, weights) in enumerate(texts):
        dense[row, places] = weights
    index = BlockMaxIndex(texts, 50)
    for _ in range(100):
        places, weights = text()
        cosines = dense[:, places] @ weights
        found, got = index.nearest(places, weights, 9)
        np.testing.assert_allclose(got, np.sort(cosines)[::-1][:9], atol=1e-12)
        np.testing.assert_allclose(cosines[found], got, atol=1e-12)


@pytest.mark.parametrize("dim", [1, 2, 3, 9, 40])
def test_contour_integration_finds_the_leading_eigenvectors(dim):
    root = np.random.default_rng(dim).normal(size=(dim, dim))
    matrix = root @ root.T
    expected, vectors = np.linalg.eigh(matrix)
    diagonal, off = tridiagonal(matrix)
    np.testing.assert_allclose(np.linalg.eigvalsh(np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)), expected, atol=1e-10 * expected[-1])
    values, found = leading_components(matrix, 4)
    np.testing.assert_allclose(values, expected[::-1][:4])
    np.testing.assert_allclose(np.abs(np.sum(found * vectors[:, ::-1][:, :4], axis=0)), 1)


def test_equal_and_missing_variances():
    values, vectors = leading_components(np.diag([3.0, 3, 3, 1, 0]), 2)
    np.testing.assert_allclose(values, [3, 3])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(2), atol=1e-12)
    assert len(leading_components(np.diag([2.0, 0, 0]), 3)[0]) == 1
    assert len(leading_components(np.zeros((3, 3)), 3)[0]) == 0


def test_whitened_vectors_agree_with_a_full_decomposition(spark):
    data = np.random.default_rng(2).normal(size=(300, 8)) * np.arange(1, 9)
    odd = [None, [None] * 8, [float("nan")] * 8, [float("-inf")] * 8, []]
    rows = [(k, x.tolist()) for k, x in enumerate(data)] + [(500, data[0].tolist())] * 60 + [(900 + k, x) for k, x in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("whitened", F.lit("x"))
    got = whiten_vectors(table).toPandas()
    x = np.floor(256 * data).astype(int)
    centred = x - x.sum(axis=0) / 300
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert len(got) == 4 * 360 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-10
    places = got[got["vec_id"] < 300].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(places * np.sign(np.sum(places * expected, axis=0)), expected, atol=1e-9)
    first = got[(got["component"] == 1) & (got["vec_id"] < 300)].sort_values("vec_id")
    assert [int(value) for value in first["deviation"]] == [int(value) for value in ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)]
    np.testing.assert_allclose(first["explained"], values[-1] / values.sum())


def test_vectors_without_variance_or_rows_give_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    assert whiten_vectors(one).count() == 0 and whiten_vectors(one.limit(0)).count() == 0


def test_squared_lengths_stay_exact_beyond_64_bits():
    vectors = np.array([[1 << 40, -3], [5, 7]])
    assert squared_lengths(vectors, 1000, [11, 13]) == [(1000 * (1 << 40) - 11) ** 2 + 3013**2, 4989**2 + 6987**2]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(x) for x in sorted(members[node]) if len(conversations[x]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("list_rows", [40, 100_000])
def test_prefix_trie_agrees_with_a_plain_one(spark, list_rows):
    rng = np.random.default_rng(7)
    texts = ["", "é", "hello", "a b"]
    conversations = {k: [("user", texts[x]) for x in rng.integers(0, 4, rng.integers(0, 6))] for k in range(-3, 200)}
    conversations |= {k: [("user", "hello")] for k in range(300, 400)}
    rows = [(name, turn if turn else None, role, text or None) for name, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id bigint, turn bigint, role string, text string").withColumn("depth", F.lit(1))
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id bigint")
    assert {tuple(row) for row in prefix_trie(turns, ids, list_rows).collect()} == plain_trie(conversations)


def test_an_empty_table_has_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_a_list_is_ranked_from_its_first_row(spark):
    names = [f"{x:04}" for x in np.random.default_rng(1).permutation(600)]
    links = spark.createDataFrame(list(zip(names, [*names[1:], None])), "arc string, next string")
    assert [row.arc for row in rank_list(links, 50).orderBy("place").collect()] == names


def test_columns_with_spaces_in_their_names_pass_through(spark):
    docs = spark.createDataFrame([(1, "a text", (2,))], "doc_id int, text string, `a column` struct<`a field`:int>")
    model = piece_model()
    assert with_text(with_ids(docs, model), model).first()["decoded"] == "a text"
    assert without_repeats(docs).first()["a column"]["a field"] == 2
