"""Text operators against brute force and exact round trips, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from quadframe.llm.near_dedup import near_duplicate_documents
from quadframe.llm.pii import estimate, find_pii, redact_pii
from quadframe.llm.piece_codec import Codec, with_ids, with_text
from quadframe.llm.quality import fit_quality, with_quality
from quadframe.llm.repeated_text import without_repeats
from quadframe.llm.shingles import shingle_set, similarity_sketch

SCHEMA = "doc_id bigint, text string, token_ids string, source string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_codec_agrees_with_the_library(piece_model):
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=piece_model), Codec(piece_model)
    rng = random.Random(0)
    parts = [*"aeinrstoh ▁.,\n\tAé01<>*-_", "the", "ing", "  ", "漢字", "🎉", "<s>", "<0x0A>", "\x00"]
    texts = ["", " ", "▁", "a" * 500, " " * 99, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000))]
    for text in texts:
        ids = [library.bos_id(), *library.encode(text), library.eos_id()]
        assert codec.encode(text).tolist() == ids, text
        assert codec.decode(codec.encode(text)) == library.decode(ids), text


def test_ids_and_texts_keep_rows_and_columns(spark, piece_model):
    rows = [(1, "two words", "old", "a"), (1, "two words", "old", "a"), (None, None, None, None), (2, "", "x", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = with_text(with_ids(docs, piece_model), piece_model).collect()
    assert sorted((str(r.doc_id), r.decoded, len(r.token_ids)) for r in got) == [
        ("1", "two words", 4), ("1", "two words", 4), ("2", "", 2), ("None", "", 2)]
    assert with_ids(docs.limit(0), piece_model).count() == 0


def test_near_duplicates_agree_with_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        base = words(rng, rng.randint(5, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (None, "one")]
    got = near_duplicate_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), words=4).collect()
    sets = {i: set(shingle_set((t or "").encode(), 4).tolist()) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:  # enough passes for every chain
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
        if all(component[component[i]] == component[i] for i in sets):
            break
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got if r.doc_id is not None} == {i: (component[i], len(s)) for i, s in sets.items()}
    assert [r.kept for r in got if r.doc_id is None] == [True]


def test_sketches_estimate_similarity():
    a, b = shingle_set(" ".join(map(str, range(1000))).encode(), 1), shingle_set(" ".join(map(str, range(200, 1200))).encode(), 1)
    share = (similarity_sketch(a, 2048) == similarity_sketch(b, 2048)).mean()
    assert abs(share - 800 / 1200) < 0.05
    assert len(set(similarity_sketch(a[:1], 64).tolist())) > 1


def repeats(texts: list[bytes], length: int) -> list[tuple[int, bytes]]:
    seen: dict[bytes, int] = {}
    for text in texts:
        for at in range(len(text) - length + 1):
            seen[text[at : at + length]] = seen.get(text[at : at + length], 0) + 1
    out = []
    for text in texts:
        covered = set()
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                covered.update(range(at, at + length))
        out.append((len(covered), bytes(byte for at, byte in enumerate(text) if at not in covered)))
    return out


@pytest.mark.parametrize("lead_bytes", [0, 2_000, 8 << 20])
def test_repeated_strings_agree_with_brute_force(spark, lead_bytes):
    rng = random.Random(2)
    passages = [" ".join(words(rng, 80)) + " é🎉" for _ in range(5)]
    texts = [" ".join(words(rng, 20)) + rng.choice(passages)[rng.randint(0, 99):] + " ".join(words(rng, 9)) for _ in range(40)]
    texts += ["a" * 900, "ab" * 300, "0123456789abc" * 40, "x" * 127, "y" * 128, "", None, passages[0], passages[0]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, kept string")
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in without_repeats(docs, length=128, lead_bytes=lead_bytes).collect()}
    assert got == dict(enumerate(repeats([(t or "").encode() for t in texts], 128)))
    assert without_repeats(docs.limit(0)).count() == 0


# The plain patterns of personal data; numbers and addresses below are made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True, "ip": kind == "ip" and all(int(x) < 256 for x in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, match.start(), match.end()))
    return out


def test_personal_data_agrees_with_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["@", ".", "a", "b_", "-", "1", "23", "5678", " ", "+", "(", "x.y", "000", "256", "1.2.3.4", "é🎉", "a@b.c", "4111111111111111", "+1 (523) 555-1055", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)] + ["", None, "a@b.c " * 3000, "1" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in find_pii(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans if s.sure] == plain_spans(texts[row.doc_id] or ""), texts[row.doc_id]
    cleaned = redact_pii(spark.createDataFrame([(1, "write to a@b.org or 10.1.2.3."), (2, None)], "doc_id bigint, text string")).collect()
    assert [r.text for r in cleaned] == ["write to <EMAIL> or <IP>.", None]


def test_quality_on_held_out_labels(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = with_quality(docs, fit_quality(docs, labels.where(~held_out)))
    rows = scored.join(labels.where(held_out), "doc_id").select((F.col("score") >= 0.3).cast("int").alias("said"), "quality").collect()
    assert sum(r.said == r.quality for r in rows) >= 0.9 * len(rows)
    odd = with_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), fit_quality(docs, labels.limit(0)))
    assert [r.score for r in odd.collect()] == [0.5, 0.5]


def test_redaction_replaces_just_the_spans_found(spark):
    # Made-up personal data; the second text holds an address inside a mail name and numbers of two kinds that overlap.
    texts = ["write to a@b.org or 10.1.2.3.", "é 10.1.2.3@b.org, +49 4111 1111 1111 1111 x", None, "", "nothing", "a@b.org " * 3000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("spans", F.lit(1))
    spans = {row.doc_id: sorted((x.start, -x.end, x.kind) for x in row.spans) for row in find_pii(docs).collect()}
    for row in redact_pii(docs).where("text is null or text != 'x'").collect():
        at, expected, body = 0, "", texts[row.doc_id] or ""
        for start, end, kind in spans[row.doc_id]:
            if start >= at:
                expected += f"{body[at:start]}<{kind.upper()}>"
            at = max(at, -end)
        assert row.text == (None if texts[row.doc_id] is None else expected + body[at:]) and row.spans == 1


def test_reliabilities_agree_with_an_estimation_over_single_spans():
    rng = np.random.default_rng(9)
    true = rng.random(4000) < 0.6
    right = rng.random((4000, 3)) < [0.95, 0.8, 0.7]
    votes = np.where(rng.random((4000, 3)) < 0.2, -1, (true[:, None] == right).astype(int))
    spans = [":".join(["phone", *("ny-"[v] for v in row)]) for row in votes]
    truth, rates = estimate(Counter(spans))

    cast, yes = votes >= 0, votes == 1
    p = (0.5 + yes.sum(axis=1)) / (1 + cast.sum(axis=1))
    for _ in range(200):
        a, b = ((start + yes.T @ weight) / (2 + cast.T @ weight) for start, weight in ((1.5, p), (0.5, 1 - p)))
        share = (1 + p.sum()) / (2 + len(p))
        odds = np.log(share / (1 - share)) + (yes * np.log(a / b) + (cast & ~yes) * np.log((1 - a) / (1 - b))).sum(axis=1)
        p = 1 / (1 + np.exp(-odds))
    np.testing.assert_allclose(np.array(rates).T, [a, b], atol=1e-9)
    np.testing.assert_allclose([truth[span] for span in spans], p, atol=1e-9)
    assert ((p > 0.5) == true).mean() > 0.9 and abs(a[0] - 0.95) < 0.05


def test_the_classifier_adds_spans_that_no_plain_pattern_has(spark):
    # Made-up mail addresses and numbers. Local phone numbers have no valid pattern of their own; order numbers look the same.
    texts = [f"call me by phone 523-555-{k:04} today, or mail a{k}@b.org, or +1 523 555 {k:04}." for k in range(1000, 1200)]
    texts += [f"your order 123-055-{k:04} of version 1.2.3.{k} is here" for k in range(1000, 1200)]
    found = {row.doc_id: [(x.kind, x.sure) for x in row.spans] for row in find_pii(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert all(found[k] == [("email", True), ("phone", False), ("phone", True)] for k in range(200))
    assert all(found[k] == [] for k in range(200, 400))
    assert find_pii(spark.createDataFrame([], "doc_id int, text string")).count() == 0
