"""A text quality classifier: learned vectors of hashed words and character n-grams, averaged per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4)
WORDS_KEPT = 400_000
# The bucket of the word pair "the same word again", whatever the word.
AGAIN = 0


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its character n-grams, with ``<`` and ``>`` as its ends."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    grams = {marked[at : at + n] for n in GRAMS for at in range(len(marked) - n + 1)} | {"=" + marked}
    return [1 + xxh3_64_intdigest(gram) % (BUCKETS - 1) for gram in sorted(grams)]


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text and the share of its n-grams that each one has."""
    known: dict[bytes, list[int]] = {}
    buckets: list[int] = []
    last = None
    for word in (text or b"").split():
        if word not in known:
            known[word] = word_features(word)
        buckets.extend(known[word])
        if word == last:
            buckets.append(AGAIN)
        last = word
    found, counts = np.unique(np.array(buckets, np.int64), return_counts=True)
    return found, (counts / max(1, len(buckets))).astype(np.float32)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 4, rate: float = 4.0, seed: int = 0) -> np.ndarray:
    """Learn vectors and a softmax over two classes by stochastic gradient descent.

    Returns one value per bucket and a last one for every text alike: as
    scores are linear in the averaged vectors, the margin between the two
    classes is the average of these values over a text's n-grams.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((2, DIMENSIONS), np.float32)
    bias = np.zeros(2, np.float32)
    data = [features(text) for text in texts]
    steps, total = 0, max(1, epochs * len(data))
    for _ in range(epochs):
        for k in rng.permutation(len(data)):
            buckets, shares = data[k]
            hidden = shares @ vectors[buckets]
            logits = output @ hidden + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[k]] -= 1
            step = np.float32(rate * (1 - steps / total))
            back = error @ output
            output -= step * np.outer(error, hidden)
            bias -= np.float32(0.02) * step * error
            vectors[buckets] -= step * shares[:, None] * back
            steps += 1
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float32)


class Words(dict):
    """Place of each word in arrays of its summed value and n-gram count, filled on demand."""

    def __init__(self, values: np.ndarray):
        super().__init__()
        self.values_of = values[:-1].tolist()
        self.sums = np.zeros(WORDS_KEPT)
        self.counts = np.zeros(WORDS_KEPT)

    def __missing__(self, word: bytes) -> int:
        buckets = word_features(word)
        place = self[word] = len(self)
        self.sums[place] = sum(map(self.values_of.__getitem__, buckets))
        self.counts[place] = len(buckets)
        return place

    def average(self, text: bytes | None) -> float:
        """The average value of all n-grams of the whole text."""
        words = (text or b"").split()
        total = count = 0.0
        for at in range(0, len(words), 50_000):
            part = words[at : at + 50_000]
            if len(self) + len(part) > WORDS_KEPT:
                self.clear()
            places = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            again = np.count_nonzero(places[1:] == places[:-1])
            total += self.sums[places].sum() + again * self.values_of[AGAIN]
            count += self.counts[places].sum() + again
        return total / max(count, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                sample_rows: int = 2_500) -> np.ndarray:
    """Fit the classifier on at most about ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds the ids to learn from with a label of 0 or 1; rows with
    another or no label, or without an id, are left out. Without any usable
    label every text scores 0.5.
    """
    usable = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    n = usable.count()
    chosen = usable.where(F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1_000_000)) < int(min(1, sample_rows / max(n, 1)) * 1_000_000))
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), "id")
    rows = found.orderBy("id", "text").limit(2 * sample_rows).collect()
    if not rows:
        return np.zeros(BUCKETS + 1, np.float32)
    return train([bytes(row.text or b"") for row in rows], np.array([row.label for row in rows]))


def with_quality(docs: DataFrame, values: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 for every whole text; a null text counts as empty.

    All rows and other columns stay; a column already named ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(values)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Words(model.value)
        bias = float(model.value[-1])
        for texts in batches:
            margins = np.array([words.average(x) for x in texts], float) + bias
            yield pd.Series(1 / (1 + np.exp(-margins)))

    return docs.withColumn(score, rate(F.col(text).cast("binary")))
