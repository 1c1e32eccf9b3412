"""Toxicity by nearest labelled examples: exact TF-IDF cosine in a block-max inverted index, and votes weighted by distance.

Terms are the starts of words, so that a stem is known in all its endings.
Only terms that tell the two classes of labelled texts apart are weighed: a
text of a thousand ordinary words is as near to an insult as a short one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.session import materialize

WORD = re.compile(r"\w+")
SHORTEST, LONGEST = 4, 8
BLOCK = 64
# What rounding may add to a sum of weights; a block is left out only below this margin.
ROUNDING = 1e-9


def word_terms(word: str) -> list[str]:
    """The starts of a word of 4 to 8 characters, and a word of up to 8 as a whole, marked by ``>``."""
    starts = [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)]
    return [*starts, word + ">"] if len(word) <= LONGEST else starts


class Terms:
    """The places of chosen terms, and how often each occurs in a text."""

    def __init__(self, terms: list[str]):
        self.places = {term: place for place, term in enumerate(terms)}
        self.heads = {term.removesuffix(">")[:SHORTEST] for term in terms}

    def counts(self, text: str | None) -> Counter[int]:
        heads, places = self.heads, self.places
        words = Counter([word for word in WORD.findall((text or "").lower()) if word[:SHORTEST] in heads])
        found: Counter[int] = Counter()
        for word, n in words.items():
            for term in word_terms(word):
                if term in places:
                    found[places[term]] += n
        return found


def weigh(counts: dict[int, int], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and TF-IDF weights of a text, scaled to length 1."""
    places = np.array(sorted(counts), np.int64)
    weights = (1 + np.log([counts[x] for x in places.tolist()])) * rarity[places]
    return places, weights / np.sqrt(weights @ weights)


class BlockMaxIndex:
    """Weighted texts by term, in blocks that each know their largest weight of every term."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size = len(texts)
        blocks = -(-self.size // BLOCK)
        row = np.repeat(np.arange(self.size), [len(places) for places, _ in texts])
        term = np.concatenate([np.empty(0, np.int64), *(places for places, _ in texts)])
        weight = np.concatenate([np.empty(0), *(weights for _, weights in texts)])
        order = np.lexsort((row, term, row // BLOCK))
        self.rows, self.weights = row[order] % BLOCK, weight[order]
        keys = (row // BLOCK * terms + term)[order]
        self.edges = np.searchsorted(keys, np.arange(blocks * terms + 1))
        self.terms = terms
        self.tops = np.zeros((terms, blocks))
        np.maximum.at(self.tops, (term, row // BLOCK), weight)

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` texts of largest cosine above 0 and their cosines; of equals, the first ones.

        Blocks are opened in order of what they could hold at best, until no
        other can hold a text among the nearest.
        """
        bounds = weights @ self.tops[places]
        found, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or (len(found) == k and bounds[block] + ROUNDING < cosines[-1]):
                break
            starts = self.edges[block * self.terms + places].tolist()
            ends = self.edges[block * self.terms + places + 1].tolist()
            rows = np.concatenate([self.rows[a:b] for a, b in zip(starts, ends, strict=True)])
            parts = np.concatenate([w * self.weights[a:b] for a, b, w in zip(starts, ends, weights.tolist(), strict=True)])
            sums = np.bincount(rows, parts, BLOCK)
            new = np.flatnonzero(sums)
            found, cosines = np.append(found, block * BLOCK + new), np.append(cosines, sums[new])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


@dataclass
class ToxicityModel:
    """Examples with their labels and how many rows each stands for, and the curve from votes to probabilities."""

    terms: list[str]
    rarity: np.ndarray
    index: BlockMaxIndex
    ids: list
    labels: np.ndarray
    stands_for: np.ndarray
    neighbours: int
    without_terms: float
    curve: tuple[float, float]
    id_type: str

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of label 1 among the examples found; near ones count more, and one row is added for either label."""
        votes = self.stands_for[found] / (0.1 + np.sqrt(np.maximum(0, 2 - 2 * cosines)))
        unit = self.stands_for.min()
        return float(np.log((votes[self.labels[found] == 1].sum() + unit) / (votes[self.labels[found] == 0].sum() + unit)))

    def rate(self, counts: dict[int, int]) -> tuple[float, list[dict]]:
        """The score of a text and the examples behind it; without a known term, the share of such examples."""
        if not counts:
            return self.without_terms, []
        found, cosines = self.index.nearest(*weigh(counts, self.rarity), self.neighbours)
        if not len(found):
            return self.without_terms, []
        slope, start = self.curve
        score = 1 / (1 + np.exp(-(slope * self.vote(found, cosines) + start)))
        evidence = [{"id": self.ids[x], "similarity": float(c), "label": int(self.labels[x])} for x, c in zip(found, cosines, strict=True)]
        return float(score), evidence


def fit_curve(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and start of the logistic curve that turns votes into probabilities, by Newton steps.

    Targets stay off 0 and 1 by what one further row would change, and the
    slope is drawn to 1, so that perfectly parted votes give a finite curve.
    """
    totals = np.array([weights[labels == 0].sum(), weights[labels == 1].sum()]) / max(weights.min(initial=1), 1e-9)
    targets = np.where(labels == 1, (totals[1] + 1) / (totals[1] + 2), 1 / (totals[0] + 2))
    inputs = np.stack([votes, np.ones(len(votes))], 1)
    weights = weights / weights.sum() * len(votes) if len(votes) else weights
    prior, values = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
        slope = inputs.T @ (weights * (odds - targets)) + (values - prior)
        bend = (inputs * (weights * odds * (1 - odds))[:, None]).T @ inputs + np.eye(2)
        step = np.linalg.solve(bend, slope)
        values = values - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(values[0]), float(values[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, sample_rows: int) -> tuple[DataFrame, dict[int, int]]:
    """``(id, label, text)`` of up to about ``sample_rows`` distinct texts of either label, and the rows of each label."""
    usable = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label")).where("id is not null")
    totals = {row.label: row["count"] for row in usable.groupBy("label").count().collect()}
    limit = F.lit(0)
    for value, n in totals.items():
        limit = F.when(F.col("label") == value, int(min(1, sample_rows / n) * 1_000_000)).otherwise(limit)
    chosen = usable.where(F.pmod(F.xxhash64("id", F.lit("examples")), F.lit(1_000_000)) < limit)
    found = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    # Copies of a text would lend its words the weight of many texts.
    single = found.groupBy(F.sha2(F.col("text").cast("binary"), 256)).agg(F.min_by(F.struct("id", "label", "text"), "id").alias("row"))
    return materialize(single.select("row.*")), totals


def telling_terms(examples: DataFrame, least_evidence: float, most_terms: int) -> list[str]:
    """Terms that toxic texts hold more often than others, by the chi-squared statistic; the strongest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            toxic, all_ = Counter(), Counter()
            for text, label in zip(rows["text"], rows["label"], strict=True):
                terms = {term for word in set(WORD.findall(text.lower())) for term in word_terms(word)}
                all_.update(terms)
                if label:
                    toxic.update(terms)
            yield pd.DataFrame({"term": list(all_), "toxic": [toxic[x] for x in all_], "n": list(all_.values())})

    n, positive = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < n:
        return []
    found = examples.mapInPandas(count, "term string, toxic long, n long").groupBy("term").agg(F.sum("toxic").cast("double").alias("a"), F.sum("n").cast("double").alias("n"))
    surplus = F.col("a") * n - F.col("n") * positive
    evidence = surplus / positive * surplus / (n - positive) * n / (F.col("n") * (n - F.col("n")))
    strong = found.where((surplus > 0) & (F.col("n") < n)).withColumn("evidence", evidence).where(F.col("evidence") >= least_evidence)
    return [row.term for row in strong.orderBy(F.desc("evidence"), "term").limit(most_terms).collect()]


def document_frequencies(docs: DataFrame, text: str, terms: list[str]) -> np.ndarray:
    """In how many of all documents each term occurs, and behind these the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Terms(terms)
        totals = np.zeros(len(terms) + 1, np.int64)
        for rows in batches:
            for value in rows["text"]:
                totals[list(known.counts(value))] += 1
            totals[-1] += len(rows)
        places = np.flatnonzero(totals)
        yield pd.DataFrame({"place": places, "n": totals[places]})

    out = np.zeros(len(terms) + 1)
    for row in docs.select(F.col(text).alias("text")).mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        out[row.place] = row.n
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample_rows: int = 3_000, least_evidence: float = 60.0, most_terms: int = 5_000, neighbours: int = 15) -> ToxicityModel:
    """Index up to about ``sample_rows`` labelled examples of either label, chosen by a hash of their id.

    ``labels`` holds the ids to learn from with a label of 0 or 1; rows with
    another or no label, or without an id, are left out. Terms are chosen on
    the examples (at most ``most_terms``, of a chi-squared statistic of at
    least ``least_evidence``); how rare they are is counted over all
    documents. Votes become probabilities by a curve fitted to the votes on
    each example by the others. Without any usable label every text scores
    0.5; with labels of one kind only, near that kind.
    """
    examples, totals = labelled_texts(docs, labels, doc_id, text, label, sample_rows)
    terms = telling_terms(examples, least_evidence, most_terms)
    frequencies = document_frequencies(docs, text, terms) if terms else np.zeros(1)
    rarity = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Terms(terms)
        for rows in batches:
            counts = [known.counts(x) for x in rows["text"]]
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "places": [list(x) for x in counts], "counts": [list(x.values()) for x in counts]})

    id_type = examples.schema["id"].dataType.simpleString()
    rows = examples.mapInPandas(count, f"id {id_type}, label int, places array<int>, counts array<int>").orderBy("id").collect()
    taken = Counter(row.label for row in rows)
    scale = {value: totals[value] / n for value, n in taken.items()}
    bare = Counter(row.label for row in rows if not row.places)
    known = [(row, *weigh(dict(zip(row.places, row.counts, strict=True)), rarity)) for row in rows if row.places]
    # Texts of the same heaviest term stand together, which keeps most blocks closed.
    known.sort(key=lambda x: int(x[1][np.argmax(x[2])]))
    unseen = [bare[value] * scale.get(value, 1) + 0.5 for value in (0, 1)]
    if not known and rows:
        unseen = [totals.get(value, 0) + 0.5 for value in (0, 1)]
    model = ToxicityModel(
        terms, rarity, BlockMaxIndex([x[1:] for x in known], len(terms)), [x[0].id for x in known], np.array([x[0].label for x in known], np.int64),
        np.array([scale[x[0].label] for x in known]), neighbours, unseen[1] / sum(unseen), (1.0, 0.0), id_type,
    )
    votes = []
    for place, (_, places, weights) in enumerate(known):
        found, cosines = model.index.nearest(places, weights, neighbours + 1)
        others = found != place
        votes.append(model.vote(found[others][:neighbours], cosines[others][:neighbours]))
    model.curve = fit_curve(np.array(votes), model.labels, model.stands_for)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", evidence: str = "evidence") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic and the labelled examples that say so.

    ``evidence`` lists the nearest examples ``(id, similarity, label)``,
    nearest first; it is empty for a text without any telling term, as for a
    null or empty one. All rows and other columns stay; columns already
    named ``score`` or ``evidence`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"score double, evidence array<struct<id:{model.id_type},similarity:double,label:int>>")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Terms(shared.value.terms)
        for texts in batches:
            rated = [shared.value.rate(known.counts(x)) for x in texts]
            yield pd.DataFrame({"score": [x[0] for x in rated], "evidence": [x[1] for x in rated]})

    rated = docs.drop(score, evidence).withColumn("_rated", rate(F.col(text)))
    return rated.withColumns({score: F.col("_rated.score"), evidence: F.col("_rated.evidence")}).drop("_rated")
