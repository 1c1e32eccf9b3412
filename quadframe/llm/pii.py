"""Personal data in texts: patterns, word lists and context vote, and a classifier learns from their agreement."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quadframe.session import materialize

KINDS = ("email", "ip", "card", "phone")

# What each kind looks like, and what a text must hold to be searched for it.
# A match is tried only where a run of its characters begins, or where the
# match before ended, and runs are taken whole: the matches stay those of the
# plain pattern, and long runs cost no more than their length.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SPELLED_EMAIL = r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,63})++"
LOCAL_PHONE = r"(?<![0-9+().-])(?<!\+[0-9]{1,3}[ -])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])(?!\.[0-9])"
IP_PARTS = r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?(?:\.|\z)){4}\z"

# Words shortly before a span that speak for its kind, and words that speak for some other number.
CUES = {
    "email": "mail|contact|write|address",
    "ip": r"\bip\b|host|server|login|address",
    "card": "card|visa|master|credit|pay",
    "phone": "phone|tel|call|mobile|fax|contact",
}
OTHER_CUES = r"order|invoice|version|isbn|serial|build|release|part no"
# Last labels of common mail hosts, and the first digits of what card issuers and countries give out.
MAIL_ENDS = r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|example)\z"
CARD_STARTS = r"\A[3-6]"
PHONE_STARTS = r"\A(?:\+[1-9]|\(?[2-9])"
IP_STARTS = r"\A0*(?:[1-9]|1[1-9]|[2-9][0-9]|1[013-9][0-9]|12[0-689]|2[01][0-9]|22[0-3])\."

LABELERS = 3
WORD_HASHES = 16


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's own pattern is one: number ranges, digit counts and check digits."""
    if kind == "ip":
        return match.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits(match)).between(16, 19) & F.call_function("luhn_check", digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(8, 15)
    return F.lit(True)


# Kind, pattern, guard, and whether valid matches count without a vote.
Search = tuple[str, str, Callable[[Column], Column], bool]
SEARCHES: list[Search] = [
    ("email", EMAIL, lambda text: text.contains("@"), True),
    ("ip", IP, lambda text: text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), True),
    ("card", CARD, lambda text: text.rlike(CARD), True),
    ("phone", PHONE, lambda text: text.contains("+"), True),
    ("email", SPELLED_EMAIL, lambda text: text.rlike(r"(?i)[\[(]at[\])]"), False),
    ("phone", LOCAL_PHONE, lambda text: text.rlike(r"[0-9]{3}[-. ][0-9]{4}"), False),
]


def votes(kind: str, sure: bool, before: Column, match: Column) -> Column:
    """A span in short: kind, votes, look and surroundings, joined by colons.

    The three labelers (pattern, list, context) say y for yes, n for no or -
    for no vote. Then follow the span's first separator, its number of
    digits in steps of four, and the word before it as one of 16 hashes.
    """
    say = lambda yes: F.when(yes, "y").otherwise("n")
    known = {"email": MAIL_ENDS, "ip": IP_STARTS, "card": CARD_STARTS, "phone": PHONE_STARTS}[kind]
    near = F.lower(F.right(before, F.lit(40)))
    context = F.when(near.rlike(CUES[kind]), "y").when(near.rlike(OTHER_CUES), "n").otherwise("-")
    pattern = say(valid(kind, match)) if sure else F.lit("-")
    separator = F.regexp_extract(match, r"[ ().\[\]-]", 0)
    length = F.least(F.floor(F.length(digits(match)) / 4), F.lit(5))
    word = F.pmod(F.xxhash64(F.regexp_extract(near, r"([a-z]+)[^a-z]*$", 1)), F.lit(WORD_HASHES))
    return F.concat_ws(":", F.lit(kind), pattern, say(match.rlike(known)), context, separator, length, word)


def spans_of(text: Column, search: Search) -> Column:
    """All matches of one search as ``(before, match)``, with the text between matches; the last match is null."""
    _, pattern, guard, _ = search
    found = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(before.alias("before"), match.alias("match")),
    )
    return F.when(guard(text), found).otherwise(F.array(F.struct(text.alias("before"), F.lit(None).cast("string").alias("match"))))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element all elements before it combined, from 0 on, and at the end all of them.

    Totals run inside blocks of about the square root of the array's size and
    then over the blocks, since growing an array copies it.
    """
    grow = lambda part: F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def blocks(part: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(part) + 1)).cast("int")
        starts = F.sequence(F.lit(1), F.size(part) + 1, step)
        return F.transform(starts, lambda at: grow(F.slice(part, at, step)))

    def joined(parts: Column) -> Column:
        offsets = grow(F.transform(parts, lambda part: F.element_at(part, -1)))
        moved = F.zip_with(parts, F.slice(offsets, 1, F.size(parts)), lambda part, offset: F.transform(F.slice(part, 1, F.size(part) - 1), lambda x: combine(x, offset)))
        return F.concat(F.flatten(moved), F.array(F.element_at(offsets, -1)))

    return bind(values, lambda held: bind(blocks(held), joined))


def candidates(text: Column) -> Column:
    """Every span that some search finds: ``kind``, ``start`` and ``end`` in characters, ``sure`` and ``cell`` (see ``votes``)."""

    def located(search: Search) -> Column:
        kind, _, _, sure = search

        def with_places(found: Column) -> Column:
            lengths = F.transform(found, lambda x: F.length(x["before"]) + F.coalesce(F.length(x["match"]), F.lit(0)))
            span = lambda x, at: F.struct(
                F.lit(kind).alias("kind"), (at + F.length(x["before"])).alias("start"),
                (at + F.length(x["before"]) + F.length(x["match"])).alias("end"),
                (valid(kind, x["match"]) if sure else F.lit(False)).alias("sure"), votes(kind, sure, x["before"], x["match"]).alias("cell"),
            )
            return F.filter(F.zip_with(found, F.slice(running(lengths, lambda a, b: a + b), 1, F.size(found)), span), lambda x: x["end"].isNotNull())

        return F.when(search[2](text), bind(spans_of(text, search), with_places)).otherwise(F.array().cast(SPANS))

    return F.concat(*map(located, SEARCHES))


SPANS = "array<struct<kind:string,start:int,end:int,sure:boolean,cell:string>>"


class Reliability(NamedTuple):
    """How often a labeler that votes says yes, of true spans and of others."""

    yes_if_true: float
    yes_if_other: float


def estimate(counts: Counter[str], rounds: int = 200) -> tuple[dict[str, float], list[Reliability]]:
    """How likely spans with given votes are personal data, and how far each labeler can be trusted, learned without labels.

    ``counts`` has the number of spans per kind and votes, as in ``email:y:n:-``.
    Expectation-maximisation takes labelers as independent and starts from
    the share of yes votes. Every rate starts from two imagined spans that
    labelers judge rightly three times out of four.
    """
    said = {cell: cell.split(":")[1:] for cell in counts}
    truth = {cell: (0.5 + v.count("y")) / (1 + LABELERS - v.count("-")) for cell, v in said.items()}
    rates: list[Reliability] = []
    for _ in range(rounds):
        share = {kind: [1.0, 2.0] for kind in KINDS}
        yes = [[[1.5, 2.0], [0.5, 2.0]] for _ in range(LABELERS)]
        for cell, n in counts.items():
            kind = share[cell.split(":")[0]]
            kind[0] += n * truth[cell]
            kind[1] += n
            for labeler, vote in zip(yes, said[cell]):
                for side, p in zip(labeler, (truth[cell], 1 - truth[cell])):
                    side[0] += n * p * (vote == "y")
                    side[1] += n * p * (vote != "-")
        rates = [Reliability(*(a / b for a, b in labeler)) for labeler in yes]
        for cell in counts:
            true, total = share[cell.split(":")[0]]
            odds = math.log(true / (total - true))
            for (p, q), vote in zip(rates, said[cell]):
                odds += {"y": math.log(p / q), "n": math.log((1 - p) / (1 - q)), "-": 0.0}[vote]
            truth[cell] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth, rates


def traits(cell: str) -> list[str]:
    """What the classifier sees of a span: its kind, and every other part together with kind and place."""
    kind, *parts = cell.split(":")
    return [kind, *(f"{kind} {place} {part}" for place, part in enumerate(parts, start=1))]


def learn(cells: list[Row], steps: int = 500) -> dict[str, float]:
    """Weights of all traits in a logistic classifier of spans, trained on what ``estimate`` makes of the votes.

    The steps use a fixed bound of the curvature, so each one lowers the loss.
    Without spans there are no weights.
    """
    if not cells:
        return {}
    counts: Counter[str] = Counter()
    for row in cells:
        counts[":".join(row.cell.split(":")[: LABELERS + 1])] += row.n
    truth, _ = estimate(counts)
    names = sorted({name for row in cells for name in traits(row.cell)})
    place = {name: k for k, name in enumerate(names)}
    seen = np.array([[place[name] for name in traits(row.cell)] for row in cells], dtype=int)
    goal = np.array([truth[":".join(row.cell.split(":")[: LABELERS + 1])] for row in cells])
    # Frequent spans count less than in proportion, so that one kind of span does not settle all others.
    n = np.sqrt([row.n for row in cells])
    bound = np.eye(len(names))
    for column in seen.T:
        for other in seen.T:
            np.add.at(bound, (column, other), n / 4)
    inverse, weights = np.linalg.inv(bound), np.zeros(len(names))
    for _ in range(steps):
        slope = -weights
        error = n * (goal - 1 / (1 + np.exp(-weights[seen].sum(axis=1))))
        for column in seen.T:
            np.add.at(slope, column, error)
        weights = weights + inverse @ slope
    return dict(zip(names, weights.tolist()))


def accepted(sure: Column, cell: Column, weights: dict[str, float]) -> Column:
    """Valid matches of the kinds' own patterns, and all other spans that the classifier takes for true."""
    if not weights:
        return sure
    known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    kind = F.substring_index(cell, ":", 1)
    names = F.transform(F.split(cell, ":"), lambda part, at: F.when(at == 0, part).otherwise(F.concat_ws(" ", kind, at, part)))
    score = F.aggregate(names, F.lit(0.0), lambda total, name: total + F.coalesce(F.try_element_at(known, name), F.lit(0.0)))
    return sure | (score > 0)


def find_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array ``spans`` of ``kind``, ``start``, ``end`` (exclusive, in characters) and ``sure``, in place of the text.

    ``sure`` marks valid matches of the kinds' own patterns: leftmost ones
    without overlap, per kind, and never tried again where one is not valid.
    The classifier only adds spans to these. All rows and other columns stay;
    a null text counts as empty and has no spans.
    """
    found = materialize(docs.withColumn("spans", candidates(F.coalesce(text, F.lit("")))).drop(text))
    weights = learn(count_cells(found.select(F.explode("spans.cell").alias("cell"))))
    kept = F.filter("spans", lambda x: accepted(x["sure"], x["cell"], weights))
    order = F.transform(kept, lambda x: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("at"), x["start"].alias("start"), x["end"].alias("end"), x["sure"].alias("sure"), x["kind"].alias("kind")))
    return found.withColumn("spans", F.transform(F.array_sort(order), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["sure"].alias("sure"))))


def count_cells(cells: DataFrame) -> list[Row]:
    """Spans per kind, votes, look and surroundings; these have few values each, so there are under 100,000 rows at any size."""
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).orderBy("cell").collect()


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span that ``find_pii`` finds in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Spans of different kinds that overlap are replaced together, by the kind
    of the first. A null text stays null.
    """
    found = materialize(docs.withColumn("_spans", candidates(F.coalesce(text, F.lit("")))))
    weights = learn(count_cells(found.select(F.explode("_spans.cell").alias("cell"))))
    kept = F.filter("_spans", lambda x: accepted(x["sure"], x["cell"], weights))
    ordered = F.array_sort(F.transform(kept, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("end"), x["kind"].alias("kind"))))

    def replaced(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda x: -x["end"]), F.greatest)
        part = lambda start, n: F.substring(F.col(text), start + 1, n)

        def pieces(covered: Column) -> Column:
            piece = lambda x, end: F.when(x["start"] >= end, F.concat(part(end, x["start"] - end), F.lit("<"), F.upper(x["kind"]), F.lit(">"))).otherwise("")
            return F.concat(F.array_join(F.zip_with(spans, F.slice(covered, 1, F.size(spans)), piece), ""), part(F.element_at(covered, -1), F.length(text)))

        return bind(ends, pieces)

    cleaned = F.when(F.size(kept) > 0, bind(ordered, replaced)).otherwise(F.col(text))
    return found.withColumn(text, cleaned).drop("_spans")
