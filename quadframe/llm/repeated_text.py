"""Removal of long byte strings that occur more than once, by sorting sampled suffixes in range partitions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from quadframe.session import materialize

LEAD = 64
PRIME = np.uint64(2_147_483_647)
BASES = (np.uint64(911_382_323), np.uint64(1_972_663_471))
# Bytes compared in one go; their hashes, sums and sort keys take about 100 times as much memory.
BUFFER = 2 << 20
ROWS = 1 << 16


def table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows as an Arrow batch with these columns."""
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """For every start of a ``length``-byte string of ``text``, the place inside the string that stands for it.

    The place depends on nothing but the string's bytes: it is where the
    smallest hash of eight bytes begins, the first of equals, at least
    ``LEAD`` bytes before the string's end. Equal strings so have equal
    places, and neighbouring strings mostly share theirs.
    """
    n = len(text) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    wide = np.ndarray(len(text) - 7, "<u8", text.tobytes(), 0, (1,)).copy()
    wide *= np.uint64(0x9E3779B97F4A7C15)
    wide ^= wide >> np.uint64(29)
    wide *= np.uint64(0xBF58476D1CE4E5B9)
    window = length - LEAD + 1
    # Hash above, place below: the smallest value names the first place of the smallest hash.
    keys = (wide >> np.uint64(32) << np.uint64(32))[: n + window - 1] | np.arange(n + window - 1, dtype=np.uint64)
    blocks = -(-len(keys) // window)
    padded = np.full(blocks * window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    square = padded.reshape(blocks, window)
    ahead = np.minimum.accumulate(square, axis=1).ravel()
    behind = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[window - 1 : window - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def suffixes(text: bytes, length: int) -> list[tuple[bytes, int, int, int, int]]:
    """The sampled suffixes of a text: leading bytes, times, place, and first start and number of the strings they stand for.

    Successive suffixes with equal leading bytes, as in runs of one
    character, become one that counts several times.
    """
    data = np.frombuffer(text, np.uint8)
    places = anchors(data, length)
    if not len(places):
        return []
    firsts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    out: list[tuple[bytes, int, int, int, int]] = []
    for first, after in zip(firsts.tolist(), [*firsts[1:].tolist(), len(places)], strict=True):
        place = int(places[first])
        lead = text[place : place + LEAD]
        if out and out[-1][0] == lead:
            _, times, at, begin, _ = out[-1]
            out[-1] = (lead, times + 1, at, begin, after - begin)
        else:
            out.append((lead, 1, place, first, after - first))
    return out


def block_characters(text: np.ndarray, starts: np.ndarray, length: int, parts: int = 2) -> np.ndarray:
    """Each string as ``parts`` characters of 62 bits: fingerprints of its successive blocks, one column each.

    A fingerprint joins two polynomial hashes modulo a prime, so that
    different blocks agree with a chance below 10^-14.
    """
    out = np.zeros((len(starts), parts), np.uint64)
    size = length // parts
    for base in BASES:
        powers = np.ones(len(text) + 1, np.uint64)
        step = 1
        while step < len(powers):  # doubles the table: base^(step + k) = base^step * base^k
            top = powers[step - 1] * base % PRIME
            more = powers[step : 2 * step]
            more[:] = powers[: len(more)] * top % PRIME
            step *= 2
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * powers[1:] % PRIME, out=sums[1:])
        sums = sums % PRIME * np.uint64(pow(int(base), -len(text), int(PRIME))) % PRIME
        # Bring every block to the same power, so that fingerprints of different texts compare.
        for part in range(parts):
            begin = starts + part * size
            end = starts + length if part == parts - 1 else begin + size
            value = (sums[end] + PRIME - sums[begin]) % PRIME * powers[len(text) - begin] % PRIME
            out[:, part] = out[:, part] << np.uint64(31) | value
    return out


def multikey_groups(characters: np.ndarray) -> np.ndarray:
    """Which strings, given as rows of characters, occur more than once, by multikey quicksort.

    All rows are sorted by their first character; only runs of equal rows go
    on to the next one, until the last character or a row stands alone.
    """
    rows = np.arange(len(characters))
    runs = np.zeros(len(rows), np.int64)
    for column in characters.T:
        order = np.lexsort((column[rows], runs)) if runs.any() else np.argsort(column)
        rows, runs, values = rows[order], runs[order], column[rows[order]]
        new = np.append(True, (runs[1:] != runs[:-1]) | (values[1:] != values[:-1]))
        runs = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        rows, runs = rows[~alone], runs[~alone]
        if not len(rows):
            break
    repeated = np.zeros(len(characters), bool)
    repeated[rows] = True
    return repeated


def repeated_starts(slices: DataFrame, length: int) -> DataFrame:
    """Runs of starts whose string occurs elsewhere, from sorted ``slices (lead, content, first, strings, copies, body)``.

    ``body`` holds ``strings`` successive strings of ``length`` bytes. Equal
    strings have equal leads and so stand in one partition, side by side.
    Slices are compared in one go up to a change of the lead.
    """

    def judge(held: list[dict]) -> Iterator[tuple[bytes, int, int]]:
        text = np.frombuffer(b"".join(row["body"] for row in held), np.uint8)
        at = np.cumsum([0, *(len(row["body"]) for row in held)])[:-1]
        counts = np.array([row["strings"] for row in held])
        offsets = np.cumsum(np.append(0, counts))
        starts = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts) + np.repeat(at, counts)
        repeated = multikey_groups(block_characters(text, starts, length)) | np.repeat([row["copies"] > 1 for row in held], counts)
        for k, row in enumerate(held):
            own = np.concatenate([[False], repeated[offsets[k] : offsets[k + 1]], [False]])
            edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
            for begin, end in zip(edges[::2], edges[1::2], strict=True):
                yield row["content"], row["first"] + begin, row["first"] + end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"content": pa.binary(), "begin": pa.int64(), "end": pa.int64()}
        held: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= BUFFER and row["lead"] != held[-1]["lead"]:
                    yield table(list(judge(held)), kinds)
                    held, size = [], 0
                held.append(row)
                size += len(row["body"])
        if held:
            yield table(list(judge(held)), kinds)

    return slices.mapInArrow(run, "content binary, begin bigint, end bigint")


def repeated_singly(slices: DataFrame, length: int) -> DataFrame:
    """What ``repeated_starts`` finds, by counting fingerprints of single strings; no task needs to hold a lead's slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.arange(row["strings"])
                prints = block_characters(np.frombuffer(row["body"], np.uint8), starts, length).astype(np.int64)
                for at in range(0, len(starts), ROWS):
                    part = starts[at : at + ROWS]
                    columns = [pa.array([row[name]] * len(part), kind) for name, kind in (("content", pa.binary()), ("copies", pa.int64()))]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(row["first"] + part), *map(pa.array, prints[at : at + ROWS].T)], ["content", "copies", "begin", "x", "y"]
                    )

    prints = slices.mapInArrow(run, "content binary, copies bigint, begin bigint, x bigint, y bigint")
    repeated = prints.groupBy("x", "y").agg(F.sum("copies").alias("n")).where("n > 1")
    return prints.join(repeated, ["x", "y"], "left_semi").select("content", "begin", (F.col("begin") + 1).alias("end"))


def without_repeats(docs: DataFrame, text: str = "text", length: int = 400, lead_bytes: int = BUFFER) -> DataFrame:
    """``docs`` without the bytes covered by any ``length``-byte string that also starts elsewhere.

    Texts count as UTF-8 bytes, and a null text as empty. Strings may
    overlap, may lie in the same text, and are judged on the input; they
    never cross texts. All occurrences go, the first one as well.

    Every such string is stood for by one suffix that starts inside it and
    is chosen by its bytes alone. Suffixes whose leading bytes occur once
    are left out. The others are range-partitioned by their leading bytes at
    sampled splitters, together with the strings they stand for, and sorted;
    equal strings then meet in one partition. Equal texts are compared once.
    Where the strings of one lead take more than ``lead_bytes``, as those of
    a passage that very many texts share, their fingerprints are counted by
    Spark instead of sorted in one task; the result is the same.

    All rows and other columns stay. ``kept`` (binary) replaces the text, as
    a cut may split a character; ``n_bytes``, ``n_removed`` and ``n_spans``
    count the text's bytes, the removed ones and their runs.
    """
    if length < 2 * LEAD:
        raise ValueError(f"length must be {2 * LEAD} bytes at least")
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    others = [name for name in docs.columns if name not in {text, "kept", "n_bytes", "n_removed", "n_spans"}]
    rows = docs.select(F.struct(*others).alias("row"), body.alias("body"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (xxh3_64_intdigest(lead) >> 1, times, hashlib.md5(x).digest(), *strings)
                for x in batch.column("body").to_pylist() for lead, times, *strings in suffixes(x, length)
            ]
            yield table(found, {"lead": pa.int64(), "times": pa.int64(), "content": pa.binary(), "place": pa.int64(), "first": pa.int64(), "strings": pa.int64()})

    found = rows.select("body").mapInArrow(sample, "lead bigint, times bigint, content binary, place bigint, first bigint, strings bigint")
    sampled = materialize(found.groupBy("lead", "times", "content", "place", "first", "strings").agg(F.count(F.lit(1)).alias("copies")))
    large = F.sum(F.col("strings") + length - 1) > lead_bytes
    twice = sampled.groupBy("lead").agg(F.sum(F.col("copies") * F.col("times")).alias("n"), large.alias("large")).where("n > 1")
    wanted = sampled.join(twice.drop("n"), "lead").groupBy("content").agg(
        F.collect_list(F.struct("place", "first", "strings", "copies", "large")).alias("parts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                body = row["body"]
                yield table(
                    [
                        (body[x["place"] : x["place"] + LEAD], row["content"], x["first"], x["strings"], x["copies"], body[x["first"] : x["first"] + x["strings"] + length - 1], x["large"])
                        for x in row["parts"]
                    ],
                    {"lead": pa.binary(), "content": pa.binary(), "first": pa.int64(), "strings": pa.int64(), "copies": pa.int64(), "body": pa.binary(), "large": pa.bool_()},
                )

    texts = rows.select("body", F.unhex(F.md5("body")).alias("content"))
    one_each = texts.join(wanted, "content").groupBy("content").agg(F.first("body").alias("body"), F.first("parts").alias("parts"))
    slices = materialize(one_each.mapInArrow(cut, "lead binary, content binary, first bigint, strings bigint, copies bigint, body binary, large boolean"))
    ranges = slices.where("not large").repartitionByRange("lead").sortWithinPartitions("lead")
    found_runs = repeated_starts(ranges, length).unionByName(repeated_singly(slices.where("large"), length))
    runs = found_runs.groupBy("content").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("runs"))
    runs = materialize(runs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text_bytes, found_runs in zip(batch.column("body").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                pieces, at, n = [], 0, 0
                for run in found_runs or []:
                    if run["begin"] > at or not n:
                        pieces.append(text_bytes[at : run["begin"]])
                        n += 1
                    at = run["end"] + length - 1
                pieces.append(text_bytes[at:])
                kept.append(b"".join(pieces))
                removed.append(len(text_bytes) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(map(len, batch.column("body").to_pylist()), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    full = rows.withColumn("content", F.unhex(F.md5("body"))).join(runs, "content", "left")
    counts = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    return full.select("row", "body", "runs").mapInArrow(remove, StructType([rows.schema["row"], StructField("kept", BinaryType()), *counts])).select(
        "row.*", "kept", "n_bytes", "n_removed", "n_spans"
    )
