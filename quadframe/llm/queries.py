"""Corpus jobs over the standard tables: each reads ``<folder>/<table>.parquet`` and returns a digest of its operator's result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.llm.chat import format_reply_trees, parse_turns, turn_chains, unescape
from quadframe.llm.mixing import mix_sources
from quadframe.llm.near_dedup import near_duplicate_documents
from quadframe.llm.nearest import nearest_vectors
from quadframe.llm.pii import find_pii, redact_pii
from quadframe.llm.piece_codec import codec_of
from quadframe.llm.quality import fit_quality, with_quality
from quadframe.llm.repeated_text import without_repeats
from quadframe.llm.toxicity import fit_toxicity, with_toxicity
from quadframe.llm.url_filter import Rule, judge_urls
from quadframe.llm.vector_dedup import near_duplicate_vectors
from quadframe.llm.whitening import whiten_vectors
from quadframe.operators.components import connected_components
from quadframe.session import materialize
from quadframe.tables import read_table

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def piece_model(folder: str | None = None) -> bytes:
    """The merge-type SentencePiece model of the tokenizer folder, which TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them; a task holds one text's ids at a time."""
    model = piece_model()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = codec.encode(text.as_py())
                decoded = codec.decode(ids).encode("utf-8")
                rows.append((doc_id.as_py(), len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]), preserve_index=False)

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return documents.mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def neighbour_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_vectors(embeddings.where("vec_id % 100 = 0"), embeddings)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of ``rows (conv_id, turn, role, text)`` as read back from the formatted conversations and their loss mask."""
    conversations = format_reply_trees(turn_chains(rows))
    turns = F.transform(parse_turns(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"]))
    texts = conversations.select(
        F.col("tree").alias("conv_id"), turns.alias("turns"), F.array_join(learned, "").alias("loss"), F.length("formatted").cast("bigint").alias("formatted_chars")
    )
    return texts.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_pii(read_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    sure = F.filter("spans", lambda x: x["sure"])
    count = lambda kind: F.size(F.filter("spans", lambda x: x["sure"] & (x["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def redacted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by the name of its kind."""
    return redact_pii(read_table(spark, folder, "documents"))


def formatted_reply_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Every branch of every tree of messages as one conversation, the best branch first.

    A tree goes by the smallest id of its messages. A message whose parent is not there starts a tree.
    """
    messages = read_table(spark, folder, "messages")
    known = messages.select(F.col("message_id").alias("parent_id"))
    replies = messages.join(known, "parent_id", "left_semi").select("message_id", "parent_id")
    trees = materialize(connected_components(replies, "message_id", "parent_id")).select(F.col("node").alias("message_id"), "component")
    placed = messages.join(trees, "message_id", "left").select(
        F.col("message_id").alias("id"), F.col("parent_id").alias("parent"), F.coalesce("component", "message_id").alias("tree"), "role", "text", "score"
    )
    return format_reply_trees(placed, branches=None)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; the others are held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = with_quality(documents, fit_quality(documents, known))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labelled examples among four fifths of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    known = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = with_toxicity(documents, fit_toxicity(documents, known))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"), "evidence"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by a list of allowed and blocked hosts and paths."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of length 400 that occur more than once."""
    kept = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    mix = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicate_documents(read_table(spark, folder, "documents"), words=4)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings differ most, each scaled to variance 1."""
    return whiten_vectors(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("bigint"))
