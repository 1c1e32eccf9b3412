"""A corpus pipeline: from raw documents to token ids, each stage written as a table that the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.llm.mixing import mix_sources
from quadframe.llm.near_dedup import near_duplicate_documents
from quadframe.llm.pii import redact_pii
from quadframe.llm.piece_codec import with_ids
from quadframe.llm.quality import fit_quality, with_quality
from quadframe.llm.queries import MIN_QUALITY, piece_model
from quadframe.session import materialize
from quadframe.tables import read_table


ROW = "row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row, since ids can be missing or stand on several documents.

    Keys are written before anything reads them twice.
    """
    return docs if ROW in docs.columns else materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject, each with a key for the stages that follow."""
    values = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return with_quality(docs, values, score="_quality").where(F.col("_quality") >= MIN_QUALITY).withColumn(ROW, F.monotonically_increasing_id()).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; documents without an id stay.

    Different texts that share an id are different documents. Of repeated
    rows with one id, one stays.
    """
    docs = with_row_key(docs)
    named = docs.where("doc_id is not null")
    found = near_duplicate_documents(named, doc_id=ROW).select(F.col("doc_id").alias(ROW), "n_shingles", "component_id")
    # Texts without words are in no group; they are repeated where id and text are equal.
    bare = F.col("n_shingles") == 0
    group = [F.when(~bare, F.col("component_id")).alias("part"), F.when(bare, F.col("doc_id")).alias("id"), F.when(bare, F.col("digest")).alias("text")]
    first = found.join(named.select(ROW, "doc_id", F.md5(F.col("text").cast("binary")).alias("digest")), ROW).groupBy(*group).agg(F.min(F.struct("doc_id", ROW)).alias("first"))
    further = found.select(ROW).join(first.select(f"first.{ROW}"), ROW, "left_anti")
    return docs.join(further, ROW, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    docs = with_row_key(docs)
    mix = mix_sources(docs.select(ROW, "doc_id", "source", "text")).where("copies > 0").select(ROW, F.col("copies").cast("int").alias("_copies"))
    copies = docs.join(mix, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.select([name for name in docs.columns if name != ROW])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, begin and end ids included."""
    return with_ids(docs.select("doc_id", "source", "text"), piece_model()).drop("text")


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate documents", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; every stage is written to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
