"""Pipeline stages on documents without an id and with ids that stand on several texts; all texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from quadframe.llm.mixing import mix_sources


def test_stages_keep_documents_without_an_id_and_with_a_shared_one(spark):
    text = lambda k: " ".join(f"w{k}x{j}" for j in range(20))
    rows = [(None if k % 3 == 0 else k // 6, "s", text(k)) for k in range(60)]
    repeated = [(100, "s", text(1)), (101, "s", ""), (101, "s", "")]
    docs = spark.createDataFrame(rows + repeated, "doc_id bigint, source string, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter({(k, t): 1 for k, _, t in [*rows, repeated[1]]})

    docs = spark.createDataFrame(rows, docs.schema)
    taken = Counter(r.text for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    wanted = {r.source: r.copies for r in mix_sources(docs).groupBy("source").agg({"copies": "sum"}).toDF("source", "copies").collect()}
    assert sum(taken.values()) == wanted["s"] == 90
