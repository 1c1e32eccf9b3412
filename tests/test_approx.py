"""Sketch-based graph totals stay within 5% of the exact counts for every graph."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quadframe import jobs
from quadframe.operators import profile
from quadframe.vocab import QUAD_KEY


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_estimates_within_five_percent(spark, folder):
    root = str(data_root() / folder)
    exact = {r.g: r for r in profile.graph_totals(
        spark.read.parquet(f"{root}/quads.parquet")).collect()}
    approx = {r.g: r for r in jobs.approx_graph_totals(spark, root).collect()}
    assert set(approx) == set(exact)
    for g, e in exact.items():
        a = approx[g]
        assert a.triples == e.triples
        assert abs(a.subjects_est - e.subjects) <= 0.05 * e.subjects, g
        assert abs(a.objects_est - e.objects) <= 0.05 * e.objects, g


def test_a_small_graph_is_sketched_in_one_task(spark):
    rows = [(f"g{i % 20}", f"s{i % 300}", "p", "o", "iri", "", "") for i in range(2000)]
    quads = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in QUAD_KEY))
    dealt = profile.quads_by_graph(quads)
    assert dealt.count() == len(set(rows))
    assert dealt.select("g", F.spark_partition_id()).distinct().count() == 20
