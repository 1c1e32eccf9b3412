"""Properties of the profile: invariance, internal consistency and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quadframe.operators import profile
from quadframe.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def quads(spark):
    return read_table(spark, str(data_root() / "sf0.01"), "quads")


def test_profile_ignores_order_partitioning_and_loading_twice(quads):
    base = _rows(profile.class_relation_counts(quads))
    shuffled = quads.orderBy(F.rand(7)).repartition(13)
    twice = quads.unionByName(quads).repartition(5, "s")
    assert _rows(profile.class_relation_counts(shuffled)) == base
    assert _rows(profile.class_relation_counts(twice)) == base
    assert _rows(profile.graph_totals(twice)) == _rows(profile.graph_totals(quads))


def test_predicate_counts_sum_to_triples(quads):
    sums = profile.predicate_counts(quads).groupBy("g").agg(F.sum("triples").cast("bigint").alias("n"))
    assert _rows(sums) == _rows(profile.triple_count(quads))


def test_links_are_the_keys_of_the_counts(quads):
    keys = profile.class_relation_counts(quads).select("g", "sclass", "pred", "oclass")
    assert _rows(profile.class_links(quads)) == _rows(keys)
    lit_keys = profile.literal_relation_counts(quads).select("g", "sclass", "pred", "dtype")
    assert _rows(profile.datatype_links(quads)) == _rows(lit_keys)


@pytest.mark.parametrize("build", [
    profile.class_relation_counts, profile.datatype_relation_counts, profile.graph_profile,
])
def test_profile_plans_run_in_the_jvm(quads, build):
    plan = build(quads)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from quadframe import jobs
    root = str(data_root() / "sf0.01")
    names = ("refresh_due", "promotion_decision", "dataset_statistics")
    base = {n: _rows(getattr(jobs, n)(spark, root)) for n in names}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            for n in names:
                assert _rows(getattr(jobs, n)(spark, root)) == base[n], (tz, n)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
