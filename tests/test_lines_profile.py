"""Profiling raw N-Quads lines gives the counts of profiling the quads they were written from.

The whole quad table is written out as N-Quads lines by Spark (one made-up
file name, graph taken from each line's fourth term), read back through the
line parser and graph placement, and profiled; the class relation counts
must equal those computed on the table itself.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quadframe.functions.terms import object_term, resource_term
from quadframe.operators import profile
from quadframe.plans.loading import quads_from_lines


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_profile_of_written_lines_equals_profile_of_quads(spark, folder):
    quads = spark.read.parquet(str(data_root() / folder / "quads.parquet")).filter(
        "g is not null and s is not null and p is not null and o is not null and o_kind is not null")
    line = F.concat_ws(
        " ",
        resource_term(F.col("s")),
        F.concat(F.lit("<"), F.col("p"), F.lit(">")),
        object_term(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")),
        F.concat(F.lit("<"), F.col("g"), F.lit(">")),
        F.lit("."),
    )
    lines = quads.select(F.lit("all/quads.nq").alias("file"),
                         F.monotonically_increasing_id().alias("line_no"), line.alias("line"))
    graph_map = spark.createDataFrame([("all", 0, 0, "*.nq", "http://made-up/fallback")],
                                      "dataset string, dataset_pos int, row_pos int, pattern string, graph string")
    want = {tuple(r) for r in profile.class_relation_counts(quads).collect()}
    got = [tuple(r) for r in profile.class_relation_counts(quads_from_lines(lines, graph_map)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert want or folder == "odd"
