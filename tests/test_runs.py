"""End-to-end runs that write: statistics, loading, conversion, streaming and releases.

Inputs are small tables built here; IRIs and file names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from quadframe.plans import load_run, release
from quadframe.plans.loading import loaded_quads
from quadframe.tables import stream_table, table_version
from quadframe.streaming import incremental, ingest

AS_OF = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
LINE_SCHEMA = "file string, line_no bigint, line string"
MAP_SCHEMA = "dataset string, dataset_pos int, row_pos int, pattern string, graph string"
QUAD_SCHEMA = "dataset string, g string, s string, p string, o string, o_kind string, o_datatype string, o_lang string"
T = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"

LINES = [
    ("d1/a.nt", 1, "<http://x/s1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://x/C> ."),
    ("d1/a.nt", 2, "<http://x/o1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://x/D> ."),
    ("d1/a.nt", 3, '<http://x/s1> <http://x/p> <http://x/o1> .'),
    ("d1/a.nt", 3, '<http://x/s1> <http://x/p> <http://x/o1> .'),
    ("d1/a.nt", 4, ""),
    ("d1/a.nt", 5, "# comment"),
    ("d1/a.nt", 6, '_:b0 <http://x/q> "v\\tw"@EN .'),
    ("d1/sub/b.nq", 1, '<http://x/s2> <http://x/p> "1"^^<http://www.w3.org/2001/XMLSchema#integer> <http://g/own> .'),
    ("d1/sub/b.nq", 2, '_:b0 <http://x/q> "same label, other file" .'),
    ("d2/c.nt", 1, '<http://x/s3> <http://x/p> <relative> .'),
    ("d2/c.nt", 2, '<http://x/s3> <http://x/p> "ok" .'),
    ("d2/skip.txt", 1, '<http://x/s4> <http://x/p> "unmapped" .'),
]
GRAPH_MAP = [
    ("d1", 0, 0, "*.nt", "http://g/one"),
    ("d1", 0, 1, "**/*.nq", "http://g/two"),
    ("d1", 0, 2, "*.nt", "http://g/never"),
    ("d2", 1, 0, "*.nt", "http://g/three"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


@pytest.fixture()
def graph_map(spark):
    return spark.createDataFrame(GRAPH_MAP, MAP_SCHEMA)


def _drop_in(spark, rows, schema, stage, target):
    """Write rows as one Parquet file and move it into the watched folder whole."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(stage))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(glob.glob(str(stage / "*.parquet"))[0], target)


def test_load_endpoint_reports_and_replaces_only_clean_datasets(spark, lines, graph_map, tmp_path):
    datasets = spark.createDataFrame(
        [("primary", "d1", 0, None, None), ("primary", "d2", 1, None, None), ("other", "d3", 0, None, None)],
        "endpoint string, dataset string, dataset_pos int, stat_disable boolean, fetch_disable boolean")
    manifests = spark.createDataFrame([], "endpoint string, snapshot string, dataset_pos int, dataset string, files array<string>")
    run = str(tmp_path / "run")
    report = load_run.load_endpoint(lines, graph_map, datasets, manifests, run, f"{run}/quads", AS_OF)
    got = {r.file: (r.graph, r.quad_count, r.error_count, r.dataset_loaded) for r in report.collect()}
    assert got == {
        "d1/a.nt": ("http://g/one", 4, 0, True),
        "d1/sub/b.nq": ("http://g/two", 2, 0, True),
        "d2/c.nt": ("http://g/three", 1, 1, False),
    }
    table = load_run.read_quads(spark, f"{run}/quads")
    assert {r.dataset for r in table.select("dataset").distinct().collect()} == {"d1"}
    labels = {r.s for r in table.filter(F.col("s").startswith("_:")).collect()}
    assert len(labels) == 2, "the same label in two files names two nodes"
    manifest = spark.read.parquet(f"{run}/load_manifest").collect()
    assert [(r.dataset, r.files) for r in manifest] == [("d1", ["d1/a.nt", "d1/sub/b.nq"])]
    log = {r.file: r.error for r in spark.read.parquet(f"{run}/load_log").collect()}
    assert log["d2/c.nt"] == "1 invalid lines" and log["d1/a.nt"] is None


@pytest.mark.parametrize("prune_graphs", [ingest.PRUNE_GRAPHS, 0])
def test_stream_equals_batch_and_resumes_without_duplicates(spark, lines, graph_map, tmp_path, monkeypatch,
                                                            prune_graphs):
    # 0 makes every batch name too many graphs, so the table scan is not narrowed to them.
    monkeypatch.setattr(ingest, "PRUNE_GRAPHS", prune_graphs)
    src = tmp_path / "incoming.parquet"
    first, second = LINES[:6], LINES[6:] + LINES[:2]
    _drop_in(spark, first, LINE_SCHEMA, tmp_path / "stage1", src / "a.parquet")
    run = tmp_path / "stream"
    args = (graph_map, str(run / "quads"), str(run / "errors"), str(run / "ck"))
    ingest.ingest_stream(stream_table(spark, str(tmp_path), "incoming", ingest.LINE_SCHEMA, 1), *args)
    _drop_in(spark, second, LINE_SCHEMA, tmp_path / "stage2", src / "b.parquet")
    got = ingest.ingest_stream(stream_table(spark, str(tmp_path), "incoming", ingest.LINE_SCHEMA, 1), *args)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)), "a restarted stream adds no duplicates"
    batch = {tuple(r) for r in loaded_quads(lines, graph_map).collect()}
    assert set(rows) == batch
    errors = spark.read.parquet(str(run / "errors")).collect()
    assert [(r.file, r.line_no) for r in errors] == [("d2/c.nt", 1)]


def test_incremental_totals_equal_batch(spark, tmp_path, monkeypatch):
    rows = [
        ("d", "g1", "s1", "p", "o1", "iri", "", ""), ("d", "g1", "s1", "p", "o1", "iri", "", ""),
        ("e", "g1", "s1", "p", "o1", "iri", "", ""), ("d", "g1", "s2", "p", "o1", "literal", "x", ""),
        ("d", "g2", "s1", "p", "o", "literal", "x", "en"), ("d", "g2", "s3", "p", "o", "literal", "x", ""),
    ]
    src = tmp_path / "quads.parquet"
    for k, part in enumerate((rows[:3], rows[3:5], rows[5:] + rows[:1])):
        _drop_in(spark, part, QUAD_SCHEMA, tmp_path / f"stage{k}", src / f"part{k}.parquet")
    stream = lambda: stream_table(spark, str(tmp_path), "quads", incremental.QUAD_SCHEMA, 2)
    got = incremental.incremental_profile(stream(), str(tmp_path / "run"))
    assert {tuple(r) for r in got.collect()} == {("g1", 2, 2, 2), ("g2", 2, 2, 2)}

    # A run that stops after writing a batch, but before that batch is done, writes it again.
    more = [("d", "g1", "s9", "p", "o1", "iri", "", ""), ("d", "g1", "s1", "p", "o1", "iri", "", ""), ("d", "g3", "", "p", "", "literal", "x", "")]
    _drop_in(spark, more, QUAD_SCHEMA, tmp_path / "stage9", src / "part9.parquet")
    write = incremental.write_totals

    def stopped(changed, batch_id, totals):
        write(changed, batch_id, totals)
        raise OSError("stopped")

    monkeypatch.setattr(incremental, "write_totals", stopped)
    with pytest.raises(StreamingQueryException):
        incremental.incremental_profile(stream(), str(tmp_path / "run"))
    monkeypatch.setattr(incremental, "write_totals", write)
    got = incremental.incremental_profile(stream(), str(tmp_path / "run"))
    assert {tuple(r) for r in got.collect()} == {("g1", 3, 3, 2), ("g2", 2, 2, 2), ("g3", 1, 1, 1)}
    last = spark.read.parquet(str(tmp_path / "run" / "totals")).groupBy("batch_id").agg(F.collect_set("g").alias("graphs")).orderBy(F.desc("batch_id")).first()
    assert sorted(last.graphs) == ["g1", "g3"], "graphs without new quads are left alone"


def test_failing_release_step_leaves_current_unmoved(spark, tmp_path):
    root = str(tmp_path / "releases")
    table = spark.createDataFrame([(1,), (2,)], "x int")
    first = release.publish_release(spark, {"t": table}, root, "20240101", now=AS_OF)
    assert {r.current for r in first.collect()} == {"20240101"}

    def broken(spark_, context):
        raise RuntimeError("made-up failure")

    second = release.publish_release(spark, {"t": table}, root, "20240201", steps=[("broken", broken)],
                                     now=AS_OF + dt.timedelta(days=1))
    rows = {(r.kind, r.name): (r.status, r.current) for r in second.collect()}
    assert rows[("step", "broken")] == ("failure", "20240101")
    assert release.current_release(spark, root) == "20240101"


def test_apply_steps_stops_at_first_failure(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    steps = [("keep", lambda d, c: d.filter("x is not null")), ("boom", lambda d, c: 1 / 0),
             ("later", lambda d, c: d)]
    out, outcomes = release.apply_steps(df, steps, {"release": "r"})
    assert out.count() == 1
    assert [(r.step, r.status) for r in outcomes.collect()] == [("keep", "success"), ("boom", "failure"),
                                                              ("later", "skipped")]


def test_statistics_join_an_existing_release_only(spark, tmp_path):
    root = str(tmp_path / "rel")
    stats = spark.createDataFrame([("d", 1)], "dataset string, total_count bigint")
    with pytest.raises(ValueError):
        release.publish_statistics(spark, stats, root, "20240101")
    release.publish_release(spark, {"t": spark.createDataFrame([(1,)], "x int")}, root, "20240101", now=AS_OF)
    release.publish_statistics(spark, stats, root, "20240101", now=AS_OF + dt.timedelta(hours=1))
    names = {r.name: r.rows for r in release.current_manifest(spark, root).collect()}
    assert names == {"t": 1, "statistics": 1}


def test_line_numbers_cover_each_graph_exactly_once(spark):
    from quadframe.plans import export
    rows = [("g1", f"line {i:03d}") for i in range(50)] + [("g2", "only")] + [("g3", f"x{i}") for i in range(7)]
    numbered = export.number_lines(spark.createDataFrame(rows, "g string, line string"), rows_per_bucket=4)
    seqs = {}
    for r in numbered.collect():
        seqs.setdefault(r.g, []).append(r.seq)
    assert {g: sorted(v) for g, v in seqs.items()} == {"g1": list(range(50)), "g2": [0], "g3": list(range(7))}


def test_lines_to_class_relation_counts(spark, lines, graph_map):
    from quadframe.operators import profile
    from quadframe.plans.loading import quads_from_lines
    got = [tuple(r) for r in profile.class_relation_counts(quads_from_lines(lines, graph_map)).collect()]
    assert got == [("http://g/one", "http://x/C", "http://x/p", "http://x/D", 1)]


def test_steps_compute_all_columns(spark):
    failing = [("raise", lambda df, _: df.withColumn("x", F.raise_error(F.lit("made up\nfor the test"))))]
    outcome = release.apply_steps(spark.range(3).toDF("id"), failing, {})[1].collect()
    assert [(r.status, "for the test" in r.message) for r in outcome] == [("failure", True)]


def test_table_version_follows_the_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    before = table_version(spark, str(tmp_path), "t")
    spark.range(3).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert before and before != table_version(spark, str(tmp_path), "t")
