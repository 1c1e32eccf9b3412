"""Dump files: changes between dumps, repeated loads, reloads, releases and locations (all names made up for the tests)."""

from __future__ import annotations

import datetime as dt
import glob
import gzip

import pytest

from quadframe.operators.dumps import dump_delta
from quadframe.operators.locations import resolve_locations
from quadframe.parts import replace_parts
from quadframe.plans import release
from quadframe.plans.load_run import load_endpoint, read_quads
from quadframe.vocab import QUAD_SCHEMA

AS_OF = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
LINES = "file string, line_no bigint, line string"
MAP = "dataset string, dataset_pos int, row_pos int, pattern string, graph string"
DATASETS = "endpoint string, dataset string, dataset_pos int, stat_disable boolean, fetch_disable boolean"
TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"


def test_dump_delta_compares_sets_of_triples(spark):
    lines = [
        ("d/latest/a.nt", 1, '<http://x/1> <http://x/p> "same"@EN .'), ("d/20241004/sub/b.nt", 7, '<http://x/1>  <http://x/p> "s\\u0061me"@en . # moved'),
        ("d/latest/a.nt", 2, "<http://x/1> <http://x/p> <http://x/new> <http://x/g> ."), ("d/20241004/a.nt", 1, "<http://x/1> <http://x/p> <http://x/old> ."),
        ("d/20230101/a.nt", 1, "<http://x/1> <http://x/p> <http://x/older> ."), ("d/latest/a.nt", 3, "_:b <http://x/p> <http://x/node> ."),
        ("d/latest/a.nt", 4, "broken"), ("d/other/a.nt", 1, "<http://x/1> <http://x/p> <http://x/no> ."), ("e/20240101/a.nt", 1, '<http://x/1> <http://x/p> "gone" .'),
    ]
    got = {(r.dataset, r.change, r.o) for r in dump_delta(spark.createDataFrame(lines, LINES)).collect()}
    assert got == {("d", "added", "http://x/new"), ("d", "removed", "http://x/old"), ("e", "removed", "gone")}


@pytest.fixture()
def endpoint(spark):
    """Three datasets with a file each; the second one has an invalid line, and the first file is selected twice."""
    lines = [(f"{d}/latest/a.nt", k, line) for d in ("a", "b", "c") for k, line in enumerate([
        f"<http://x/{d}> {TYPE} <http://x/C> .", f"<http://x/{d}> <http://x/p> <http://x/{d}> .", f'<http://x/{d}> <http://x/q> "v" .'])]
    lines.append(("b/latest/a.nt", 9, "<http://x/b> broken"))
    rows = [("a", 0, 0, "latest/*.nt", "http://g/a"), ("a", 0, 1, "**/a.nt", "http://g/z"), ("a", 0, 2, "**", None),
            ("b", 1, 0, "**/*.nt", "http://g/b"), ("c", 2, 0, "**/*.nt", "http://g/c")]
    datasets = [("primary", d, k, None, None) for k, d in enumerate("abc")]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(rows, MAP), spark.createDataFrame(datasets, DATASETS)


def test_locations_take_values_from_index_pages(spark):
    page = "".join(f'<a href="{name}">x</a>' for name in ("v1.9/", "v1.10/", "v1.10.0/", "v2.txt", "007/", "12/"))
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    listings = spark.createDataFrame(
        [("http://h/p/", "html", new, page), ("http://h/p/", "html", old, '<a href="v9.9/">x</a>'), ("ftp://h/", "ftp", new, "b/\r\na/\r\n")],
        "url string, kind string, fetched_at timestamp, body string")
    parameters = spark.createDataFrame([
        ("d", "v", "http://h/p/", "directory", r"^v(\d.*)$", 1, "version", "desc"), ("d", "n", "http://h/p/", None, r"^\d+$", None, "numerical", None),
        ("d", "first", "ftp://h/", None, ".", 0, None, None), ("e", "v", "http://nowhere/", None, ".", None, None, None),
    ], "dataset string, name string, url string, type string, match string, capture bigint, sort string, order string")
    params = [("v", "own"), ("x", "1"), ("x", "2")]
    locations = spark.createDataFrame([
        ("d", "g%{x}", ["http://h/%{v}/%{n}"], "%{first}", ["*%{x}"], None, params), ("d", "%{y}", ["u"], None, None, None, params),
        ("e", "g", ["u"], None, None, None, None), ("f", None, ["%{v}"], None, None, None, params),
    ], "dataset string, group string, url array<string>, output string, include array<string>, exclude array<string>, params array<struct<name:string,value:string>>")
    got = [tuple(r) for r in resolve_locations(locations, parameters, listings).orderBy("dataset", "status").collect()]
    assert got == [
        ("d", "%{y}", None, None, None, None, "error"), ("d", "g1", ["http://h/1.10/007"], "a", ["*1"], None, "resolved"),
        ("e", "g", None, None, None, None, "error"), ("f", None, ["own"], None, None, None, "resolved"),
    ]
