"""Promotions after a fetch run, and files found on a remote site; all names are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quadframe.operators.remote_site import remote_files
from quadframe.plans.promotion import record_promotions

AS_OF = dt.datetime(2025, 1, 1)
BEFORE = dt.datetime(2024, 1, 1)


def test_promotions_are_recorded_unless_a_step_fails(spark, tmp_path):
    versions = [(d, "", v, v == "20240101", BEFORE) for d in ("good", "bad", "same") for v in ("20230101", "20240101", "20240201")] + [("good", "", "tmp", None, None)]
    files = [(d, "", v, "a.nt", 1, BEFORE, "x" if d == "same" else v) for d, _, v, *_ in versions]
    tables = [
        spark.createDataFrame(versions, "dataset string, group string, version string, is_latest boolean, updated_at timestamp"),
        spark.createDataFrame(files, "dataset string, group string, version string, path string, size bigint, mtime timestamp, md5 string"),
        spark.createDataFrame([], "dataset string, group string, step string, status string, message string, finished_at timestamp"),
    ]
    run = str(tmp_path / "run")
    steps = [("no_bad_ones", lambda found: found.where("dataset = 'bad'"))]
    got = {tuple(row) for row in record_promotions(*tables, run, AS_OF, preserve=2, steps=steps).collect()}
    assert got == {
        ("good", "", "20240201", True, AS_OF), ("good", "", "20240101", False, BEFORE), ("good", "", "tmp", False, None),
        ("same", "", "20230101", False, BEFORE), ("same", "", "20240101", True, BEFORE), *(row for row in versions if row[0] == "bad"),
    }
    manifest = spark.read.parquet(f"{run}/manifest").collect()
    assert [(row.dataset, row.version, row.updated_at) for row in manifest] == [("good", "20240201", AS_OF)]

    def broken(found):
        raise ValueError("no version passes")

    assert {tuple(row) for row in record_promotions(*tables, f"{run}2", AS_OF, steps=[("broken", broken)]).where("dataset = 'good'").collect()} == {row for row in versions if row[0] == "good"}


def test_remote_files_follow_links_below_the_top_page_only(spark):
    page = lambda url, *links: (url, "html", BEFORE, "".join(f'<a href="{link}">x</a>' for link in links))
    top = "http://h/data/"
    pages = spark.createDataFrame([
        page(top, "./", "../", "a/", "a/", "a/?sort=size", "deep/er/x.nt", "one%20%23+%C3%A9.nt", "http://other/data/b/", "/data/"),
        page("http://h/data/a/", "../", "/data/", "b/", "y.nt", "gone/"), page("http://h/data/a/b/", "../../", "y.nt", "y.nt"),
        page("http://h/data/deep/", "er/"), page("http://h/data/deep/er/", "x.nt"), page("http://h/", "data/", "secret.nt"), page("http://other/data/b/", "z.nt"),
        ("http://h/data/a/b/", "html", dt.datetime(2023, 1, 1), '<a href="older.nt">x</a>'),
    ], "url string, kind string, fetched_at timestamp, body string")
    files, missing = remote_files(pages, spark.createDataFrame([(top,)], "url string"))
    assert sorted(tuple(row)[1:] for row in files.collect()) == [("a/b/y.nt", 2), ("a/y.nt", 1), ("deep/er/x.nt", 2), ("one #+é.nt", 0)]
    assert [tuple(row) for row in missing.collect()] == [(top, "http://h/data/a/gone/")]
    assert remote_files(pages, spark.createDataFrame([(top,)], "url string"), max_depth=1)[0].agg(F.max("depth")).first()[0] == 1
