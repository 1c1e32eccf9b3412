"""The fetch-run summary on small hand-built tables (names are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pyarrow.fs as pafs

from quadframe.plans import fetch_groups

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 12, 20, tzinfo=UTC)


def _ts(day: str):
    return dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC)


def test_fetch_groups_mirrors_what_is_due_and_decides(spark, tmp_path):
    remote, local = tmp_path / "remote", tmp_path / "local"
    entries = [("d", "20241101", "x.nt", "same", 1), ("d", "20241201", "x.nt", "same", 1), ("d", "20241201", "y.nt", "new", 2),
               ("d", "20241201", "left.out", "-", 2), ("e", "20241101", "z.nt", "same", 1), ("e", "20241201", "z.nt", "same", 1)]
    for dataset, version, path, text, day in entries:
        file = (local if version == "20241101" else remote) / dataset / version / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        os.utime(file, (day * 86_400, day * 86_400))
    files = spark.createDataFrame(
        [(d, "", v, p, len(t), dt.datetime.fromtimestamp(day * 86_400, UTC), "") for d, v, p, t, day in entries],
        "dataset string, group string, version string, path string, size bigint, mtime timestamp, md5 string")
    versions = spark.createDataFrame(
        [("d", "", "20241101", True, _ts("20241101")), ("e", "", "20241101", True, _ts("20241101")), ("late", "", "20241219", True, _ts("20241219"))],
        "dataset string, group string, version string, is_latest boolean, updated_at timestamp")
    locations = spark.createDataFrame(
        [("d", None, ["https://h/%{v}/"], None, ["*.nt"], None, None), ("e", None, ["https://h/"], None, None, None, None),
         ("late", None, ["https://h/"], None, None, None, None), ("open", None, ["https://h/%{none}/"], None, None, None, None)],
        "dataset string, group string, url array<string>, output string, include array<string>, exclude array<string>, params array<struct<name:string,value:string>>")
    parameters = spark.createDataFrame([("d", "v", "http://h/p/", None, r"^\d+$", None, "numerical", "desc")],
        "dataset string, name string, url string, type string, match string, capture bigint, sort string, order string")
    listings = spark.createDataFrame([("http://h/p/", "html", dt.datetime(2024, 2, 1), '<a href="7/">x</a>')],
        "url string, kind string, fetched_at timestamp, body string")
    got = fetch_groups.fetch_groups(locations, parameters, listings, versions, files, str(remote), str(local), str(tmp_path / "run"), AS_OF)
    assert {r.dataset: (r.status, r.downloaded, r.reused, r.decision) for r in got.collect()} == {
        "d": ("fetched", 1, 1, "promote"), "e": ("fetched", 0, 1, "identical"),
        "late": ("skipped", None, None, None), "open": ("unresolved", None, None, None)}
    assert sorted(p.name for p in (local / "d" / "20241201").iterdir() if p.suffix == ".nt") == ["x.nt", "y.nt"]
    assert not (local / "d" / "20241201" / "left.out").exists()


def test_first_versions_are_fetched_and_their_archives_expanded(spark, tmp_path):
    remote, local = tmp_path / "remote", tmp_path / "local"
    for dataset, member in (("new", "in/a.nt"), ("bad", "../a.nt")):
        (remote / dataset / "20241201").mkdir(parents=True)
        (remote / dataset / "20241201" / "x.nt").write_text("x")
        with zipfile.ZipFile(remote / dataset / "20241201" / "z.zip", "w") as archive:
            archive.writestr(member, "a")
    files = spark.createDataFrame(
        [(d, "", "20241201", p, 1, _ts("20241201"), "") for d in ("new", "bad") for p in ("x.nt", "z.zip")],
        "dataset string, group string, version string, path string, size bigint, mtime timestamp, md5 string")
    versions = spark.createDataFrame([], "dataset string, group string, version string, is_latest boolean, updated_at timestamp")
    locations = spark.createDataFrame(
        [(d, None, ["https://h/"], None, None, None, None) for d in ("new", "bad")],
        "dataset string, group string, url array<string>, output string, include array<string>, exclude array<string>, params array<struct<name:string,value:string>>")
    parameters = spark.createDataFrame([],
        "dataset string, name string, url string, type string, match string, capture bigint, sort string, order string")
    listings = spark.createDataFrame([], "url string, kind string, fetched_at timestamp, body string")
    got = fetch_groups.fetch_groups(locations, parameters, listings, versions, files, str(remote), str(local), str(tmp_path / "run"), AS_OF)
    assert {r.dataset: (r.status, r.downloaded, r.decision) for r in got.collect()} == {
        "new": ("fetched", 2, "promote"), "bad": ("fetched", 2, "failure")}
    assert (local / "new" / "20241201" / "z" / "in" / "a.nt").read_text() == "a"
    assert (local / "new" / "20241201" / "x.nt").exists() and not (local / "bad" / "a.nt").exists()
