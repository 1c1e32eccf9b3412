"""Releases that use unchanged parts of earlier ones again, on made-up rows."""

from __future__ import annotations

import pytest

from quadframe.plans.part_release import fingerprints, publish_parts, read_released
from quadframe.plans.release import current_release

SCHEMA = "k string, `a value` string, n int"
FIRST = [("a", "x", 1), ("a", "x", 1), ("a", None, 2), ("b/1", "y", 3), (None, "z", 4), ("", "z", 4)]


@pytest.fixture()
def site(spark, tmp_path):
    """Publishes rows, and reads back what the current release holds."""
    root = str(tmp_path / "site")

    def publish(release, rows, **options):
        report = publish_parts(spark.createDataFrame(rows, SCHEMA), root, release, "facts", "k", **options)
        return {row.part: (row.rows, row.status) for row in report.collect()}

    files = lambda: set((tmp_path / "site" / "_parts").rglob("*.parquet"))
    held = lambda: sorted(map(str, (tuple(row) for row in read_released(spark, root, "facts", SCHEMA).collect())))
    return publish, held, files, lambda: current_release(spark, root)


def test_only_changed_parts_are_written(site):
    publish, held, files, _ = site
    assert held() == []
    assert publish("r1", FIRST) == {"a": (3, "written"), "b/1": (1, "written"), None: (1, "written"), "": (1, "written")}
    assert held() == sorted(map(str, FIRST))

    before = files()
    assert {status for _, status in publish("r2", FIRST[::-1]).values()} == {"kept"}, "the order of rows does not matter"
    assert files() == before and held() == sorted(map(str, FIRST))

    changed = [row for row in FIRST if row[0] not in ("b/1", "a")] + [("a", "x", 1), ("a", None, 2), ("a", None, 2)]
    assert publish("r3", changed) == {"a": (3, "written"), None: (1, "kept"), "": (1, "kept"), "b/1": (0, "removed")}
    assert held() == sorted(map(str, changed)) and before < files()
    assert publish("r4", []) == {"a": (0, "removed"), None: (0, "removed"), "": (0, "removed")} and held() == []


def test_a_failed_step_leaves_the_earlier_release(site):
    publish, held, _, current = site
    publish("r1", FIRST)

    def broken(spark, context):
        raise ValueError("no")

    publish("r2", FIRST[:2], steps=[("broken", broken)])
    assert current() == "r1" and held() == sorted(map(str, FIRST))


def test_fingerprints_tell_nulls_and_columns_apart(spark):
    mark = lambda rows, schema: fingerprints(spark.createDataFrame(rows, schema), "k").first().fingerprint
    marks = {mark([("k", "x", None)], "k string, a string, b string"), mark([("k", None, "x")], "k string, a string, b string"),
             mark([("k", "x", None)], "k string, a string, c string"), mark([("k", "x", "")], "k string, a string, b string")}
    assert len(marks) == 4
