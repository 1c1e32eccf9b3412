"""Tables whose parts are replaced as a whole, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadframe import parts

SCHEMA = "k string, v bigint"


@pytest.mark.parametrize("own_folders", [True, False])
def test_readers_see_whole_replacements_only(spark, tmp_path, monkeypatch, own_folders):
    table = str(tmp_path / "table")
    rows = lambda *values: spark.createDataFrame(values, SCHEMA)
    held = lambda: sorted(tuple(r) for r in parts.read_parts(spark, table, SCHEMA, "k", own_folders).collect())
    put = lambda new, named: parts.replace_parts(new, named, table, "k", own_folders)
    assert held() == []
    first = rows(("a/1", 1), ("a/1", 2), ("007", 3), ("c", 4))
    put(first, first)
    assert held() == [("007", 3), ("a/1", 1), ("a/1", 2), ("c", 4)]

    put(rows(("a/1", 9)), rows(("a/1", 0), ("c", 0)))
    assert held() == [("007", 3), ("a/1", 9)], "a part replaced by no rows is empty"

    files = {path for path in (tmp_path / "table").rglob("*.parquet")}
    monkeypatch.setattr(parts, "current_parts", lambda *_: spark.createDataFrame([("x", "y")], "part string, load string").select(F.raise_error(F.lit("stopped")).alias("part"), "load"))
    with pytest.raises(Exception, match="stopped"):
        put(rows(("007", 5)), rows(("007", 0)))
    monkeypatch.undo()
    assert held() == [("007", 3), ("a/1", 9)], "a stopped write is never seen"
    put(rows(("d", 6)), rows(("d", 0)))
    assert held() == [("007", 3), ("a/1", 9), ("d", 6)]
    assert files <= {path for path in (tmp_path / "table").rglob("*.parquet")}
    assert len(parts.folders_in_use(spark, table)) == 3
