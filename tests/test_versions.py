"""Version resolution over listing entries, checked against a plain Python selection.

The entries come from the Spark listing parsers; the choice of one entry per
page is redone here with Python's own sorting, one rule per sort order.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from conftest import data_root
from quadframe import jobs
from quadframe.sources.listings import all_entries


def _date(text):
    for fmt, shape in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y%m%d", r"\d{8}")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _dotted(text):
    parts = [int(x) for x in re.findall(r"\d+", text)]
    while parts and parts[-1] == 0:
        parts.pop()
    return parts


RULES = {
    "resolve_version_alphabetical": (r"^(\d{8})$", "directory", lambda v: v),
    "resolve_version_numerical": (r"^(\d{1,4})$", "directory", int),
    "resolve_version_datetime": (r"^(\d{4}-?\d{2}-?\d{2})", None, _date),
    "resolve_version_dotted": (r"^v?(\d+(?:\.\d+)+(?:-[0-9A-Za-z]+)?)$", "directory", _dotted),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(RULES))
def test_matches_python_choice(spark, name, folder):
    root = str(data_root() / folder)
    pattern, kind, key = RULES[name]
    listings = spark.read.parquet(f"{root}/remote_listings.parquet")
    best = {}
    for e in all_entries(listings).collect():
        if kind is not None and e.type != kind:
            continue
        m = re.search(pattern, e.basename)
        if not m or not m.group(1):
            continue
        k = key(m.group(1))
        if k is None:
            continue
        page = (e.url, e.fetched_at)
        cur = best.get(page)
        if cur is None or k > cur[0] or (k == cur[0] and e.pos < cur[1]):
            best[page] = (k, e.pos, m.group(1), e.basename)
    got = {(r.url, r.fetched_at): (r.version, r.basename) for r in getattr(jobs, name)(spark, root).collect()}
    pages = {(r.url, r.fetched_at) for r in listings.select("url", "fetched_at").distinct().collect()}
    assert set(got) == pages
    want = {p: (best[p][2], best[p][3]) if p in best else (None, None) for p in pages}
    assert got == want
