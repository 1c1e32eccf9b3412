"""HTML index pages against Python's HTML parser and RFC 3986 resolution."""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pytest

from conftest import data_root
from quadframe import jobs


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v)
                    break


def _entries(url, body):
    parser = _Links()
    parser.feed(body)
    page = urlsplit(url)
    out = []
    for href in parser.hrefs:
        target = urljoin(url, href)
        t = urlsplit(target)
        if t.hostname != page.hostname or not t.path.startswith(page.path) or len(t.path) <= len(page.path):
            continue
        rest = t.path[len(page.path):]
        first = rest.split("/", 1)[0]
        if not first:
            continue
        kind = "directory" if rest[len(first):].startswith("/") else "file"
        base = [s for s in t.path.split("/") if s][-1]
        out.append((target, base, kind))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_index_entries_match_python_parser(spark, folder):
    root = str(data_root() / folder)
    pages = spark.read.parquet(f"{root}/remote_listings.parquet").filter("kind = 'html'").distinct().collect()
    want = set()
    for p in pages:
        for pos, (target, base, kind) in enumerate(_entries(p.url, p.body or ""), start=1):
            want.add((p.url, p.fetched_at, pos, target, base, kind))
    got = {tuple(r) for r in jobs.index_entries(spark, root).collect()}
    assert got == want


def _fold(path):
    out = []
    for seg in path.split("/"):
        if seg == ".":
            continue
        if seg == "..":
            if len(out) > 1:
                out.pop()
            continue
        out.append(seg)
    return "/".join(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_graph_map_paths_fold_dot_segments(spark, folder):
    root = str(data_root() / folder)
    rows = spark.read.parquet(f"{root}/graph_map.parquet").dropDuplicates(["dataset", "row_pos"]).collect()
    want = {(r.dataset, r.row_pos, r.graph, r.pattern if r.pattern.startswith("/") else
             _fold(f"/data/datasets/{r.dataset}/{r.pattern}")) for r in rows if r.pattern is not None}
    got = {tuple(r) for r in jobs.graph_map_resolve(spark, root).collect()}
    assert got == want
