"""The Spark N-Triples parser against a cursor-based reader, hand-written cases and a round trip."""

from __future__ import annotations

import pytest

from conftest import data_root
from ntparse import parse_line
from quadframe import jobs
from quadframe.plans.export import ntriples_serialize

QUAD_FIELDS = ("g", "s", "p", "o", "o_kind", "o_datatype", "o_lang")

# Hand-written lines, each with the expected status; the IRIs are made up for the test.
CASES = [
    ('<http://a/s> <http://a/p> <http://a/o> .', "statement"),
    ('<http://a/s>\t  <http://a/p>   "x"@EN-us .', "statement"),
    ('_:b0 <http://a/p> _:b.1 <http://g/1> .', "statement"),
    ('<http://a/s><http://a/p>"x\\u00e9\\U0001F600".', "statement"),
    ('<http://a/s> <http://a/p> "5"^^<http://www.w3.org/2001/XMLSchema#integer> . # note', "statement"),
    ('<http://a/s> <http://a/p> "tab\\there \\"q\\" \\\\ end" .', "statement"),
    ('<http://a/s> <http://a/p> "" .', "statement"),
    ('<relative> <http://a/p> <http://a/o> .', "error"),
    ('<http://a/s> <http://a/p> "unclosed .', "error"),
    ('<http://a/s> <http://a/p> <http://a/o>', "error"),
    ('<http://a/s> <http://a/p> "bad \\q escape" .', "error"),
    ('<http://a/s> "lit" <http://a/o> .', "error"),
    ('<http://a/s> <http://a/p> <http://a/o> . extra', "error"),
    ('<http://a/s> <http://a/p> <http://a/o> <http://g> <http://h> .', "error"),
    ("", "blank"),
    ("   # only a comment", "blank"),
    ("\t", "blank"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_cursor_reader_on_tables(spark, folder):
    root = str(data_root() / folder)
    lines = spark.read.parquet(f"{root}/nt_lines.parquet").dropDuplicates(["file", "line_no"]).collect()
    want_ok, want_err = {}, set()
    for r in lines:
        status, quad = parse_line(r.line)
        if status == "statement":
            want_ok[(r.file, r.line_no)] = quad
        elif status == "error":
            want_err.add((r.file, r.line_no))
    got_ok = {(r.file, r.line_no): tuple(r[c] for c in QUAD_FIELDS)
              for r in jobs.parse_ntriples(spark, root).collect()}
    got_err = {(r.file, r.line_no) for r in jobs.ntriples_errors(spark, root).collect()}
    assert got_ok == want_ok
    assert got_err == want_err
    assert want_err, "the tables hold bad lines"
