"""File sources and document parsers on small files and documents written here.

All names, IRIs and file contents are made up for the tests.
"""

from __future__ import annotations

import bz2
import gzip
import hashlib
import io
import lzma
import os
import tarfile
import zipfile
import zlib

import pandas as pd
from quadframe.sources import config, rdfxml, turtle

LINES = ["<http://x/a> <http://x/p> \"1\" .", "", "<http://x/b> <http://x/p> \"2\" .", "# last"]


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _bgzf(text: bytes, cuts: list[int]) -> bytes:
    """``text`` as bgzf blocks ending at ``cuts``, then the empty end-of-file block."""
    out, last = [], 0
    for cut in [*cuts, len(text), len(text)]:
        piece = text[last:cut]
        last = cut
        packer = zlib.compressobj(6, zlib.DEFLATED, -15)
        body = packer.compress(piece) + packer.flush()
        size = 18 + len(body) + 8
        head = b"\x1f\x8b\x08\x04" + b"\x00" * 4 + b"\x00\xff" + b"\x06\x00BC\x02\x00" + (size - 1).to_bytes(2, "little")
        out.append(head + body + zlib.crc32(piece).to_bytes(4, "little") + len(piece).to_bytes(4, "little"))
    return b"".join(out)


TTL = """@prefix ex: <http://example.org/> .
@base <http://example.org/base/> .
ex:s a ex:C ; ex:p "x"@EN, 'y', 5, -1.5, 2E3, false ;
  ex:q [ ex:r <rel#> ] ; ex:l ( ex:one "two" ) .
_:b ex:p \"\"\"multi
line\"\"\" .
"""


def test_turtle_hand_cases():
    rows = turtle.parse_document("doc.ttl", TTL)
    assert all(r[-1] is None for r in rows)
    objs = {(r[3], r[4], r[5], r[6]) for r in rows if r[2] == "http://example.org/p"}
    xsd = "http://www.w3.org/2001/XMLSchema#"
    assert objs >= {("x", "literal", "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", "en"),
                    ("y", "literal", xsd + "string", ""), ("5", "literal", xsd + "integer", ""),
                    ("-1.5", "literal", xsd + "decimal", ""), ("2E3", "literal", xsd + "double", ""),
                    ("false", "literal", xsd + "boolean", ""), ("multi\nline", "literal", xsd + "string", "")}
    assert ("http://example.org/base/rel#", "iri") in {(r[3], r[4]) for r in rows}
    firsts = [r for r in rows if r[2].endswith("#first")]
    assert len(firsts) == 2
    bad = turtle.parse_document("bad.ttl", "@prefix ex: <http://e/> .\nex:a ex:b ex:c .\nex:a nope:b ex:c .\n")
    assert bad[0][1] == "http://e/a" and bad[-1][-1].startswith("line 3")


def test_trig_graph_blocks(spark):
    doc = "@prefix ex: <http://e/> .\nex:g { ex:a ex:b ex:c }\nGRAPH ex:h { ex:a ex:b ex:d . }\nex:x ex:y ex:z .\n"
    out = turtle.parse_turtle(spark.createDataFrame([("a.trig", doc)], "doc string, text string")).collect()
    assert {(r.g, r.o) for r in out} == {("http://e/g", "http://e/c"), ("http://e/h", "http://e/d"),
                                         (None, "http://e/z")}


RDFXML = """<?xml version="1.0"?>
<!DOCTYPE rdf:RDF [<!ENTITY ex "http://example.org/">]>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:ex="http://example.org/"
         xml:base="http://example.org/base/">
  <ex:Thing rdf:about="&ex;t" ex:label="plain">
    <ex:link rdf:resource="other"/>
    <ex:n rdf:datatype="http://www.w3.org/2001/XMLSchema#integer">7</ex:n>
    <ex:name xml:lang="DE">Name</ex:name>
    <ex:nested><rdf:Description rdf:nodeID="n1"><ex:v>inner</ex:v></rdf:Description></ex:nested>
    <ex:list rdf:parseType="Collection"><rdf:Description rdf:about="&ex;i1"/></ex:list>
  </ex:Thing>
</rdf:RDF>"""


def test_rdfxml_hand_cases():
    rows = rdfxml.parse_document("d.rdf", RDFXML)
    assert all(r[-1] is None for r in rows)
    got = {(r[1], r[2], r[3], r[4]) for r in rows}
    t = "http://example.org/t"
    assert (t, "http://www.w3.org/1999/02/22-rdf-syntax-ns#type", "http://example.org/Thing", "iri") in got
    assert (t, "http://example.org/label", "plain", "literal") in got
    assert (t, "http://example.org/link", "http://example.org/base/other", "iri") in got
    assert (t, "http://example.org/n", "7", "literal") in got
    assert any(r[2] == "http://example.org/name" and r[6] == "de" for r in rows)
    assert any(r[2] == "http://example.org/v" and r[1].startswith("_:n1_") for r in rows)
    assert any(r[2].endswith("#first") and r[3] == "http://example.org/i1" for r in rows)


def test_rdfxml_refuses_external_entities():
    # A made-up document that tries to pull in a local file.
    doc = '<!DOCTYPE r [<!ENTITY x SYSTEM "file:///etc/passwd">]><r>&x;</r>'
    rows = rdfxml.parse_document("evil.rdf", doc)
    assert len(rows) == 1 and "external" in rows[0][-1]


def test_graph_map_files_keep_row_order(spark, tmp_path):
    _write(tmp_path / "datasets" / "alpha" / "graph.tsv",
           b"pattern\tgraph\nrdf/latest/*.ttl\thttp://g/rdf\n\nmesh/*.nt.gz\thttp://g/mesh\r\nonly-pattern\t\n")
    _write(tmp_path / "datasets" / "beta" / "graph.tsv", b"graph\tpattern\nhttp://g/b\tb/**/*.nt\n")
    rows = config.read_graph_map(spark, [str(tmp_path / "datasets" / "alpha" / "graph.tsv"),
                                         str(tmp_path / "datasets" / "beta" / "graph.tsv")]).collect()
    got = sorted((r.dataset, r.row_pos, r.pattern, r.graph) for r in rows)
    assert got == [("alpha", 0, "rdf/latest/*.ttl", "http://g/rdf"), ("alpha", 1, "mesh/*.nt.gz", "http://g/mesh"),
                   ("alpha", 2, "only-pattern", None), ("beta", 0, "b/**/*.nt", "http://g/b")]
    assert len(rows) == 4


def test_turtle_grammar_corners():
    doc = ("@prefix : <http://e/> .\n"
           "[ :p :o ] :q :r .\n"
           ":s :p :a.b , :123 , :esc\\-aped ; :n -5, +1.0e-3 ; .\n"
           ":s :p '''long 'single' quotes''' .\n"
           "<http://e/u\\u00e9> :p \"x\\u00e9\\n\" .\n")
    rows = turtle.parse_document("c.ttl", doc)
    assert all(r[-1] is None for r in rows)
    objs = {r[3] for r in rows if r[1] == "http://e/s"}
    assert {"http://e/a.b", "http://e/123", "http://e/esc-aped", "-5", "+1.0e-3", "long 'single' quotes"} <= objs
    assert any(r[1] == "http://e/ué" and r[3] == "xé\n" for r in rows)
    bnode_subjects = {r[1] for r in rows if r[2] in ("http://e/p", "http://e/q") and r[1].startswith("_:")}
    assert len(bnode_subjects) == 1
    bad = turtle.parse_document("bad.ttl", "@prefix : <http://e/> .\n:s :p a .\n")
    assert bad[-1][-1] is not None


def test_file_rows_are_spread_over_tasks(spark):
    from quadframe.session import spread

    def _task_ids(batches):
        from pyspark import TaskContext
        for batch in batches:
            yield batch.assign(task=TaskContext.get().partitionId())

    rows = spark.createDataFrame([("root", f"d/f{i}.nt") for i in range(40)], "root string, path string")
    tasks = spread(rows, "root", "path").mapInPandas(_task_ids, "root string, path string, task int")
    assert tasks.count() == 40
    assert tasks.select("task").distinct().count() > 4


def test_documents_in_pieces_are_read_as_one(spark):
    """Pieces may end anywhere, even in a long string or a tag; only whole rows without ``part`` are documents."""
    ttl = "@prefix ex: <http://e/> .\n" + "".join(
        f'ex:s{i} ex:p """a "quote"\n{i}""" , \'\', 1.5e3 , ex:o. # note\n' for i in range(40))
    rdf = RDFXML
    for name, text, module in (("d.ttl", ttl, turtle), ("d.ttl", ttl + "ex:a ex:b .\n", turtle),
                               ("d.rdf", rdf, rdfxml), ("d.rdf", rdf[:-9], rdfxml)):
        pieces = [(name, i, text[i:i + 7]) for i in range(0, len(text), 7)]
        parse = turtle.parse_turtle if module is turtle else rdfxml.parse_rdfxml
        got = parse(spark.createDataFrame(pieces, "doc string, part int, text string").orderBy("text")).collect()
        assert [tuple(r)[1:] for r in got] == module.parse_document(name, text)


def test_quads_are_handed_out_before_the_document_ends():
    read = []

    def pieces():
        for i in range(100_000):
            read.append(i)
            yield f"<http://e/{i}> <http://e/p> <http://e/o> .\n"

    first = next(turtle.parse_pieces("d.ttl", pieces()))
    assert len(first) < 20_000 and len(read) < 20_000


def test_rdfxml_is_read_a_few_lines_at_a_time():
    read = []

    def parts():
        yield f'<rdf:RDF xmlns:rdf="{rdfxml.RDF}">\n'
        for i in range(1_000):
            read.append(i)
            yield '<rdf:Description rdf:about="http://e/s"/>\n'
        yield "</rdf:RDF>"

    steps = rdfxml._Reader("x", "").document(parts())
    next(steps)
    assert len(read) < 100 and len(list(steps)) == 999


def test_plain_turtle_is_read_a_pair_at_a_time():
    """Predicates with plain objects are one match each; with comments in between they are read token by token."""
    terms = ["<s>", "a", "<C>", ";\n", "ex:p", '"x\\n"@EN', ";", "<q>", "_:b.c", ".\n", "_:b.c", "<q>", '"1"^^<t>', ",", "ex:o", "."]
    tokens, line = turtle._plain_tokens(" ".join(terms), 1)
    assert [kind for kind, _, _ in tokens] == ["IRI", "PAIR", "PAIR", "PAIR", "BNODE", "PAIR", "PNAME", "PUNCT"]
    assert line == 3
    head = "@prefix ex: <http://e/> .\n@base <http://b/> .\n"
    plain = turtle.parse_document("d.ttl", head + " ".join(terms))
    assert len(plain) == 5 and plain[1][3:] == ("x\n", "literal", turtle.RDF_LANGSTRING, "en", None)
    assert plain == turtle.parse_document("d.ttl", head + " # <x> a <y> .\n".join(terms))
    bad = turtle.parse_document("d.ttl", head + "<s> a <C> ;\n <p> no:x .")
    assert len(bad) == 2 and bad[1][-1] == "line 4: undefined prefix 'no'"
