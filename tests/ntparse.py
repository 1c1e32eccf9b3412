"""A small line-by-line N-Triples / N-Quads reader written directly from the W3C grammar.

It serves as an independent check of the Spark parser: it walks each line
with a cursor instead of one regular expression.
"""

from __future__ import annotations

import re

XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
RDF_LANGSTRING = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"
ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
IRI_FORBIDDEN = set('<>"{}|^`\\') | {chr(c) for c in range(0x21)}
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.\-]*:")
LANG = re.compile(r"[a-zA-Z]+(-[a-zA-Z0-9]+)*")


class Bad(Exception):
    pass


def _skip_ws(s, i):
    while i < len(s) and s[i] in " \t":
        i += 1
    return i


def _uchar(s, i):
    n = 4 if s[i] == "u" else 8
    h = s[i + 1:i + 1 + n]
    if len(h) != n or not all(c in "0123456789abcdefABCDEF" for c in h):
        raise Bad("uchar")
    return chr(int(h, 16)), i + 1 + n


def _iri(s, i):
    assert s[i] == "<"
    i += 1
    out = []
    while True:
        if i >= len(s):
            raise Bad("iri")
        c = s[i]
        if c == ">":
            break
        if c == "\\":
            if i + 1 >= len(s) or s[i + 1] not in "uU":
                raise Bad("iri escape")
            ch, i = _uchar(s, i + 1)
            out.append(ch)
            continue
        if c in IRI_FORBIDDEN:
            raise Bad("iri char")
        out.append(c)
        i += 1
    iri = "".join(out)
    if not SCHEME.match(iri):
        raise Bad("relative")
    return iri, i + 1


def _pn(c, first=False):
    if c.isalpha() or c.isdigit() or c == "_":
        return True
    if first:
        return False
    return c in "-·" or "̀" <= c <= "ͯ" or c in "‿⁀"


def _bnode(s, i):
    assert s.startswith("_:", i)
    j = i + 2
    if j >= len(s) or not _pn(s[j], True):
        raise Bad("bnode")
    j += 1
    while j < len(s) and (_pn(s[j]) or s[j] == "."):
        j += 1
    while s[j - 1] == ".":
        j -= 1
    return s[i:j], j


def _literal(s, i):
    i += 1
    out = []
    while True:
        if i >= len(s):
            raise Bad("unclosed")
        c = s[i]
        if c == '"':
            i += 1
            break
        if c in "\n\r":
            raise Bad("newline")
        if c == "\\":
            if i + 1 >= len(s):
                raise Bad("escape")
            e = s[i + 1]
            if e in ECHAR:
                out.append(ECHAR[e])
                i += 2
            elif e in "uU":
                ch, i = _uchar(s, i + 1)
                out.append(ch)
            else:
                raise Bad("escape")
            continue
        out.append(c)
        i += 1
    text = "".join(out)
    if s.startswith("@", i):
        m = LANG.match(s, i + 1)
        if not m:
            raise Bad("lang")
        return (text, "literal", RDF_LANGSTRING, m.group(0).lower()), m.end()
    if s.startswith("^^", i):
        if not s.startswith("<", i + 2):
            raise Bad("datatype")
        dt, i = _iri(s, i + 2)
        return (text, "literal", dt, ""), i
    return (text, "literal", XSD_STRING, ""), i


def _resource(s, i):
    if s.startswith("<", i):
        v, i = _iri(s, i)
        return (v, "iri"), i
    if s.startswith("_:", i):
        v, i = _bnode(s, i)
        return (v, "bnode"), i
    raise Bad("term")


def parse_line(line):
    """('statement', (g, s, p, o, o_kind, o_datatype, o_lang)), ('blank', None) or ('error', None)."""
    stripped = line.strip(" \t\r")
    if stripped == "" or stripped.startswith("#"):
        return "blank", None
    try:
        i = _skip_ws(line, 0)
        (subj, _), i = _resource(line, i)
        i = _skip_ws(line, i)
        if not line.startswith("<", i):
            raise Bad("predicate")
        pred, i = _iri(line, i)
        i = _skip_ws(line, i)
        if line.startswith('"', i):
            obj, i = _literal(line, i)
        else:
            (o, kind), i = _resource(line, i)
            obj = (o, kind, "", "")
        i = _skip_ws(line, i)
        graph = None
        if i < len(line) and line[i] in "<_":
            (graph, _), i = _resource(line, i)
            i = _skip_ws(line, i)
        if i >= len(line) or line[i] != ".":
            raise Bad("dot")
        i = _skip_ws(line, i + 1)
        rest = line[i:]
        if rest not in ("", "\r") and not rest.startswith("#"):
            raise Bad("trailing")
        return "statement", (graph, subj, pred) + obj
    except (Bad, IndexError):
        return "error", None
