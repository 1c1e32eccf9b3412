"""Turtle and TriG documents to quads, one document per task.

Turtle cannot be split at arbitrary bytes, so each document is parsed by one
task: ``parse_turtle`` repartitions a ``(doc, text)`` frame by document. The
task reads the text a few lines at a time and hands out quads as it goes, so
its memory depends on the longest statement, not on the document. Documents
too large for one row come in pieces. The parser follows the W3C Turtle 1.1
and TriG grammars:

* ``@prefix``/``@base`` and SPARQL-style ``PREFIX``/``BASE``; relative IRIs
  are resolved against the base (RFC 3986);
* IRIs, prefixed names, ``a``, blank-node labels, ``[]`` and ``[ ... ]``
  property lists, collections ``( ... )``;
* short and long string literals with escapes, language tags, datatypes,
  and integer, decimal, double and boolean shorthands;
* ``;`` and ``,`` object lists; in TriG, graph blocks ``<g> { ... }``,
  ``GRAPH <g> { ... }`` and default-graph blocks ``{ ... }``.

Blank-node labels are made unique per document. A syntax error ends the
document with one error row (``error`` set, quad columns null) that gives
the line and the reason; the statements before it are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.vocab import RDF, RDF_LANGSTRING, RDF_TYPE, XSD, XSD_STRING

DOC_QUAD_SCHEMA = ("doc string, g string, s string, p string, o string, o_kind string, o_datatype string, "
                   "o_lang string, error string")
# Characters of a document read at a time, and quads handed back to Spark at a time.
PART_CHARS = 1 << 16
BATCH_QUADS = 10_000

_PN_CHARS_BASE = (
    "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D"
    "\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\U00010000-\U000EFFFF"
)
_PN_CHARS_U = _PN_CHARS_BASE + "_"
_PN_CHARS = _PN_CHARS_U + r"\-0-9\u00B7\u0300-\u036F\u203F-\u2040"
_PN_PREFIX = f"[{_PN_CHARS_BASE}](?:[{_PN_CHARS}.]*[{_PN_CHARS}])?"
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_PN_LOCAL = (
    f"(?:[{_PN_CHARS_U}:0-9]|{_PLX})(?:(?:[{_PN_CHARS}.:]|{_PLX})*(?:[{_PN_CHARS}:]|{_PLX}))?"
)

_TOKENS = [
    ("WS", r"(?:\s+|#[^\n\r]*)+"),
    ("IRI", r"<[^<>\"{}|^`\\\x00-\x20]*(?:\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8})[^<>\"{}|^`\\\x00-\x20]*)*>"),
    ("STRING_LONG", r'"""[^"\\]*(?:(?:\\.|"(?!""))[^"\\]*)*"""|\'\'\'[^\'\\]*(?:(?:\\.|\'(?!\'\'))[^\'\\]*)*\'\'\''),
    ("STRING", r'"[^"\\\n\r]*(?:\\.[^"\\\n\r]*)*"|\'[^\'\\\n\r]*(?:\\.[^\'\\\n\r]*)*\''),
    ("DIRECTIVE", r"@prefix\b|@base\b"),
    ("LANG", r"@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*"),
    ("DTYPE", r"\^\^"),
    ("BNODE", f"_:(?:[{_PN_CHARS_U}0-9])(?:[{_PN_CHARS}.]*[{_PN_CHARS}])?"),
    ("NUMBER", r"[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+|[0-9]+[eE][+-]?[0-9]+"
               r"|[0-9]*\.[0-9]+|[0-9]+)"),
    ("PNAME", f"(?:{_PN_PREFIX})?:(?:{_PN_LOCAL})?"),
    ("KEYWORD", r"(?i:prefix\b|base\b|graph\b)|true\b|false\b|a\b"),
    ("PUNCT", r"[.;,\[\](){}]"),
]
_MASTER = re.compile("|".join(f"(?P<{name}>{rx})" for name, rx in _TOKENS))
# A token and the space behind it: most text consists of these alone, and one search finds them all.
_SPACE = re.compile(_TOKENS[0][1])
# A predicate with its object and the mark behind it, all in their plainest forms, are taken in one go.
_PLAIN_IRI = r"<[^<>\"{}|^`\\\x00-\x20]*>|[A-Za-z][A-Za-z0-9_\-]*:[A-Za-z0-9_][A-Za-z0-9_\-]*(?=[\s;,])"
_PAIR = (
    rf"({_PLAIN_IRI}|a(?=\s))\s*"
    rf"(?:({_PLAIN_IRI}|(?>{dict(_TOKENS)['BNODE']}))"
    rf"|\"([^\"\\\n\r]*(?:\\.[^\"\\\n\r]*)*)\"(?:@(?!prefix\b|base\b)((?>{dict(_TOKENS)['LANG'][1:]}))|\^\^({_PLAIN_IRI}))?)"
    r"\s*([;,]|\.(?![0-9]))"
)
_ONE, _GAP = "|".join(rx for _, rx in _TOKENS[1:]), r"\s*+(?:#[^\n\r]*+\s*+)*+"
_SPACED = re.compile(f"(?:({_PAIR})|({_ONE}))({_GAP})")
_SINGLE = re.compile(f"({_ONE})({_GAP})")
# Kinds of tokens told by their first character.
_FIRST = {"<": "IRI", '"': "STRING", "'": "STRING", "^": "DTYPE", "_": "BNODE"} | dict.fromkeys(";,[](){}", "PUNCT")
_ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))", re.S)
_LOCAL_ESCAPE = re.compile(r"\\([_~.\-!$&'()*+,;=/?#@%])")


class TurtleError(ValueError):
    pass


_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


def resolve_iri(base: str, ref: str) -> str:
    """``ref`` resolved against ``base`` (RFC 3986); absolute references pass unchanged."""
    if not base or _SCHEME.match(ref):
        return ref
    out = urljoin(base, ref)
    return out + "#" if ref.endswith("#") and not out.endswith("#") else out


def _unescape(text: str) -> str:
    def repl(m: re.Match) -> str:
        if m.group(1) or m.group(2):
            return chr(int(m.group(1) or m.group(2), 16))
        if m.group(3) in _ECHAR:
            return _ECHAR[m.group(3)]
        raise TurtleError(f"bad escape \\{m.group(3)}")
    return _ESCAPE.sub(repl, text) if "\\" in text else text


def whole_lines(pieces: Iterable[str], size: int = PART_CHARS) -> Iterator[str]:
    """The text of ``pieces`` in parts of about ``size`` characters that end with a line break, but for the last."""
    held, length = [], 0
    for piece in pieces:
        for at in range(0, len(piece), size):
            part = piece[at:at + size]
            held.append(part)
            length += len(part)
            if length >= size and "\n" in part:
                head, end, rest = "".join(held).rpartition("\n")
                yield head + end
                held, length = [rest], len(rest)
    if length:
        yield "".join(held)


@lru_cache(1 << 14)
def _kind(token: str) -> str:
    return _MASTER.match(token).lastgroup


def _single_tokens(text: str, line: int) -> list[tuple[str, str, int]]:
    """The tokens of ``text``, which holds nothing but tokens and space between them."""
    out = []
    for token, space in _SINGLE.findall(text):
        out.append((_FIRST.get(token[0]) or _kind(token), token, line))
        line += space.count("\n")
    return out


def _plain_tokens(text: str, line: int) -> tuple[list[tuple], int] | None:
    """The tokens of ``text`` and the line it ends on; None if it has long strings or anything that is no token.

    A plain predicate with its object and the mark behind it come as one
    ``PAIR``, whose value is the tuple of their texts.
    """
    if '"""' in text or "'''" in text:
        return None
    lead = _SPACE.match(text)
    length = lead.end() if lead else 0
    found = _SPACED.findall(text, length)
    out = []
    line += lead.group().count("\n") if lead else 0
    for pair in found:
        whole, token, space = pair[0], pair[7], pair[8]
        length += len(whole) + len(token) + len(space)
        if whole:
            out.append(("PAIR", pair, line))
            if "\n" in whole:
                line += whole.count("\n")
        else:
            out.append((_FIRST.get(token[0]) or _kind(token), token, line))
        if space and space != " ":
            line += space.count("\n")
    return (out, line) if length == len(text) else None


def _tokenize(parts: Iterator[str]) -> Iterator[list[tuple[str, str, int]]]:
    """Lists of tokens, one for each part of the text; of all tokens, only a long string can span several parts."""
    line, match = 1, _MASTER.match
    for text in parts:
        if plain := _plain_tokens(text, line):
            out, line = plain
            yield out
            continue
        out, pos = [], 0
        while pos < len(text):
            m = match(text, pos)
            if not m:
                yield out
                raise TurtleError(f"line {line}: unexpected {text[pos:pos + 20]!r}")
            kind, value = m.lastgroup, m.group()
            if kind == "STRING" and len(value) == 2 and text.startswith(value[0], m.end()):
                # The end of this long string is yet to come; reading twice as far each time keeps this linear.
                ahead, wanted = [], len(text) - pos
                while wanted > 0 and (part := next(parts, "")):
                    ahead.append(part)
                    wanted -= len(part)
                if ahead:
                    text, pos = text[pos:] + "".join(ahead), 0
                    continue
            if kind != "WS":
                out.append((kind, value, line))
            if kind in ("WS", "STRING_LONG"):
                line += value.count("\n")
            pos = m.end()
        yield out
    yield [("EOF", "", line)]


class _Parser:
    def __init__(self, pieces: Iterable[str], base: str, scope: str, trig: bool):
        self.source = _tokenize(whole_lines(pieces))
        self.toks: list[tuple[str, str, int]] = []
        self.i = 0
        self.base = base
        self.prefixes: dict[str, str] = {}
        self.scope = scope
        self.trig = trig
        self.fresh = 0
        self.graph: str | None = None
        self.quads: list[tuple] = []

    def ahead(self, k: int = 0) -> tuple:
        """The token ``k`` places on, or a whole ``PAIR``."""
        while self.i + k >= len(self.toks):
            new = next(self.source, None)
            if new is None:
                return self.toks[-1]
            used = max(self.i - 1, 0)  # the last token taken can still be put back
            self.toks = self.toks[used:] + new
            self.i -= used
        return self.toks[self.i + k]

    def peek(self, k: int = 0) -> tuple[str, str, int]:
        tok = self.ahead(k)
        if tok[0] == "PAIR":
            at = self.i + k
            self.toks[at:at + 1] = _single_tokens(tok[1][0], tok[2])
            return self.toks[at]
        return tok

    def next(self) -> tuple[str, str, int]:
        tok = self.peek()
        self.i += 1
        return tok

    def fail(self, msg: str):
        raise TurtleError(f"line {self.peek()[2]}: {msg}")

    def expect(self, value: str) -> None:
        kind, v, _ = self.next()
        if v != value:
            self.i -= 1
            self.fail(f"expected {value!r}, found {v!r}")

    def bnode(self, label: str | None = None) -> str:
        if label is None:
            self.fresh += 1
            label = f"g{self.fresh}"
        return f"_:{label}_{self.scope}"

    def iri(self, tok: tuple[str, str, int]) -> str:
        kind, value, _ = tok
        if kind == "IRI":
            return resolve_iri(self.base, _unescape(value[1:-1]))
        prefix, _, local = value.partition(":")
        if prefix not in self.prefixes:
            self.fail(f"undefined prefix {prefix!r}")
        local = _LOCAL_ESCAPE.sub(r"\1", local)
        return self.prefixes[prefix] + local

    def emit(self, s: str, p: str, o: tuple[str, str, str, str]) -> None:
        self.quads.append((self.graph, s, p, *o, None))

    def statements(self) -> Iterator[None]:
        """Parse the document, pausing after each statement or run of plain ones."""
        self.plain_statements()
        while self.peek()[0] != "EOF":
            yield from self.statement()
            self.plain_statements()

    def directive(self) -> bool:
        kind, value, _ = self.peek()
        low = value.lower()
        if kind not in ("KEYWORD", "DIRECTIVE") or low not in ("@prefix", "@base", "prefix", "base"):
            return False
        self.next()
        if low.endswith("prefix"):
            kind, name, _ = self.next()
            if kind != "PNAME" or not name.endswith(":"):
                self.fail("expected a prefix name")
            tok = self.next()
            if tok[0] != "IRI":
                self.fail("expected an IRI")
            self.prefixes[name[:-1]] = self.iri(tok)
        else:
            tok = self.next()
            if tok[0] != "IRI":
                self.fail("expected an IRI")
            self.base = self.iri(tok)
        if value.startswith("@"):
            self.expect(".")
        return True

    def statement(self) -> Iterator[None]:
        if self.directive():
            return
        kind, value, _ = self.peek()
        if self.trig:
            if kind == "KEYWORD" and value.lower() == "graph":
                self.next()
                yield from self.graph_block(self.label())
                return
            if value == "{":
                yield from self.graph_block(None)
                return
            if kind in ("IRI", "PNAME", "BNODE") and self.ahead(1)[1] == "{":
                yield from self.graph_block(self.label())
                return
        self.triples()
        self.expect(".")
        yield

    def label(self) -> str:
        tok = self.next()
        if tok[0] == "BNODE":
            return self.bnode(tok[1][2:])
        if tok[0] in ("IRI", "PNAME"):
            return self.iri(tok)
        if tok[1] == "[" and self.peek()[1] == "]":
            self.next()
            return self.bnode()
        self.i -= 1
        self.fail("expected a graph name")

    def graph_block(self, graph: str | None) -> Iterator[None]:
        outer, self.graph = self.graph, graph
        self.expect("{")
        self.plain_statements()
        while self.peek()[1] != "}":
            if self.peek()[0] == "EOF":
                self.fail("unclosed graph block")
            self.triples()
            if self.peek()[1] == ".":
                self.next()
            elif self.peek()[1] != "}":
                self.fail("expected '.' or '}'")
            yield
            self.plain_statements()
        self.next()
        self.graph = outer

    def triples(self) -> None:
        if self.peek()[1] == "[":
            subject = self.blank_property_list()
            if self.peek()[1] in (".", "}"):
                return
        else:
            subject = self.subject()
        self.predicate_object_list(subject)

    def subject(self) -> str:
        tok = self.next()
        if tok[0] in ("IRI", "PNAME"):
            return self.iri(tok)
        if tok[0] == "BNODE":
            return self.bnode(tok[1][2:])
        if tok[1] == "(":
            self.i -= 1
            return self.collection()
        self.i -= 1
        self.fail(f"unexpected {tok[1]!r} as subject")

    def plain_iri(self, value: str) -> str | None:
        """The IRI of a term without escapes; None if its prefix is undefined."""
        if value[0] == "<":
            return resolve_iri(self.base, value[1:-1]) if self.base else value[1:-1]
        prefix, _, local = value.partition(":")
        return self.prefixes[prefix] + local if prefix in self.prefixes else None

    def pair_quad(self, subject: str, pair: tuple[str, ...]) -> tuple | None:
        """The quad of a plain pair; None if it has an error, which token by token gets its message and line."""
        _, verb, resource, text, lang, datatype, _, _, _ = pair
        pred = RDF_TYPE if verb == "a" else self.plain_iri(verb)
        if resource:
            value = self.bnode(resource[2:]) if resource[0] == "_" else self.plain_iri(resource)
            if pred is None or value is None:
                return None
            return (self.graph, subject, pred, value, "bnode" if value.startswith("_:") else "iri", "", "", None)
        dtype = RDF_LANGSTRING if lang else self.plain_iri(datatype) if datatype else XSD_STRING
        if pred is None or dtype is None:
            return None
        if "\\" in text:
            try:
                text = _unescape(text)
            except TurtleError:
                return None
        return (self.graph, subject, pred, text, "literal", dtype, lang.lower(), None)

    def plain_statements(self) -> None:
        """Take the statements that come next, while they are a subject with plain pairs and read to their end."""
        toks, at, size = self.toks, self.i, len(self.toks)
        while at + 1 < size and toks[at + 1][0] == "PAIR" and toks[at][0] in ("IRI", "PNAME", "BNODE"):
            kind, value, _ = toks[at]
            if kind == "PNAME" and value.partition(":")[0] not in self.prefixes:
                break
            subject = self.bnode(value[2:]) if kind == "BNODE" else self.iri(toks[at])
            quads, mark, end = [], ";", at + 1
            while mark == ";" and end < size and toks[end][0] == "PAIR" and (quad := self.pair_quad(subject, toks[end][1])):
                quads.append(quad)
                mark = toks[end][1][6]
                end += 1
            if mark != ".":
                break
            self.quads += quads
            at = end
        self.i = at

    def pairs(self, subject: str) -> str | None:
        """Take the plain pairs that come next; the predicate of the last one, whose mark is then the next token."""
        while (tok := self.ahead())[0] == "PAIR" and (quad := self.pair_quad(subject, tok[1])):
            self.quads.append(quad)
            self.i += 1
            mark = tok[1][6]
            if mark != ";" or self.ahead()[0] != "PAIR":
                self.i -= 1
                self.toks[self.i] = ("PUNCT", mark, tok[2] + tok[1][0].count("\n"))
                return quad[2]
        return None

    def predicate_object_list(self, subject: str) -> None:
        while True:
            pred = self.pairs(subject)
            if pred is None:
                tok = self.next()
                if tok[0] == "KEYWORD" and tok[1] == "a":
                    pred = RDF_TYPE
                elif tok[0] in ("IRI", "PNAME"):
                    pred = self.iri(tok)
                else:
                    self.i -= 1
                    self.fail(f"unexpected {tok[1]!r} as predicate")
                self.emit(subject, pred, self.object())
            while self.peek()[1] == ",":
                self.next()
                self.emit(subject, pred, self.object())
            if self.ahead()[1] != ";":
                return
            while self.ahead()[1] == ";":
                self.next()
            if self.ahead()[0] == "PAIR":
                continue
            if self.peek()[1] in (".", "]", "}") or self.peek()[0] == "EOF":
                return

    def blank_property_list(self) -> str:
        self.expect("[")
        node = self.bnode()
        if self.peek()[1] != "]":
            self.predicate_object_list(node)
        self.expect("]")
        return node

    def collection(self) -> str:
        self.expect("(")
        items = []
        while self.peek()[1] != ")":
            if self.peek()[0] == "EOF":
                self.fail("unclosed collection")
            items.append(self.object())
        self.next()
        if not items:
            return RDF + "nil"
        head = self.bnode()
        node = head
        for k, item in enumerate(items):
            self.emit(node, RDF + "first", item)
            rest = self.bnode() if k + 1 < len(items) else RDF + "nil"
            self.emit(node, RDF + "rest", _resource(rest))
            node = rest
        return head

    def object(self) -> tuple[str, str, str, str]:
        kind, value, _ = self.peek()
        if kind in ("IRI", "PNAME"):
            self.next()
            return _resource(self.iri((kind, value, 0)))
        if kind == "BNODE":
            self.next()
            return _resource(self.bnode(value[2:]))
        if value == "[":
            return _resource(self.blank_property_list())
        if value == "(":
            return _resource(self.collection())
        if kind in ("STRING", "STRING_LONG"):
            self.next()
            quote = 3 if kind == "STRING_LONG" else 1
            text = _unescape(value[quote:-quote])
            if self.peek()[0] == "LANG":
                return (text, "literal", RDF_LANGSTRING, self.next()[1][1:].lower())
            if self.peek()[0] == "DTYPE":
                self.next()
                tok = self.next()
                if tok[0] not in ("IRI", "PNAME"):
                    self.fail("expected a datatype IRI")
                return (text, "literal", self.iri(tok), "")
            return (text, "literal", XSD_STRING, "")
        if kind == "NUMBER":
            self.next()
            dtype = "double" if "e" in value.lower() else "decimal" if "." in value else "integer"
            return (value, "literal", XSD + dtype, "")
        if kind == "KEYWORD" and value in ("true", "false"):
            self.next()
            return (value, "literal", XSD + "boolean", "")
        self.fail(f"unexpected {value!r} as object")


def _resource(value: str) -> tuple[str, str, str, str]:
    return (value, "bnode" if value.startswith("_:") else "iri", "", "")


def parse_pieces(doc: str, pieces: Iterable[str], base: str | None = None,
                 trig: bool | None = None) -> Iterator[list[tuple]]:
    """The rows of :func:`parse_document` in lists, for a document whose text comes in pieces."""
    scope = hashlib.md5(doc.encode()).hexdigest()[:16]
    is_trig = doc.lower().endswith(".trig") if trig is None else trig
    parser = _Parser(pieces, base or "", scope, is_trig)
    try:
        for _ in parser.statements():
            if len(parser.quads) >= BATCH_QUADS:
                yield parser.quads
                parser.quads = []
    except (TurtleError, RecursionError) as exc:
        parser.quads.append((None,) * 7 + (str(exc),))
    yield parser.quads


def parse_document(doc: str, text: str, base: str | None = None, trig: bool | None = None) -> list[tuple]:
    """Quads ``(g, s, p, o, o_kind, o_datatype, o_lang, error)`` of one document.

    ``trig`` defaults to the document name ending in ``.trig``; ``g`` is
    None for triples outside a graph block.
    """
    return [row for rows in parse_pieces(doc, [text], base, trig) for row in rows]


def parse_documents(docs: DataFrame, parse: Callable[[str, Iterable[str]], Iterator[list[tuple]]]) -> DataFrame:
    """The rows that ``parse`` gives for each document of ``docs``, one task per document.

    Each row of ``(doc, text)`` is a document. With a column ``part``, the
    rows of a ``doc`` are the pieces of one document in the order of ``part``.
    """
    split = "part" in docs.columns
    names = [field.split()[0] for field in DOC_QUAD_SCHEMA.split(", ")]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        row = count()
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                yield doc, 0 if split else next(row), text or ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (doc, _), pieces in groupby(texts(batches), key=itemgetter(0, 1)):
            for rows in parse(doc, map(itemgetter(2), pieces)):
                if rows:
                    columns = [[doc] * len(rows), *zip(*rows)]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in columns], names)

    dealt = docs.repartition(F.col("doc"))
    if split:
        dealt = dealt.sortWithinPartitions("doc", "part")
    return dealt.select("doc", "text").mapInArrow(run, DOC_QUAD_SCHEMA)


def parse_turtle(docs: DataFrame, base: str | None = None) -> DataFrame:
    """Quads and error rows of Turtle or TriG documents, given as in :func:`parse_documents`.

    ``.trig`` documents may hold graph blocks; ``g`` is null elsewhere.
    """
    return parse_documents(docs, lambda doc, pieces: parse_pieces(doc, pieces, base))
