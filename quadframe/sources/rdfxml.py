"""RDF/XML documents to quads, one document per task.

The XML is read with the standard library's expat-based parser, which never
fetches external entities; a document that declares one (``SYSTEM`` or
``PUBLIC``) is rejected before parsing, so nothing outside the document is
ever read. Internal entities, often used to abbreviate namespaces, work.

Supported, after the W3C RDF 1.1 XML Syntax: ``rdf:RDF`` or a single node
element as the root; ``rdf:Description`` and typed node elements;
``rdf:about``, ``rdf:ID`` and ``rdf:nodeID``; property attributes;
property elements with ``rdf:resource``, ``rdf:nodeID``, ``rdf:datatype``,
``xml:lang``, nested node elements, ``rdf:parseType`` ``Resource``,
``Literal`` and ``Collection``; ``rdf:li``; ``xml:base``. A document that
is not well-formed, or breaks one of these rules, gives one error row.
Blank nodes are made unique per document.

A document is read a few lines at a time, and every node below the root is
dropped once its quads are known. The quads wait in a temporary file until the
document has proved sound, so memory depends on the largest node alone.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from quadframe.sources.turtle import BATCH_QUADS, parse_documents, resolve_iri, whole_lines
from quadframe.vocab import RDF, RDF_LANGSTRING, RDF_TYPE, XSD_STRING

XML_NS = "http://www.w3.org/XML/1998/namespace"
_ABOUT, _ID, _NODE_ID, _RESOURCE, _DATATYPE, _PARSE_TYPE = (
    f"{{{RDF}}}{x}" for x in ("about", "ID", "nodeID", "resource", "datatype", "parseType"))
_BASE, _LANG = f"{{{XML_NS}}}base", f"{{{XML_NS}}}lang"
_EXTERNAL_ENTITY = re.compile(r"<!ENTITY[^>]*\b(?:SYSTEM|PUBLIC)\b", re.S)
_SYNTAX_ATTRS = {RDF + a for a in ("about", "ID", "nodeID", "resource", "datatype", "parseType", "aboutEach",
                                   "aboutEachPrefix", "bagID")}
# Bytes of a document's quads kept in memory before they go to a temporary file.
HELD_BYTES = 8 << 20


class RdfXmlError(ValueError):
    pass


@lru_cache(1 << 14)
def _name(tag: str) -> str:
    if not tag.startswith("{"):
        raise RdfXmlError(f"element or attribute without a namespace: {tag}")
    ns, local = tag[1:].split("}", 1)
    return ns + local


def _events(parts: Iterable[str]) -> Iterator[tuple[str, ET.Element]]:
    """Start and end of every element, as the text comes in."""
    parser, open_entity = ET.XMLPullParser(("start", "end")), ""
    for part in parts:
        text = open_entity + part
        if _EXTERNAL_ENTITY.search(text):
            raise RdfXmlError("external entities are not resolved")
        _, start, rest = text.rpartition("<!ENTITY")
        open_entity = start + rest if start and ">" not in rest else ""
        parser.feed(part)
        yield from parser.read_events()
    parser.close()
    yield from parser.read_events()


class _Reader:
    def __init__(self, scope: str, base: str):
        self.scope = scope
        self.base = base
        self.fresh = 0
        self.quads: list[tuple] = []

    def bnode(self, label: str | None = None) -> str:
        if label is None:
            self.fresh += 1
            label = f"x{self.fresh}"
        return f"_:{label}_{self.scope}"

    def emit(self, s: str, p: str, o: tuple[str, str, str, str]) -> None:
        self.quads.append((None, s, p, *o, None))

    @staticmethod
    def resource(value: str) -> tuple[str, str, str, str]:
        return (value, "bnode" if value.startswith("_:") else "iri", "", "")

    def base_of(self, el: ET.Element, base: str) -> str:
        b = el.get(_BASE)
        return resolve_iri(base, b) if b is not None else base

    def lang_of(self, el: ET.Element, lang: str) -> str:
        value = el.get(_LANG)
        return value.lower() if value is not None else lang

    def document(self, parts: Iterable[str]) -> Iterator[None]:
        """Read the document, pausing after each node below the root."""
        depth, root, listed, base, lang = 0, None, False, "", ""
        for event, el in _events(parts):
            depth += 1 if event == "start" else -1
            if event == "start" and depth == 1:
                root, base, lang = el, self.base_of(el, self.base), self.lang_of(el, "")
                listed = _name(el.tag) == RDF + "RDF"
            elif event == "end" and depth == listed:
                self.node(el, base, lang)
                if listed:
                    root.remove(el)
                yield

    def subject(self, el: ET.Element, base: str) -> str:
        about, ident, node_id = el.get(_ABOUT), el.get(_ID), el.get(_NODE_ID)
        if sum(x is not None for x in (about, ident, node_id)) > 1:
            raise RdfXmlError("a node has more than one of rdf:about, rdf:ID and rdf:nodeID")
        if about is not None:
            return resolve_iri(base, about)
        if ident is not None:
            return resolve_iri(base, "#" + ident)
        if node_id is not None:
            return self.bnode(node_id)
        return self.bnode()

    def node(self, el: ET.Element, base: str, lang: str) -> str:
        base = self.base_of(el, base)
        lang = self.lang_of(el, lang)
        s = self.subject(el, base)
        kind = _name(el.tag)
        if kind != RDF + "Description":
            self.emit(s, RDF_TYPE, self.resource(kind))
        for key, value in el.attrib.items():
            name = _name(key)
            if name in _SYNTAX_ATTRS or key.startswith(f"{{{XML_NS}}}"):
                continue
            if name == RDF_TYPE:
                self.emit(s, RDF_TYPE, self.resource(resolve_iri(base, value)))
            else:
                self.emit(s, name, (value, "literal", RDF_LANGSTRING if lang else XSD_STRING, lang))
        n = 0
        for child in el:
            pred = _name(child.tag)
            if pred == RDF + "li":
                n += 1
                pred = f"{RDF}_{n}"
            self.property(s, pred, child, base, lang)
        return s

    def property(self, s: str, pred: str, el: ET.Element, base: str, lang: str) -> None:
        base = self.base_of(el, base)
        lang = self.lang_of(el, lang)
        parse_type = el.get(_PARSE_TYPE)
        resource, node_id = el.get(_RESOURCE), el.get(_NODE_ID)
        datatype = el.get(_DATATYPE)
        children = list(el)
        if parse_type == "Literal":
            inner = (el.text or "") + "".join(ET.tostring(c, encoding="unicode") for c in children)
            self.emit(s, pred, (inner, "literal", RDF + "XMLLiteral", ""))
            return
        if parse_type == "Resource":
            node = self.bnode()
            self.emit(s, pred, self.resource(node))
            n = 0
            for child in children:
                p = _name(child.tag)
                if p == RDF + "li":
                    n += 1
                    p = f"{RDF}_{n}"
                self.property(node, p, child, base, lang)
            return
        if parse_type == "Collection":
            items = [self.node(c, base, lang) for c in children]
            head = RDF + "nil"
            for item in reversed(items):
                cell = self.bnode()
                self.emit(cell, RDF + "first", self.resource(item))
                self.emit(cell, RDF + "rest", self.resource(head))
                head = cell
            self.emit(s, pred, self.resource(head))
            return
        if parse_type is not None:
            inner = (el.text or "") + "".join(ET.tostring(c, encoding="unicode") for c in children)
            self.emit(s, pred, (inner, "literal", RDF + "XMLLiteral", ""))
            return
        if children:
            if len(children) != 1:
                raise RdfXmlError(f"property {pred} holds more than one node")
            self.emit(s, pred, self.resource(self.node(children[0], base, lang)))
            return
        prop_attrs = {k: v for k, v in el.attrib.items()
                      if _name(k) not in _SYNTAX_ATTRS and not k.startswith(f"{{{XML_NS}}}")}
        if resource is not None or node_id is not None or prop_attrs:
            if resource is not None and node_id is not None:
                raise RdfXmlError("rdf:resource and rdf:nodeID on one property")
            obj = (resolve_iri(base, resource) if resource is not None
                   else self.bnode(node_id) if node_id is not None else self.bnode())
            self.emit(s, pred, self.resource(obj))
            for key, value in prop_attrs.items():
                name = _name(key)
                if name == RDF_TYPE:
                    self.emit(obj, RDF_TYPE, self.resource(resolve_iri(base, value)))
                else:
                    self.emit(obj, name, (value, "literal", RDF_LANGSTRING if lang else XSD_STRING, lang))
            return
        text = el.text or ""
        if datatype is not None:
            self.emit(s, pred, (text, "literal", resolve_iri(base, datatype), ""))
        else:
            self.emit(s, pred, (text, "literal", RDF_LANGSTRING if lang else XSD_STRING, lang))


def parse_pieces(doc: str, pieces: Iterable[str], base: str | None = None) -> Iterator[list[tuple]]:
    """The rows of :func:`parse_document` in lists, for a document whose text comes in pieces."""
    reader, lists = _Reader(hashlib.md5(doc.encode()).hexdigest()[:16], base or ""), 0
    with tempfile.SpooledTemporaryFile(HELD_BYTES) as held:
        try:
            for _ in reader.document(whole_lines(pieces)):
                if len(reader.quads) >= BATCH_QUADS:
                    pickle.dump(reader.quads, held)
                    reader.quads, lists = [], lists + 1
        except (ET.ParseError, RdfXmlError, RecursionError) as exc:
            reader.quads, lists = [(None,) * 7 + (str(exc),)], 0
        held.seek(0)
        for _ in range(lists):
            yield pickle.load(held)
    yield reader.quads


def parse_document(doc: str, text: str, base: str | None = None) -> list[tuple]:
    """Quads ``(g, s, p, o, o_kind, o_datatype, o_lang, error)`` of one RDF/XML document."""
    return [row for rows in parse_pieces(doc, [text], base) for row in rows]


def parse_rdfxml(docs: DataFrame, base: str | None = None) -> DataFrame:
    """Quads and error rows of RDF/XML documents, given as in :func:`parse_documents`; ``g`` is null."""
    return parse_documents(docs, lambda doc, pieces: parse_pieces(doc, pieces, base))
