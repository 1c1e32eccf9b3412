"""Vocabulary IRIs, system graphs and column layouts shared by every module."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
XSD_STRING = XSD + "string"

# Graphs a triple store keeps for itself; they are left out of the union graph.
SYSTEM_GRAPHS = (
    "http://www.openlinksw.com/schemas/virtrdf#",
    "http://www.w3.org/ns/ldp#",
    "urn:activitystreams-owl:map",
    "http://localhost:8890/sparql",
    "http://localhost:8890/DAV/",
    "http://www.w3.org/2002/07/owl#",
)

# Graph label used when all non-system graphs are profiled as one.
UNION_GRAPH = "__dummy__"

# Column order of the quad table. ``dataset`` is provenance, not identity.
QUAD_COLUMNS = ("dataset", "g", "s", "p", "o", "o_kind", "o_datatype", "o_lang")
# The quad key: graph, subject, predicate and the full object term.
QUAD_KEY = ("g", "s", "p", "o", "o_kind", "o_datatype", "o_lang")
OBJECT_TERM = ("o", "o_kind", "o_datatype", "o_lang")

QUAD_SCHEMA = ", ".join(f"{c} string" for c in QUAD_COLUMNS)

# Compression suffixes that are part of a file's extension.
COMPRESSION_SUFFIXES = ("gz", "bgz", "bz2", "xz")
