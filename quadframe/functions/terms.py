"""Column expressions for RDF terms: N-Triples escapes, serialisation and node ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframe.vocab import XSD_STRING

# The part of a UCHAR escape after its backslash; surrogates and numbers above 10FFFF are no characters.
UCHAR_RE = (
    r"u(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}"
    r"|U(?:0000(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}|000[1-9A-Fa-f][0-9A-Fa-f]{4}|0010[0-9A-Fa-f]{4})"
)
# One N-Triples escape: ECHAR or UCHAR.
ESCAPE_RE = r"\\(?:[tbnrf\"'\\]|" + UCHAR_RE + ")"
# Characters that an IRI may only hold as escapes.
IRI_FORBIDDEN_RE = r"[\x00-\x20<>\"{}|^`\\]"

# Characters that ECHAR escapes stand for, keyed by the letter after the backslash.
ECHAR_VALUES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _decode_escape(e: Column) -> Column:
    letter = F.substring(e, 2, 1)
    code = F.substring(e, 3, 8)
    expr = F.when(letter.isin("u", "U"), F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))
    for key, value in ECHAR_VALUES.items():
        expr = expr.when(letter == key, F.lit(value))
    return expr


def interleave(pieces: Column, fills: Column) -> Column:
    """pieces[0] + fills[0] + pieces[1] + fills[1] + ... in one linear pass.

    ``zip_with`` evaluates each array once and pads the shorter with nulls,
    so the cost stays linear in the number of pieces.
    """
    return F.array_join(F.zip_with(pieces, fills, lambda x, y: F.concat(x, F.coalesce(y, F.lit("")))), "")


def unescape(text: Column) -> Column:
    """Decode N-Triples ECHAR and UCHAR escapes; text without a backslash passes through."""
    pieces = F.split(text, ESCAPE_RE, -1)
    escapes = F.regexp_extract_all(text, F.lit(ESCAPE_RE), 0)
    decoded = interleave(pieces, F.transform(escapes, _decode_escape))
    return F.when(F.instr(text, "\\") > 0, decoded).otherwise(text)


def escape_literal(text: Column) -> Column:
    """Escape backslash, double quote, line feed, carriage return and tab."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def iri_term(iri: Column) -> Column:
    """``<iri>``, with every character that N-Triples forbids in IRIs as an escape."""
    code = lambda char: F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(char)), 4, "0"))
    escapes = F.transform(F.regexp_extract_all(iri, F.lit(IRI_FORBIDDEN_RE), 0), code)
    escaped = interleave(F.split(iri, IRI_FORBIDDEN_RE, -1), escapes)
    return F.concat(F.lit("<"), F.when(iri.rlike(IRI_FORBIDDEN_RE), escaped).otherwise(iri), F.lit(">"))


def resource_term(value: Column) -> Column:
    """``<iri>``, or the label itself for a blank node (``_:x``)."""
    return F.when(value.startswith("_:"), value).otherwise(iri_term(value))


def object_term(o: Column, o_kind: Column, o_datatype: Column, o_lang: Column) -> Column:
    """Serialise an object term as N-Triples."""
    literal = F.concat(
        F.lit('"'),
        escape_literal(o),
        F.lit('"'),
        F.when(o_lang != "", F.concat(F.lit("@"), o_lang))
        .when((o_datatype == XSD_STRING) | (o_datatype == ""), F.lit(""))
        .otherwise(F.concat(F.lit("^^"), iri_term(o_datatype))),
    )
    return (
        F.when(o_kind == "literal", literal)
        .when(o_kind == "bnode", o)
        .otherwise(iri_term(o))
    )


def ntriples_line(s: Column, p: Column, o: Column, o_kind: Column, o_datatype: Column, o_lang: Column) -> Column:
    """One N-Triples statement line (without the line break)."""
    return F.concat_ws(
        " ",
        resource_term(s),
        iri_term(p),
        object_term(o, o_kind, o_datatype, o_lang),
        F.lit("."),
    )


def quad_line() -> Column:
    """N-Triples line of the standard quad columns of a frame."""
    return ntriples_line(F.col("s"), F.col("p"), F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang"))


def node_id(prefix: Column | str, *parts: Column) -> Column:
    """``prefix`` followed by the MD5 hex of the parts joined with no separator."""
    prefix_col = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(prefix_col, F.md5(F.concat(*parts)))


def literal_dtype() -> Column:
    """The datatype of a literal, or null for a language-tagged one."""
    return F.when(F.col("o_lang") == "", F.col("o_datatype"))


def text_digest(*columns: Column | str) -> Column:
    """160 bits for the exact text of several columns; lengths keep neighbouring texts apart."""
    texts = [F.col(x) if isinstance(x, str) else x for x in columns]
    return F.unhex(F.sha1(F.concat(*[part for text in texts for part in (F.octet_length(text).cast("string"), F.lit(":"), text)]).cast("binary")))
