"""Quad-level operators: merging, selection, the union graph, types and literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.functions.terms import literal_dtype
from quadframe.session import FILE_ROWS, distinct_rows, materialize
from quadframe.vocab import QUAD_KEY, RDF_TYPE, SYSTEM_GRAPHS, UNION_GRAPH

RESOURCE_KINDS = ("iri", "bnode")


def unique_quads(quads: DataFrame) -> DataFrame:
    """The set of quads: rows deduplicated on the quad key, provenance dropped.

    A graph is a set, so a statement supplied twice (by two datasets or as a
    repeated row) counts once.
    """
    return distinct_rows(quads.select(*QUAD_KEY))


def written_quads(quads: DataFrame) -> DataFrame:
    """``quads`` computed once and written in small files, to be grouped in several ways."""
    return materialize(quads, file_rows=FILE_ROWS)


def distinct_quads(quads: DataFrame) -> DataFrame:
    """One row per quad key with the sorted datasets that supplied it."""
    return quads.groupBy(*QUAD_KEY).agg(F.sort_array(F.collect_set("dataset")).alias("datasets"))


def select_quads(quads: DataFrame, graphs: Iterable[str] | None = None,
                 predicates: Iterable[str] | None = None) -> DataFrame:
    """Rows whose graph and predicate are in the given lists; ``None`` means no restriction."""
    out = quads
    if graphs is not None:
        out = out.filter(F.col("g").isin(list(graphs)))
    if predicates is not None:
        out = out.filter(F.col("p").isin(list(predicates)))
    return out


def union_graph(quads: DataFrame, exclude: Iterable[str] = SYSTEM_GRAPHS, label: str = UNION_GRAPH) -> DataFrame:
    """Drop the excluded graphs and treat the rest as one graph named ``label``."""
    return quads.filter(~F.col("g").isin(list(exclude))).withColumn("g", F.lit(label))


def type_rows(quads: DataFrame) -> DataFrame:
    """``(g, s, class)`` of every rdf:type statement with a resource object (repeats kept)."""
    return quads.filter((F.col("p") == RDF_TYPE) & F.col("o_kind").isin(*RESOURCE_KINDS)).select(
        "g", "s", F.col("o").alias("class")
    )


def type_statements(quads: DataFrame) -> DataFrame:
    """Distinct ``(g, s, class)``; literal objects of rdf:type are not types."""
    return type_rows(quads).distinct()


def node_classes(quads: DataFrame) -> DataFrame:
    """One row per typed node: ``(g, s, classes)`` with the sorted distinct classes.

    Keeping one row per node, not per (node, class), lets the relation joins
    count by class sets and expand to class pairs only after aggregation.
    """
    return type_rows(quads).groupBy("g", "s").agg(F.sort_array(F.collect_set("class")).alias("classes"))


def literal_statements(quads: DataFrame) -> DataFrame:
    """Literal rows with ``dtype`` (null for a language-tagged literal)."""
    return quads.filter(F.col("o_kind") == "literal").select(
        "dataset", "g", "s", "p", "o", "o_lang", literal_dtype().alias("dtype")
    )
