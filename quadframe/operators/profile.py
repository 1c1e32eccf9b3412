"""Graph profiling: exact counts of statements, subjects, objects, classes and relations.

Every count is computed for all graphs at once by joins and grouped
aggregations; nothing loops over graphs or classes.

The two relation joins work on class *sets*: each typed node is one row
``(g, s, classes)``. Statements are first joined to their subject's class
set and pre-aggregated by ``(g, subject classes, p, o)``, which collapses a
hub object (one IRI that is the object of a large share of all statements)
to a handful of rows before the join on ``(g, o)``. Class sets are exploded
into class pairs only after the counts are summed, so the m x n fan-out of a
multiply-typed statement never reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.functions.terms import literal_dtype
from quadframe.operators.joins import restrict
from quadframe.operators.quads import (
    RESOURCE_KINDS,
    node_classes,
    type_statements,
    union_graph,
    unique_quads,
    written_quads,
)
from quadframe.session import checked_broadcast, distinct_rows, materialize
from quadframe.vocab import OBJECT_TERM, QUAD_KEY

# Quads of a graph that go to one task for its sketches.
SKETCHED_QUADS = 100_000


def graph_list(quads: DataFrame) -> DataFrame:
    """Non-empty graphs."""
    return quads.select("g").distinct()


def graph_classes(quads: DataFrame) -> DataFrame:
    """Classes with at least one instance, per graph."""
    return type_statements(quads).select("g", "class").distinct()


def triple_count(quads: DataFrame, dq: DataFrame | None = None) -> DataFrame:
    """Unique statements per graph."""
    dq = unique_quads(quads) if dq is None else dq
    return dq.groupBy("g").agg(F.count(F.lit(1)).alias("triples"))


def distinct_subjects(quads: DataFrame) -> DataFrame:
    """Distinct subjects per graph."""
    return quads.groupBy("g").agg(F.count_distinct("s").alias("subjects"))


def distinct_objects(quads: DataFrame) -> DataFrame:
    """Distinct object terms per graph; literals included, compared as exact text."""
    return quads.groupBy("g").agg(F.count_distinct(*OBJECT_TERM).alias("objects"))


def graph_totals(quads: DataFrame, dq: DataFrame | None = None) -> DataFrame:
    """``(g, triples, subjects, objects)`` for every graph."""
    dq = unique_quads(quads) if dq is None else dq
    return (
        triple_count(quads, dq)
        .join(distinct_subjects(dq), "g")
        .join(distinct_objects(dq), "g")
    )


def quads_by_graph(quads: DataFrame) -> DataFrame:
    """The set of quads, each graph's in as few tasks as its size allows.

    A sketch takes kilobytes however few quads it has seen. So a task holds
    sketches of its few graphs only, not of every graph there is.
    """
    sizes = quads.groupBy(F.col("g").alias("graph")).agg(F.ceil(F.count(F.lit(1)) / SKETCHED_QUADS).alias("shares"))
    sized = quads.select(*QUAD_KEY).join(checked_broadcast(materialize(sizes)), F.col("g").eqNullSafe(F.col("graph")))
    return distinct_rows(sized.select(*QUAD_KEY, F.pmod(F.xxhash64(*QUAD_KEY), "shares").alias("share")), "g", "share")


def approx_graph_totals(quads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact triples; HyperLogLog++ estimates of distinct subjects and objects.

    ``rsd`` is the sketch's relative standard deviation.
    """
    return quads_by_graph(quads).groupBy("g").agg(
        F.count(F.lit(1)).alias("triples"),
        F.approx_count_distinct("s", rsd).cast("double").alias("subjects_est"),
        F.approx_count_distinct(F.concat_ws("\u0000", *OBJECT_TERM), rsd).cast("double").alias("objects_est"),
    )


def class_counts(quads: DataFrame) -> DataFrame:
    """Distinct instances per graph and class."""
    return type_statements(quads).groupBy("g", "class").agg(F.count(F.lit(1)).alias("instances"))


def predicate_counts(quads: DataFrame, dq: DataFrame | None = None) -> DataFrame:
    """Unique statements per graph and predicate, untyped subjects included."""
    dq = unique_quads(quads) if dq is None else dq
    return dq.groupBy("g", F.col("p").alias("pred")).agg(F.count(F.lit(1)).alias("triples"))


def _class_sets(dq: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = node_classes(dq)
    return nodes.withColumnRenamed("classes", "sclasses"), nodes.select(
        "g", F.col("s").alias("o"), F.col("classes").alias("oclasses")
    )


def resource_edges(dq: DataFrame) -> DataFrame:
    """``(g, s, p, o)`` of the statements whose object is a resource."""
    return dq.filter(F.col("o_kind").isin(*RESOURCE_KINDS)).select("g", "s", "p", "o")


def class_relation_counts(quads: DataFrame, dq: DataFrame | None = None, edges: DataFrame | None = None) -> DataFrame:
    """Statements per ``(g, sclass, pred, oclass)``, once per class pair.

    Both ends must be typed in the statement's graph. With ``edges`` only
    these statements count, while all quads give the classes.
    """
    dq = unique_quads(quads) if dq is None else dq
    subjects, objects = _class_sets(dq)
    edges = resource_edges(dq) if edges is None else edges
    by_object = (
        edges.join(subjects, ["g", "s"], "inner")
        .groupBy("g", "sclasses", "p", "o")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_sets = (
        by_object.join(objects, ["g", "o"], "inner")
        .groupBy("g", "sclasses", "p", "oclasses")
        .agg(F.sum("n").alias("n"))
    )
    return (
        by_sets.select("g", F.explode("sclasses").alias("sclass"), "p", "oclasses", "n")
        .select("g", "sclass", "p", F.explode("oclasses").alias("oclass"), "n")
        .groupBy("g", "sclass", F.col("p").alias("pred"), "oclass")
        .agg(F.sum("n").cast("bigint").alias("triples"))
    )


def literal_relation_counts(quads: DataFrame, dq: DataFrame | None = None) -> DataFrame:
    """Literal statements per ``(g, sclass, pred, dtype)``; ``dtype`` is null for tagged literals."""
    dq = unique_quads(quads) if dq is None else dq
    subjects, _ = _class_sets(dq)
    literals = (
        dq.filter(F.col("o_kind") == "literal")
        .groupBy("g", "s", "p", literal_dtype().alias("dtype"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        literals.join(subjects, ["g", "s"], "inner")
        .groupBy("g", "sclasses", "p", "dtype")
        .agg(F.sum("n").alias("n"))
        .select("g", F.explode("sclasses").alias("sclass"), "p", "dtype", "n")
        .groupBy("g", "sclass", F.col("p").alias("pred"), "dtype")
        .agg(F.sum("n").cast("bigint").alias("triples"))
    )


def datatype_relation_counts(quads: DataFrame, dq: DataFrame | None = None) -> DataFrame:
    """Untagged literal statements per ``(g, sclass, pred, dtype)``."""
    return literal_relation_counts(quads, dq).filter(F.col("dtype").isNotNull())


def untyped_literal_counts(quads: DataFrame, dq: DataFrame | None = None, lit: DataFrame | None = None) -> DataFrame:
    """All literals of a ``(g, sclass, pred)`` that has at least one literal without a datatype."""
    lit = literal_relation_counts(quads, dq) if lit is None else lit
    return (
        lit.groupBy("g", "sclass", "pred")
        .agg(F.sum("triples").cast("bigint").alias("triples"), F.bool_or(F.col("dtype").isNull()).alias("untyped"))
        .filter("untyped")
        .drop("untyped")
    )


def class_links(quads: DataFrame) -> DataFrame:
    """Distinct ``(g, sclass, pred, oclass)``: the keys of the class relation counts."""
    return class_relation_counts(quads).select("g", "sclass", "pred", "oclass")


def datatype_links(quads: DataFrame) -> DataFrame:
    """Distinct ``(g, sclass, pred, dtype)`` with a null dtype for tagged literals."""
    return literal_relation_counts(quads).select("g", "sclass", "pred", "dtype")


def relations(quads: DataFrame, dq: DataFrame | None = None) -> DataFrame:
    """All relations of all graphs as ``(g, subject, predicate, object, dtype, total)``.

    Class relations carry ``object``; datatype relations carry ``dtype``; the
    untyped-literal relation has both null and counts every literal of its
    subject class and predicate.
    """
    dq = unique_quads(quads) if dq is None else dq
    lit = materialize(literal_relation_counts(quads, dq))
    cls = class_relation_counts(quads, dq).select(
        "g", F.col("sclass").alias("subject"), F.col("pred").alias("predicate"),
        F.col("oclass").alias("object"), F.lit(None).cast("string").alias("dtype"), F.col("triples").alias("total"),
    )
    typed = lit.filter(F.col("dtype").isNotNull()).select(
        "g", F.col("sclass").alias("subject"), F.col("pred").alias("predicate"),
        F.lit(None).cast("string").alias("object"), "dtype", F.col("triples").alias("total"),
    )
    untyped = untyped_literal_counts(quads, dq, lit).select(
        "g", F.col("sclass").alias("subject"), F.col("pred").alias("predicate"),
        F.lit(None).cast("string").alias("object"), F.lit(None).cast("string").alias("dtype"),
        F.col("triples").alias("total"),
    )
    return cls.unionByName(typed).unionByName(untyped)


def graph_profile(quads: DataFrame, dq: DataFrame | None = None, rel: DataFrame | None = None) -> DataFrame:
    """One nested record per graph that has a relation.

    Totals cover the whole graph; ``classes`` and ``properties`` are the
    relation subject classes and predicates, with their whole-graph counts.
    ``rel`` may be the already computed (for example, stored) ``relations``.
    """
    dq = written_quads(unique_quads(quads)) if dq is None else dq
    rel = materialize(relations(quads, dq)) if rel is None else rel
    rel_struct = F.struct("subject", "predicate", "object", "dtype", "total")
    per_graph = rel.groupBy("g").agg(
        F.sort_array(F.collect_set("subject")).alias("classes"),
        F.sort_array(F.collect_set("predicate")).alias("properties"),
        F.sort_array(F.collect_list(rel_struct)).alias("relations"),
    )
    used = rel.select("g", F.col("subject").alias("class"), F.col("predicate").alias("pred"))
    ccounts = (
        restrict(class_counts(dq), used, "g", "class")
        .groupBy("g")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("class"), F.col("instances").alias("total")))).alias("class_counts"))
    )
    pcounts = (
        restrict(predicate_counts(quads, dq), used, "g", "pred")
        .groupBy("g")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("pred").alias("predicate"), F.col("triples").alias("total")))).alias("pred_counts"))
    )
    totals = graph_totals(quads, dq)
    return (
        per_graph.join(totals, "g", "inner")
        .join(ccounts, "g", "left")
        .join(pcounts, "g", "left")
        .select(
            "g",
            F.col("triples").alias("total_count"),
            F.col("subjects").alias("distinct_subject_count"),
            F.col("objects").alias("distinct_object_count"),
            "classes", "properties",
            F.coalesce("class_counts", F.array().cast("array<struct<class:string,total:bigint>>")).alias("class_counts"),
            F.coalesce("pred_counts", F.array().cast("array<struct<predicate:string,total:bigint>>")).alias("pred_counts"),
            "relations",
        )
    )


def union_graph_totals(quads: DataFrame) -> DataFrame:
    """Totals over all non-system graphs as one graph, in one row; a triple in two graphs counts twice."""
    merged = union_graph(unique_quads(quads))
    totals = graph_totals(merged, merged).drop("g")
    return quads.sparkSession.range(1).join(totals, F.lit(True), "left").select(*totals.columns).fillna(0)


def union_graph_profile(quads: DataFrame) -> DataFrame:
    """The profile of all non-system graphs taken as one graph (``g`` is the union label).

    Statements keep one row per graph they are in; a node's classes come
    from every remaining graph.
    """
    merged = written_quads(union_graph(unique_quads(quads)))
    return graph_profile(merged, merged)


def union_class_relation_counts(quads: DataFrame) -> DataFrame:
    """Class relation counts with types and edges joined across all non-system graphs.

    Each statement keeps one row per graph it is in; types are deduplicated
    across graphs before the joins.
    """
    dq = union_graph(unique_quads(quads))
    return class_relation_counts(dq, dq).drop("g")
