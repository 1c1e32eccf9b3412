"""Links between datasets: statements that point to resources another describes, shared resources, and resources that are the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.operators.components import connected_components
from quadframe.operators.scope import graph_owners
from quadframe.session import checked_broadcast, distinct_rows
from quadframe.vocab import QUAD_KEY, RDF_TYPE


def dataset_links(quads: DataFrame, graph_map: DataFrame) -> DataFrame:
    """Per source dataset, predicate and target dataset: distinct links and distinct IRIs linked to.

    A graph's statements belong to the dataset that owns the graph; graphs
    without an owner are ignored. A dataset describes every IRI that is a
    subject in its graphs. Type statements are no links.

    Statements are summed up per linked IRI before the join, so an IRI that
    a large share of all statements point to is one row per source and
    predicate there.
    """
    owners = checked_broadcast(graph_owners(graph_map))
    owned = quads.join(owners, F.col("g") == F.col("graph")).select("owner", "s", "p", "o", "o_kind")
    described = owned.where(~F.col("s").startswith("_:")).select(F.col("s").alias("o"), F.col("owner").alias("target")).distinct()
    pointing = (
        owned.where((F.col("o_kind") == "iri") & (F.col("p") != RDF_TYPE))
        .select("owner", "s", "p", "o").distinct()
        .groupBy("owner", "p", "o").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pointing.join(described, "o").where("owner != target")
        .groupBy(F.col("owner").alias("source"), F.col("p").alias("predicate"), "target")
        .agg(F.sum("n").alias("triples"), F.count(F.lit(1)).alias("objects"))
    )


# Entries of a summary as a power of two: 2 MB at most, and a standard error of 0.2 %.
SUMMARY_BITS = 18


def dataset_summaries(quads: DataFrame, graph_map: DataFrame) -> DataFrame:
    """``(dataset, summary)``: a theta sketch of the distinct IRIs that a dataset's graphs hold as subject or object.

    Summaries can be stored with a release and merged or compared later,
    without the quads. Every task sums up its own rows first, so a large
    dataset or graph needs no shuffle of its quads.
    """
    owners = checked_broadcast(graph_owners(graph_map))
    owned = quads.join(owners, F.col("g") == F.col("graph"))
    ends = F.array(F.when(~F.col("s").startswith("_:"), F.col("s")), F.when(F.col("o_kind") == "iri", F.col("o")))
    resources = owned.select(F.col("owner").alias("dataset"), F.explode(ends).alias("iri")).where("iri is not null")
    return resources.groupBy("dataset").agg(F.theta_sketch_agg(F.xxhash64("iri"), F.lit(SUMMARY_BITS)).alias("summary"))


def dataset_overlap(summaries: DataFrame) -> DataFrame:
    """Estimates for every pair of datasets, each with itself too: resources in either one and in both.

    ``summaries`` is small (one row per dataset); up to 2 ** ``SUMMARY_BITS``
    resources the numbers are exact.
    """
    others = summaries.select(F.col("dataset").alias("other"), F.col("summary").alias("other_summary"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return summaries.join(others, F.col("dataset") <= F.col("other")).select(
        "dataset", "other", estimate(F.theta_union("summary", "other_summary", F.lit(SUMMARY_BITS))).alias("union_est"),
        estimate(F.theta_intersection("summary", "other_summary")).alias("shared_est"),
    )


SAME_PREDICATES = ("http://www.w3.org/2002/07/owl#sameAs", "http://vocab.example.org/core#exactMatch")


def same_resources(quads: DataFrame, predicates: tuple[str, ...] = SAME_PREDICATES) -> DataFrame:
    """``(resource, representative, members)`` of every IRI that datasets link to another as the same thing.

    Links count in both directions and through any number of steps, blank
    nodes included, which get no row themselves. The smallest IRI represents
    its group, and ``members`` counts the group's IRIs.
    """
    links = quads.where(F.col("p").isin(*predicates) & F.col("o_kind").isin("iri", "bnode")).select("s", "o")
    groups = connected_components(links, "s", "o").where(~F.col("node").startswith("_:"))
    sizes = groups.groupBy("component").agg(F.min("node").alias("representative"), F.count(F.lit(1)).alias("members"))
    return groups.join(sizes.where("members > 1"), "component").select(F.col("node").alias("resource"), "representative", "members")


def merged_quads(quads: DataFrame, same: DataFrame) -> DataFrame:
    """Distinct quads with every subject and object replaced by its representative in ``same_resources``.

    The supplying dataset is dropped. Most resources are linked to no other,
    so the mapping is small next to the quads and broadcast if it fits.
    """
    mapping = checked_broadcast(same.where("resource != representative").select("resource", "representative"))
    merged = quads.select(*QUAD_KEY)
    for end, wanted in (("s", F.lit(True)), ("o", F.col("o_kind") == "iri")):
        found = merged.join(mapping, wanted & (F.col(end) == F.col("resource")), "left")
        merged = found.withColumn(end, F.coalesce("representative", end)).select(*QUAD_KEY)
    return distinct_rows(merged)
