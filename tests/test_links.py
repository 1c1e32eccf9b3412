"""Shared and merged resources, on made-up quads."""

from __future__ import annotations

from quadframe.operators.links import SAME_PREDICATES, dataset_overlap, dataset_summaries, merged_quads, same_resources
from quadframe.vocab import QUAD_SCHEMA

SAME, MATCH = SAME_PREDICATES
MAP = "dataset string, dataset_pos int, row_pos int, pattern string, graph string"


def test_overlap_of_datasets_comes_from_their_summaries(spark):
    iris = lambda g, *names: [("x", g, name, "p", "text", "literal", "t", "") for name in names]
    rows = iris("g1", "a", "b", "c", "_:n") + iris("g2", "c", "d") + iris("g3", "c", "d", "e") + iris("nowhere", "a") + iris("g1", "a")
    rows += [("x", "g1", "a", "p", "f", "iri", "", ""), ("x", "g1", "a", "p", "_:m", "bnode", "", "")]
    graph_map = [("one", 0, 0, "*", "g1"), ("one", 0, 1, "*", "g2"), ("two", 1, 0, "*", "g3"), ("two", 1, 1, "*", "g1"), ("none", 2, 0, "*", "g9")]
    summaries = dataset_summaries(spark.createDataFrame(rows, QUAD_SCHEMA), spark.createDataFrame(graph_map, MAP))
    assert {tuple(row) for row in dataset_overlap(summaries).collect()} == {("one", "one", 5, 5), ("one", "two", 6, 2), ("two", "two", 3, 3)}


def test_resources_linked_as_the_same_are_merged(spark):
    links = [("b", SAME, "_:n", "bnode"), ("c", MATCH, "b", "iri"), ("_:n", SAME, "a", "iri"), ("x", SAME, "x", "iri"), ("y", SAME, "z", "literal"), ("_:q", SAME, "w", "iri"), ("B", "p", "b", "iri")]
    rows = [(f"d{k}", "g", s, p, o, kind, "", "") for k, (s, p, o, kind) in enumerate([*links, ("a", "p", "c", "iri"), ("c", "p", "a", "iri"), ("a", "p", "b", "literal")])]
    quads = spark.createDataFrame(rows, QUAD_SCHEMA)
    same = same_resources(quads)
    assert {tuple(row) for row in same.collect()} == {(name, "a", 3) for name in "abc"}
    merged = merged_quads(quads, same).where("p = 'p'")
    assert sorted((row.s, row.o, row.o_kind) for row in merged.collect()) == [("B", "a", "iri"), ("a", "a", "iri"), ("a", "b", "literal")]
