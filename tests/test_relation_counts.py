"""Relation counts after a reload equal a full count, on made-up quads."""

from __future__ import annotations

import random

from quadframe.operators.profile import class_relation_counts
from quadframe.parts import current_parts
from quadframe.plans import relation_counts
from quadframe.vocab import QUAD_SCHEMA, RDF_TYPE


def made_up_quads(seed: int, count: int) -> set[tuple]:
    rng = random.Random(seed)
    node = lambda: f"n{rng.randrange(12)}"
    rows = set()
    for _ in range(count):
        g = rng.choice("abc")
        kind = rng.choice(["iri", "iri", "bnode", "literal"])
        rows.add(("d", g, node(), RDF_TYPE, f"C{rng.randrange(3)}", "iri", "", "") if rng.random() < 0.3 else ("d", g, node(), rng.choice("pq"), node(), kind, "", ""))
    return rows


def test_updated_counts_equal_a_full_count(spark, tmp_path):
    unchanged = {("d", "same", *row[2:]) for row in made_up_quads(0, 60)}
    for seed in range(3):
        old = made_up_quads(seed, 150)
        rng = random.Random(seed)
        new = {row for row in old if rng.random() < 0.9} | made_up_quads(seed + 50, 12) | {("d", "new", *row[2:]) for row in made_up_quads(9, 40)}
        new = {row for row in new if row[1] != "c"} if seed == 1 else new
        before, after = (spark.createDataFrame(sorted(rows | unchanged) * 2, QUAD_SCHEMA) for rows in (old, new))
        table = str(tmp_path / f"counts{seed}")
        held = relation_counts.store_counts(before, table)
        full = [{tuple(r)[:4]: r.triples for r in class_relation_counts(rows).collect()} for rows in (before, after)]
        assert {tuple(r)[:4]: r.triples for r in relation_counts.stored_counts(spark, table).collect()} == full[0]
        changes = {tuple(r)[:4]: (r.old_triples, r.new_triples) for r in relation_counts.update_counts(held, after, table).collect()}
        assert changes == {key: (full[0].get(key, 0), full[1].get(key, 0)) for key in full[0] | full[1] if full[0].get(key) != full[1].get(key)}
        assert {tuple(r)[:4]: r.triples for r in relation_counts.stored_counts(spark, table).collect()} == full[1]
        folders = {r.part: r.load for r in current_parts(spark, table).collect()}
        assert folders["same"] != folders["a"], "counts of unchanged graphs stay where they are"
