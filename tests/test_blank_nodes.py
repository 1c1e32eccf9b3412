"""Groups of blank nodes against a search over all renamings, on made-up graphs."""

from __future__ import annotations

import itertools
import random

from quadframe.operators.blank_nodes import blank_groups
from quadframe.operators.dumps import compare_dumps

TRIPLES = "s string, p string, o string, o_kind string, o_datatype string, o_lang string"


def equal_up_to_names(a: set[tuple], b: set[tuple]) -> bool:
    nodes = [sorted({x for s, _, o in part for x in (s, o) if x.startswith("_:")}) for part in (a, b)]
    if len(nodes[0]) != len(nodes[1]) or len(a) != len(b):
        return False
    return any({(names.get(s, s), p, names.get(o, o)) for s, p, o in a} == b for names in (dict(zip(nodes[0], order)) for order in itertools.permutations(nodes[1])))


def ring(name: str, *sizes: int, p: str = "p") -> set[tuple]:
    """Rings of blank nodes that all point to one more, so that they hang together."""
    return {(f"_:{name}{k}{x}", p, f"_:{name}{k}{(x + 1) % n}") for k, n in enumerate(sizes) for x in range(n)} | {(f"_:{name}{k}{x}", "q", f"_:{name}hub") for k, n in enumerate(sizes) for x in range(n)}


def test_groups_are_equal_exactly_if_a_renaming_exists(spark):
    rng = random.Random(1)
    groups = []
    for k in range(60):
        nodes = [f"_:g{k}n{x}" for x in range(rng.randint(1, 5))]
        triples = {(a, rng.choice("pq"), b) for a, b in zip(nodes, nodes[1:])}
        triples |= {(rng.choice(nodes), rng.choice("pq"), rng.choice([*nodes, "x"])) for _ in range(rng.randint(0, 3))} or {(nodes[0], "p", "x")}
        groups.append(triples | {("x", "p", nodes[0])} if k % 2 else triples)
    # Every node of these has the same surroundings, yet they differ.
    groups += [ring("a", 6), ring("b", 3, 3), ring("c", 3, 3), ring("d", 6)]
    rows = [(s, p, o, "bnode" if o.startswith("_:") else "iri", "", "") for triples in groups for s, p, o in triples]
    owner = {x: k for k, triples in enumerate(groups) for s, _, o in triples for x in (s, o) if x.startswith("_:")}
    forms = {}
    for row in blank_groups(spark.createDataFrame(rows, TRIPLES)).collect():
        assert owner[row.node] not in forms, "one row per group"
        forms[owner[row.node]] = row.form
    assert len(forms) == len(groups)
    for a, b in itertools.combinations(range(len(groups)), 2):
        if a >= 60 or b >= 60:
            expected = {a, b} in ({60, 63}, {61, 62})
        else:
            expected = equal_up_to_names(groups[a], groups[b])
        assert (forms[a] == forms[b]) == expected, (groups[a], groups[b])


def test_renamed_dumps_are_identical_and_one_changed_triple_is_found(spark):
    address = lambda version, file, label, town: [(f"{version}/{file}", f"<http://x/1> <http://x/p> _:{label} ."), (f"{version}/{file}", f'_:{label} <http://x/town> "{town}" .')]
    rows = address("same/latest", "a.nt", "b0", "A") + address("same/20240101", "z.nt", "other", "A")
    rows += address("twice/latest", "a.nt", "b0", "A") + address("twice/latest", "a.nt", "b1", "A") + address("twice/20240101", "a.nt", "b0", "A")
    rows += address("town/latest", "a.nt", "b0", "A") + address("town/20240101", "a.nt", "b0", "B") + [("town/latest/a.nt", "<http://x/1> <http://x/p> <http://x/2> .")]
    rows += [("new/latest/a.nt", "# nothing")]
    lines = spark.createDataFrame([(file, k, line) for k, (file, line) in enumerate(rows)], "file string, line_no bigint, line string")
    got = {row.dataset: tuple(row)[1:] for row in compare_dumps(lines).collect()}
    assert got == {"same": (0, 0, 0, 0, True), "twice": (0, 0, 1, 0, False), "town": (1, 0, 1, 1, False), "new": (0, 0, 0, 0, True)}
