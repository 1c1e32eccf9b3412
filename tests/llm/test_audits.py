"""Shards whose graph leaves nodes out of reach are compared exactly."""

from __future__ import annotations

import numpy as np

from quadframe.llm import nearest, vector_dedup
from quadframe.llm.proximity import PrecisePoints, nearest_exactly
from quadframe.llm.vectors import DEGREE, unit_rows


def test_graphs_without_edges_fail_their_audit_at_every_width():
    data = np.random.default_rng(5).normal(size=(300, 8))
    edges = np.full((301, DEGREE), 300, np.int32)
    points = PrecisePoints(data)
    assert nearest.audited_width(points, edges, 10) > nearest.WIDEST
    found, _ = nearest_exactly(points, np.arange(300), data, 11)
    away = ((data[:, None] - data) ** 2).sum(axis=2)
    assert (found == np.argsort(away, axis=1)[:, :11]).all()

    unit = unit_rows(data)
    graph = vector_dedup.SmallWorld(unit, edges[None])
    width = vector_dedup.audited_width(graph, unit, 0.95)
    assert width > vector_dedup.WIDEST
    for row, nodes in graph.linked(unit, 0.8, width):
        assert set(nodes) == set(np.flatnonzero(unit @ unit[row] >= 0.8))
