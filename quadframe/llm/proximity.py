"""Directed proximity graphs over one shard of vectors, built and searched in batches with NumPy.

A graph is an ``int32`` array with one row of neighbours per vector, padded
with ``len(vectors)``. Nearness is Euclidean; for unit vectors this is the
order of the cosine. All functions work on many points at once, so that
their cost lies in array operations.
"""

from __future__ import annotations

import numpy as np

BATCH = 256
BLOCK = 32


class Points:
    """Vectors with what distance keys need; the last row is padding that is never near anything."""

    def __init__(self, vectors: np.ndarray, precision: type = np.float32):
        n, dim = vectors.shape
        self.n = n
        self.vectors = np.zeros((n + 1, dim), precision)
        self.vectors[:n] = vectors
        self.half = np.einsum("ij,ij->i", self.vectors, self.vectors) / 2
        self.half[n] = np.inf

    def keys(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Half the squared distance of each query to its candidates, less a constant of the query."""
        return self.half[ids] - np.matmul(self.vectors[ids], queries[:, :, None])[:, :, 0]


def distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances along the last axis; where squares overflow or vanish, differences are scaled first."""
    with np.errstate(over="ignore", invalid="ignore"):
        away = vectors - others
        squares = np.einsum("...i,...i->...", away, away)
        out = np.sqrt(squares)
        odd = ~((squares > 1e-280) & (squares < 1e280))
        if odd.any():
            rest = away[odd]
            top = np.abs(rest).max(axis=-1)
            rest = rest / np.where(top > 0, top, 1)[:, None]
            out[odd] = np.where(np.isfinite(top), top * np.sqrt(np.einsum("ij,ij->i", rest, rest)), np.inf)
    return out


class PrecisePoints(Points):
    """Vectors in double precision; their keys are distances taken from differences, which near copies keep apart."""

    def __init__(self, vectors: np.ndarray):
        with np.errstate(over="ignore"):
            super().__init__(vectors, np.float64)

    def keys(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        away = np.minimum(distances(self.vectors[ids], queries[:, None]), np.finfo(np.float64).max)
        return np.where(ids == self.n, np.inf, away)


def beam_search(
    points: Points, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, nearest first, with their keys.

    Each query keeps a beam of its best nodes and expands the nearest node
    not yet expanded, until the whole beam is expanded. ``starts`` holds the
    entry nodes of each query. Unused places hold ``points.n``.
    """
    found = np.full((len(queries), width), points.n, np.int32)
    precision = points.vectors.dtype
    found_keys = np.full((len(queries), width), np.inf, precision)
    for at in range(0, len(queries), BATCH):
        q = queries[at : at + BATCH]
        rows = np.arange(len(q))
        ids = np.full((len(q), width + links.shape[1]), points.n, np.int32)
        first = np.sort(starts[at : at + BATCH][:, :width], axis=1)
        first[:, 1:][first[:, 1:] == first[:, :-1]] = points.n
        ids[:, : first.shape[1]] = first
        keys = np.full(ids.shape, np.inf, precision)
        keys[:, : first.shape[1]] = points.keys(q, first)
        waiting = np.isfinite(keys)
        seen = np.zeros((len(q), points.n + 1), bool)
        seen[rows[:, None], first] = True
        seen[:, points.n] = True
        live = rows
        while len(live):
            best = np.where(waiting[live, :width], keys[live, :width], np.inf)
            place = best.argmin(axis=1)
            going = np.isfinite(best[np.arange(len(live)), place])
            live, place = live[going], place[going]
            if not len(live):
                break
            waiting[live, place] = False
            near = links[ids[live, place]]
            fresh = ~seen[live[:, None], near]
            seen[live[:, None], near] = True
            ids[live, width:] = near
            keys[live, width:] = np.where(fresh, points.keys(q[live], near), np.inf)
            waiting[live, width:] = fresh
            order = np.argpartition(keys[live], width - 1, axis=1)
            for part in (ids, keys, waiting):
                part[live] = np.take_along_axis(part[live], order, axis=1)
        order = np.argsort(keys[:, :width], axis=1, kind="stable")
        found_keys[at : at + len(q)] = np.take_along_axis(keys[:, :width], order, axis=1)
        found[at : at + len(q)] = np.take_along_axis(ids[:, :width], order, axis=1)
    found[~np.isfinite(found_keys)] = points.n
    return found, found_keys


def prune(points: Points, owners: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each owner out of its candidates.

    The nearest candidate is kept and rules out every candidate that is
    nearer to it, by the factor ``slack``, than to the owner; and so on.
    Places that stay free are filled with the nearest ruled-out candidates,
    so that every node keeps many ways in.
    """
    n = points.n
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = n
    candidates[candidates == owners[:, None]] = n
    # Seen from the owner, so that rounding is small beside the distances compared.
    with np.errstate(over="ignore", invalid="ignore"):
        away = points.vectors[candidates] - points.vectors[owners][:, None]
        squares = np.einsum("ijk,ijk->ij", away, away)
        distance = np.where(candidates == n, np.inf, squares)
        order = np.argsort(distance, axis=1)
        candidates, distance, squares = (np.take_along_axis(x, order, 1) for x in (candidates, distance, squares))
        away = np.take_along_axis(away, order[:, :, None], 1)
        between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(away, away.transpose(0, 2, 1))
    ruled_out = ~np.isfinite(distance)
    kept = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        take = ~ruled_out[:, k] & (kept.sum(axis=1) < degree)
        kept[:, k] = take
        ruled_out |= take[:, None] & (slack**2 * between[:, k] <= distance)
    rank = np.where(kept, 0, 1) + 2 * ~np.isfinite(distance)
    chosen = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    out = np.full((len(owners), degree), n, np.int32)
    out[:, : chosen.shape[1]] = np.take_along_axis(candidates, chosen, axis=1)
    return out


def build_graph(points: Points, entries, degree: int, width: int, slack: float, size: int | None = None) -> np.ndarray:
    """Insert the first ``size`` vectors in growing batches and return their graph.

    Each vector of a batch searches the graph built so far and its own batch
    for neighbours, keeps diverse ones and is added to theirs. ``entries``
    gives the entry nodes of some vectors.
    """
    size = points.n if size is None else size
    links = np.full((points.n + 1, degree), points.n, np.int32)
    done = 0
    while done < size:
        batch = np.arange(done, min(size, done + max(1, min(done, 4 * BATCH))))
        own = points.vectors[batch]
        peers = np.full((len(batch), min(len(batch), degree)), points.n, np.int32)
        for at in range(0, len(batch), BATCH):
            part = slice(at, at + BATCH)
            with np.errstate(over="ignore", invalid="ignore"):
                keys = points.half[batch] - own[part] @ own.T
            peers[part] = batch[np.argpartition(keys, peers.shape[1] - 1, axis=1)[:, : peers.shape[1]]]
        if done:
            near, _ = beam_search(points, links, own, entries(own), width)
            peers = np.hstack([near, peers])
        for at in range(0, len(batch), BATCH):
            part = slice(at, at + BATCH)
            links[batch[part]] = prune(points, batch[part], peers[part], degree, slack)
        link_back(points, links, batch, slack)
        done = batch[-1] + 1
    return links


def link_back(points: Points, links: np.ndarray, batch: np.ndarray, slack: float) -> None:
    """Add each vector of ``batch`` to the neighbours of its neighbours; prune those that overflow."""
    degree = links.shape[1]
    sources = np.repeat(batch, degree)
    targets = links[batch].ravel()
    sources, targets = sources[targets < points.n], targets[targets < points.n]
    offset = points.vectors[sources] - points.vectors[targets]
    order = np.lexsort((np.einsum("ij,ij->i", offset, offset), targets))
    sources, targets = sources[order], targets[order]
    owners, first = np.unique(targets, return_index=True)
    place = np.arange(len(targets)) - np.repeat(first, np.diff(np.append(first, len(targets))))
    incoming = np.full((len(owners), degree), points.n, np.int32)
    fits = place < degree
    incoming[np.searchsorted(owners, targets[fits]), place[fits]] = sources[fits]
    for at in range(0, len(owners), BATCH):
        part = slice(at, at + BATCH)
        both = np.hstack([links[owners[part]], incoming[part]])
        links[owners[part]] = prune(points, owners[part], both, degree, slack)


def nearest_exactly(points: PrecisePoints, ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest nodes of each query among all, with their distances, ties in order of ``ids``.

    Dot products rule out the nodes that are farther by more than rounding
    can explain; the differences of all others decide.
    """
    vectors, half = points.vectors[: points.n], points.half[: points.n]
    count = min(count, points.n)
    found, away = np.empty((len(queries), count), np.int32), np.empty((len(queries), count))
    rounding = 4 * (vectors.shape[1] + 4) * np.finfo(np.float64).eps
    for at in range(0, len(queries), BLOCK):
        part = queries[at : at + BLOCK]
        with np.errstate(over="ignore", invalid="ignore"):
            own = np.einsum("ij,ij->i", part, part)[:, None] / 2
            keys, doubt = half - part @ vectors.T, rounding * (half + own) + 1e-280
            most = np.partition(keys + doubt, count - 1, axis=1)[:, count - 1]
            near = ~(keys - doubt > most[:, None])
        for row, query in enumerate(part):
            nodes = np.flatnonzero(near[row])
            apart = distances(vectors[nodes], query)
            order = np.lexsort((ids[nodes], apart))[:count]
            found[at + row], away[at + row] = nodes[order], apart[order]
    return found, away
