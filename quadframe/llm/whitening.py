"""Whitening of embeddings: their leading principal components by contour integration, scaled to variance 1.

Counts, sums and covariances run over all distinct vectors in Spark tasks.
The covariance matrix, whose size depends on the vectors' length alone, is
then taken apart by the FEAST method.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.session import materialize

POINTS = 8
# Share of all variance below which a direction counts as flat.
FLAT = 1e-12
# Eigenvalues nearer to each other than this share of the matrix norm are taken out together.
CLOSE = 1e-6
PRECISE = 1e-13


def on_grid(vector: Column, steps: int = 256) -> Column:
    """Entries as whole numbers of ``1 / steps``, rounded down; null where the vector or an entry is null or not finite."""
    entries = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(entries, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(entries, lambda x: F.floor(x * steps).cast("bigint")))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    n = len(a)
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.sqrt(x @ x), x[0])
        if (size := x @ x) > 0:
            part = a[k + 1 :, k + 1 :]
            p = part @ x * (2 / size)
            p -= x * (x @ p / size)
            a[k + 1, k] = a[k, k + 1] = a[k + 1, k] - x[0] * 2 * (x @ a[k + 1 :, k]) / size
            part -= np.outer(x, p) + np.outer(p, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(shape: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the inertia of the shifted matrix, read off its pivots."""
    diagonal, off = shape
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, count = 1.0, 0
    for value, square in zip(diagonal.tolist(), [0.0, *(off * off).tolist()], strict=True):
        pivot = value - shift - square / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def intervals(shape: tuple[np.ndarray, np.ndarray], bound: float, wanted: int) -> list[tuple[float, float]]:
    """Intervals, falling, around the ``wanted`` greatest eigenvalues.

    Each holds one eigenvalue, or several that lie closer together than
    ``CLOSE``. All others are at least twice as far from its middle as its ends.
    """

    def eigenvalue(place: int) -> float:
        low, high = 0.0, bound
        while high - low > 1e-13 * bound:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(shape, middle) >= place else (low, middle)
        return low

    out, above, first, last, place = [], 2 * bound, eigenvalue(1), eigenvalue(1), 1
    while place <= wanted:
        place += 1
        following = eigenvalue(place) if place <= len(shape[0]) else 0.0
        if last - following > CLOSE * bound or place > len(shape[0]):
            margin = min(above - first, last - following) / 2
            out.append((last - margin, first + margin))
            above, first = last, following
        elif place > wanted:
            wanted += 1
        last = following
    return out


def eigenspace(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors.

    A quadrature over a circle around the interval, with one complex solve
    per point, filters a random block of vectors down to the eigenspace.
    Rayleigh-Ritz takes the eigenvectors out of it. The block is filtered
    again until as many are found as were counted and their residuals
    shrink no further.
    """
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    one = np.eye(len(matrix))
    block = np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), inside + max(4, inside // 2))))
    before = np.inf
    for _ in range(50):
        filtered = sum((turn / POINTS * np.linalg.solve((centre + turn) * one - matrix, block)).real for turn in turns)
        basis = np.linalg.qr(filtered)[0]
        values, ritz = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ ritz
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        vectors = block[:, found]
        residual = np.abs(matrix @ vectors - vectors * values[found]).max(initial=0)
        if len(found) == inside and before / 2 <= residual < PRECISE:
            return values[found], vectors
        before = residual
    raise RuntimeError(f"{inside} eigenvalues from {low} to {high} were counted, but not found to double precision")


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns; flat directions are left out."""
    scale = float(np.abs(covariance).sum(axis=1).max(initial=0))
    if scale <= 0:
        return np.empty(0), np.empty((len(covariance), 0))
    matrix = covariance / scale
    shape = tridiagonal(matrix)
    wanted = min(wanted, count_above(shape, FLAT * np.trace(matrix)))
    parts = [
        eigenspace(matrix, low, high, count_above(shape, low) - count_above(shape, high)) for low, high in intervals(shape, 1.01, wanted)
    ]
    values, vectors = (np.concatenate(x, axis=-1) for x in zip(*parts, strict=True))
    return values[:wanted] * scale, vectors[:, :wanted]


def stacked(column: pa.Array, dim: int) -> np.ndarray:
    """Rows of a list column as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def scatter(points: DataFrame, centre: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``(x - centre) @ basis`` over all rows ``x``, centred before anything is multiplied.

    Every task adds up a matrix of its own; the sums of all tasks meet row by row.
    """
    dim, size = basis.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            moved = (stacked(batch.column(0), dim) - centre) @ basis
            total += moved.T @ moved
        yield pa.RecordBatch.from_pylist([{"row": row, "sums": total[row].tolist()} for row in range(size)], pa.schema([("row", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"].to_numpy()), axis=0)]})

    kind = "row int, sums array<double>"
    rows = points.select("x").mapInArrow(add, kind).groupBy("row").applyInPandas(join, kind).orderBy("row").collect()
    return np.array([row.sums for row in rows]) / n


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors: their number, sums, components and variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    @property
    def basis(self) -> np.ndarray:
        """Components by column, divided by the standard deviation along each."""
        return self.components / np.sqrt(self.variances)


def fit_whitening(points: DataFrame, components: int = 4) -> Whitening:
    """Fit on ``points (x array<bigint>)``: distinct vectors of one length, none null.

    ``identity_error`` is measured on the whitened vectors: the largest entry
    by which their covariance differs from the identity.
    """
    totals = points.select(F.posexplode("x")).groupBy("pos").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    rows = totals.orderBy("pos").collect()
    fitted = Whitening(rows[0].n, [int(row.total) for row in rows], np.empty(0), np.empty(0), np.empty(0), 0.0)
    covariance = scatter(points, fitted.centre, np.eye(len(rows)), fitted.n)
    fitted.variances, fitted.components = leading_components((covariance + covariance.T) / 2, components)
    if len(fitted.variances):
        fitted.explained = fitted.variances / np.trace(covariance)
        fitted.identity_error = float(np.abs(scatter(points, fitted.centre, fitted.basis, fitted.n) - np.eye(len(fitted.variances))).max())
    return fitted


def squared_lengths(vectors: np.ndarray, n: int, sums: list[int]) -> list[Decimal | None]:
    """Exact squared length of ``n * x - sums`` of every row; null beyond 38 digits."""
    largest = max(int(np.abs(vectors).max(initial=0)) * n, 0) + max(map(abs, sums), default=0)
    if largest * largest * len(sums) < 1 << 63:
        moved = vectors * n - np.array(sums, np.int64)
        return [Decimal(x) for x in np.einsum("ij,ij->i", moved, moved).tolist()]
    lengths = (sum((x * n - total) ** 2 for x, total in zip(row, sums, strict=True)) for row in vectors.tolist())
    return [Decimal(x) if x < 10**38 else None for x in lengths]


def whitened(points: DataFrame, fitted: Whitening) -> DataFrame:
    """``points`` with ``deviation`` (exact squared length of ``n * x - sums``) and ``whitened``, one value per component."""
    dim = len(fitted.sums)
    names = [name for name in points.columns if name not in ("deviation", "whitened")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, basis = fitted.centre, fitted.basis
        for batch in batches:
            vectors = stacked(batch.column(names.index("x")), dim)
            values = (vectors - centre) @ basis
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * basis.shape[1], values.ravel())
            lengths = pa.array(squared_lengths(vectors, fitted.n, fitted.sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, lengths, lists], [*names, "deviation", "whitened"])

    kept = points.select(*[F.col(f"`{name}`") for name in names])
    sample = kept.withColumns({"deviation": F.lit(None).cast("decimal(38,0)"), "whitened": F.lit(None).cast("array<double>")})
    return kept.mapInArrow(project, sample.schema)


def whiten_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = 4, steps: int = 256) -> DataFrame:
    """One row per vector and component with its whitened value: the vector's place along it, over the standard deviation.

    Vectors are put on a grid of ``1 / steps``, on which sums are exact, and
    fitted with every distinct one counted once. Columns: the id,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation``, ``whitened``, ``explained`` (share of all variance) and
    ``identity_error``.

    Null vectors and ones with null or non-finite entries give no rows.
    Repeated rows and ids all stay. Vectors of different lengths are spaces
    of their own. Directions without variance are no components, so equal
    vectors alone, or a single one, give no rows.
    """
    usable = materialize(rows.select(F.col(vec_id).alias("id"), on_grid(F.col(vector), steps).alias("x")).where("size(x) > 0"))
    parts = []
    for (dim,) in usable.select(F.size("x")).distinct().orderBy(F.size("x")).collect():
        points = usable.where(F.size("x") == dim)
        fitted = fit_whitening(materialize(points.select("x").distinct()), components)
        explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
        if len(fitted.variances):
            parts.append(whitened(points, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
                F.col("id").alias(vec_id), (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
                F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
            ))
    nothing = usable.limit(0).selectExpr(
        f"id as `{vec_id}`", "1 as component", "1L as n", "cast(1 as decimal(38,0)) as deviation", "1D as whitened", "1D as explained", "1D as identity_error"
    )
    return reduce(DataFrame.unionByName, parts) if parts else nothing
