"""Whitened principal components of a large set of vectors.

Two passes gather exact sums and a centred covariance matrix, whose size depends on the vectors' length alone. Its
leading components come from spectral divide and conquer: the orthogonal polar factor of the covariance less a
shift tells apart what varies more and less than the shift, each such subspace is split again, and so on down to single
directions. The polar factor is found by dynamically weighted Halley steps (QDWH). A last pass projects every vector.

Entries are counted in whole steps of 1/1024, so that sums do not depend on the order in which rows are read.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 8
STEPS_PER_UNIT, ORIGIN = 1024, 100_000
# Entries further out than this many steps are taken as that far; exact integers still hold them.
FURTHEST = 2.0 ** 61
EPS = float(np.finfo(float).eps)


# ---------------------------------------------------------------- eigenvectors by spectral divide and conquer

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix; for a symmetric one, its sign: +1 or -1 on each eigenvector."""
    n = len(a)
    x = a / np.linalg.norm(a)
    try:
        least = 1 / np.linalg.norm(np.linalg.inv(x))  # at most the smallest singular value
    except np.linalg.LinAlgError:
        least = EPS
    least = min(max(least, EPS), 1 - EPS)
    for _ in range(30):
        # The weights that bring all singular values between ``least`` and 1 closest to 1 in one step.
        square = least * least
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = math.sqrt(1 + d)
        wa = root + math.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * root), 0)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        if wc > 100:
            q, _ = np.linalg.qr(np.vstack([math.sqrt(wc) * x, np.eye(n)]))
            after = wb / wc * x + (wa - wb / wc) / math.sqrt(wc) * q[:n] @ q[n:].T
        else:
            after = wb / wc * x + (wa - wb / wc) * np.linalg.solve(np.eye(n) + wc * x.T @ x, x.T).T
        least = min(least * (wa + wb * square) / (1 + wc * square), 1 - EPS)
        change, x = np.linalg.norm(after - x), after
        if change < 10 * n * EPS ** (1 / 3) and 1 - least < 1e-10:  # steps are of third order: this one was exact
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of what varies more and what varies less than a shift, or None if nothing tells them apart.

    Any shift strictly between two diagonal entries has eigenvalues on both sides; others are tried if one lies on an eigenvalue.
    """
    n, diagonal = len(a), np.diag(a)
    low, high = diagonal.min(), diagonal.max()
    if high - low <= n * EPS * np.linalg.norm(a):
        low, high = low - np.linalg.norm(a) / n, high + np.linalg.norm(a) / n
    for part in (0.5, 0.38, 0.62, 0.27, 0.73, 0.14, 0.86, 0.05, 0.95):
        sign = polar_factor(a - (low + part * (high - low)) * np.eye(n))
        upper = (np.eye(n) + (sign + sign.T) / 2) / 2  # projects on the eigenvectors above the shift
        rank = round(np.trace(upper))
        if 0 < rank < n and np.linalg.norm(upper @ upper - upper) < 1e-10 * n:
            spread, _ = np.linalg.qr(upper @ np.random.default_rng(n).standard_normal((n, n)))
            more, _ = np.linalg.qr(upper @ spread[:, :rank])
            less, _ = np.linalg.qr(spread[:, rank:] - upper @ spread[:, rank:])
            return more, less
    return None


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Only subspaces that may hold one of the ``wanted`` greatest are split further.
    """
    noise = len(covariance) * EPS * np.linalg.norm(covariance)

    def solve(basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        a = basis.T @ covariance @ basis
        a = (a + a.T) / 2
        halves = _split(a) if len(a) > 1 and np.linalg.norm(a - np.diag(np.diag(a))) > noise else None
        if halves is None:
            order = np.argsort(-np.diag(a), kind="stable")
            return [basis[:, i] for i in order[:wanted]]
        found = solve(basis @ halves[0], wanted)
        return found if len(found) >= wanted else found + solve(basis @ halves[1], wanted - len(found))

    vectors = np.column_stack(solve(np.eye(len(covariance)), min(wanted, len(covariance))))
    values = np.einsum("ik,ij,jk->k", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


# ---------------------------------------------------------------- passes over the vectors

def _steps(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that take part, and their entries in whole steps, as a matrix."""
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    rows = np.flatnonzero(lengths == dims)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), dims)
    sound = np.isfinite(values).all(axis=1)
    steps = np.floor(values[sound] * STEPS_PER_UNIT).clip(-FURTHEST, FURTHEST)
    return rows[sound], steps.astype(np.int64) + ORIGIN


def _integers(values: np.ndarray, factor: float) -> np.ndarray:
    """``values`` as they are if sums of them times ``factor`` fit 64 bits, else as Python integers."""
    return values if not values.size or float(np.abs(values).max()) * factor < 2.0 ** 62 else values.astype(object)


def _decimals(values: Iterable[int]) -> pa.Array:
    """Whole numbers of up to 38 digits; null beyond."""
    return pa.array([Decimal(v) if abs(v) < 10 ** 38 else None for v in map(int, values)], pa.decimal128(38, 0))


@dataclass
class Whitening:
    """What whitening needs to know of all vectors: their number and sums, and the components' directions."""
    n: int
    sums: list[int]
    directions: np.ndarray      # one column per component, divided by its standard deviation; NaN where nothing varies
    explained: np.ndarray
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        """The whole number of steps nearest to each mean."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """Each sum less ``n`` times the centre."""
        return [s - self.n * int(c) for s, c in zip(self.sums, self.centre, strict=True)]


def _entries(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("embedding").cast("array<double>").alias("embedding"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all vectors in the column ``embedding``; None if none take part.

    Vectors that are null, hold null or non-finite entries, or differ in length from most take no part. The
    driver and each task hold one square matrix of the vectors' length, however many vectors there are.
    """
    entries = _entries(vectors)
    most = (entries.where("size(embedding) > 0").groupBy(F.size("embedding").alias("dims")).count()
            .orderBy(F.desc("count"), F.desc("dims")).first())
    if most is None:
        return None
    dims = most["dims"]

    def sums(batches):
        n, total = 0, [0] * dims
        for batch in batches:
            _, steps = _steps(batch.column(0), dims)
            n += len(steps)
            total = [t + int(s) for t, s in zip(total, _integers(steps, len(steps)).sum(axis=0), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array([n] * dims, pa.int64()), _decimals(total)],
                                         names=["entry", "n", "total"])

    rows = entries.mapInArrow(sums, "entry int, n long, total decimal(38,0)").groupBy("entry").agg(F.sum("n"), F.sum("total")).collect()
    n = rows[0][1]
    if not n:
        return None
    fitted = Whitening(n, [int(r[2]) for r in sorted(rows)], np.empty(0), np.empty(0), 0.0)
    centre = fitted.centre

    def products(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = (_steps(batch.column(0), dims)[1] - centre).astype(float)  # whole numbers, so their products add up exactly
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                         names=["entry", "products"])

    covariance = np.zeros((dims, dims))
    for i, j, total in (entries.mapInArrow(products, "entry int, products array<double>").select("entry", F.posexplode("products"))
                        .groupBy("entry", "pos").agg(F.sum("col")).collect()):
        covariance[i, j] = total / n
    off = np.array([r / n for r in fitted.rest])
    covariance -= np.outer(off, off)

    variances, directions = leading_components(covariance, components)
    varied = variances > dims * EPS * np.trace(covariance)
    fitted.directions = np.where(varied, directions / np.sqrt(np.where(varied, variances, 1)), np.nan)
    fitted.explained = np.where(varied, variances / (np.trace(covariance) or 1), 0.0)
    kept = fitted.directions[:, varied]
    fitted.identity_error = float(np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max(initial=0))
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """One row per vector that takes part and component: the vector's place on it, in standard deviations.

    Columns: vec_id, component (from 1, by falling variance), n, deviation (squared distance from the mean, in steps and times n squared;
    exact, null beyond 38 digits), whitened (null for a component along which nothing varies), explained (the component's share of all
    variance) and identity_error (how far the whitened components are from uncorrelated ones of variance 1). Repeated rows are returned each.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast((fitted, fitted.centre, fitted.rest))  # a few numbers per entry of one vector

    def project(batches):
        fitted, centre, rest = shared.value
        dims, k, n = len(rest), len(fitted.explained), fitted.n
        off, spare = np.array([r / n for r in rest]), sum(r * r for r in rest)
        for batch in batches:
            rows, steps = _steps(batch.column(1), dims)
            centred = steps - centre
            whole = _integers(centred, dims * max(n, float(np.abs(centred).max(initial=0))))
            squares, mixed = (whole * whole).sum(axis=1), (whole * np.array(rest, whole.dtype)).sum(axis=1)
            deviation = [n * (n * int(a) - 2 * int(b)) + spare for a, b in zip(squares, mixed, strict=True)]
            white = ((centred - off) @ fitted.directions).ravel()
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(white), n)), _decimals(deviation).take(each), pa.array(white, mask=np.isnan(white)),
                pa.array(np.tile(fitted.explained, len(rows))), pa.array(np.full(len(white), fitted.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(project, schema)
