"""Whitening of embeddings: their principal components at unit variance.

Vectors are taken as fixed-point numbers, so their count and sums are exact
however Spark deals them.  The covariance is summed over the cluster; its
eigenvectors, found quickly in single precision, are then corrected by matrix
products in extended precision.  What reaches the driver depends on the
number of dimensions only: a few matrices of that width.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = float(1 << 40)  # entries from here on have no fixed-point form
CORRECTIONS = 20  # at most; the error about squares with each, so a few do


class Whitening(NamedTuple):
    rows: int
    sums: np.ndarray  # of each dimension, whole numbers
    axes: np.ndarray  # a unit eigenvector in each column, the largest variance first
    variances: np.ndarray
    total: float  # variance over all dimensions


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Whole numbers ``floor(scale * entry) + offset``; null for a vector that
    is null, empty or has an entry that is null, not finite or enormous."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Vectors as matrix rows; those of each length apart."""
    for batch in batches:
        lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        for width in np.unique(lengths):
            yield values[np.repeat(lengths == width, lengths)].reshape(-1, width)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for x in _matrices(batches):
        own = totals.setdefault(x.shape[1], np.zeros(x.shape[1] + 1, np.int64))
        own += np.r_[len(x), x.sum(axis=0)]
    for width, own in totals.items():
        yield pa.RecordBatch.from_pydict({"width": pa.array([width] * len(own), pa.int32()),
                                          "i": pa.array(range(len(own)), pa.int32()), "total": own})


def centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean, whose whole part is taken off exactly."""
    return (x - sums // rows).astype(np.float64) - (sums % rows) / rows


def covariance(vectors: DataFrame, rows: int, sums: np.ndarray) -> np.ndarray:
    """The covariance (divisor: all rows) of a single column of vectors."""
    width = len(sums)
    i, j = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for x in _matrices(batches):
            x = centred(x, rows, sums)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": total[i, j]})

    cells = vectors.mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    cells = cells.toPandas()
    out = np.zeros((width, width))
    out[cells.i, cells.j] = out[cells.j, cells.i] = cells.total / rows
    return out


def _clusters(values: np.ndarray, closeness: float) -> list[np.ndarray]:
    """Places of eigenvalues that can't be told from their neighbours yet."""
    order = np.argsort(values)
    parts = np.split(order, np.flatnonzero(np.diff(values[order]) > closeness) + 1)
    return [p for p in parts if len(p) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Single-precision eigenvectors are corrected by the iteration of Ogita and
    Aishima: from how far they are from orthogonal and from diagonalising the
    matrix, products alone give the correction.  Where eigenvalues are too
    close for that, the matrix is solved again within their subspace.
    """
    scale = float(np.abs(matrix).max(initial=0.0)) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    best, least, idle = (np.zeros(len(a)), x), np.inf, 0
    for _ in range(CORRECTIONS):
        skew = np.eye(len(a)) - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(skew))
        error = np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(skew)
        if error < least:
            best, least, idle = (values, x), error, 0
        elif (idle := idle + 1) > 2:  # solving a cluster again can set the others back a little
            break
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > 2 * error
        # Half the skew restores right angles; the rest turns without harming them, even where gaps are small.
        turn = (turned + turned.T + (values[None, :] + values[:, None]) * skew) / 2
        x = x + x @ (skew / 2 + np.where(apart, turn / np.where(apart, gaps, 1), 0))
        for members in _clusters(values, 2 * error):
            inside = x[:, members]
            rest = inside.T @ (a @ inside - values[members].mean() * inside)
            size = np.abs(rest).max() or 1
            x[:, members] = inside @ np.linalg.eigh(((rest + rest.T) / (2 * size)).astype(np.float64))[1]
    values, x = best
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * scale).astype(np.float64), x.astype(np.float64)


def fitted(df: DataFrame, vector: str, components: int) -> Whitening | None:
    """The whitening of a column of whole-number vectors, of up to ``components``
    components; None without vectors.

    Null vectors are left out, and so are those of another length than most.
    Repeated rows count each time.  Components without variance are dropped.
    """
    vectors = df.where(F.col(vector).isNotNull()).select(vector)
    sums = (vectors.mapInArrow(_sums, "width int, i int, total long").groupBy("width", "i")
            .agg(F.sum("total").alias("total")).toPandas().sort_values(["width", "i"]))
    if sums.empty:
        return None
    counts = sums[sums.i == 0].sort_values(["total", "width"])
    rows, width = int(counts.total.iloc[-1]), int(counts.width.iloc[-1])
    own = sums.total[(sums.width == width) & (sums.i > 0)].to_numpy()
    matrix = covariance(vectors.where(F.size(vector) == width), rows, own)
    variances, axes = eigenvectors(matrix)
    total = float(np.trace(matrix))
    kept = min(components, int((variances > total * width * np.finfo(np.float64).eps).sum()))
    return Whitening(rows, own, axes[:, :kept], variances[:kept], total)


def whitened(vector: Column, fit: Whitening) -> Column:
    """The components of a whole-number vector, each at unit variance; null
    for a vector that the fit left out."""
    turn = fit.axes / np.sqrt(fit.variances)

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        x = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(fit.sums))
        out = centred(x, fit.rows, fit.sums) @ turn
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * turn.shape[1], out.ravel())

    # The function runs on every row, whatever a condition around it says.
    fits = F.coalesce(F.size(vector) == len(fit.sums), F.lit(False))
    return F.when(fits, project(F.when(fits, vector).otherwise(F.lit(fit.sums.tolist()))))


def deviation(vector: Column, fit: Whitening) -> Column:
    """The squared distance from the mean, times the squared number of rows:
    a whole number, exact as a decimal."""
    apart = F.zip_with(vector, F.lit(fit.sums.tolist()), lambda x, s: (x * fit.rows - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))


def identity_error(df: DataFrame, vector: str, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity at most."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    entries = df.agg(*[F.covar_pop(F.col(vector)[i], F.col(vector)[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(entries, pairs))
