"""Whitening of vectors by a spectral divide-and-conquer of their covariance.

The sums over all vectors are made on the executors; only matrices of the
vectors' width come back.  There, polar decompositions of the shifted covariance
give projectors on the components above and below the shift.  Each half is split
again until single components are left, and these go out to all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldflow.llm.chunks import settled

EPS = np.finfo("float64").eps
# A component with less than this share of the largest one's variance has none but rounding errors.
LEAST_SHARE = 1e-12
# Vectors turned into one matrix at a time; a bound on memory only.
ROWS_AT_ONCE = 4096


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a regular symmetric matrix.

    QDWH iteration: Halley steps, each one QR factorization, with weights that
    follow ``low``, a lower bound of the singular values; about six are enough.
    """
    x, size = matrix / np.linalg.norm(matrix), len(matrix)
    try:
        low = max(1 / np.linalg.norm(np.linalg.inv(x)), EPS)
    except np.linalg.LinAlgError:
        low = EPS
    while True:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        if 1 - low < 1e-6:  # cubic convergence: this step reached full precision
            return (x + x.T) / 2
        low = min(low * (a + b * square) / (1 + c * square), 1.0)


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below some shift; none if all are equal."""
    size = len(matrix)
    reach = np.abs(matrix).sum(1).max()
    low, high, shift = -reach, reach, float(np.median(np.diag(matrix)))
    draw = np.random.default_rng(size)
    while high - low > 4 * EPS * size * reach:
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(float(np.trace(projector)))
        # an eigenvalue at the shift itself leaves no true projector
        clean = np.abs(projector @ projector - projector).max() < 1e-9
        if 0 < above < size and clean:
            basis = draw.normal(size=(size, above))
            for _ in range(2):
                basis, _ = np.linalg.qr(projector @ basis)
            whole, _ = np.linalg.qr(basis, mode="complete")
            return whole[:, :above], whole[:, above:]
        if clean:
            low, high = (shift, high) if above else (low, shift)
            shift = (low + high) / 2
        else:
            shift += (high - shift) * draw.uniform(0.01, 0.1)
    return None


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    def split(part: np.ndarray, basis: np.ndarray) -> list[np.ndarray]:
        even = np.abs(part - np.eye(len(part)) * part[0, 0]).max() <= EPS * np.abs(part).max()
        halves = None if len(part) == 1 or even else _halves(part)
        if halves is None:
            return [basis]
        return [one for half in halves
                for one in split((half.T @ part @ half + (half.T @ part @ half).T) / 2, basis @ half)]

    vectors = np.hstack(split(matrix, np.eye(len(matrix)))) if len(matrix) else matrix
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)


def _total(vectors: DataFrame, width: tuple[int, ...], kind: str,
           measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over matrices of vectors, added up along a tree of tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(x) for _, x in _matrices(batches, "x")), np.zeros(width, kind))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = vectors.mapInArrow(add, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total, kind).reshape(width))
    return parts.treeAggregate(np.zeros(width, kind), np.add, np.add)


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """floor(scale * c) of every entry c, in double precision; null for a vector that takes no part."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(entries, lambda c: F.floor(c * scale)))


def whiten(table: DataFrame, count: int = 4, key: str = "vec_id", vector: str = "embedding",
           scale: int = 256) -> DataFrame:
    """The first ``count`` whitened components of every vector of ``table``, one row each.

    Entries become whole numbers of 1 / ``scale``, so that equal vectors count once
    and sums are exact.  Columns: the key, component (from 1), n (distinct
    vectors), deviation (squared distance of n times the vector from the sum of
    all, null beyond a long), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened
    components is from the identity).

    Null and empty vectors, and those with null or non-finite entries, give no
    rows; nor do vectors of another length than most.  Repeated rows each give
    theirs.  A component without variance has a null ``whitened``.  Other columns
    are not read, and an empty table gives no rows.
    """
    rows = table.select(F.col(key).cast("long").alias("key"), whole_numbers(vector, scale).alias("x")
                        ).where("x IS NOT NULL")
    fit = settled(rows.select("x").distinct())
    most = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = (most["width"], most["count"]) if most else (1, 0)
    fit, rows = (one.where(F.size("x") == width) for one in (fit, rows))

    sums = _total(fit, (width,), "int64", lambda x: x.sum(0))
    mean = sums / max(n, 1)
    covariance = _total(fit, (width, width), "float64",
                        lambda x: (x - mean).T @ (x - mean)) / max(n, 1)
    values, vectors = components(covariance)
    count = min(count, width)
    varied = values[:count] > LEAST_SHARE * values[0]
    turn = vectors[:, :count][:, varied] / np.sqrt(values[:count][varied])
    found = len(turn.T)
    spread = _total(fit, (found, found), "float64",
                    lambda x: ((x - mean) @ turn).T @ ((x - mean) @ turn)) / max(n, 1)
    error = float(np.abs(spread - np.eye(found)).max()) if found else None
    shares = [float(one / values.sum()) if values.sum() > 0 else None for one in values[:count]]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, "x"):
            white = np.full((len(x), count), np.nan)
            white[:, varied] = (x - mean) @ turn
            reach = int(n) * int(np.abs(x).max()) + int(np.abs(sums).max())
            exact = "int64" if reach ** 2 * width < 2 ** 63 else object
            off = ((n * x.astype(exact) - sums.astype(exact)) ** 2).sum(1)
            off = [one if one < 2 ** 63 else None for one in off.tolist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(np.repeat(np.arange(len(x)), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype="int32"), len(x))),
                 pa.array([n] * len(x) * count, pa.int64()),
                 pa.array([one for one in off for _ in range(count)], pa.int64()),
                 pa.array(white.ravel(), from_pandas=True),
                 pa.array(shares * len(x), pa.float64()),
                 pa.array([error] * len(x) * count, pa.float64())],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(
        project, "key long, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double").withColumnRenamed("key", key)
