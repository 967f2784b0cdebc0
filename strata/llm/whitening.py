"""Whitening of embedding vectors by the leading components of their covariance.

Spark adds up counts, sums and centred products over all vectors; what reaches the
driver has the size of one covariance matrix, whatever the number of rows. There the
leading eigenvalues are isolated by spectrum slicing: the signs of the pivots in an
LDL' factorisation of the shifted matrix tell how many eigenvalues lie below the
shift. Rayleigh quotient iteration then sharpens each one, and the counts confirm
which one it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.tables import read_table

COMPONENTS = 8
# Entries become whole numbers, so that their sums are exact in any order.
STEPS, OFFSET = 1024, 100_000
# Larger entries, which no embedding has, are cut to this size.
LARGEST = 1 << 40
_EPS = np.finfo(float).eps


# ------------------------------------------------------------- spectrum slicing


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            u = x / size
            a[k + 1 :, k:] -= 2 * np.outer(u, u @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie below ``shift``: the negative pivots of the LDL' factorisation."""
    tiny = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    count, pivot = 0, 1.0
    for d, e in zip(diagonal.tolist(), [0.0, *(off * off).tolist()]):
        pivot = d - shift - e / pivot
        if abs(pivot) < tiny * _EPS:
            pivot = -tiny * _EPS
        count += pivot < 0
    return count


def _sharpened(matrix: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors in ``found``."""
    scale = np.abs(matrix).max() * len(matrix)
    x = start
    for turn in range(30):
        try:
            y = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(matrix - (shift + scale * _EPS) * np.eye(len(matrix)), x)
        for _ in range(2):
            y -= found.T @ (found @ y)
            y /= np.linalg.norm(y)
        x, value = y, float(y @ matrix @ y)
        if turn > 1:  # the first steps keep the shift, so that the nearest eigenvalue wins
            if np.linalg.norm(matrix @ x - value * x) <= 4 * _EPS * scale:
                break
            shift = value
    return value, x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero to rounding are left out. The largest entry of each vector is positive."""
    size = len(matrix)
    values, vectors = np.empty(0), np.empty((0, size))
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if not scale > 0:
        return values, vectors
    diagonal, off = tridiagonal(matrix)
    random = np.random.default_rng(5)
    tolerance = 8 * _EPS * scale
    for rank in range(size - 1, max(-1, size - 1 - k), -1):
        low, high = -tolerance, scale * (1 + 1e-9)
        below, above = 0, size  # eigenvalues below low and below high
        while True:
            middle = (low + high) / 2
            if above - below == 1 or high - low <= tolerance:
                value, vector = _sharpened(matrix, middle, vectors, random.standard_normal(size))
                if low - tolerance <= value <= high + tolerance:
                    break
                if high - low <= tolerance:
                    raise ArithmeticError("no eigenvector was found for an isolated eigenvalue")
            count = count_below(diagonal, off, middle)
            if count <= rank:
                low, below = middle, count
            else:
                high, above = middle, count
        if value <= size * _EPS * scale:
            break
        values = np.append(values, value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors


# ------------------------------------------------------------------- the vectors


def _whole_numbers(column: pa.Array, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector has ``size`` finite entries, and those vectors in whole numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    levels = np.clip(np.floor(values[finite] * STEPS), -LARGEST, LARGEST)
    return rows[finite], levels.astype(np.int64) + OFFSET


def _totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each entry, over the vectors of the most frequent length."""

    def add(batches):
        for batch in batches:
            column = batch.column(0)
            for size in pc.unique(pc.fill_null(pc.list_value_length(column), 0)).to_pylist():
                if size:
                    _, x = _whole_numbers(column, size)
                    sums = pa.array([[len(x), *x.sum(axis=0).tolist()]], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array([size]), sums], ["size", "sums"])

    sums = vectors.mapInArrow(add, "size long, sums array<long>")
    entries = sums.select("size", F.posexplode("sums")).groupBy("size", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    rows = sorted(entries.collect())
    counts = {r["size"]: int(r["sum"]) for r in rows if r["pos"] == 0}
    size = max(counts, key=lambda s: (counts[s], s), default=0)
    return counts.get(size, 0), [int(r["sum"]) for r in rows if r["size"] == size and r["pos"]]


def _second_moments(vectors: DataFrame, centred, size: int) -> np.ndarray:
    """Sum of the products of each pair of entries, over the rows that ``centred`` gives for a batch."""
    upper = np.triu_indices(size)

    def multiply(batches):
        total = np.zeros((size, size))
        for batch in batches:
            y = centred(batch.column(0))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([total[upper].tolist()], pa.list_(pa.float64()))], ["products"])

    products = vectors.mapInArrow(multiply, "products array<double>").select(F.posexplode("products"))
    rows = products.groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    out = np.zeros((size, size))
    order = np.array([r["pos"] for r in rows], int)
    out[upper[0][order], upper[1][order]] = [r["sum"] for r in rows]
    return out + np.triu(out, 1).T


def whiten(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the leading components of all vectors, each scaled to a variance of 1.

    Entries c count as floor(1024 * c) + 100000. The components are the unit
    eigenvectors of the covariance (divisor: number of vectors), numbered from 1 by
    falling eigenvalue. Returned for each vector and component: ``key``, ``component``,
    ``n`` (number of vectors), ``deviation`` (exact sum over the entries of
    (n * x - sum)**2, decimal), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (largest difference between the covariance of the
    whitened vectors and the identity, measured over all of them).

    Vectors that are null, or hold null or non-finite entries, take no part, and neither
    do those of another length than most. Repeated rows each count; a null key stays null.
    Directions without variance have no component, so a single vector gives no rows.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).alias("vector"))
    n, sums = _totals(rows.select("vector"))
    size = len(sums)
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)  # the mean, rounded to a whole number
    off_middle = [s - n * m for s, m in zip(sums, middle.tolist())]
    rest = np.array([x / n for x in off_middle])

    def centred(column: pa.Array) -> np.ndarray:
        return (_whole_numbers(column, size)[1] - middle).astype(float)

    # Products of small whole numbers add up exactly; the fraction left of the mean is taken out afterwards.
    covariance = _second_moments(rows.select("vector"), centred, size) / max(n, 1) - np.outer(rest, rest)
    values, axes = leading_components(covariance, components)
    scaled = (axes / np.sqrt(values)[:, None]).T

    def coordinates(column: pa.Array) -> np.ndarray:
        return (centred(column) - rest) @ scaled

    k = len(values)
    spread = _second_moments(rows.select("vector"), coordinates, k) / max(n, 1) if k else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(k)).max(initial=0))
    shares = (values / np.trace(covariance)).tolist() if k else []

    def project(batches):
        for batch in batches:
            where, x = _whole_numbers(batch.column(1), size)
            y = x - middle
            far = int(np.abs(y).max(initial=0)) * n + n
            steps = (y if far * far * size < 1 << 63 else y.astype(object)) * n - np.array(off_middle, np.int64)
            deviation = pa.array((steps * steps).sum(axis=1).tolist(), pa.decimal128(38, 0))
            whitened = pa.array(((y - rest) @ scaled).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(where)), deviation, whitened], ["key", "deviation", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    if not k:
        rows = rows.limit(0)
    found = rows.mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    return found.select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        key,
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading components of all embeddings."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
