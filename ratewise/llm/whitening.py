"""Whitening of vectors by their principal components.

The covariance is summed over the cluster from centred vectors.  Its size is that of
one vector squared, so the eigenproblem is solved in one place: Householder
reflections make the matrix tridiagonal, Sturm counts bisect for the largest
eigenvalues, and inverse iteration finds their vectors, kept at right angles where
eigenvalues lie close together.  The projection is then broadcast to all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ratewise.session import new_path, ship_package
from ratewise.sources.tables import read_input

COMPONENTS = 32
# Eigenvalues nearer than this share of the matrix's size form a cluster.
CLUSTER = 1e-3
# A component with less than this share of the largest variance is rounding noise.
LEAST_VARIANCE = 1e-12

SCALE, SHIFT = 64, 1_000_000


@dataclass
class Moments:
    """Number, mean and covariance of vectors.  The mean is the sum of two parts,
    the second below the rounding of the first."""

    n: int
    sums: list
    mean: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(float)


def moments(vectors: DataFrame, size: int) -> Moments:
    """Moments of ``vectors(vector)``, all of length ``size``.  The covariance has
    the divisor ``n`` and is summed from centred values."""
    total = vectors.agg(F.count("*"), *[F.sum(F.col("vector")[i]) for i in range(size)]).first()
    n, sums = total[0], list(total[1:])
    if not n:
        return Moments(0, sums, np.zeros(size), np.zeros(size), np.zeros((size, size)))
    mean = np.array([s / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's sums of centred values (row -1) and of their products."""
        found = np.zeros((size + 1, size))
        for batch in batches:
            centred = _matrix(batch) - mean
            found[0] += centred.sum(axis=0)
            found[1:] += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, size)), pa.array(found.tolist())], names=["row", "sums"])

    parts = vectors.select("vector").mapInArrow(products, "row long, sums array<double>")
    rows = parts.groupBy("row").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).orderBy("row").collect()
    found = np.array([r["sums"] for r in rows]) / n
    return Moments(n, sums, mean, found[0], found[1:] - np.outer(found[0], found[0]))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that make a
    symmetric matrix tridiagonal."""
    a, mirrors = matrix.astype(float).copy(), []
    for i in range(len(a) - 2):
        mirror = a[i + 1 :, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        mirrors.append(mirror)
        a[i + 1 :, i:] -= 2 * np.outer(mirror, mirror @ a[i + 1 :, i:])
        a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value: the negative terms of its Sturm
    sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], off**2])
    term, below = np.ones_like(values), np.zeros(len(values), dtype=int)
    for d, square in zip(diagonal, squares):
        term = d - values - square / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, in falling order, to the last bit that
    bisection can tell."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += np.finfo(float).eps * np.maximum(np.abs(high), np.abs(low)) + np.finfo(float).tiny
    smaller = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_below(diagonal, off, middle) > smaller
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for every shift (columns of ``right``) by
    elimination with row exchanges."""
    n, least = len(diagonal), np.finfo(float).eps * (max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1)
    x, upper = right.copy(), np.zeros((n, 3, len(shifts)))
    own = np.array([diagonal[0] - shifts, np.full(len(shifts), off[0] if n > 1 else 0.0), np.zeros(len(shifts))])
    for i in range(n - 1):
        below = np.array([np.full(len(shifts), off[i]), diagonal[i + 1] - shifts,
                          np.full(len(shifts), off[i + 1] if i + 2 < n else 0.0)])
        swap = np.abs(below[0]) > np.abs(own[0])
        first, second = np.where(swap, below, own), np.where(swap, own, below)
        a, b = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        first[0] = np.where(np.abs(first[0]) < least, least, first[0])
        factor = second[0] / first[0]
        upper[i], x[i], x[i + 1] = first, a, b - factor * a
        own = np.array([second[1] - factor * first[1], second[2] - factor * first[2], np.zeros(len(shifts))])
    own[0] = np.where(np.abs(own[0]) < least, least, own[0])
    x[n - 1] /= own[0]
    for i in range(n - 2, -1, -1):
        later = upper[i, 1] * x[i + 1] + (upper[i, 2] * x[i + 2] if i + 2 < n else 0)
        x[i] = (x[i] - later) / upper[i, 0]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, in falling order, and
    their unit eigenvectors as rows.  An eigenvector's largest entry is positive."""
    if not len(matrix) or not k:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    size = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    start = np.concatenate([[True], values[:-1] - values[1:] > CLUSTER * size])
    clusters = np.flatnonzero(start)[np.cumsum(start) - 1]
    vectors = np.random.default_rng(0).normal(size=(len(matrix), k))
    for _ in range(5):
        vectors = _solve_shifted(diagonal, off, values, vectors / np.linalg.norm(vectors, axis=0))
        vectors /= np.abs(vectors).max(axis=0)
        for i in range(k):
            earlier = vectors[:, clusters[i] : i]
            for _ in range(2):
                vectors[:, i] -= earlier @ (earlier.T @ vectors[:, i])
            vectors[:, i] /= np.linalg.norm(vectors[:, i])
    for i in range(len(mirrors) - 1, -1, -1):
        vectors[i + 1 :] -= 2 * np.outer(mirrors[i], mirrors[i] @ vectors[i + 1 :])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
    return values, (vectors * signs).T


@dataclass
class Whitening:
    """Fitted components: ``projection`` holds one row a component, divided by the
    root of its variance; ``explained`` is its share of the whole variance."""

    size: int
    moments: Moments
    projection: np.ndarray
    explained: np.ndarray


def _usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    finite = (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(finite if size is None else finite & (F.size("vector") == size))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Components of all ``vectors(vector)`` with a finite value in every place.

    Where lengths differ, the commonest counts (of equally common ones the longest),
    and other vectors take no part.  Components without variance are left out, so a
    table of equal vectors, or an empty one, has none."""
    ship_package(vectors.sparkSession)
    length = _usable(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 0
    found = moments(_usable(vectors, size).select("vector"), size)
    values, axes = leading_components(found.covariance, min(components, size))
    real = values > LEAST_VARIANCE * values.max(initial=0)
    values, axes = values[real], axes[real]
    return Whitening(size, found, axes / np.sqrt(values)[:, None], values / np.trace(found.covariance) if len(values) else values)


def whiten(vectors: DataFrame, model: Whitening, *others: Column) -> DataFrame:
    """``(vec_id, whitened array<double>)`` for every row of ``vectors(vec_id,
    vector)`` that could have been fitted on, with the columns ``others``.  Repeated
    rows stay repeated."""
    sent = vectors.sparkSession.sparkContext.broadcast((model.moments.mean, model.moments.rest, model.projection.T))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, rest, projection = sent.value
        for batch in batches:
            found = (_matrix(batch) - mean - rest) @ projection
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield batch.drop_columns("vector").append_column("whitened", pa.ListArray.from_arrays(ends, found.ravel()))

    rows = _usable(vectors, model.size).select("vec_id", *others, "vector")
    return rows.mapInArrow(project, rows.drop("vector").schema.add("whitened", ArrayType(DoubleType())))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry by which the covariance of ``whitened`` differs from the
    identity matrix."""
    found = moments(whitened.select(F.col("whitened").alias("vector")), components)
    return float(np.abs(found.covariance - np.eye(components)).max(initial=0))


def squared_deviation(model: Whitening):
    """``n`` squared times a whole-number vector's squared distance from the mean,
    exactly; null where a long can't hold it."""
    sums = F.array(*[F.lit(s).cast("long") for s in model.moments.sums])

    def square(x, s):
        away = F.try_subtract(F.try_multiply(x.cast("long"), F.lit(model.moments.n)), s)
        return F.try_multiply(away, away)

    return F.aggregate(F.zip_with("vector", sums, square), F.lit(0).cast("long"), lambda total, x: F.try_add(total, x))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its leading components, one row each.  Entries are first
    rounded down to steps of 1/64 and made positive."""
    table = read_input(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    vectors = _usable(table).select("vec_id", F.transform(
        "vector", lambda x: F.floor(x.cast("double") * SCALE) + SHIFT).alias("vector"))
    model = fit_whitening(vectors)
    path = new_path(spark, "whitened")
    whiten(vectors, model, squared_deviation(model).alias("deviation")).write.parquet(path)
    stored = spark.read.parquet(path)
    error = identity_error(stored, len(model.projection))
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return stored.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.moments.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
