"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Vectors are put on an integer grid, so that equal ones are recognised and sums are exact. The
scatter matrix around the mean is summed up by the tasks; only its one row for each pair of
dimensions reaches the Spark driver. There a pivoted Cholesky factorisation splits it, and
one-sided Jacobi rotations make the columns of the triangular factor orthogonal: their squared norms
are the eigenvalues and the normalised columns the components. Both steps keep small
eigenvalues accurate, and dimensions that depend on others end the factorisation early.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.tables import Steps, read
from spendlake.session import ship_by_value

#: The grid: a number c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Vectors handled at once.
BLOCK = 4096

_LARGEST = (1 << 63) - 1


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to the positive semidefinite ``matrix``, with a column for each independent dimension.

    Rows keep the order of the matrix; taken in the order in which they were chosen, they are triangular.
    """
    rest, columns = matrix.astype(float), []
    least = len(matrix) * np.finfo(float).eps * rest.diagonal().max(initial=0.0)
    while len(columns) < len(matrix):
        pivot = int(rest.diagonal().argmax())
        if not rest[pivot, pivot] > least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0.0
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of factor @ factor.T, falling, and its unit eigenvectors as columns.

    Each sweep rotates every pair of columns once until they are orthogonal, half of all columns
    against the other half at a time.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(factor.shape[0])])
    ring = np.arange(len(columns))
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(columns) - 1):
            i, j = ring[: len(ring) // 2], ring[::-1][: len(ring) // 2]
            a, b = columns[i], columns[j]
            aa, bb, ab = (np.einsum("kd,kd->k", x, y) for x, y in ((a, a), (b, b), (a, b)))
            size = np.sqrt(aa * bb)
            worst = max(worst, float(np.divide(np.abs(ab), size, out=np.zeros_like(ab), where=size > 0).max(initial=0.0)))
            slope = np.divide(bb - aa, 2 * ab, out=np.full_like(ab, np.inf), where=ab != 0)
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            columns[i], columns[j] = cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst < 1e-15 * max(4, len(columns)):
            break
    values = np.einsum("kd,kd->k", columns, columns)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 0][: factor.shape[1]]
    return values[order], (columns[order] / np.sqrt(values[order])[:, None]).T


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of ``vectors`` (vec_id, embedding): the vector on the grid, as bytes of 64-bit numbers.

    Vectors that are NULL, empty or hold NULL or non-finite numbers are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["embedding"]
            sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            numbers = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # NULL becomes NaN
            ends = np.cumsum(sizes)
            wrong = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
            rows = np.flatnonzero((sizes > 0) & (wrong[ends] == wrong[ends - sizes]))
            grid = (np.floor(SCALE * np.nan_to_num(numbers, posinf=0, neginf=0)) + SHIFT).astype("<i8")
            data = [grid[ends[i] - sizes[i] : ends[i]].tobytes() for i in rows]
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(data, pa.binary())], ["vec_id", "x"])

    typed = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return typed.mapInArrow(run, "vec_id long, x binary")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most BLOCK rows with their vectors as a matrix."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, np.frombuffer(b"".join(part["x"].to_pylist()), dtype="<i8").reshape(len(part), -1)


def sums(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The exact sum of the vectors (x) for each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions, dtype=np.int64)
        for _, x in _matrices(batches):
            total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(total)], ["i", "total"])

    rows = vectors.select("x").mapInArrow(run, "i long, total long").groupBy("i").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(dimensions, dtype=np.int64)
    for row in rows:
        found[row["i"]] = row["total"]
    return found


def scatter(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sum of the products of all pairs of coordinates of (x - mean) @ axes."""
    size = axes.shape[1]
    i, j = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in _matrices(batches):
            z = (x - mean) @ axes
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    rows = vectors.select("x").mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    found = np.zeros((size, size))
    for row in rows:
        found[row["i"], row["j"]] = found[row["j"], row["i"]] = row["total"]
    return found


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors with the given ``sums``.

    ``axes`` are the components, each divided by the root of its eigenvalue; ``explained`` are their shares
    of all variance, and ``error`` is how far the whitened vectors' covariance is from the identity at most.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    error: float


def learn_whitening(grid: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors of ``grid`` (x), all of one length; None if there are none."""
    steps = Steps(grid.sparkSession, "whitening")
    distinct = steps.keep(grid.select("x").distinct())
    n, size = distinct.agg(F.count("*"), F.max(F.octet_length("x"))).first()
    if not n:
        return None
    total = sums(distinct, size // 8)
    mean = total / n
    variance = scatter(distinct, mean, np.eye(size // 8)) / n
    values, vectors = jacobi(pivoted_cholesky(variance))
    values, vectors = values[:components], vectors[:, :components]
    axes = vectors / np.sqrt(values)
    error = np.abs(scatter(distinct, mean, axes) / n - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, total, axes, values / max(variance.trace(), np.finfo(float).tiny), float(error))


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """For each vector the exact squared length of n * x - total; None where that exceeds 64 bits."""
    far = np.abs(n * x.astype(float) - total).max(initial=0.0)
    if n * float(np.abs(x).max(initial=0)) < 2.0**62 and far * far * x.shape[1] < 2.0**62:
        return ((n * x - total) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(axis=1)
    return [int(value) if value <= _LARGEST else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding): one row for each vector and component.

    Gives (vec_id, component, n, deviation, whitened, explained, identity_error); components are numbered from 1
    by falling variance. Vectors that are NULL, empty or hold NULL or non-finite numbers have no rows, nor have those
    whose length is not the most frequent one. Repeated vectors count once in learning, and each row is returned.
    There are fewer components if the vectors vary in fewer directions, so none for an empty table or equal vectors.
    ``deviation`` is NULL where it exceeds 64 bits. Other columns are ignored.
    """
    grid = Steps(vectors.sparkSession, "whitening-grid").keep(on_grid(vectors))
    lengths = grid.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    grid = grid.where(F.octet_length("x") == (lengths["size"] if lengths else 0))
    learned = learn_whitening(grid, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            k = learned.axes.shape[1]
            columns = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, learned.n, dtype=np.int64)),
                pa.array(deviations(x, learned.n, learned.sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(((x - learned.sums / learned.n) @ learned.axes).ravel()),
                pa.array(np.tile(learned.explained, len(x))),
                pa.array(np.full(len(x) * k, learned.error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, _COLUMNS)

    return grid.mapInArrow(run, _SCHEMA)


_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest whitened components of every embedding."""
    return whiten(read(spark, tables_dir, "embeddings"))


ship_by_value(sys.modules[__name__])
