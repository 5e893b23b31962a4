"""Whitening of embeddings along their strongest directions, found by contour integration.

Vectors are rounded to integers first, so sums over any number of rows are
exact. The covariance is a small matrix (dimension by dimension) and is summed
on the cluster. Its largest eigenpairs come from the FEAST method: the
resolvent, integrated around an interval of eigenvalues, projects random
vectors onto exactly the wanted subspace, where a small dense problem gives the
pairs. The number of eigenvalues in the interval is known beforehand from the
signs of a factorisation's pivots, so a missed one is noticed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import stored
from vigil.session import ship_package

#: Integer steps per unit of an embedding's entries.
STEPS = 256
COMPONENTS = 4
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``.

    A symmetric elimination keeps the signs of the eigenvalues. Each step takes
    the largest diagonal entry as its pivot. If that is small beside its column,
    the column's largest entry is taken with it: the two rows around it stand
    for one positive and one negative value.
    """
    a, left, above = matrix - bound * np.eye(len(matrix)), len(matrix), 0
    while left:
        a = a[:left, :left]
        i = np.abs(np.diag(a)).argmax()
        column = np.abs(a[i])
        column[i] = 0
        j = column.argmax()
        if not (a[i, i] or column[j]):
            return above
        single = abs(a[i, i]) >= 0.3 * column[j]
        above += bool(a[i, i] > 0) if single else 1
        left -= 1 if single else 2
        order = np.arange(len(a))
        for place, row in zip(range(len(a) - 1, left - 1, -1), [i] if single else sorted([i, j], reverse=True)):
            order[[place, row]] = order[[row, place]]
        moved = np.flatnonzero(order != np.arange(len(a)))
        a[moved] = a[order[moved]]
        a[:, moved] = a[:, order[moved]]
        a[:left, :left] -= a[:left, left:] @ np.linalg.solve(a[left:, left:], a[left:, :left])
    return above


def _bounds(matrix: np.ndarray, k: int) -> tuple[float, float, int]:
    """An interval that holds the ``k`` largest eigenvalues, and how many it holds (more only if they are tied).

    The matrix has trace 1 and no negative eigenvalue. The interval is tight, as
    the contour around it projects more sharply the smaller it is.
    """
    low, high, top, inside = 0.0, 1.0 + 1e-9, 1.0 + 1e-9, len(matrix)
    while inside != k and high - low > 1e-15:
        middle = (low + high) / 2
        count = eigenvalues_above(matrix, middle)
        if count >= k:
            low, inside = middle, count
        else:
            high, top = middle, top if count else middle
    while top - low > 1e-12 and not eigenvalues_above(matrix, (low + top) / 2):
        top = (low + top) / 2
    return low, top, inside


def largest_components(covariance: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Directions without variance are left out, so fewer may return. The sign of
    a vector is such that its largest entry is positive.
    """
    size, scale = len(covariance), float(np.trace(covariance))
    if not scale > 0:
        return np.empty(0), np.empty((size, 0))
    a = covariance / scale
    k = min(k, eigenvalues_above(a, size * np.finfo(float).eps))
    low, high, inside = _bounds(a, k)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(12)
    around = radius * np.exp(-0.5j * np.pi * (nodes - 1))
    random = np.random.default_rng(0)
    width = min(size, 2 * inside + 4)
    basis = random.standard_normal((size, width))
    for _ in range(100):
        projected = sum(w / 2 * (z * np.linalg.solve((centre + z) * np.eye(size) - a, basis)).real for w, z in zip(weights, around))
        q, _ = np.linalg.qr(projected)
        values, vectors = np.linalg.eigh(q.T @ a @ q)
        values, basis = values[::-1], (q @ vectors)[:, ::-1]
        residual = np.linalg.norm(a @ basis[:, :inside] - basis[:, :inside] * values[:inside], axis=0)
        if (values > low).sum() == inside and residual.max() <= 50 * np.finfo(float).eps * values[0]:
            break
        if (values > low).sum() < inside and width < size:  # a wanted direction was missing from the start vectors
            width = min(size, 2 * width)
            basis = np.hstack([basis, random.standard_normal((size, width - basis.shape[1]))])
    else:
        raise ArithmeticError(f"{inside} eigenvalues lie above {low * scale}, but their vectors were not found")
    kept = basis[:, :k]
    return values[:k] * scale, kept * np.sign(kept[np.abs(kept).argmax(axis=0), np.arange(k)])


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, steps: int = STEPS) -> DataFrame:
    """``(vec_id, x)`` with every entry as a whole number of steps; vectors with null or non-finite entries are left out."""
    entry = vectors[vector_col].cast("array<double>")
    usable = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(usable & (F.size(entry) > 0)).select(
        vectors[id_col].cast("long").alias("vec_id"), F.transform(entry, lambda c: F.floor(c * steps).cast("long")).alias("x"))


def _rows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists have ``length`` entries, and these lists as a matrix."""
    fits = column.value_lengths().to_numpy(zero_copy_only=False) == length
    return fits, column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length, the number of vectors and the sum of each dimension, exact for any long entries."""
    held: dict[int, tuple[int, list[int]]] = {}
    for batch in batches:
        column = batch.column("x")
        for length in set(column.value_lengths().to_pylist()):
            x = _rows(column, length)[1]
            n, total = held.get(length, (0, [0] * length))
            halves = zip((x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist())
            held[length] = n + len(x), [t + (a << 32) + b for t, (a, b) in zip(total, halves)]
    rows = [(length, i, n, s) for length, (n, total) in held.items() for i, s in enumerate(total)]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38)))], ["length", "i", "n", "s"])


def _products(distinct: DataFrame, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The sum of ``y yᵀ`` with ``y`` the centred vector projected ``onto`` the given columns, summed on the cluster."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1],) * 2)
        for batch in batches:
            y = (_rows(batch.column("x"), len(mean))[1] - mean) @ onto
            total += y.T @ y
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "v"])

    sums = distinct.mapInArrow(multiply, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((onto.shape[1],) * 2)
    out[sums.i, sums.j] = out[sums.j, sums.i] = sums.v
    return out


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the strongest components, scaled to unit variance.

    One row per vector and component, with the component's share of all variance
    (``explained``), the vector's squared distance from the mean times n²
    (``deviation``, null where it exceeds a long) and how far the whitened
    coordinates are from being uncorrelated (``identity_error``). Mean and
    covariance count each distinct vector once, so copies carry no extra weight.

    Null vectors and vectors with null or non-finite entries have no rows. Of
    vectors with different lengths, only those of the most frequent length have
    rows (the longer one if tied). Without variance, as in an empty or
    one-vector table, the result is empty. Repeated ids keep a result per row.
    The driver holds one matrix of dimension by dimension.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = integer_vectors(vectors, id_col, vector_col)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = distinct.mapInArrow(_sums, "length int, i int, n long, s decimal(38,0)").groupBy("length", "i").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"))
    length = sums.groupBy("length").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], WHITENED)
    found = sums.where(F.col("length") == length.length).orderBy("i").collect()
    n, total = length.n, [int(r.s) for r in found]
    mean = np.array([s / n for s in total])
    covariance = _products(distinct, mean, np.eye(len(mean))) / n
    values, directions = largest_components(covariance, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(_products(distinct, mean, scaled) / n - np.eye(len(values))).max(initial=0.0))
    explained = values / np.trace(covariance) if len(values) else values
    # Multiplication of longs wraps, so a deviation that fits a long comes out exact whatever lies between.
    wrapped = np.array([s % 2**64 for s in total], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            fits, x = _rows(batch.column("x"), len(mean))
            ids = batch.column("vec_id").filter(pa.array(fits))
            deviation = ((x * n - wrapped) ** 2).sum(axis=1)
            too_large = ((x - mean) ** 2).sum(axis=1) * float(n) ** 2 >= 2.0**63
            of = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(of)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(of), n)), pa.array(deviation[of], mask=too_large[of]), pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(of), error))], [c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table whitened along its four strongest components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
