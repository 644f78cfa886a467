"""Whitening of embeddings with exact eigenvalues.

Entries are rounded down to steps of 1/256, so the scatter of all vectors is a matrix of integers that Spark sums
exactly. Its characteristic polynomial is computed modulo many primes, one Hessenberg reduction for each, and put
together by Chinese remaindering. All its roots are real, so the sign changes of its shifted coefficients count the
roots above any number, which isolates each eigenvalue to any precision, repeated ones too. Inverse iteration close
to the eigenvalue then gives the component.

The scatter has a row and a column for each dimension, whatever the number of vectors; only it reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import prepare, stored

STEPS = 256
DIGITS = 60
ROOT_BITS = 110


class Whitening(NamedTuple):
    """What :func:`learn` finds. Components are unit vectors by falling variance, in squared steps of 1/256."""

    vectors: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def steps(vector: Column) -> Column:
    """A vector's entries in whole steps, or null if it is null or has an entry that is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sum_products(dimensions: int):
    """Sums of the products of every two entries. A constant entry of 1 adds the plain sums and the count."""
    upper = np.triu_indices(dimensions + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(upper[0]), dtype=object)
        for batch in batches:
            x = np.column_stack([_matrix(batch, dimensions), np.ones(len(batch), dtype=np.int64)])
            largest = int(np.abs(x).max(initial=0))
            # Doubles add whole numbers exactly up to 2^53; larger ones are added as Python integers.
            x = x.astype(np.float64 if largest * largest * len(x) < 1 << 53 else object)
            total += np.array([int(v) for v in (x.T @ x)[upper]], dtype=object)
        sums = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), sums], names=["row", "col", "value"])

    return run


def scatter(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sum, and their covariance times the squared number, all exact."""
    cells = vectors.mapInArrow(_sum_products(dimensions), "row int, col int, value decimal(38,0)").groupBy("row", "col").agg(F.sum("value").alias("value"))
    full = np.zeros((dimensions + 1, dimensions + 1), dtype=object)
    for cell in cells.collect():
        full[cell.row, cell.col] = full[cell.col, cell.row] = int(cell.value)
    n, sums = full[-1, -1], full[-1, :-1]
    return n, list(sums), n * full[:-1, :-1] - np.outer(sums, sums)


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime below 2^31, the constant first."""
    h = (matrix % prime).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not below.size:
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, each from the ones before it.
    leading = np.zeros((d + 1, d + 1), dtype=np.int64)
    leading[0, 0] = 1
    chain = np.zeros(d, dtype=np.int64)
    for k in range(d):
        if k:
            chain[k - 1] = 1
            chain[:k] = chain[:k] * h[k, k - 1] % prime
        leading[k + 1, 1:] = leading[k, :-1]
        known = np.append(chain[:k] * h[:k, k] % prime, h[k, k])
        leading[k + 1] = (leading[k + 1] - (known[:, None] * leading[:k + 1] % prime).sum(axis=0)) % prime
    return leading[d].tolist()


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` (at most 2^31) whose product exceeds ``product``."""
    found, reached, candidate = [], 1, limit | 1
    while reached <= product:
        candidate -= 2
        odd = candidate - 1
        twos = (odd & -odd).bit_length() - 1
        # These three bases decide primality for every number below 4,759,123,141.
        if all(pow(b, odd >> twos, candidate) == 1 or any(pow(b, odd >> k, candidate) == odd for k in range(1, twos + 1)) for b in (2, 7, 61)):
            found.append(candidate)
            reached *= candidate
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix) for a covariance of integers, the constant first."""
    d, trace = len(matrix), int(np.trace(matrix))
    # Without negative roots, the coefficients are largest when all roots are equal.
    largest = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_below(1 << 31, 2 * largest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column("prime").to_pylist()
            yield pa.RecordBatch.from_pydict({"prime": chosen, "rest": [polynomial_modulo(matrix, p) for p in chosen]})

    frame = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    rests = {r.prime: r.rest for r in frame.mapInArrow(run, "prime long, rest array<long>").collect()}
    coefficients, product = [0] * (d + 1), 1
    for prime in primes:
        inverse = pow(product, -1, prime)
        coefficients = [c + product * ((rest - c) * inverse % prime) for c, rest in zip(coefficients, rests[prime])]
        product *= prime
    return [c - product if 2 * c > product else c for c in coefficients]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, repeated ones included, if all roots are real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, highest: int) -> list[Decimal]:
    """The ``count`` largest positive roots, none above ``highest``, to :data:`ROOT_BITS` bits of that bound."""
    d = len(polynomial) - 1
    places = max(ROOT_BITS - highest.bit_length(), 0)
    scaled = [c << places * (d - k) for k, c in enumerate(polynomial)]
    found = []
    for k in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low, high = 0, (highest << places) + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        with localcontext(prec=2 * DIGITS):
            found.append((Decimal(low) + Decimal("0.5")) / (1 << places))
    return found


def components(matrix: np.ndarray, eigenvalues: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors by inverse iteration, each at right angles to the ones before it."""
    d, found = len(matrix), []

    def unit(vector: np.ndarray) -> np.ndarray:
        for other in found:
            vector = vector - other * (vector @ other)
        return vector / (vector @ vector).sqrt()

    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object)
        for eigenvalue in eigenvalues:
            a = exact - np.diag([eigenvalue] * d)
            order = np.arange(d)
            for k in range(d):
                pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
                a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
                a[k, k] = a[k, k] or Decimal(10) ** -DIGITS
                a[k + 1:, k] = a[k + 1:, k] / a[k, k]
                a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
            # A fixed start with parts in all directions.
            vector = unit(np.array([Decimal(1 + (k * k * 37 + k * 11) % 101) for k in range(d)], dtype=object))
            for _ in range(3):
                vector = vector[order]
                for k in range(1, d):
                    vector[k] -= a[k, :k] @ vector[:k]
                for k in range(d - 1, -1, -1):
                    vector[k] = (vector[k] - (a[k, k + 1:] @ vector[k + 1:] if k < d - 1 else 0)) / a[k, k]
                vector = unit(vector)
            found.append(vector)
    return np.array(found, dtype=np.float64).reshape(-1, d)


def _projections(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Deviations from the mean times the number of vectors, exact, and whitened vectors."""
    largest = model.vectors * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    exact = np.int64 if largest * largest * len(model.sums) < 1 << 63 else object
    deviations = x.astype(exact) * model.vectors - np.array(model.sums, dtype=exact)
    return deviations, deviations.astype(np.float64) / model.vectors @ (model.components / np.sqrt(model.variances)[:, None]).T


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model.components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            white = _projections(_matrix(batch, len(model.sums)), model)[1]
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"cell": np.arange(k * k), "value": total.ravel()})

    cells = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return max((abs(c.value / model.vectors - (c.cell % (k + 1) == 0)) for c in cells), default=0.0)


def learn(table: DataFrame, count: int = 4, vector_column: str = "embedding") -> Whitening | None:
    """Mean and up to ``count`` components of all distinct vectors; only those with a variance above 0 are given.

    Vectors that are null or have an entry that is null or not finite are left out, and so are those with another
    number of entries than most. None if no vector is left. Other columns are ignored.
    """
    spark = prepare(table.sparkSession)
    vectors = stored(table.select(steps(F.col(vector_column)).alias("x")).where("size(x) > 0").distinct(), "distinct-vectors")
    most = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    vectors = vectors.where(F.size("x") == most["size"])
    n, sums, matrix = scatter(vectors, most["size"])
    trace = int(np.trace(matrix))
    eigenvalues = largest_roots(characteristic_polynomial(spark, matrix), count, trace) if trace else []
    model = Whitening(n, sums, components(matrix, eigenvalues), np.array([float(e / n / n) for e in eigenvalues]),
                      np.array([float(e / trace) for e in eigenvalues]), 0.0)
    return model._replace(identity_error=_identity_error(vectors, model))


def whiten(table: DataFrame, model: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The identifier, ``deviation`` and ``whitened`` of each vector that :func:`learn` would not leave out.

    ``deviation`` is the squared distance from the mean, in steps, times the squared number of distinct vectors.
    ``whitened`` has one entry for each component, with variance 1 over the distinct vectors. Without a model the
    result is empty. Other columns are ignored.
    """
    rows = table.select(F.col(id_column).alias("id"), steps(F.col(vector_column)).alias("x"))
    rows = rows.where(F.size("x") == len(model.sums)) if model else rows.limit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations, white = _projections(_matrix(batch, len(model.sums)), model)
            squares = pa.array([Decimal(int(v)) for v in (deviations * deviations).sum(axis=1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), squares, pa.array(list(white), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_column)
