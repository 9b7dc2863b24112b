"""Whitening of embeddings: uncorrelated components of variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.vectors import check_products, complete_vectors, whole_numbers

# Entries are measured in steps of 1 / SCALE, from SHIFT on.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
EPS = float(np.finfo(float).eps)


@dataclass
class Whitening:
    """``n`` fitted vectors and their ``sums``; ``axes`` has a unit column for each of the ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, without rounding."""
        if self.n * float(np.abs(x).max(initial=0)) >= 2.0**62:
            return x.astype(object) * self.n - self.sums.astype(object)
        return x * self.n - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n).astype(float) @ self.axes / np.sqrt(self.variances)


def matrix_sum(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int]:
    """The entries of the sum of the matrices that ``part`` makes of the vectors in each task.

    Each task adds up its own matrix; only these are shuffled, and one matrix
    reaches the driver.
    """
    arrow = pa.int64() if kind == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(whole_numbers(batch.column(0), SCALE, SHIFT))
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel(), arrow)], ["i", "j", "value"])

    parts = vectors.select("embedding").mapInArrow(run, f"i int, j int, value {kind}")
    return {(r["i"], r["j"]): r["value"] for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """F with F F' = ``matrix``, triangular once its rows are put in the order of the pivots.

    The pivot is always the greatest variance left; the factor ends where only
    rounding is left, so its number of columns is the rank.
    """
    left = matrix.diagonal().copy()
    least = len(left) * EPS * left.max(initial=0)
    factor = np.zeros((len(left), 0))
    while len(left) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0
        factor = np.column_stack((factor, column))
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def jacobi(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated until all are at right angles.

    Rotates pairs of columns, half of all columns at once, in the order of a
    tournament in which each meets each other.
    """
    columns = factor.copy()
    rank = columns.shape[1]
    seats = np.arange(rank + rank % 2)
    turned = rank > 1
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            p, q = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
            met = (p < rank) & (q < rank)
            p, q = p[met], q[met]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            slanted = np.abs(ab) > 4 * len(columns) * EPS * np.sqrt(aa * bb)
            turned |= bool(slanted.any())
            ratio = (bb - aa) / np.where(slanted, 2 * ab, 1)
            tangent = np.where(slanted, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, p], columns[:, q] = (a - tangent * b) * cosine, (tangent * a + b) * cosine
            seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))
    return columns


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The first ``components`` axes of ``vectors`` (see ``complete_vectors``); None if there are none.

    All sums are whole numbers, so the covariance is exact until its last division
    and the same however the rows are dealt out.  Entries are centred by the whole
    part of their mean before they are multiplied; what that leaves is taken
    off afterwards.  Axes without variance are left out.
    """
    def totals(x: np.ndarray) -> np.ndarray:
        check_products(float(np.abs(x).max()), len(x))
        return np.vstack((x.sum(0), np.full(x.shape[1], len(x))))

    first = matrix_sum(vectors, totals, "long")
    if not first:
        return None
    size, n = len(first) // 2, first[1, 0]
    sums = [first[0, i] for i in range(size)]
    middle = np.array([s // n for s in sums])

    def scatter(x: np.ndarray) -> np.ndarray:
        x = x - middle
        check_products(float(np.abs(x).max()) ** 2, len(x))
        return x.T @ x

    products = matrix_sum(vectors, scatter, "long")
    rest = [s - n * int(m) for s, m in zip(sums, middle, strict=True)]
    covariance = np.array([[(n * products[i, j] - rest[i] * rest[j]) / (n * n) for j in range(size)] for i in range(size)])
    rotated = jacobi(pivoted_cholesky(covariance))
    variances = (rotated**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, np.array(sums), rotated[:, order] / np.sqrt(variances[order]), variances[order],
                     float(covariance.trace()))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The greatest entry of the whitened vectors' covariance minus the identity."""
    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack((fitted.apply(x), np.ones(len(x))))
        return white.T @ white

    size = len(fitted.variances)
    if not size:
        return 0.0
    found = matrix_sum(vectors, products, "double")
    mean = [found[i, size] / fitted.n for i in range(size)]
    return max(abs(found[i, j] / fitted.n - mean[i] * mean[j] - (i == j)) for i in range(size) for j in range(size))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of each of ``vectors``.

    ``deviation`` is the exact sum of the squares of n times each entry's distance
    from its mean; ``whitened`` has one double per component.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column(1), SCALE, SHIFT)
            far = fitted.centred(x)
            if float(np.abs(far).max(initial=0)) ** 2 * far.shape[1] >= 2.0**63:
                far = far.astype(object)
            squares = [Decimal(int(s)) for s in (far * far).sum(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(squares, pa.decimal128(38, 0)),
                 pa.array(list(fitted.apply(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened ``embeddings`` (``vec_id``, ``embedding``), one row per vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (null beyond 64 bits), ``whitened``, ``explained``, the component's
    share of all variance, and ``identity_error``.  Vectors that aren't complete have
    no rows, repeated rows have rows of their own, and a table without variance
    gives an empty result.
    """
    vectors = complete_vectors(embeddings)
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    error = identity_error(vectors, fitted)
    shares = F.array(*(F.lit(float(v) / fitted.total_variance) for v in fitted.variances)).cast("array<double>")
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whitened_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
