"""Whiten embedding vectors: project them on their principal axes, each with variance one.

The axes are the top eigenvectors of the covariance, found by Chebyshev-filtered
subspace iteration. The covariance is never built: a pass over the vectors multiplies
it with a block of directions. A polynomial of such passes damps the unwanted part of the
spectrum, then QR and a Rayleigh-Ritz step turn the block towards the axes, until their
residuals certify them. The driver holds arrays of vector length only, whatever the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm.common import written
from ringtally.session import ship_package

#: Directions that are iterated for each axis wanted; the more, the fewer passes.
BLOCK = 4
#: Residual of an axis, as a share of the greatest variance, at which it counts as found.
CERTIFIED = 1e-13
#: How much more than the last axis wanted one filter may raise the first; beyond it the block loses its other directions.
MOST_SPREAD = math.log(1e10)
MOST_ROUNDS = 60
WHITENED = ("vec_id {id}, component int, n bigint, deviation decimal(38,0), whitened double, "
            "explained double, identity_error double")


def usable(embedding: str = "embedding"):
    """Whether a vector is there and all its entries are finite numbers."""
    return F.col(embedding).isNotNull() & F.forall(
        embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))


def fixed_point(column: pa.Array, dims: int, scale: int, offset: int) -> np.ndarray:
    """Vectors as rows of ``dims`` whole numbers, floor(scale * entry) + offset; missing entries count as 0."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() >= 2.0 ** 52:
        raise ValueError("a vector's entry is too large for fixed point; use a smaller scale")
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = scaled.astype(np.int64)
    return out + offset


def _sums(vectors: DataFrame, dims: int, scale: int, offset: int) -> list[int]:
    """Exact sum of every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, object)
        for batch in batches:
            total += fixed_point(batch.column(0), dims, scale, offset).sum(0, dtype=object)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(map(int, total), pa.decimal128(38))], ["dim", "total"])

    rows = vectors.select("embedding").mapInArrow(add, "dim int, total decimal(38,0)").groupBy("dim").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in rows.orderBy("dim").collect()]


def _covariance_pass(vectors: DataFrame, mean: np.ndarray, n: int, scale: int, offset: int) -> Callable:
    """A function that multiplies the covariance with a block of directions in one pass.

    It returns the product and the variance of every dimension.
    """
    dims = len(mean)

    def multiply(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = block.shape[1] + 1

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((dims, width))
            for batch in batches:
                centred = fixed_point(batch.column(0), dims, scale, offset) - mean
                total[:, :-1] += centred.T @ (centred @ block)
                total[:, -1] += (centred * centred).sum(0)
            values = pa.ListArray.from_arrays(np.arange(0, dims * width + 1, width, np.int32), total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), values], ["dim", "row"])

        rows = vectors.select("embedding").mapInArrow(partial, "dim int, row array<double>").groupBy("dim").agg(
            F.array(*[F.sum(F.get("row", F.lit(i))) for i in range(width)]).alias("row"))
        product = np.array([r.row for r in rows.orderBy("dim").collect()]) / n
        return product[:, :-1], product[:, -1]

    return multiply


def _growth(value: float, cut: float) -> float:
    """Exponent by which one more degree raises an eigenvalue above ``cut``."""
    return math.acosh(max(2 * value / cut - 1, 1.0)) if cut > 0 else math.inf


def principal_axes(multiply: Callable, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns.

    ``multiply`` gives the product of the matrix with a block. Eigenvalues that are zero to double precision are left out.
    """
    width = min(dims, BLOCK * wanted)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, width)))[0]
    for _ in range(MOST_ROUNDS):
        product = multiply(block)[0]
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = values[0]
        kept = int((values[:wanted] > top * dims * CERTIFIED).sum()) if top > 0 else 0
        residual = np.linalg.norm(product - block * values, axis=0)[:kept].max(initial=0.0)
        if width == dims or residual <= CERTIFIED * top:
            return values[:kept], block[:, :kept]
        cut = max(values[-1], top * 1e-6)
        last, first = _growth(values[kept - 1], cut), _growth(top, cut)
        degree = math.log(10 * residual / (CERTIFIED * top)) / max(last, 1e-3)
        degree = max(2, math.ceil(min(degree, MOST_SPREAD / max(first - last, 1e-3), 40)))
        # Chebyshev polynomials of the matrix with [0, cut] moved to [-1, 1], where they stay small; scaled by their growth at the top.
        half, raise_top = cut / 2, math.exp(first)
        before, block = block, (product - half * block) / (half * raise_top)
        for _ in range(degree - 1):
            before, block = block, 2 * (multiply(block)[0] - half * block) / (half * raise_top) - before / raise_top ** 2
        block = np.linalg.qr(block)[0]
    raise RuntimeError(f"the principal axes were not certified in {MOST_ROUNDS} rounds; residual {residual / top:.1e}")


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 8, scale: int = 1 << 20, offset: int = 0) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``. Entries are taken in fixed point, floor(scale * entry) + offset, so that
    sums are exact. Returns vec_id, component (1 has the greatest variance), n (vectors), deviation (exact sum
    of (n * x - sum of x)^2 over the dimensions), whitened, explained (share of the total variance) and identity_error (the
    largest difference between the whitened vectors' covariance and the identity).

    Vectors that are null or hold a null or non-finite entry are left out. Shorter vectors are filled up with zeros.
    Repeated rows and null ids count like any other. Components without variance have no row: equal
    vectors, a single vector and an empty table give none. Other columns are ignored.
    """
    ship_package(spark)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    vectors = written(spark, vectors.select("vec_id", "embedding").filter(usable()), "vectors")
    n, dims = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    if not n * dims:
        return spark.createDataFrame([], WHITENED.format(id=id_type))
    sums = _sums(vectors, dims, scale, offset)
    mean = np.array([float(s // n) + s % n / n for s in sums])
    multiply = _covariance_pass(vectors, mean, n, scale, offset)
    values, axes = principal_axes(multiply, dims, min(components, dims))
    if not len(values):
        return spark.createDataFrame([], WHITENED.format(id=id_type))
    axes = axes / np.sqrt(values)
    product, variances = multiply(axes)
    error = float(np.abs(axes.T @ product - np.eye(len(values))).max())
    explained = values / variances.sum()
    near = [round(s / n) for s in sums]
    rest = np.array([s - n * r for s, r in zip(sums, near)], object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = fixed_point(batch.column(1), dims, scale, offset)
            # (n * x - sum)^2 around a whole number near the mean, with Python's integers only where 64 bits could overflow.
            y = x - np.array(near, np.int64)
            far = int(np.abs(y).max(initial=0))
            y = y if dims * max(far, 1) * max(far, n) < 2 ** 62 else y.astype(object)
            square, cross = (y * y).sum(1), y @ rest.astype(y.dtype)
            whole = int(rest @ rest)
            deviation = [n * n * int(a) - 2 * n * int(b) + whole for a, b in zip(square, cross)]
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviation, pa.decimal128(38)).take(pa.array(each)),
                pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, WHITENED.format(id=id_type))
