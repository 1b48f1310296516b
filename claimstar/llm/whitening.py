"""Whitening of embeddings by the leading components of their covariance.

The components come from subspace iteration with a Chebyshev filter. A block of
columns Q is multiplied by the covariance in passes over the data, each task adding
up X'(XQ) for its centred rows. A polynomial of several passes damps the part of
the spectrum that is not wanted; an orthonormal basis of the result and a small
Rayleigh-Ritz problem then give better components. This ends once every component
is certified: its residual is as small as double precision allows.

Only blocks of (dimensions x columns) numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.session import store_table

COMPONENTS = 16
#: Columns beyond the wanted components. More of them set the unwanted spectrum further apart.
GUARD = 32
#: Residuals, as a share of the largest eigenvalue, at which components count as found.
TOLERANCE = 2e-14
#: Eigenvalues below this share of the trace are rounding noise, not variance.
NO_VARIANCE = 1e-13
GRID, OFFSET = 64, 1_000_000
#: Partial sums added up by the driver itself; more are first added up by tasks.
DRIVER_PARTS = 64

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and x: each entry c as floor(64 c) + 1,000,000. Rows with a NULL vector, or
    with NULL or non-finite entries, are left out; so are those shorter than the
    table's longest vector, as their last entries are missing."""
    ok = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    whole = embeddings.where(F.col("embedding").isNotNull() & ok)
    size = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("long") + OFFSET)
    return whole.where((F.size("embedding") == size) & (size > 0)).select("vec_id", x.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("x"))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(parts: DataFrame, dtype) -> np.ndarray | None:
    """The sum of the arrays that tasks give as bytes."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0).to_pylist():
                values = np.frombuffer(part, dtype)
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    tasks = parts.rdd.getNumPartitions()
    if tasks > DRIVER_PARTS:
        parts = parts.repartition(math.isqrt(tasks)).mapInArrow(add, "part binary")
    found = [np.frombuffer(r["part"], dtype) for r in parts.collect()]
    return np.sum(found, axis=0) if found else None


def _over_rows(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray], dtype) -> np.ndarray | None:
    """of(rows), added up over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(dtype).tobytes()], pa.binary())], ["part"])
    return _added(fit.mapInArrow(run, "part binary"), dtype)


class Centre:
    """The mean as a whole and a fractional part, so that centring loses no digits."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums
        self.whole, rest = np.divmod(sums, n)
        self.part = rest / n

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.part


def _orthonormal(block: np.ndarray) -> np.ndarray:
    return np.linalg.qr(block / np.maximum(np.linalg.norm(block, axis=0), 1e-300))[0]


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       guard: int = GUARD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest eigenvalues and their unit eigenvectors of a symmetric matrix without
    negative eigenvalues, known only by its products with blocks of columns.

    Returns the eigenvalues, falling; the eigenvectors; and their products.
    """
    wanted = min(wanted, size)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, min(size, wanted + guard))))
    low, best, stuck = None, np.inf, 0
    while True:
        product = multiply(basis)
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        gaps = np.linalg.norm(product - basis * values, axis=0)
        error = gaps[:wanted].max() / max(values[0], 1e-300)
        # Rounding in the passes sets a floor: stop as well once residuals no longer fall near it.
        stuck = stuck + 1 if error > best / 2 else 0
        best = min(best, error)
        if error <= TOLERANCE or basis.shape[1] == size or (stuck >= 2 and error < 1e-11) or values[0] <= 0:
            return values[:wanted], basis[:, :wanted], product[:, :wanted]
        # Damp what lies below the block's smallest value; never so far that small wanted components drown.
        high = values[-1]
        low = min(max(0.0, high - gaps[-1]), high * 0.999) if low is None else low
        half, middle = max((high - low) / 2, 1e-12 * values[0]), (high + low) / 2
        growth = math.acosh(max((values[0] - middle) / half, 1 + 1e-9))
        degree = int(min(max(18 / growth, 2), 12))
        scale = first = half / (values[0] - middle)
        before, now = basis, (product - middle * basis) * (first / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (multiply(now) - middle * now) * (2 * following / half) - before * (scale * following)
            scale = following
        basis = _orthonormal(now)


def whiten(embeddings: DataFrame, components: int = COMPONENTS, guard: int = GUARD) -> DataFrame:
    """Each complete vector's whitened coordinates on the leading components.

    embeddings: vec_id and embedding, an array of numbers; other columns are ignored.
    See grid_vectors for rows left out. The covariance is over the distinct grid
    vectors, so copies weigh nothing; every complete row is whitened, repeated rows each
    time. Equal eigenvalues leave their components' directions open. Components
    without variance are left out, and tables without complete vectors give no rows.

    Returns one row per vector and component, numbered by falling eigenvalue: vec_id,
    component, n (distinct vectors), deviation (sum of (n x - S)^2 with S the sums over
    the distinct vectors; NULL beyond 64 bits), whitened, explained (the component's
    share of all variance), identity_error (how far the whitened covariance is from the
    identity, at most).
    """
    spark: SparkSession = embeddings.sparkSession
    rows = grid_vectors(embeddings)
    fit = store_table(rows.select("x").distinct(), "distinct_vectors")
    first = _over_rows(fit, lambda x: np.concatenate([[len(x)], x.sum(0)]), np.int64)
    if first is None:
        return spark.createDataFrame([], RESULT)
    n, centre = int(first[0]), Centre(int(first[0]), first[1:])
    trace = float(_over_rows(fit, lambda x: (centre(x) ** 2).sum(keepdims=True).ravel(), np.float64)[0]) / n
    size = len(centre.sums)

    def multiply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = centre(x)
            return x.T @ (x @ block)
        return _over_rows(fit, lambda x: product(x).ravel(), np.float64).reshape(block.shape) / n

    if trace == 0:
        return spark.createDataFrame([], RESULT)
    values, vectors, _ = leading_components(multiply, size, components, guard)
    kept = values > NO_VARIANCE * trace
    values, scaled = values[kept], vectors[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())
    return rows.mapInArrow(_coordinates(centre, scaled, values / trace, error), RESULT)


def _coordinates(centre: Centre, scaled: np.ndarray, explained: np.ndarray, error: float):
    k = scaled.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                x = _matrix(batch)
                off = (x - centre.whole) * centre.n - (centre.sums - centre.whole * centre.n)
                # A sum of squares that may pass 64 bits is taken with Python's whole numbers.
                if np.abs(off).max().astype(float) ** 2 * x.shape[1] < 2**62:
                    deviation = (off * off).sum(1).tolist()
                else:
                    exact = [sum(int(v) ** 2 for v in row) for row in off]
                    deviation = [v if v < 2**63 else None for v in exact]
                rows = len(x)
                each = np.repeat(np.arange(rows), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, centre.n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array((centre(x) @ scaled).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error)),
                ], [f.split()[0] for f in RESULT.split(", ")])
    return run


def document_embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened coordinates of a folder's embeddings table."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
