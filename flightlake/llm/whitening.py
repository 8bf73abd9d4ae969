"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The covariance matrix is never formed. It is only ever applied to a few vectors at a time, by
passes over the centred rows, inside a Chebyshev polynomial that damps the unwanted part of the
spectrum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.lineage import written

#: Bytes of numbers that are multiplied at once.
BLOCK_BYTES = 4 << 20
#: Directions iterated besides the wanted ones: the more, the fewer passes.
SPARE = 40
#: Passes between two orthogonalisations.
DEGREE = 10
#: Error of V q - e q, against the largest eigenvalue, at which a component q is certified.
TOLERANCE = 1e-13
MAX_CYCLES = 60
LONG_MAX = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """Principal components of a table of vectors, from the largest variance down."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column each
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _whole(vectors: np.ndarray, steps: float, origin: int) -> np.ndarray:
    """Entries as whole numbers, in doubles: exact up to 2**53."""
    return np.floor(vectors.astype(np.float64) * steps) + origin


def quantised(frame: DataFrame, key: str, vector: str, steps: float, origin: int) -> DataFrame:
    """Blocks of rows with usable vectors: ``width``, their ``keys``, and ``numbers`` row by row.

    An entry c becomes floor(steps * c) + origin. Vectors that are null, empty or hold a null, an
    infinity or NaN are left out.
    """
    schema = T.StructType(
        [
            T.StructField("width", T.IntegerType()),
            T.StructField("keys", T.ArrayType(frame.schema[key].dataType)),
            T.StructField("numbers", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            entries = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null is NaN
            starts = np.cumsum(lengths) - lengths
            for width in np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == width)
                step = max(1, BLOCK_BYTES // (8 * width))
                for part in np.split(rows, range(step, len(rows), step)):
                    found = entries[starts[part][:, None] + np.arange(width)]
                    usable = np.isfinite(found).all(axis=1)
                    if usable.any():
                        keys = batch.column("key").take(pa.array(part[usable]))
                        numbers = _whole(found[usable], steps, origin).tobytes()
                        offsets = pa.array([0, len(keys)], pa.int32())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([width], pa.int32()), pa.ListArray.from_arrays(offsets, keys), pa.array([numbers])],
                            names=schema.names,
                        )

    return frame.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInArrow(cut, schema)


def _sum_over(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """Sum of ``measure`` over all blocks, combined in a tree so that no process adds up many."""

    def add(total: np.ndarray, row) -> np.ndarray:
        return total + measure(np.frombuffer(row[0]).reshape(-1, width))

    return blocks.select("numbers").rdd.treeAggregate(zero, add, np.add)


def _exact_sums(rows: np.ndarray) -> np.ndarray:
    """Rows and column sums as Python integers, which cannot overflow."""
    if np.abs(rows).max() * len(rows) < 2**53:
        return np.array([len(rows), *map(int, rows.sum(axis=0))], object)
    return np.array([len(rows), *(sum(map(int, column)) for column in rows.T)], object)


def fit_whitening(blocks: DataFrame, width: int, components: int = 8, seed: int = 0) -> Whitening | None:
    """Leading eigenvectors of the covariance (divisor n) of all vectors of ``width`` entries.

    Every pass multiplies the centred rows X with a narrow matrix Q and sums XᵀXQ over the table.
    ``DEGREE`` passes evaluate a Chebyshev polynomial of the covariance that stays small on the
    interval from 0 to the least Ritz value and grows fast above it. QR and Rayleigh-Ritz then give
    new estimates, until every wanted pair is certified by its residual or rounding stops progress.

    Directions without variance are no components: there may be fewer than asked for, and the
    result is None without any.
    """
    n, *sums = _sum_over(blocks, width, _exact_sums, np.array([0] * (width + 1), object))
    mean = np.array([s / n for s in sums])

    def covariance_times(q: np.ndarray) -> np.ndarray:
        def product(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ q)

        return _sum_over(blocks, width, product, np.zeros(q.shape)) / n

    spread = _sum_over(blocks, width, lambda rows: ((rows - mean) ** 2).sum(axis=0), np.zeros(width)) / n
    total = float(spread.sum())
    if not total > 0:
        return None
    wanted = min(components, width)
    size = min(width, wanted + SPARE)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    best = np.inf
    for _ in range(MAX_CYCLES):
        image = covariance_times(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / values[0]
        if residual <= TOLERANCE or (residual < 1e-11 and residual > best / 2):
            break
        best = min(best, residual)
        # The three-term recurrence, scaled so that the largest eigenvalue keeps its size.
        half = max(values[-1], values[0] * 1e-6) / 2
        sigma = first = half / (values[0] - half)
        before, now = basis, (image - half * basis) * (sigma / half)
        for _ in range(DEGREE - 1):
            sigma_next = 1 / (2 / first - sigma)
            after = (covariance_times(now) - half * now) * (2 * sigma_next / half) - before * (sigma * sigma_next)
            before, now, sigma = now, after, sigma_next
        basis = np.linalg.qr(now)[0]
    else:
        raise ArithmeticError(f"components not certified: relative residual {residual:.1e}")
    found = int((values[:wanted] > values[0] * 1e-12).sum())
    axes, variances = basis[:, :found], values[:found]
    # The image is the covariance applied to the final axes, as measured over the table.
    scale = np.sqrt(variances)
    identity_error = np.abs(axes.T @ image[:, :found] / np.outer(scale, scale) - np.eye(found)).max()
    return Whitening(n, sums, axes, variances, total, float(identity_error))


def _deviations(rows: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared distance of each row from the mean, times n squared, exactly; None beyond 64 bits."""
    sums = np.array([float(s) for s in model.sums])
    if (np.abs(rows).max(axis=0) * model.n + np.abs(sums)).max() < 2**53:
        apart = rows.astype(np.int64) * model.n - np.array(model.sums, np.int64)
        if float((apart.astype(np.float64) ** 2).sum(axis=1).max()) < 2**62:
            return (apart**2).sum(axis=1).tolist()
    exact = [sum((model.n * int(x) - s) ** 2 for x, s in zip(row, model.sums)) for row in rows]
    return [d if d <= LONG_MAX else None for d in exact]


def whiten(
    frame: DataFrame,
    components: int = 8,
    key: str = "vec_id",
    vector: str = "embedding",
    steps: float = 1024,
    origin: int = 100_000,
) -> DataFrame:
    """Every usable vector in whitened coordinates, one row per component.

    Columns: the key, ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation``
    (squared distance from the mean times n squared, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened coordinates is from the identity).

    Vectors are quantised first, see :func:`quantised`, and unusable ones have no rows. If lengths
    differ, the most frequent one counts (of equally frequent ones the longest), and vectors of other
    lengths have no rows. Vectors without any variance have no components, so no rows either.
    """
    blocks = written(quantised(frame, key, vector, steps, origin))
    widths = blocks.groupBy("width").agg(F.sum(F.size("keys")).alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    schema = T.StructType(
        [
            T.StructField("key", frame.schema[key].dataType),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.LongType()),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    same = blocks.where(F.col("width") == common.width) if common else blocks
    model = fit_whitening(same, common.width, components) if common else None
    if model is None:
        return frame.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    axes = model.components / np.sqrt(model.variances)
    explained, mean, count = model.variances / model.total_variance, model.mean, len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, numbers in zip(batch.column("keys"), batch.column("numbers")):
                rows = np.frombuffer(numbers.as_buffer()).reshape(-1, len(mean))
                each = np.repeat(np.arange(len(rows)), count)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.values.take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(len(each), model.n)),
                        pa.array(_deviations(rows, model), pa.int64()).take(pa.array(each)),
                        pa.array(((rows - mean) @ axes).ravel()),
                        pa.array(np.tile(explained, len(rows))),
                        pa.array(np.full(len(each), model.identity_error)),
                    ],
                    names=schema.names,
                )

    return same.select("keys", "numbers").mapInArrow(project, schema).withColumnRenamed("key", key)
