"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are scaled to whole numbers, so that every statistic is exact however
the rows are split.  Only squares are ever summed: of each centred dimension
and of each sum of two dimensions.  By polarisation,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, these variances hold all
covariances.  What travels to the Spark driver is one number per pair of
dimensions, whatever the number of vectors.

The statistics count each distinct scaled vector once, so copies do not bend
the axes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import slices
from velostar.sources.tables import written_once

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
# Scaled entries beyond this count as this.
LARGEST = 1 << 62
# Directions with a smaller share of the greatest variance than this are rounding noise.
NO_VARIANCE = 1e-12
_BATCH_BYTES = 1 << 20


@dataclass
class Whitening:
    """The means of ``n`` distinct vectors (``floor + rest / n``) and the scaled axes."""

    n: int
    floor: list[int]
    rest: list[int]
    axes: np.ndarray | None = None
    explained: list[float] = field(default_factory=list)
    identity_error: float = 0.0

    def projected(self, away: np.ndarray) -> np.ndarray:
        """The components of vectors given by their distance from ``floor``."""
        return (away - np.array([r / self.n for r in self.rest])) @ self.axes

    def deviations(self, away: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - S) squared; None beyond 64 bits."""
        rest = np.array(self.rest, object if self.n >> 62 else np.int64)
        squares, cross = _exact_sum(away, away, axis=1), _exact_sum(away, np.broadcast_to(rest, away.shape), axis=1)
        own = sum(r * r for r in self.rest)
        sums = [self.n * (self.n * int(s) - 2 * int(c)) + own for s, c in zip(squares, cross)]
        return [s if s < 1 << 63 else None for s in sums]


def _exact_sum(a: np.ndarray, b: np.ndarray, axis: int) -> np.ndarray:
    """Sums of products along ``axis``, in plain integers where 64 bits might not hold them."""
    if a.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[axis] >= 2.0 ** 62:
        a, b = a.astype(object), b.astype(object)
    return (a * b).sum(axis=axis)


def scaled(column: str) -> Column:
    """The vector in whole numbers; NULL for a missing one and for any missing or non-finite entry."""
    limit = F.lit(float(LARGEST))
    sound = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(sound, F.transform(column, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * F.lit(float(SCALE)), limit), -limit)) + F.lit(OFFSET)))


def _matrices(batches, width: int, column: int = 0):
    """Each batch's vectors as rows of whole numbers, with the batch they are from."""
    for batch in batches:
        for part in slices(batch, _BATCH_BYTES):
            yield part, part.column(column).flatten().to_numpy().reshape(-1, width)


def _totals(vectors: DataFrame, width: int, kind: str, sums_of) -> dict[tuple[int, int], object]:
    """Sum what ``sums_of`` states per matrix of vectors as {(row, column): number}."""
    def partial(batches):
        totals: dict[tuple[int, int], object] = {}
        for _, x in _matrices(batches, width):
            for key, value in sums_of(x):
                totals[key] = totals.get(key, 0) + value
        if totals:
            a, b = zip(*totals)
            number = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(totals.values(), number)], names=["a", "b", "total"])

    found = (vectors.select("x").mapInArrow(partial, f"a int, b int, total {kind}")
             .groupBy("a", "b").agg(F.sum("total").alias("total")).collect())
    return {(r.a, r.b): r.total for r in found}


def _pair_squares(floor: list[int]):
    """Squares of each centred dimension, under (a, a), and of each pair's sum, under (a, b)."""
    middle = np.array(floor, np.int64)

    def sums(x):
        away = x - middle
        for a in range(len(middle)):
            both = away[:, a:] + away[:, a:a + 1]
            both[:, 0] = away[:, a]
            for b, total in enumerate(_exact_sum(both, both, axis=0).tolist(), a):
                yield (a, b), total
    return sums


def fit(embeddings: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the axes from every distinct scaled vector; there are none without any variance."""
    distinct = written_once(embeddings.select(scaled(vector_column).alias("x")).where("x is not null").distinct(),
                            "whitening")
    lengths = distinct.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.desc("width")).first()
    if lengths is None or not lengths.width:
        return Whitening(0, [], [])
    width, n = lengths.width, lengths.n
    distinct = distinct.where(F.size("x") == width)

    sums = _totals(distinct, width, "decimal(38,0)",
                   lambda x: (((a, a), s) for a, s in enumerate(_exact_sum(x, np.ones_like(x), 0).tolist())))
    floor, rest = zip(*(divmod(int(sums[a, a]), n) for a in range(width)))
    squares = _totals(distinct, width, "decimal(38,0)", _pair_squares(floor))
    # n * n times each variance, exactly: the squares are centred on whole numbers, the rest is taken off here.
    variance = {(a, b): n * int(q) - (rest[a] + (rest[b] if a != b else 0)) ** 2 for (a, b), q in squares.items()}
    covariance = np.empty((width, width))
    for a, b in variance:
        twice = 2 * variance[a, a] if a == b else variance[a, b] - variance[a, a] - variance[b, b]
        covariance[a, b] = covariance[b, a] = twice / (2 * n * n)

    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > NO_VARIANCE * max(values[0], 0.0)
    if not real.any():
        return Whitening(n, list(floor), list(rest))
    values, vectors = values[real], vectors[:, real]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    model = Whitening(n, list(floor), list(rest), vectors * np.sign(largest) / np.sqrt(values),
                      (values / np.trace(covariance)).tolist())
    model.identity_error = _identity_error(distinct, model)
    return model


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the components' covariance, taken over the vectors themselves, is from the identity."""
    middle, count = np.array(model.floor), len(model.explained)

    def sums(x):
        w = model.projected(x - middle)
        yield from (((a, b), v) for a, row in enumerate((w.T @ w).tolist()) for b, v in enumerate(row))
        yield from (((a, count), v) for a, v in enumerate(w.sum(axis=0).tolist()))

    total = _totals(distinct, len(middle), "double", sums)
    mean = [total[a, count] / model.n for a in range(count)]
    return max(abs(total[a, b] / model.n - mean[a] * mean[b] - (a == b)) for a in range(count) for b in range(count))


def whiten(embeddings: DataFrame, model: Whitening, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector: (id, ``deviation``, ``whitened``).

    ``whitened`` holds the components, greatest variance first; ``deviation``
    is the squared distance from the mean in units of 1/n, exact, and NULL if
    64 bits can't hold it.  Vectors that are missing, hold a missing or
    non-finite entry or differ in length from most others have no row.
    Repeated rows each get one and missing ids pass through; other columns are
    ignored.  Without any variance, as in an empty table, there are no rows.
    """
    usable = embeddings.select(F.col(id_column).cast("long").alias(id_column), scaled(vector_column).alias("x"))
    width, middle = len(model.floor), np.array(model.floor, np.int64)

    def apply(batches):
        for part, x in _matrices(batches, width, column=1):
            away = x - middle
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(model.deviations(away), pa.int64()),
                 pa.array(list(model.projected(away)), pa.list_(pa.float64()))],
                names=[id_column, "deviation", "whitened"])

    return usable.where((F.size("x") == width) & F.lit(bool(model.explained))).mapInArrow(
        apply, f"`{id_column}` long, deviation long, whitened array<double>")
