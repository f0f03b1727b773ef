"""Whitening of embeddings: uncorrelated components of equal variance, from exactly computed covariances.

Covariances are found by polarisation: the variance of every dimension and of
the sum of every two dimensions is added up in whole numbers, and half of what
the variance of a sum exceeds its parts by is the covariance. Only these sums,
one for each pair of dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.session import ship_with_tasks

ship_with_tasks(__name__)

#: Rows that a task holds as numbers at once.
ROWS = 4096


def fixed_point(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Vectors as whole numbers, floor(scale * component) + shift: columns vec_id, x.

    Rows whose vector is null, empty, or holds a null or non-finite component are
    left out. So are vectors whose numbers do not fit a long, and vectors of
    another length than most (of equally frequent lengths, the longest counts).
    """
    rows = table.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("c"))
    finite = F.forall("c", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v * scale) < 2.0**62))
    rows = rows.where((F.size("c") > 0) & finite)
    lengths = rows.groupBy(F.size("c").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths:
        rows = rows.where(F.size("c") == lengths["dims"])
    # Spark may compute this before it has dropped the rows without finite components, so it must not fail on them.
    return rows.select("vec_id", F.transform("c", lambda v: F.try_add(F.floor(v * scale), F.lit(shift))).alias("x"))


def _matrices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
            values = part.column(part.schema.get_field_index(column))
            yield part, values.flatten().to_numpy().reshape(part.num_rows, -1)


def _pair_sums(z: np.ndarray) -> Iterator[np.ndarray]:
    """For each dimension i, the exact sums of squares of z_i and of z_i + z_j for all j > i."""
    if z.size and max(abs(int(z.max())), abs(int(z.min()))) >= 1 << 24:
        z = z.astype(object)  # whole numbers of any size
    for i in range(z.shape[1]):
        both = z[:, i:] + z[:, i : i + 1]
        both[:, 0] = z[:, i]
        yield (both * both).sum(0)


@dataclass
class Whitening:
    """Means and covariances of fixed-point vectors, and the components that whiten them."""

    n: int
    sums: list[int]
    components: np.ndarray  # dimensions x components, unit length, by falling variance
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The whole number next below each mean."""
        return np.array([s // self.n for s in self.sums], np.int64)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of vectors, one column per component."""
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - self.centre) - rest) @ (self.components / np.sqrt(self.variances))


def fit(vectors: DataFrame, k: int = 32) -> Whitening | None:
    """Learn the whitening from all rows of `fixed_point` vectors; None if there are none.

    Components without variance are left out, as they cannot be scaled to one:
    there are never more than the vectors less one.
    """
    means = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
    found = means.orderBy("i").collect()
    if not found:
        return None
    n, sums = found[0]["n"], [int(r["s"]) for r in found]
    dims, centre = len(sums), np.array([s // n for s in sums], np.int64)

    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list = []
        for _, x in _matrices(batches, "x"):
            part = [[int(v) for v in row] for row in _pair_sums(x - centre)]
            total = [[a + b for a, b in zip(t, p, strict=True)] for t, p in zip(total, part, strict=True)] if total else part
        cells = [(i, i + j, Decimal(v)) for i, row in enumerate(total) for j, v in enumerate(row)]
        i, j, s = zip(*cells, strict=True) if cells else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(s, pa.decimal128(38, 0))], ["i", "j", "s"])

    pairs = vectors.select("x").mapInArrow(squares, "i int, j int, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]  # sums of what is centred on whole numbers
    variance = {}
    for r in pairs:
        i, j = r["i"], r["j"]
        off = rest[i] + (rest[j] if i != j else 0)
        variance[i, j] = n * int(r["s"]) - off * off  # n * n times the variance, exactly
    v = np.zeros((dims, dims))
    for (i, j), both in variance.items():
        twice = 2 * both if i == j else both - variance[i, i] - variance[j, j]
        v[i, j] = v[j, i] = float(Fraction(twice, 2 * n * n))
    values, vectors_ = np.linalg.eigh(v)
    values, vectors_ = values[::-1], vectors_[:, ::-1]
    usable = int((values > values[0] * dims * np.finfo(float).eps).sum()) if values[0] > 0 else 0
    keep = min(k, usable, dims)
    return Whitening(n, sums, vectors_[:, :keep].copy(), values[:keep].copy(), values[:keep] / np.trace(v))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened values is from the identity: the largest difference of an entry."""
    k = model.components.shape[1]
    if not k:
        return 0.0

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, x in _matrices(batches, "x"):
            w = model.project(x)
            total += np.vstack([w.T @ w, w.sum(0)])
        at = pa.array(range(total.size), pa.int32())
        yield pa.RecordBatch.from_arrays([at, pa.array(total.ravel(), pa.float64())], ["at", "s"])

    sums = vectors.select("x").mapInArrow(products, "at int, s double").groupBy("at").agg(F.sum("s").alias("s")).orderBy("at").collect()
    total = np.array([r["s"] for r in sums]).reshape(k + 1, k) / model.n
    return float(abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Each vector's whitened values and its distance from the mean.

    Rows with one vec_id are whitened one by one; an empty table gives an empty
    result. `deviation` is the exact sum over all dimensions of the squares of
    n * x - (sum of x), null where it is too large for a long.

    Returns vec_id, deviation, whitened (array, by component).
    """
    columns = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], columns)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.array([s - model.n * int(c) for s, c in zip(model.sums, model.centre, strict=True)], object)
        for part, x in _matrices(batches, "x"):
            z = x - model.centre
            if z.shape[1] * (float(model.n) * (abs(z).max() + 1)) ** 2 >= 2.0**63:
                z = z.astype(object)
            away = ((z * model.n - rest.astype(z.dtype)) ** 2).sum(1)
            away = pa.array([int(a) if a < 1 << 63 else None for a in away], pa.int64())
            w = model.project(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(w) + 1) * w.shape[1], pa.int32()), pa.array(w.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), away, lists], ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, columns)
