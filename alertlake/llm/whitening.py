"""Whitening of embedding vectors: projections on the principal components, scaled to variance one.

Vectors become integers first, so their scatter matrix is exact whatever the order of the sums and however many
executors share them. ``characteristic`` finds the components from that matrix's exact characteristic polynomial,
whose residues modulo many primes are computed in parallel tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.llm import characteristic
from alertlake.llm.storage import stored
from alertlake.llm.text import column

# Entries are multiplied by this and rounded down.
UNITS = 1024

# Doubles hold integers up to 2^53 exactly: products are summed in blocks of rows that stay below it.
EXACT = 1 << 53
BLOCK_ROWS = 4096

# Sums travel as decimals of this many bits, so that billions of them can be added; larger sums take several.
LIMB_BITS = 90


@dataclass(frozen=True)
class Whitening:
    """``sums`` per dimension over ``count`` integer vectors, and the components with their eigenvalues, largest first."""

    count: int
    sums: list[int]
    trace: float
    eigenvalues: list[float]
    components: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The share of the total variance that each component holds."""
        return [e / self.trace for e in self.eigenvalues]


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` without rows whose vector is null or empty or holds null or non-finite entries."""
    values = column(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite & (F.size(values) > 0), F.lit(False)))


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn from all usable vectors; null if there are none.

    Vectors are as long as most of them are (the longer ones, if equally frequent); others are left out. Components
    without variance don't count, so there may be fewer than asked for, or none if all vectors are equal.
    """
    arrays = usable(vectors, vector).select(column(vector).cast("array<double>").alias("vector"))
    lengths = arrays.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, count = lengths
    parts = arrays.where(F.size("vector") == size).mapInArrow(
        lambda batches: _scatter_parts(batches, size), "i int, j int, limb int, total decimal(38,0)"
    )
    # A few rows per pair of dimensions, however many vectors there are. Row -1 has the sums.
    totals: dict[tuple[int, int], int] = defaultdict(int)
    for r in parts.groupBy("i", "j", "limb").agg(F.sum("total").alias("total")).collect():
        totals[r.i, r.j] += int(r.total) << LIMB_BITS * r.limb
    sums = [totals[-1, j] for j in range(size)]
    scatter = [[count * totals[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    pairs = characteristic.largest_pairs(scatter, _polynomial(vectors, scatter), components) if trace else []
    return Whitening(
        count, sums, trace / count**2, [root / count**2 for root, _ in pairs], np.array([v for _, v in pairs]).reshape(-1, size)
    )


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", carry: Sequence[str] = ("vec_id",)) -> DataFrame:
    """One row per usable vector of the model's length: ``document`` (the carried columns), ``deviation``, ``whitened``.

    ``deviation`` is the squared distance from the mean times the square of the model's count, as an exact decimal;
    null above 38 digits. ``whitened`` has one double per component.
    """
    size, count = len(model.sums), model.count
    mean = np.array([s / count for s in model.sums])
    scaled = (model.components / np.sqrt(np.array(model.eigenvalues).reshape(-1, 1))).T
    squares = sum(s * s for s in model.sums)
    packed = usable(vectors, vector).select(
        F.struct(*[column(c) for c in carry]).alias("document"), column(vector).cast("array<double>").alias("vector")
    ).where(F.size("vector") == size)
    decimals = pa.decimal128(38, 0)
    schema = T.StructType([packed.schema["document"], T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column("vector"), size)
            exact = x.astype(object)
            deviations = count * count * (exact * exact).sum(axis=1) - 2 * count * exact.dot(np.array(model.sums, object)) + squares
            whitened = (x.astype(float) - mean) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column("document"),
                pa.array([Decimal(int(d)) if d < 10**38 else None for d in deviations], decimals),
                pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1], whitened.ravel()),
            ], ["document", "deviation", "whitened"])

    return packed.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` less the identity matrix; 0 without components."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_rows(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """Fit and whiten all vectors: a row per vector and component, with measures of the fit that are equal in all rows."""
    model = fit(vectors, vector, components)
    fields = "n long, component int, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not model.eigenvalues:
        empty = vectors.limit(0).select(column(vec_id).alias("vec_id"))
        return empty.select("*", *[F.lit(None).cast(t).alias(n) for n, t in (f.split() for f in fields.split(", "))])
    done = stored(whiten(vectors, model, vector, [vec_id]), "whitened")
    error = identity_error(done, len(model.eigenvalues))
    each = done.select(column("document")[vec_id].alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(x) for x in model.explained])
    return each.select(
        "vec_id", F.lit(model.count).cast("long").alias("n"), (F.col("place") + 1).alias("component"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def _integers(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of integers: as int64 where they fit, else as Python's integers."""
    scaled = np.floor(UNITS * vectors.flatten().to_numpy(zero_copy_only=False)).reshape(-1, size)
    if scaled.size and np.abs(scaled).max() >= 2.0**62:
        return np.array([int(x) for x in scaled.ravel()], object).reshape(scaled.shape)
    return scaled.astype(np.int64)


def _scatter_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Exact sums of the products of each pair of dimensions, and of each dimension (i = -1), over the task's rows."""
    products, sums = np.zeros((size, size), object), np.zeros(size, object)
    for batch in batches:
        rows = _integers(batch.column("vector"), size)
        for start in range(0, len(rows), BLOCK_ROWS):
            x = rows[start: start + BLOCK_ROWS]
            if int(np.abs(x).max()) ** 2 * len(x) < EXACT:
                products += (x.astype(float).T @ x.astype(float)).astype(np.int64)
            else:
                products += x.astype(object).T.dot(x.astype(object))
            sums += x.astype(object).sum(axis=0) if x.dtype == object else x.sum(axis=0)
    i, j = np.triu_indices(size)
    found = [*zip(i.tolist(), j.tolist(), products[i, j]), *((-1, k, sums[k]) for k in range(size))]
    rows = [(a, b, limb, part) for a, b, total in found for limb, part in _limbs(int(total))]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.decimal128(38, 0)]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["i", "j", "limb", "total"])


def _limbs(total: int) -> Iterator[tuple[int, Decimal]]:
    sign, left, limb = (-1 if total < 0 else 1), abs(total), 0
    while left or not limb:
        yield limb, Decimal(sign * (left & (1 << LIMB_BITS) - 1))
        left, limb = left >> LIMB_BITS, limb + 1


def _polynomial(vectors: DataFrame, scatter: list[list[int]]) -> list[int]:
    """The characteristic polynomial of ``scatter``, its residues computed in parallel tasks."""
    spark = vectors.sparkSession
    moduli = characteristic.primes(characteristic.coefficient_bits(scatter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("p").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array([characteristic.residue(scatter, x) for x in p])], ["p", "residue"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    spread = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(tasks)
    return characteristic.combine({r.p: r.residue for r in spread.mapInArrow(run, "p long, residue array<long>").collect()})
