"""Whitening of embeddings from exact integer statistics.

Each entry is turned into a whole number of steps of 1/256. The statistics come from the list
of distinct vectors, so copies don't pull the axes towards themselves. Entries are shifted to
start at 0 and cut into bit planes: one plane holds one binary digit of one dimension for many
rows, packed 64 rows to a word. The digits that two planes share are counted by ANDing words,
and these counts, weighted by the planes' powers of two, add up to exact sums of products. The
covariance is centred as whole numbers before anything is rounded, so it is the same for any
partitioning, and neither large means nor many rows cost digits.

Vectors that are null or empty, or that hold null or non-finite entries, are left out. All
others need the same length. Repeated rows each come back. A component along which the distinct
vectors don't differ has no whitened value (null). A deviation beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendhouse.llm.tables import stored

STEPS = 256
#: Rows whose bit planes are held at a time.
ROWS_AT_ONCE = 8192
#: An eigenvalue below this part of all variance counts as none.
NO_VARIANCE = 1e-12
RESULT = ("vec_id {id}, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def whole_steps(vector: Column) -> Column:
    """The vector in steps of 1/256, rounded down; null where it can't be used."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * STEPS).cast("bigint")))


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes (bit, dimension, word) of unsigned ``values`` (row, dimension)."""
    rows, dimensions = values.shape
    planes = np.zeros((bits, dimensions, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        digits = (values >> np.uint64(bit) & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(digits.T, axis=1)
        planes[bit, :, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def add_shared_digits(counts: np.ndarray, planes: np.ndarray) -> None:
    """Add to ``counts`` (power of two, dimension, dimension) how many rows have both digits."""
    for low in range(len(planes)):
        for high in range(low, len(planes)):
            shared = np.stack([np.bitwise_count(plane & planes[high]).sum(axis=1, dtype=np.int64) for plane in planes[low]])
            counts[low + high] += shared if low == high else shared + shared.T


def sums_of_products(vectors: DataFrame, lowest: int, highest: int, dimensions: int) -> np.ndarray:
    """Exact sums over all rows of products of two entries, as Python integers.

    ``vectors`` has x (array<bigint>), whose entries count from ``lowest``. The last row and
    column belong to a further entry that is always 1, and so hold the sums and the row count."""
    bits = max(1, (highest - lowest).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2 * bits - 1, dimensions + 1, dimensions + 1), np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, dimensions)
            shifted = values.astype(np.uint64) - np.array(lowest, np.int64).astype(np.uint64)
            for start in range(0, len(shifted), ROWS_AT_ONCE):
                some = shifted[start:start + ROWS_AT_ONCE]
                add_shared_digits(counts, bit_planes(np.hstack([some, np.ones((len(some), 1), np.uint64)]), bits))
        i, j = np.triu_indices(dimensions + 1)
        totals = [sum(int(c) << power for power, c in enumerate(column)) for column in counts[:, i, j].T]
        # Two decimals hold any sum of products of 64-bit numbers.
        halves = [pa.array(map(Decimal, half), pa.decimal128(38)) for half in zip(*(divmod(t, 1 << 63) for t in totals))]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *halves], ["i", "j", "high", "low"])

    parts = vectors.select("x").mapInArrow(count, "i int, j int, high decimal(38,0), low decimal(38,0)")
    products = np.zeros((dimensions + 1, dimensions + 1), object)
    for row in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        products[row["i"], row["j"]] = products[row["j"], row["i"]] = (int(row["high"]) << 63) + int(row["low"])
    return products


@dataclass(frozen=True)
class Whitening:
    """How many distinct vectors there are, their sums and largest entry by size, and the axes:
    one column for each component, with its eigenvalue and its part of all variance."""
    n: int
    sums: list[int]
    largest: int
    axes: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, lowest: int, highest: int, dimensions: int, components: int) -> Whitening:
    """The leading components of distinct ``vectors`` (x)."""
    products = sums_of_products(vectors, lowest, highest, dimensions)
    n, sums = products[-1, -1], products[-1, :-1]
    scatter = n * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (scatter / n ** 2).astype(float)
    eigenvalues, axes = np.linalg.eigh(covariance)
    total = np.trace(covariance)
    leading = slice(None, -components - 1, -1)
    return Whitening(n, [s + n * lowest for s in sums], max(abs(lowest), abs(highest)), axes[:, leading], eigenvalues[leading],
                     eigenvalues[leading] / total if total else np.full(min(components, dimensions), np.nan))


def place(x: Column, model: Whitening) -> Column:
    """Column of (deviation, whitened) for a column of vectors in whole steps."""
    reach = model.n * model.largest + max(map(abs, model.sums))
    kind = np.int64 if len(model.sums) * reach ** 2 < 2 ** 63 else object
    sums, means = np.array(model.sums, kind), np.array([s / model.n for s in model.sums])
    varies = model.explained > NO_VARIANCE
    scales = np.sqrt(np.where(varies, model.eigenvalues, 1.0))

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def placed(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        apart = values.astype(kind) * model.n - sums
        deviations = [int(d) if d < 2 ** 63 else None for d in (apart * apart).sum(axis=1)]
        whitened = (values - means) @ model.axes / scales
        rows = [[float(w) if v else None for w, v in zip(row, varies)] for row in whitened]
        return pa.StructArray.from_arrays([pa.array(deviations, pa.int64()), pa.array(rows, pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])

    return placed(x)


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened distinct vectors is from the identity at most."""
    used = [k for k in range(len(model.explained)) if model.explained[k] > NO_VARIANCE]
    if not used:
        return None
    w = vectors.select(place(F.col("x"), model)["whitened"].alias("w"))
    pairs = [(a, b) for a in used for b in used if a <= b]
    row = w.agg(*[F.covar_pop(F.col("w")[a], F.col("w")[b]).alias(f"c{a}_{b}") for a, b in pairs]).first()
    return max(abs(c - (a == b)) for c, (a, b) in zip(row, pairs))


def whiten(embeddings: DataFrame, components: int = 4, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, component, n, deviation, whitened, explained, identity_error), one for each
    usable vector and leading component.

    ``n`` counts distinct vectors; ``deviation`` is the vector's squared distance from their mean
    in whole steps, times the square of n; ``explained`` is the component's part of all variance."""
    spark = embeddings.sparkSession
    usable = embeddings.select(F.col(vec_id).alias("vec_id"), whole_steps(F.col(vector)).alias("x")).where("x is not null")
    distinct = stored(usable.select("x").distinct(), "distinct_vectors")
    size = F.size("x")
    seen = distinct.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.min(size), F.max(size)).first()
    lowest, highest, shortest, longest = seen
    schema = RESULT.format(id=embeddings.schema[vec_id].dataType.simpleString())
    if lowest is None:
        return spark.createDataFrame([], schema)
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries; whitening needs one length")
    model = fit(distinct, lowest, highest, longest, components)
    error = identity_error(distinct, model)
    parts = F.array(*[F.lit(None if np.isnan(e) else float(e)).cast("double") for e in model.explained])
    placed = usable.select("vec_id", place(F.col("x"), model).alias("p"))
    rows = placed.select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(parts, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
