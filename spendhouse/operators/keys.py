"""Stable integer surrogate keys, assigned without moving all members to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets used to number new members in parallel.
KEY_BUCKETS = 64


def dense_number(df: DataFrame, order_col: str, out_col: str, offset=0,
                 buckets: int = KEY_BUCKETS) -> DataFrame:
    """Number rows 1..n (plus ``offset``) in parallel: rows are hashed to buckets, each
    bucket is numbered by a window over that bucket only, and bucket start offsets come
    from a prefix sum over the ``buckets``-row count table (broadcast, size fixed by
    ``buckets``). ``order_col`` must be unique."""
    hashed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(order_col)), F.lit(buckets)))
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_bucket", "_start")
    w = Window.partitionBy("_bucket").orderBy(order_col)
    return (hashed.join(F.broadcast(starts), "_bucket")
            .withColumn(out_col, (F.lit(offset) + F.col("_start") + F.row_number().over(w)).cast("int"))
            .drop("_bucket", "_start"))


def assign_surrogate_keys(members: DataFrame, natural_key: str, key_col: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """Key table for ``members``: existing members keep their keys; new members get
    the next integers after the current maximum. Returns only the rows to append."""
    ids = members.select(natural_key).distinct()
    if existing is None:
        return dense_number(ids, natural_key, key_col)
    fresh = ids.join(existing.select(natural_key), natural_key, "left_anti")
    # One planning aggregate: the current largest key.
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0]
    return dense_number(fresh, natural_key, key_col, offset=int(top))


def add_unknown_member(dim: DataFrame, key_col: str, label_cols: list[str],
                       label: str = "Unknown") -> DataFrame:
    """Add the member with key -1 that unmatched fact rows point to."""
    row = dim.sparkSession.range(1).select(
        F.lit(-1).cast("int").alias(key_col),
        *[F.lit(label).alias(c) for c in label_cols])
    for c in dim.columns:
        if c not in row.columns:
            row = row.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return dim.unionByName(row.select(*dim.columns))
