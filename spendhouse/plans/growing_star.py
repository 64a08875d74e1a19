"""A star schema that grows by deliveries and whose integer keys keep their meaning.

Each load finds the members that the star doesn't have yet, numbers them after the largest key in
use, and adds the delivery's payments to the fact as a folder of their own. Existing fact rows are
never rewritten, so a load costs what its delivery and the dimensions cost, however large the fact has
become. Fact and dimensions are published together: readers see a load as a whole or not at all.

Members are told apart by their natural columns, nulls equal. Payments that the star already
has, by record_id, are left out, so a load that is run again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendhouse.operators.facts import UNKNOWN
from spendhouse.operators.keys import dense_number
from spendhouse.published import Published
from spendhouse.session import shared_dir

#: Natural columns of each dimension, as the payment fact names them.
DIMENSIONS = {
    "recipient": ["recipient_id"],
    "payer": ["payer_id"],
    "product": ["product_name", "product_category", "product_type"],
    "nature": ["payment_nature"],
}
#: Dimensions in which the member that is 'Unknown' throughout has key -1.
WITH_UNKNOWN = ("product", "nature")
#: New members are numbered by so many tasks at most.
NUMBERING_TASKS = 1024


def table_name(part: str) -> str:
    """Name under which a dimension, or ``payments``, is published."""
    return f"growing_star/{part}"


def _member(dimension: str) -> Column:
    return F.struct(*[F.col(c).cast("string").alias(c) for c in DIMENSIONS[dimension]]).alias("member")


def _first_members(spark: SparkSession, dimension: str) -> DataFrame:
    """A dimension before the first load: the unknown member, where there is one."""
    row = spark.range(1).select(F.lit(-1).alias(f"{dimension}_key"),
                                *[F.lit(UNKNOWN).alias(c) for c in DIMENSIONS[dimension]])
    return row if dimension in WITH_UNKNOWN else row.where(F.lit(False))


def add_members(members: DataFrame, delivery: DataFrame, dimension: str) -> DataFrame:
    """``members`` and, with the next free keys, those of ``delivery`` that it lacks."""
    key = f"{dimension}_key"
    fresh = delivery.select(_member(dimension)).distinct().join(members.select(_member(dimension)), "member", "left_anti")
    largest = members.agg(F.greatest(F.max(key), F.lit(0))).first()[0] or 0
    numbered = dense_number(fresh, "member", key, offset=largest, buckets=NUMBERING_TASKS)
    return members.unionByName(numbered.select(key, "member.*"), allowMissingColumns=True)


def describe_members(members: DataFrame, attributes: DataFrame, dimension: str) -> DataFrame:
    """``members`` with the latest attributes; members that ``attributes`` lacks keep what they had."""
    names = [c for c in attributes.columns if c not in DIMENSIONS[dimension]]
    latest = attributes.select(_member(dimension), F.struct(*names).alias("latest"))

    def value(name: str) -> Column:
        before = F.col(name) if name in members.columns else F.lit(None)
        return F.when(F.col("latest").isNotNull(), F.col(f"latest.{name}")).otherwise(before).alias(name)

    return members.withColumn("member", _member(dimension)).join(latest, "member", "left").select(
        f"{dimension}_key", *DIMENSIONS[dimension], *map(value, names))


def key_payments(delivery: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``delivery`` with the keys of its members in place of their natural columns."""
    for dimension, members in dimensions.items():
        keys = members.select(_member(dimension), f"{dimension}_key")
        delivery = delivery.withColumn("member", _member(dimension)).join(keys, "member", "left").drop("member")
    return delivery.drop(*[c for columns in DIMENSIONS.values() for c in columns])


def load_delivery(delivery: DataFrame, attributes: dict[str, DataFrame] | None = None,
                  afresh: bool = False) -> dict[str, str | list[str]]:
    """Add a delivery of payments to the published star, and return the folders of its tables.

    ``delivery`` has the columns of the payment fact and one row per record_id; it is read several
    times, so pass a written table. ``attributes`` has more columns for a dimension's members, one row
    each. ``afresh`` starts an empty star, which takes the place of the current one."""
    spark = delivery.sparkSession
    published = Published(spark)
    current = published.current()
    folder = f"{shared_dir(spark)}/spendhouse/growing_star/load-{uuid.uuid4().hex}"
    started = not afresh and table_name("payments") in current
    tables, dimensions = {}, {}
    for dimension in DIMENSIONS:
        name = table_name(dimension)
        members = spark.read.parquet(current[name]) if started else _first_members(spark, dimension)
        members = add_members(members, delivery, dimension)
        if dimension in (attributes or {}):
            members = describe_members(members, attributes[dimension], dimension)
        tables[name] = f"{folder}/{dimension}"
        members.write.parquet(tables[name])
        dimensions[dimension] = spark.read.parquet(tables[name])
    loaded = current[table_name("payments")] if started else []
    if loaded:
        delivery = delivery.join(spark.read.parquet(*loaded).select("record_id"), "record_id", "left_anti")
    key_payments(delivery, dimensions).write.parquet(f"{folder}/payments")
    tables[table_name("payments")] = [*loaded, f"{folder}/payments"]
    published.publish(tables, built_on=current)
    return tables


def compare_loads(spark: SparkSession, before: dict, after: dict) -> DataFrame:
    """What a load did to each dimension: first_members, new_members, moved_keys (members whose key
    is another one now, or gone) and reused_rows (the load's payments that point to a member known
    before). The unknown member is left out. Both arguments come from :func:`load_delivery`."""
    payments = spark.read.parquet(after[table_name("payments")][-1])
    rows = None
    for dimension in DIMENSIONS:
        key = f"{dimension}_key"
        old, new = (spark.read.parquet(tables[table_name(dimension)]).where(F.col(key) != -1)
                    .select(_member(dimension), F.col(key).alias(name))
                    for tables, name in ((before, "old_key"), (after, "new_key")))
        members = old.join(new, "member", "full_outer").agg(
            F.count("old_key").alias("first_members"),
            F.count_if(F.col("old_key").isNull()).alias("new_members"),
            F.count_if(F.col("old_key").isNotNull() & ~F.col("old_key").eqNullSafe(F.col("new_key"))).alias("moved_keys"))
        reused = payments.groupBy(F.col(key).alias("old_key")).count().join(old, "old_key", "left_semi").agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("reused_rows"))
        row = members.join(F.broadcast(reused)).select(F.lit(dimension).alias("dimension"), "*")
        rows = row if rows is None else rows.unionByName(row)
    return rows
