from pyspark.sql import functions as F

from spendhouse.plans import queries as q
from spendhouse.sources.raw import RAW_COLUMNS


def query(name):
    """The query function published under ``name``."""
    return getattr(q, name)


def raw_rows(spark, rows):
    """Raw payment records from dicts of the fields a test sets; every other field is null.
    All names, places, amounts and identifiers in the tests are made up for the tests."""
    data = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    return spark.createDataFrame(data, schema)


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def values(df, col):
    return [r[0] for r in df.select(col).collect()]


def apply(spark, fn, values_in):
    df = one_column(spark, values_in)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]
