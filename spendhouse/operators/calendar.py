"""Date dimensions, generated from a day range (no input data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _days(spark: SparkSession, start: str, end: str) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))


def build_calendar_v1(spark: SparkSession, start: str = "2020-01-01",
                      end: str = "2030-12-14") -> DataFrame:
    """First style: one row per day with a yyyyMMdd integer key and weekday names."""
    d = F.col("full_date")
    return _days(spark, start, end).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"))


def build_calendar_v2(spark: SparkSession, start: str = "2013-01-01",
                      end: str = "2026-12-31") -> DataFrame:
    """Second style: names, Sunday-based weekday (1 to 7) and Sunday-started week number
    (days before the year's first Sunday are week 0)."""
    d = F.col("full_date")
    return _days(spark, start, end).select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "EEE").alias("day_short"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"))
