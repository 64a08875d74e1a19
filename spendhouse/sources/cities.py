"""The city seed: one row per city with its coordinates and space-separated ZIP list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendhouse.operators.staging import parse_integer

COORDINATE = "decimal(10,6)"

# The seed fields the warehouse keeps, in order.
CITY_SEED_COLUMNS = ["city", "state_id", "county_name", "lat", "lng", "population",
                     "military", "ranking", "zips"]


def parse_coordinate(c):
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast(COORDINATE))


def load_city_seed(seed: DataFrame) -> DataFrame:
    """Keep the nine fields of the 17-field seed that the warehouse uses, typed; one row
    per input row."""
    return seed.select(
        F.col("city"), F.col("state_id"), F.col("county_name"),
        parse_coordinate(F.col("lat")).alias("lat"),
        parse_coordinate(F.col("lng")).alias("lng"),
        parse_integer(F.col("population"), "bigint").alias("population"),
        F.col("military"),
        parse_integer(F.col("ranking"), "int").alias("ranking"),
        F.col("zips"))


def read_city_seed_csv(spark, path: str) -> DataFrame:
    """Read the 17-field seed delivered as CSV (CRLF line ends are accepted)."""
    fields = ["city", "city_ascii", "state_id", "state_name", "county_fips", "county_name",
              "lat", "lng", "population", "density", "source", "military", "incorporated",
              "timezone", "ranking", "zips", "id"]
    schema = ", ".join(f"`{f}` string" for f in fields)
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').csv(path))
