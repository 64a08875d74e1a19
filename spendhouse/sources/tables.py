"""Access to the input tables of one delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendhouse.sources.raw import read_raw_parquet

INPUT_TABLES = (
    "general_payments", "us_cities", "zip_patches", "category_synonyms",
    "specialty_synonyms", "synonym_updates", "demand_forecast",
    "hospital_system_rules", "parent_company_rules", "city_name_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` (payments in declared raw column order)."""
    if name == "general_payments":
        return read_raw_parquet(spark, table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))
