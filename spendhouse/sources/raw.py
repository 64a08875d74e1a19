"""The raw payment record: 91 text columns, matched by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a published general-payment record, in file order (positions 1 to 59).
_LEADING = [
    "change_type", "covered_recipient_type",
    "teaching_hospital_ccn", "teaching_hospital_id", "teaching_hospital_name",
    "covered_recipient_profile_id", "covered_recipient_npi",
    "covered_recipient_first_name", "covered_recipient_middle_name",
    "covered_recipient_last_name", "covered_recipient_name_suffix",
    "recipient_primary_business_street_address_line1",
    "recipient_primary_business_street_address_line2",
    "recipient_city", "recipient_state", "recipient_zip_code", "recipient_country",
    "recipient_province", "recipient_postal_code",
    *[f"covered_recipient_primary_type_{n}" for n in range(1, 7)],
    *[f"covered_recipient_specialty_{n}" for n in range(1, 7)],
    *[f"covered_recipient_license_state_code{n}" for n in range(1, 6)],
    "submitting_applicable_mfr_or_gpo_name", "applicable_mfr_or_gpo_making_payment_id",
    "applicable_mfr_or_gpo_making_payment_name", "applicable_mfr_or_gpo_making_payment_state",
    "applicable_mfr_or_gpo_making_payment_country",
    "total_amount_of_payment_usdollars", "date_of_payment",
    "number_of_payments_included_in_total_amount", "form_of_payment_or_transfer_of_value",
    "nature_of_payment_or_transfer_of_value",
    "city_of_travel", "state_of_travel", "country_of_travel",
    "physician_ownership_indicator", "third_party_payment_recipient_indicator",
    "name_of_third_party_entity_receiving_payment", "charity_indicator",
    "third_party_equals_covered_recipient_indicator",
    "contextual_information", "delay_in_publication_indicator", "record_id",
    "dispute_status_for_publication", "related_product_indicator",
]

# The six fields of one product slot (positions 60 to 89 repeat them for slots 1 to 5).
PRODUCT_SLOT_FIELDS = [
    "covered_or_noncovered_indicator_{n}",
    "indicate_drug_or_biological_or_device_or_supply_{n}",
    "product_category_or_therapeutic_area_{n}",
    "name_of_drug_or_biological_or_device_or_supply_{n}",
    "associated_drug_or_biological_ndc_{n}",
    "associated_device_or_medical_supply_pdi_{n}",
]

PRODUCT_SLOTS = (1, 2, 3, 4, 5)

RAW_COLUMNS = [
    *_LEADING,
    *[field.format(n=n) for n in PRODUCT_SLOTS for field in PRODUCT_SLOT_FIELDS],
    "program_year", "payment_publication_date",
]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])


def schema_from_fields(fields: list[dict]) -> T.StructType:
    """Build a schema from a JSON-style list of ``{"name", "type", "mode"}`` records.

    Only text columns are accepted: raw data lands as text and is typed later.
    """
    out = []
    for field in fields:
        kind = str(field.get("type", "STRING")).upper()
        if kind not in ("STRING", "TEXT", "VARCHAR"):
            raise ValueError(f"raw column {field['name']} must be text, got {kind}")
        nullable = str(field.get("mode", "NULLABLE")).upper() != "REQUIRED"
        out.append(T.StructField(field["name"], T.StringType(), nullable))
    return T.StructType(out)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: file, at (where the block that holds the record's first line
    begins in the file), number (of that line within the block) and record. Blank lines are left out.

    Many tasks share a file, although quoted values may hold line breaks: Spark deals out lines by
    blocks of the file. A line with an odd number of quotes opens or closes a value that spans
    lines. Such lines are counted per block and summed along the file, which tells for every line
    whether it begins inside a value, wherever blocks are cut. Only the lines of such values are then
    brought together. The text is shuffled once. Quotes must stand in quoted values only, doubled, as
    in RFC 4180. Where a file's first line ends with carriage return and line feed, all such pairs in
    the file count as one line break."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("order"), F.col("value").alias("record"), (quotes % 2).alias("turn"))
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "at").agg(
        F.sum("turn").alias("turns"), F.min_by(F.col("record").endswith("\r"), "order").alias("returns")).select(
        "file", "at", F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
        F.first("returns").over(Window.partitionBy("file").orderBy("at")).alias("returns"))
    block = Window.partitionBy("file", "at").orderBy("order")
    so_far = F.sum("turn").over(block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("turn")
    lines = lines.select("file", "at", "record", "turn", so_far.alias("turns"), F.row_number().over(block).alias("number"))
    lines = lines.join(blocks, ["file", "at"]).withColumns({
        "turns": F.col("turns") + F.col("turns_before"),
        "record": F.when(F.col("returns") & F.col("record").endswith("\r"), F.left("record", F.length("record") - 1))
        .otherwise(F.col("record"))})
    # The lines from an opening (an even number of turns before it) to its closing make up one record.
    whole = (F.col("turns") % 2 == 0) & (F.col("turn") == 0)
    spanning = lines.where(~whole).groupBy("file", F.floor(F.col("turns") / 2)).agg(
        F.sort_array(F.collect_list(F.struct("at", "number", "record"))).alias("lines"))
    records = lines.where(whole).select("file", "at", "number", "record").unionByName(spanning.select(
        "file", F.col("lines")[0]["at"].alias("at"), F.col("lines")[0]["number"].alias("number"),
        F.array_join("lines.record", "\n").alias("record")))
    return records.where("record != ''")


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read comma-separated, double-quoted records by position into ``schema``.

    The header in the first line of each file is skipped, types are never inferred, and a quoted value
    may hold line breaks. Large files are read by many tasks (see :func:`csv_records`)."""
    records = csv_records(spark, path).where("NOT (at = 0 AND number = 1)")
    fields = F.from_csv("record", schema.simpleString()[len("struct<"):-1].replace(":", " "),
                        {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE"})
    return records.select(fields.alias("fields")).select("fields.*")


def read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records already stored as text Parquet, in declared column order."""
    df = spark.read.parquet(path)
    if df.schema.simpleString() == RAW_SCHEMA.simpleString():
        return df
    return df.selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" for c in RAW_COLUMNS])


def land_raw_payments(raw: DataFrame, target: str) -> int:
    """Write raw records unchanged as the raw table at ``target`` (replacing any earlier
    copy) and return the number of rows loaded, counted while writing."""
    from pyspark.sql import Observation
    seen = Observation("land_raw_payments")
    counted = raw.select(*RAW_COLUMNS).observe(seen, F.count(F.lit(1)).alias("loaded_rows"))
    counted.write.mode("overwrite").parquet(target)
    return int(seen.get["loaded_rows"])
