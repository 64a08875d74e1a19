"""Dimension builders for both pipelines.

All of them reduce payments with grouping (map-side partial aggregation first), or
rank inside one natural key after removing exact duplicates, so a very active
recipient or maker adds rows to one group without moving raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendhouse.functions.text import (clean_person_name, merge_specialties_v1,
                                       merge_specialties_v2, primary_specialty_v1,
                                       primary_specialty_v2, title_v2)
from spendhouse.operators.geography import city_lookup, geocode
from spendhouse.operators.mappings import apply_synonyms
from spendhouse.operators.staging import recipient_id

SPECIALTY_SLOTS = [f"covered_recipient_specialty_{n}" for n in range(1, 7)]


def specialty_v1() -> F.Column:
    return primary_specialty_v1(merge_specialties_v1([F.col(c) for c in SPECIALTY_SLOTS]))


def specialties_v2() -> F.Column:
    return merge_specialties_v2([F.col(c) for c in SPECIALTY_SLOTS])


def build_dim_recipient(cleaned: DataFrame, reference: DataFrame,
                        specialty_lookup: DataFrame) -> DataFrame:
    """One row per recipient (profile id, else CCN). Every attribute is its own maximum
    over the recipient's payments; state, ZIP and coordinates prefer the ZIP reference.

    The per-row specialty is mapped before grouping through a broadcast synonym map; the
    ZIP reference joins by code (adaptive execution broadcasts it at runtime)."""
    name = F.when(F.trim("covered_recipient_type").contains("Hospital"),
                  F.trim("teaching_hospital_name")).otherwise(
        F.concat_ws(" ", F.trim("covered_recipient_first_name"),
                    F.trim("covered_recipient_last_name")))
    rows = (cleaned.withColumn("recipient_id", recipient_id())
            .where(F.col("recipient_id").isNotNull())
            .select("recipient_id", name.alias("recipient_name"),
                    F.trim("covered_recipient_type").alias("recipient_type"),
                    specialty_v1().alias("specialty"),
                    F.trim("covered_recipient_npi").alias("npi"),
                    F.trim("teaching_hospital_ccn").alias("ccn"),
                    F.trim("recipient_city").alias("city"),
                    F.trim("recipient_state").alias("raw_state"),
                    F.trim("recipient_zip_code").alias("raw_zip")))
    rows = apply_synonyms(rows, "specialty", specialty_lookup)
    ref = reference.select(F.col("zip_code").alias("ref_zip"), F.col("state_id").alias("ref_state"),
                           F.col("lat").alias("ref_lat"), F.col("lng").alias("ref_lng"))
    rows = rows.join(ref, F.substring("raw_zip", 1, 5) == F.col("ref_zip"), "left")
    agg = rows.groupBy("recipient_id").agg(
        F.max("recipient_name").alias("recipient_name"),
        F.max("recipient_type").alias("recipient_type"),
        F.max("specialty").alias("specialty"), F.max("npi").alias("npi"),
        F.max("ccn").alias("ccn"), F.max("city").alias("city"),
        F.max("ref_state").alias("ref_state"), F.max("raw_state").alias("raw_state"),
        F.max("ref_zip").alias("ref_zip"), F.max("raw_zip").alias("raw_zip"),
        F.max("ref_lat").alias("lat"), F.max("ref_lng").alias("lng"))
    return agg.select(
        "recipient_id", "recipient_name", "recipient_type", "specialty", "npi", "ccn", "city",
        F.coalesce("ref_state", "raw_state").alias("state"),
        F.coalesce("ref_zip", F.substring("raw_zip", 1, 5)).alias("zip"), "lat", "lng")


def build_dim_payer(cleaned: DataFrame) -> DataFrame:
    """One row per paying maker id with the smallest submitting name."""
    return (cleaned.where(F.col("subsidiary_id").isNotNull())
            .groupBy(F.col("subsidiary_id").alias("payer_id"))
            .agg(F.min("payer_name").alias("payer_name")))


def build_dim_product(products: DataFrame) -> DataFrame:
    """Distinct product name, category, type and code (nulls equal) of named slots."""
    return (products.where(F.col("product_name").isNotNull())
            .select("product_name", "product_category", "product_type", "product_ndc")
            .distinct())


def build_dim_nature(payments: DataFrame, with_form: bool = True) -> DataFrame:
    """Distinct non-null payment natures, with their form in the second style."""
    cols = ["payment_nature", "payment_form"] if with_form else ["payment_nature"]
    return payments.where(F.col("payment_nature").isNotNull()).select(*cols).distinct()


# ---------------------------------------------------------------------------------------
# Second-style dimensions over the staged relation
# ---------------------------------------------------------------------------------------

def _latest_per(df: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("program_year").desc_nulls_last(),
                                        F.col("record_id").desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def build_dim_physician(staged: DataFrame, zip_reference: DataFrame) -> DataFrame:
    """One row per clinician profile id from its latest record (ties: larger record_id):
    cleaned name parts, specialty, and a location geocoded by ZIP, else city and state.
    The latest record is chosen first, so only survivors are cleaned and joined."""
    src = (staged.where(F.col("recipient_type") == "Covered Recipient Physician")
           .select("recipient_profile_id", "record_id", "program_year",
                   F.trim("covered_recipient_npi").alias("recipient_npi"), "recipient_type",
                   *[F.col(f"covered_recipient_{p}_name").alias(f"raw_{p}")
                     for p in ("first", "middle", "last")],
                   title_v2(F.col("covered_recipient_name_suffix")).alias("recipient_name_suffix"),
                   primary_specialty_v2(F.col("covered_recipient_specialty_1")).alias("recipient_specialty"),
                   specialties_v2().alias("recipient_all_specialties"),
                   "recipient_license_state",
                   F.trim("recipient_primary_business_street_address_line1").alias("recipient_address_line1"),
                   F.trim("recipient_primary_business_street_address_line2").alias("recipient_address_line2"),
                   title_v2(F.col("recipient_city")).alias("recipient_city_clean"),
                   "v2_state", "v2_zip", F.col("recipient_country"), "v2_province"))
    latest = _latest_per(src, "recipient_profile_id")
    named = latest.select(
        "*", *[clean_person_name(title_v2(F.col(f"raw_{p}")), "v2").alias(f"recipient_{p}_name")
               for p in ("first", "middle", "last")])
    located = geocode(named, zip_reference, city_lookup(zip_reference), "recipient_city_clean",
                      "v2_state", "v2_zip", fallback_city=F.col("recipient_city_clean"))
    return located.select(
        "recipient_profile_id", "recipient_npi", "recipient_type", "recipient_first_name",
        "recipient_middle_name", "recipient_last_name", "recipient_name_suffix",
        "recipient_specialty", "recipient_all_specialties", "recipient_license_state",
        "recipient_address_line1", "recipient_address_line2",
        F.col("city").alias("recipient_city"), F.col("v2_state").alias("recipient_state"),
        F.col("v2_zip").alias("recipient_zip"), "recipient_country",
        F.col("v2_province").alias("recipient_province"), "lat", "lng", "population")


def build_dim_hospital(staged: DataFrame, zip_reference: DataFrame, resolve_system) -> DataFrame:
    """One row per teaching-hospital CCN from its latest record, with the name rolled up
    to a health system by ``resolve_system`` (using the city before geocoding) and a
    geocoded location."""
    src = (staged.where((F.col("recipient_type") == "Covered Recipient Teaching Hospital")
                        & F.col("teaching_hospital_ccn").isNotNull())
           .select("teaching_hospital_ccn", "record_id", "program_year",
                   F.trim("teaching_hospital_name").alias("raw_hospital_name"),
                   "recipient_type",
                   F.trim("recipient_primary_business_street_address_line1").alias("recipient_address_line1"),
                   F.trim("recipient_primary_business_street_address_line2").alias("recipient_address_line2"),
                   title_v2(F.col("recipient_city")).alias("recipient_city_clean"),
                   "v2_state", "v2_zip", "recipient_country"))
    latest = _latest_per(src, "teaching_hospital_ccn")
    named = resolve_system(latest, "raw_hospital_name", "recipient_city_clean", "v2_state",
                           "teaching_hospital_name")
    located = geocode(named, zip_reference, city_lookup(zip_reference), "recipient_city_clean",
                      "v2_state", "v2_zip", fallback_city=F.col("recipient_city_clean"))
    return located.select(
        "teaching_hospital_ccn", "teaching_hospital_name", "recipient_type",
        "recipient_address_line1", "recipient_address_line2",
        F.col("city").alias("recipient_city"), F.col("v2_state").alias("recipient_state"),
        F.col("v2_zip").alias("recipient_zip"), "recipient_country", "lat", "lng", "population")


def build_dim_company(staged: DataFrame, resolve_parent, extract_subsidiary) -> DataFrame:
    """One row per paying maker id: distinct company rows are cleaned (operating name,
    parent company), then per id the row with the first cleaned parent name is kept."""
    src = (staged.where(F.col("subsidiary_id").isNotNull())
           .select("subsidiary_id",
                   F.col("applicable_mfr_or_gpo_making_payment_name").alias("raw_subsidiary_name"),
                   F.col("submitting_applicable_mfr_or_gpo_name").alias("raw_payer_name"),
                   F.col("applicable_mfr_or_gpo_making_payment_state").alias("subsidiary_state"),
                   F.col("applicable_mfr_or_gpo_making_payment_country").alias("subsidiary_country"))
           .distinct())
    cleaned = extract_subsidiary(src, "raw_subsidiary_name", "subsidiary_name")
    cleaned = resolve_parent(cleaned, "raw_payer_name", "payer_name", "v2")
    w = Window.partitionBy("subsidiary_id").orderBy(
        F.col("payer_name").asc_nulls_first(), F.col("subsidiary_name").asc_nulls_first(),
        F.col("subsidiary_state").asc_nulls_first(), F.col("subsidiary_country").asc_nulls_first())
    return (cleaned.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("subsidiary_id", "subsidiary_name", "payer_name", "subsidiary_state",
                    "subsidiary_country"))
