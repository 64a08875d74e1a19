"""Staged payment relations of both pipelines and the first pipeline's cleaning chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendhouse.functions import text as T
from spendhouse.operators import entities, locations
from spendhouse.operators.dimensions import specialties_v2
from spendhouse.operators.geography import backfill_population, standardize_by_zip
from spendhouse.operators.mappings import apply_synonyms
from spendhouse.operators.products import SLOT_CATEGORY, SLOT_NAME, SLOT_NDC, SLOT_TYPE
from spendhouse.operators.rules import first_rules
from spendhouse.operators.staging import clean_payments, staged_payments
from spendhouse.sources.raw import PRODUCT_SLOTS

# Raw fields kept beside the staged ones so that rule steps read raw values.
RAW_LOCATION = {
    "raw_city": "recipient_city", "raw_state": "recipient_state",
    "raw_zip_code": "recipient_zip_code", "raw_country": "recipient_country",
    "raw_province": "recipient_province", "raw_postal_code": "recipient_postal_code",
    "raw_hospital_name": "teaching_hospital_name",
}

_COMMON_RENAMES = [
    ("recipient_npi", "covered_recipient_npi"),
    ("recipient_address_line1", "recipient_primary_business_street_address_line1"),
    ("recipient_address_line2", "recipient_primary_business_street_address_line2"),
    ("subsidiary_name", "applicable_mfr_or_gpo_making_payment_name"),
    ("subsidiary_state", "applicable_mfr_or_gpo_making_payment_state"),
    ("subsidiary_country", "applicable_mfr_or_gpo_making_payment_country"),
    ("name_of_third_party_entity", "name_of_third_party_entity_receiving_payment"),
    ("physician_ownership_indicator", "physician_ownership_indicator"),
    ("third_party_payment_recipient_indicator", "third_party_payment_recipient_indicator"),
    ("charity_indicator", "charity_indicator"),
    ("related_product_indicator", "related_product_indicator"),
    ("dispute_status", "dispute_status_for_publication"),
    ("contextual_information", "contextual_information"),
    ("travel_city", "city_of_travel"), ("travel_state", "state_of_travel"),
    ("travel_country", "country_of_travel"),
]

PAYMENT_COLUMNS = ["record_id", "change_type", "program_year", "payment_date",
                   "publication_date", "amount_usd", "number_of_payments", "payment_nature",
                   "payment_form"]
RECIPIENT_COLUMNS = ["recipient_profile_id", "recipient_npi", "recipient_type",
                     "recipient_first_name", "recipient_middle_name", "recipient_last_name",
                     "recipient_name_suffix", "recipient_specialty", "recipient_license_state",
                     "teaching_hospital_ccn", "teaching_hospital_name"]
LOCATION_COLUMNS = ["recipient_address_line1", "recipient_address_line2", "recipient_city",
                    "recipient_state", "recipient_zip", "recipient_country",
                    "recipient_province", "travel_city", "travel_state", "travel_country"]
PAYER_COLUMNS = ["payer_name", "subsidiary_id", "subsidiary_name", "subsidiary_state",
                 "subsidiary_country"]
CONTEXT_COLUMNS = ["name_of_third_party_entity", "physician_ownership_indicator",
                   "third_party_payment_recipient_indicator", "charity_indicator",
                   "related_product_indicator", "dispute_status", "contextual_information"]
PRODUCT_COLUMNS = [f"product_{f}_{n}" for n in PRODUCT_SLOTS for f in ("type", "name", "category", "ndc")]
COMMON_COLUMNS = (PAYMENT_COLUMNS + RECIPIENT_COLUMNS + LOCATION_COLUMNS + PAYER_COLUMNS
                  + CONTEXT_COLUMNS + PRODUCT_COLUMNS)
V1_COLUMNS = ["payment_id"] + COMMON_COLUMNS + ["payer_id", "recipient_full_name",
                                                "recipient_zip_population", "etl_created_at"]
V2_COLUMNS = COMMON_COLUMNS[:] + ["recipient_primary_specialty"]


def stage_payments_v1(raw: DataFrame, keep_raw_location: bool = True) -> DataFrame:
    """Typed, renamed, de-duplicated and purged payments in the first pipeline's
    67-column layout (plus the raw location fields when ``keep_raw_location``)."""
    cleaned = clean_payments(raw)
    cols = {
        "payment_id": F.xxhash64("record_id"),
        "recipient_npi": F.col("covered_recipient_npi"),
        "recipient_first_name": F.trim("covered_recipient_first_name"),
        "recipient_middle_name": F.trim("covered_recipient_middle_name"),
        "recipient_last_name": F.trim("covered_recipient_last_name"),
        "recipient_name_suffix": F.trim("covered_recipient_name_suffix"),
        "recipient_specialty": T.merge_specialties_v1(
            [F.col(f"covered_recipient_specialty_{n}") for n in range(1, 7)]),
        "teaching_hospital_name": F.trim("teaching_hospital_name"),
        "recipient_city": F.trim("recipient_city"),
        "recipient_state": F.trim("recipient_state"),
        "recipient_zip": F.col("recipient_zip_code"),
        "payer_id": F.col("subsidiary_id"),
        "recipient_full_name": F.lit(None).cast("string"),
        "recipient_zip_population": F.lit(None).cast("bigint"),
        "etl_created_at": F.current_timestamp(),
    }
    for new, old in _COMMON_RENAMES:
        cols[new] = F.col(old)
    for n in PRODUCT_SLOTS:
        cols[f"product_type_{n}"] = F.col(SLOT_TYPE.format(n=n))
        cols[f"product_name_{n}"] = F.trim(SLOT_NAME.format(n=n))
        cols[f"product_category_{n}"] = F.trim(SLOT_CATEGORY.format(n=n))
        cols[f"product_ndc_{n}"] = F.col(SLOT_NDC.format(n=n))
    raw_loc = {k: F.col(v) for k, v in RAW_LOCATION.items()} if keep_raw_location else {}
    staged = cleaned.withColumns(raw_loc).withColumns(cols)
    return staged.select(*V1_COLUMNS, *raw_loc.keys())


def staged_v2(raw: DataFrame, payer_pattern: str = r"^[0-9]+$") -> DataFrame:
    """Second-pipeline staged rows (typed, purged, dates repaired, not de-duplicated),
    with the repaired state, ZIP and province as ``v2_state``, ``v2_zip``, ``v2_province``.
    Raw columns remain available to the mart builders."""
    staged = staged_payments(raw, payer_pattern)
    return locations.repair_misrouted_province(
        staged, "v2", city="recipient_city", state="recipient_state",
        zip_code="recipient_zip_code", country="recipient_country",
        province="recipient_province", postal="recipient_postal_code",
        out_state="v2_state", out_zip="v2_zip", out_province="v2_province")


def stage_payments_v2(raw: DataFrame, payer_pattern: str = r"^[0-9]+$") -> DataFrame:
    """The second pipeline's 63-column staged relation that every mart reads."""
    return shape_stage_v2(staged_v2(raw, payer_pattern))


def shape_stage_v2(s: DataFrame) -> DataFrame:
    """The 63-column layout of rows produced by :func:`staged_v2`."""
    cols = {
        "recipient_npi": F.col("covered_recipient_npi"),
        "recipient_first_name": T.title_v2(F.col("covered_recipient_first_name")),
        "recipient_middle_name": T.title_v2(F.col("covered_recipient_middle_name")),
        "recipient_last_name": T.title_v2(F.col("covered_recipient_last_name")),
        "recipient_name_suffix": T.title_v2(F.col("covered_recipient_name_suffix")),
        "recipient_primary_specialty": T.primary_specialty_v2(F.col("covered_recipient_specialty_1")),
        "recipient_specialty": specialties_v2(),
        "teaching_hospital_name": F.trim("teaching_hospital_name"),
        "recipient_city": T.title_v2(F.col("recipient_city")),
        "recipient_state": F.col("v2_state"), "recipient_zip": F.col("v2_zip"),
        "recipient_province": F.col("v2_province"),
    }
    for new, old in _COMMON_RENAMES:
        cols[new] = F.trim(old) if new in ("recipient_address_line1", "recipient_address_line2") else F.col(old)
    for n in PRODUCT_SLOTS:
        cols[f"product_type_{n}"] = F.col(SLOT_TYPE.format(n=n))
        cols[f"product_name_{n}"] = T.clean_product_name(F.col(SLOT_NAME.format(n=n)), "v2")
        cols[f"product_category_{n}"] = T.clean_product_category(F.col(SLOT_CATEGORY.format(n=n)), "v2")
        cols[f"product_ndc_{n}"] = F.col(SLOT_NDC.format(n=n))
    return s.withColumns(cols).select(*V2_COLUMNS)


# ---------------------------------------------------------------------------------------
# First-pipeline cleaning chain
# ---------------------------------------------------------------------------------------

def clean_names(df: DataFrame) -> DataFrame:
    parts = ["recipient_first_name", "recipient_middle_name", "recipient_last_name"]
    out = df.withColumns({p: T.clean_person_name(F.col(p), "v1") for p in parts})
    out = out.withColumns({
        "recipient_name_suffix": T.title_v1(T.clean_person_name(F.col("recipient_name_suffix"), "v1")),
        "recipient_license_state": F.upper(F.trim("recipient_license_state")),
        "recipient_specialty": T.title_v1(F.col("recipient_specialty")),
        "teaching_hospital_name": T.expand_hospital_name(F.col("teaching_hospital_name")),
    })
    return out.withColumn("recipient_full_name", F.trim(F.concat_ws(
        " ", *[F.col(p) for p in parts + ["recipient_name_suffix"]])))


def clean_locations(df: DataFrame) -> DataFrame:
    out = df.withColumns({
        "recipient_city": T.title_v1(F.col("recipient_city")),
        "recipient_state": F.upper("recipient_state"),
        "recipient_country": T.title_v1(F.col("recipient_country")),
        "travel_city": T.title_v1(F.col("travel_city")),
        "travel_state": F.upper("travel_state"),
        "travel_country": T.title_v1(F.col("travel_country")),
        "subsidiary_state": F.upper("subsidiary_state"),
        "subsidiary_country": T.title_v1(F.col("subsidiary_country")),
    })
    return out.withColumns({c: T.expand_city_suffix(F.col(c)) for c in ("recipient_city", "travel_city")})


def override_by_zip(df: DataFrame, reference: DataFrame) -> DataFrame:
    return standardize_by_zip(df, reference, country_col="recipient_country",
                              city_col="recipient_city", state_col="recipient_state",
                              zip_col="recipient_zip", population_col="recipient_zip_population",
                              matched_col=None)


def clean_addresses(df: DataFrame) -> DataFrame:
    return df.withColumns({c: T.standardize_address(F.col(c))
                           for c in ("recipient_address_line1", "recipient_address_line2")})


def _names_seen(raw: DataFrame) -> DataFrame:
    """The raw fields that name rules read, under the names that staged payments have them."""
    return raw.select(F.col("teaching_hospital_name").alias("raw_hospital_name"), F.col("recipient_city").alias("raw_city"),
                      F.col("recipient_state").alias("raw_state"),
                      T.blank_to_null(F.col("submitting_applicable_mfr_or_gpo_name")).alias("payer_name"),
                      F.col("applicable_mfr_or_gpo_making_payment_name").alias("subsidiary_name"))


def clean_hospitals(df: DataFrame, rules: DataFrame, seen: DataFrame) -> DataFrame:
    """Hospitals that a rule knows take the name of their health system."""
    ruled = first_rules(df, rules, "raw_hospital_name", "name_pattern", "_rule", {"city": "raw_city", "state": "raw_state"}, seen)
    is_hospital = F.coalesce(F.col("recipient_type").contains("Hospital"), F.lit(False))
    system = F.when(is_hospital, F.col("_rule")["health_system"])
    return ruled.withColumn("teaching_hospital_name", F.coalesce(system, "teaching_hospital_name")).drop("_rule")


def clean_payers(df: DataFrame, rules: DataFrame, seen: DataFrame) -> DataFrame:
    out = entities.resolve_parent_companies(df, rules, "payer_name", "_parent", "v1", seen)
    out = entities.extract_subsidiary_names(out, "subsidiary_name", "_subsidiary", seen)
    return (out.withColumns({
        "payer_name": F.col("_parent"), "subsidiary_name": F.col("_subsidiary"),
        "name_of_third_party_entity": T.clean_company_name(F.col("name_of_third_party_entity")),
    }).drop("_parent", "_subsidiary"))


def clean_products(df: DataFrame, category_lookup: DataFrame) -> DataFrame:
    cols = {}
    for n in PRODUCT_SLOTS:
        cols[f"product_type_{n}"] = T.blank_to_null(F.col(f"product_type_{n}"))
        cols[f"product_name_{n}"] = T.clean_product_name(F.col(f"product_name_{n}"), "v1")
        cols[f"product_category_{n}"] = T.clean_product_category(F.col(f"product_category_{n}"), "v1")
        cols[f"product_ndc_{n}"] = T.blank_to_null(F.col(f"product_ndc_{n}"))
    out = df.withColumns(cols)
    for n in PRODUCT_SLOTS:
        out = apply_synonyms(out, f"product_category_{n}", category_lookup)
    return out


def backfill(df: DataFrame, reference: DataFrame) -> DataFrame:
    return backfill_population(df, reference, country_col="recipient_country",
                               city_col="recipient_city", state_col="recipient_state",
                               population_col="recipient_zip_population")


def clean_specialty(df: DataFrame, specialty_lookup: DataFrame) -> DataFrame:
    leaf = T.primary_specialty_v1(F.col("recipient_specialty"))
    out = df.withColumn("recipient_specialty", F.when(F.col("recipient_specialty").isNotNull(), leaf))
    return apply_synonyms(out, "recipient_specialty", specialty_lookup)


def cleaning_steps(raw: DataFrame, reference: DataFrame, category_lookup: DataFrame, specialty_lookup: DataFrame,
                   hospital_rules: DataFrame, company_rules: DataFrame):
    """The first pipeline's cleaning chain as (step name, function, changed columns). Names are
    resolved from the ``raw`` records, so the chain isn't computed for its names as well."""
    seen = _names_seen(raw)
    return [
        ("clean_recipient_names", clean_names,
         ["recipient_first_name", "recipient_middle_name", "recipient_last_name",
          "recipient_name_suffix", "recipient_license_state", "recipient_specialty",
          "teaching_hospital_name", "recipient_full_name"]),
        ("repair_misrouted_province", lambda d: locations.repair_misrouted_province(d, "v1"),
         ["recipient_state", "recipient_zip"]),
        ("repair_military_addresses", locations.repair_military_addresses,
         ["recipient_city", "recipient_state", "recipient_zip", "recipient_country"]),
        ("standardize_locations", clean_locations,
         ["recipient_city", "recipient_state", "recipient_country", "travel_city",
          "travel_state", "travel_country", "subsidiary_state", "subsidiary_country"]),
        ("standardize_by_zip", lambda d: override_by_zip(d, reference),
         ["recipient_city", "recipient_state", "recipient_zip", "recipient_zip_population"]),
        ("standardize_addresses", clean_addresses,
         ["recipient_address_line1", "recipient_address_line2"]),
        ("resolve_hospital_systems", lambda d: clean_hospitals(d, hospital_rules, seen), ["teaching_hospital_name"]),
        ("resolve_payers", lambda d: clean_payers(d, company_rules, seen),
         ["payer_name", "subsidiary_name", "name_of_third_party_entity"]),
        ("clean_product_slots", lambda d: clean_products(d, category_lookup),
         [c for c in PRODUCT_COLUMNS]),
        ("backfill_population", lambda d: backfill(d, reference), ["recipient_zip_population"]),
        ("primary_specialty", lambda d: clean_specialty(d, specialty_lookup),
         ["recipient_specialty"]),
    ]


def clean_payments_v1(staged: DataFrame, steps: list) -> DataFrame:
    """Apply the ordered cleaning chain (:func:`cleaning_steps`) to staged payments. Every step is
    a projection or a join against a small lookup, so the chain compiles into few stages;
    only the distinct-name rule steps shuffle (on the names, not the payments)."""
    out = staged
    for _, step, _ in steps:
        out = step(out)
    return out.select(*V1_COLUMNS)
