"""The published queries. Each takes a session and an input folder and returns a
DataFrame; queries that publish tables write them below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from spendhouse.operators import (analytics, dimensions, entities, facts, geography, keys,
                                  locations, losses, mappings)
from spendhouse.operators import products
from spendhouse.operators import staging
from spendhouse.operators.city_rules import propose_city
from spendhouse.operators.history import place_history
from spendhouse.operators.rules import apply_on_distinct, audit_rules, first_rules
from spendhouse.operators.spelling import match_cities
from spendhouse.operators.staging import CORE_FIELDS, TYPED_COLUMNS, clean_payments, repair_dates
from spendhouse.plans import stages
from spendhouse.plans.growing_star import compare_loads, load_delivery
from spendhouse.plans.warehouse import Warehouse
from spendhouse.session import new_version_dir, shared_dir
from spendhouse.sources.raw import PRODUCT_SLOTS, land_raw_payments as _land

SPECIALTY_SLOTS = [f"covered_recipient_specialty_{n}" for n in range(1, 7)]
NAME_PARTS = ["covered_recipient_first_name", "covered_recipient_middle_name",
              "covered_recipient_last_name", "covered_recipient_name_suffix"]
ADDRESS_LINES = ["recipient_primary_business_street_address_line1", "recipient_primary_business_street_address_line2"]
YEAR_AND_MAKER = ["program_year", "submitting_applicable_mfr_or_gpo_name"]


def _write_and_read(df: DataFrame, table: str) -> DataFrame:
    path = new_version_dir(df.sparkSession, table)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _distinct_values(raw: DataFrame, columns: list[str], out: str) -> DataFrame:
    arr = F.array(*[F.col(c) for c in columns])
    return (raw.select(F.explode(arr).alias(out)).where(F.col(out).isNotNull()).distinct())


# ------------------------------------------------------------------------- dimensions

def build_dim_recipient(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_recipient


def build_dim_payer(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_payer


def build_dim_nature(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_dim_nature(Warehouse(spark, folder).staged, with_form=True)


def build_calendar_v1(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).calendar_v1


def build_calendar_v2(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).calendar_v2


def build_dim_physician(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_physician


def build_dim_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_hospital


def build_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_company


def assign_recipient_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys over two loads: program year 2023 first, then all payments. The key table is
    written after each load and only new members are appended."""
    w = Warehouse(spark, folder, share=True)
    first = dimensions.build_dim_recipient(w.cleaned.where(F.col("program_year") == 2023),
                                           w.full_reference, w.specialty_lookup)
    table = new_version_dir(spark, "recipient_keys")
    keys.assign_surrogate_keys(first, "recipient_id", "recipient_key").write.parquet(table)
    for _ in range(2):  # the second load, then a rerun of it, which must append nothing
        existing = spark.read.parquet(table)
        fresh = keys.assign_surrogate_keys(w.dim_recipient, "recipient_id", "recipient_key", existing)
        fresh.write.mode("append").parquet(table)
    first_ids = first.select("recipient_id", F.lit(True).alias("first_load"))
    return (spark.read.parquet(table).join(first_ids, "recipient_id", "left")
            .select("recipient_id", F.col("recipient_key").cast("int").alias("recipient_key"),
                    F.coalesce("first_load", F.lit(False)).alias("first_load")))


# ------------------------------------------------------------------------- extracts

def spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.spend_concentration(w.payment_fact, w.dim_recipient)


def product_spend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.product_spend_by_month(w.payment_fact, w.calendar_v1, w.dim_recipient)


def risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.risk_matrix(w.payment_fact, w.dim_recipient, w.full_reference)


def remote_device_clusters(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.remote_device_clusters(w.payment_fact, w.dim_recipient,
                                            w.table("demand_forecast"))


def active_demand_signals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.active_demand_signals(Warehouse(spark, folder).table("demand_forecast"))


def tiered_spend_sample(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.tiered_spend_sample(w.payment_fact, w.calendar_v1, w.cleaned)


def allocation_risk_sample(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.allocation_risk_sample(w.payment_fact, w.dim_recipient)


def hub_assignment_sample(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.hub_assignment_sample(w.slot1_categories, w.dim_recipient)


def zscore_alerts(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder, share=True)
    return analytics.zscore_alerts(w.payment_fact, w.dim_recipient)


def restated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Restated records and their money as first and as last published, per parent company."""
    w = Warehouse(spark, folder)
    return analytics.restated_spend(w.typed, clean_payments(w.raw, YEAR_AND_MAKER), w.company_rules)


def profile_payments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.profile_payments(Warehouse(spark, folder).cleaned)


# ------------------------------------------------------------------------- facts

def build_payment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the keyed payment fact with its five dimensions, and return the fact with
    natural keys as written."""
    w = Warehouse(spark, folder, share=True)
    fact = _write_and_read(w.payment_fact, "payment_fact_natural")
    dims = star_dimensions(w, fact)
    keyed = facts.key_payment_fact(fact, dims["dim_date"], dims["dim_recipient"],
                                   dims["dim_payer"], dims["dim_product"], dims["dim_nature"])
    keyed.write.parquet(new_version_dir(spark, "fact_payments"))
    return fact


def extend_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Start a star with the payments of program year 2023, load all others into it, and report what
    the second load did to each dimension. The star stays published for readers and later loads."""
    w = Warehouse(spark, folder, share=True)
    fact = _write_and_read(facts.build_payment_fact(w.cleaned, w.category_lookup, more_columns=("program_year",)),
                           "payment_fact_natural")
    recipients = {"recipient": _write_and_read(w.dim_recipient, "dim_recipient_natural")}
    early = F.col("program_year").eqNullSafe(F.lit(2023))
    before = load_delivery(fact.where(early), recipients, afresh=True)
    after = load_delivery(fact.where(~early), recipients)
    return compare_loads(spark, before, after)


def build_product_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_read(Warehouse(spark, folder).product_fact, "fct_payments")


def star_dimensions(w: Warehouse, fact: DataFrame) -> dict[str, DataFrame]:
    """The first-style dimensions with integer keys, written as new versions."""
    spark = w.spark
    recipients = _write_and_read(w.dim_recipient, "dim_recipient_natural")
    rkeys = keys.assign_surrogate_keys(recipients, "recipient_id", "recipient_key")
    payers = w.dim_payer
    pkeys = keys.assign_surrogate_keys(payers, "payer_id", "payer_key")
    product_columns = [c for c in facts.PRODUCT_COLUMNS if c in fact.columns]
    # A JSON array keeps nulls in their places, so no two products share an id.
    products = (fact.where(F.col("product_name") != facts.UNKNOWN).select(*product_columns).distinct()
                .withColumn("product_id", F.to_json(F.array(*product_columns))))
    prodkeys = keys.assign_surrogate_keys(products, "product_id", "product_key")
    natures = (w.cleaned.where(F.col("payment_nature").isNotNull())
               .select("payment_nature").distinct())
    nkeys = keys.assign_surrogate_keys(natures, "payment_nature", "nature_key")
    dims = {
        "dim_date": w.calendar_v1,
        "dim_recipient": recipients.join(rkeys, "recipient_id"),
        "dim_payer": payers.join(pkeys, "payer_id"),
        "dim_product": keys.add_unknown_member(
            products.join(prodkeys, "product_id").drop("product_id"), "product_key", product_columns),
        "dim_nature": keys.add_unknown_member(natures.join(nkeys, "payment_nature"),
                                              "nature_key", ["payment_nature"]),
    }
    return {name: _write_and_read(df, name) for name, df in dims.items()}


# ------------------------------------------------------------------------- quality


def step_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """One pass over the cleaning chain that flags, per row and step, whether the step
    changed the row; one aggregate counts the flags. The log is appended to the run log."""
    w = Warehouse(spark, folder)
    out = stages.stage_payments_v1(w.raw)
    steps = w.cleaning_steps()
    for i, (_, step, cols) in enumerate(steps):
        stash = {f"_b{i}_{c}": F.col(c) for c in cols}
        out = step(out.withColumns(stash))
        changed = None
        for c in cols:
            diff = ~F.col(f"_b{i}_{c}").eqNullSafe(F.col(c))
            changed = diff if changed is None else changed | diff
        out = out.withColumn(f"_changed{i}", changed).drop(*stash.keys())
    counts = out.agg(*[F.count_if(F.col(f"_changed{i}")).alias(f"s{i}") for i in range(len(steps))])
    log = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("process_name"),
                 F.col(f"s{i}").alias("rows_processed"))
        for i, (name, _, _) in enumerate(steps)])).alias("s")).select("s.*")
    log = log.select("step_order", "process_name", F.lit("SUMMARY").alias("log_type"),
                     "rows_processed", F.lit("rows changed by the step").alias("notes"),
                     F.current_timestamp().alias("logged_at"))
    target = f"{shared_dir(spark)}/spendhouse/migration_log"
    written = _write_and_read(log, "migration_log_run")
    written.write.mode("append").parquet(target)
    return written


# ------------------------------------------------------------------------- staging

def typed_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).typed.select(*TYPED_COLUMNS)


def dedup_payments(spark: SparkSession, folder: str) -> DataFrame:
    typed = Warehouse(spark, folder).typed
    return staging.dedup_payments(typed, YEAR_AND_MAKER).select(
        "record_id", "copies", "publication_date", "amount_usd", "payment_date", "program_year",
        "payer_name")


def purge_corrupt_payments(spark: SparkSession, folder: str) -> DataFrame:
    return staging.clean_payments(Warehouse(spark, folder).raw, YEAR_AND_MAKER).select(
        "record_id", "program_year", "payer_name")


def repair_payment_dates(spark: SparkSession, folder: str) -> DataFrame:
    typed = Warehouse(spark, folder).typed.where(F.col("record_id").isNotNull())
    return repair_dates(typed).select("record_id", "program_year", "payment_date",
                                      "repaired_date", "repaired")


def stage_payments_v1(spark: SparkSession, folder: str) -> DataFrame:
    return stages.stage_payments_v1(Warehouse(spark, folder).raw, keep_raw_location=False)


def stage_payments_v2(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).stage_v2


def incremental_payment_load(spark: SparkSession, folder: str) -> DataFrame:
    from spendhouse.plans.pipelines import load_new_payments
    return load_new_payments(spark, folder).select("record_id", "publication_date", "amount_usd", "payment_date")


# ------------------------------------------------------------------------- geography

def load_city_seed(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).cities


def build_zip_reference(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).zip_reference


def patch_zip_reference(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_read(Warehouse(spark, folder).patched_reference, "zip_reference_patched")


def learn_missing_zips(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    learned = _write_and_read(w.learned_zips, "learned_zips")
    geography.append_learned_zips(w.patched_reference, learned).write.parquet(
        new_version_dir(spark, "zip_reference"))
    return learned


def standardize_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    out = geography.standardize_by_zip(geography.payment_locations(w.raw), w.full_reference)
    return out.select("record_id", "city", "state", "zip", "population", "matched")


def backfill_population(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    out = geography.standardize_by_zip(geography.payment_locations(w.raw), w.full_reference)
    return geography.backfill_population(out, w.full_reference).select(
        "record_id", "city", "state", "population")


def city_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).city_lookup


def geocode_recipient_locations(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    triples = w.raw.select("recipient_city", "recipient_state", "recipient_zip_code").distinct()
    out = geography.geocode(triples, w.zip_reference, w.city_lookup, "recipient_city",
                            "recipient_state", "recipient_zip_code")
    return out.select("recipient_city", "recipient_state", "recipient_zip_code", "city", "lat",
                      "lng", "population")


def add_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new version of the recipient dimension with coordinates looked up by ZIP;
    the fact is not touched."""
    w = Warehouse(spark, folder, share=True)
    dim = w.dim_recipient.drop("lat", "lng")
    ref = w.full_reference.select(F.col("zip_code").alias("zip"), "lat", "lng")
    return _write_and_read(dim.join(ref, "zip", "left"), "dim_recipient_with_coordinates").select(
        "recipient_id", "zip", "lat", "lng")


def repair_misrouted_province(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    rows = stages.stage_payments_v1(w.raw)
    out = locations.repair_misrouted_province(rows, "v1")
    return out.where(F.trim("raw_province") != "").select(
        "record_id", "raw_city", "raw_state", "raw_province", "raw_postal_code",
        "recipient_state", "recipient_zip")


def repair_military_addresses(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    out = locations.repair_military_addresses(stages.stage_payments_v1(w.raw))
    return out.where(F.col("raw_country").isNotNull()
                     & ~F.col("raw_country").isin(locations.US_COUNTRIES)).select(
        "record_id", "raw_city", "raw_state", "raw_zip_code", "raw_country", "raw_province",
        "raw_postal_code", "recipient_city", "recipient_state", "recipient_zip", "recipient_country")


def clean_recipient_geography(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    out = stages.stage_payments_v1(w.raw)
    out = locations.repair_misrouted_province(out, "v1")
    out = locations.repair_military_addresses(out)
    out = stages.clean_locations(out)
    out = stages.override_by_zip(out, w.full_reference)
    out = stages.backfill(out, w.full_reference)
    return out.select("record_id", "recipient_city", "recipient_state", "recipient_zip",
                      "recipient_country", "recipient_zip_population")


# ------------------------------------------------------------------------- rules

def resolve_hospital_systems(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    rows = (w.cleaned.where(F.col("recipient_type").contains("Hospital"))
            .select(F.trim("teaching_hospital_name").alias("hospital_name"), F.trim("recipient_city").alias("city"),
                    F.trim("recipient_state").alias("state")).distinct())
    return entities.resolve_hospital_systems(rows, w.hospital_rules, "hospital_name", "city", "state", "health_system")


def resolve_parent_companies(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    names = w.raw.select(F.col("submitting_applicable_mfr_or_gpo_name").alias("payer_name")).where(
        F.col("payer_name").isNotNull()).distinct()
    out = entities.resolve_parent_companies(names, w.company_rules, "payer_name", "parent_company_v1", "v1")
    return entities.resolve_parent_companies(out, w.company_rules, "payer_name", "parent_company_v2", "v2")


def parent_company_hospital_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Which parent companies pay which health systems."""
    w = Warehouse(spark, folder)
    payments = clean_payments(w.raw, [*CORE_FIELDS, *ADDRESS_LINES]).where(
        (F.col("recipient_type") == "Covered Recipient Teaching Hospital") & F.col("amount_usd").isNotNull())
    name, _ = entities.impute_hospital_name(F.col("teaching_hospital_name"), *map(F.col, ADDRESS_LINES))
    payments = payments.select(name.alias("hospital"), F.trim("recipient_city").alias("city"), F.trim("recipient_state").alias("state"),
                               "payer_name", "teaching_hospital_ccn", "amount_usd")
    return analytics.system_spend(payments, w.hospital_rules, w.company_rules)


def extract_subsidiary_names(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    names = w.raw.select(F.col("applicable_mfr_or_gpo_making_payment_name").alias("subsidiary_name")).where(
        F.col("subsidiary_name").isNotNull()).distinct()
    return names.select("subsidiary_name", entities.subsidiary_name_expr(F.col("subsidiary_name")).alias("extracted"))


# ------------------------------------------------------------------------- column jobs


def upsert_synonym_maps(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    updates = w.table("synonym_updates")
    merged = []
    for map_name, table, orig, std in (("category", "category_synonyms", "original_category", "standardized_category"),
                                       ("specialty", "specialty_synonyms", "original_specialty", "standardized_specialty")):
        target = w.table(table).select(F.col(orig).alias("original_value"),
                                       F.col(std).alias("standardized_value"), "created_at")
        merged.append(_write_and_read(mappings.upsert_mapping(target, updates, map_name),
                                      f"{table}_merged"))
    return merged[0].unionByName(merged[1])


# ------------------------------------------------------------------------- pipelines

def clean_payments_v1(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fully_cleaned


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    from spendhouse.plans.pipelines import build_star
    return build_star(spark, folder)


def build_tested_marts(spark: SparkSession, folder: str) -> DataFrame:
    from spendhouse.plans.pipelines import build_marts
    return build_marts(spark, folder)


def refresh_dashboard_extracts(spark: SparkSession, folder: str) -> DataFrame:
    from spendhouse.plans.pipelines import refresh_extracts
    return refresh_extracts(spark, folder)


def release_checked_extracts(spark: SparkSession, folder: str) -> DataFrame:
    from spendhouse.plans.pipelines import release_checked_extracts as release
    return release(spark, folder)


def full_refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    from spendhouse.plans.pipelines import full_refresh
    return full_refresh(spark, folder)


def demand_signal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from spendhouse.operators.forecast import forecast_demand
    w = Warehouse(spark, folder)
    return forecast_demand(w.payment_fact, w.dim_recipient)
