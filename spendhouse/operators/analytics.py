"""Analytical extracts over the payment-grain star.

Aggregations run as partial (map-side) aggregates followed by one shuffle on the
grouping keys; small fixed inputs (hub lists, the demand forecast after de-duplication
to one row per key) are joined by broadcast or by adaptive execution's runtime choice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendhouse.operators import entities
from spendhouse.operators.ranking import cumulative_distribution

SPEND = "decimal(25,2)"

# Dollar tiers of total spend (labels kept as published, though the limits are dollars).
TIERS = [(50000, "Platinum (Top 1%)"), (10000, "Gold (Top 10%)")]
STANDARD_TIER = "Standard"
UNKNOWN_SPECIALTY = "Unknown Specialty"
UNCATEGORIZED = "Uncategorized"

# Distribution hubs as (name, latitude, longitude).
HUBS = [("Houston", 29.76, -95.36), ("Chicago", 41.87, -87.62), ("New York", 40.71, -74.00),
        ("Philadelphia", 39.95, -75.16), ("Dallas", 32.77, -96.79)]
# Regional hub boxes as (label, lat from, lat to, lng from, lng to), bounds inclusive.
HUB_BOXES = [("Hub: Houston", 28, 32, -98, -94), ("Hub: NYC", 39, 42, -75, -72),
             ("Hub: Chicago", 40, 43, -89, -86)]
NATIONAL_DC = "served_by_national_dc"
EARTH_RADIUS_M = 6370986.0
METRES_PER_MILE = 1609.34
STABLE_SIGNAL = "MAINTENANCE (Stable Demand)"
NO_SIGNAL = "NO SIGNAL"
MILITARY_STATES = ["AE", "AP", "AA"]
MILITARY_CITIES = ["APO", "FPO", "DPO"]


def mean_of(c: Column) -> Column:
    """Mean as a double: the exact decimal sum divided by the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def tier(total: Column) -> Column:
    out = None
    for limit, label in TIERS:
        out = F.when(total > limit, F.lit(label)) if out is None else out.when(total > limit, F.lit(label))
    return out.otherwise(F.lit(STANDARD_TIER))


def specialty_label(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_SPECIALTY)).otherwise(c)


def recipient_totals(fact: DataFrame, out_col: str = "total") -> DataFrame:
    return fact.groupBy("recipient_id").agg(F.sum("amount_usd").cast(SPEND).alias(out_col))


def spend_concentration(fact: DataFrame, recipients: DataFrame) -> DataFrame:
    """Lorenz curve: per recipient the total, percent rank among all recipients (ties
    share one rank), cumulative share of spend (ties share one value) and tier; totals
    of zero or less are dropped after ranking."""
    totals = recipient_totals(fact, "total_life_spend")
    dist = cumulative_distribution(totals, "total_life_spend")
    ranked = totals.join(dist, "total_life_spend")
    pct_doctor = F.when(F.col("n_all") == 1, F.lit(0.0)).otherwise(
        F.col("n_less").cast("double") / (F.col("n_all") - 1).cast("double"))
    pct_spend = F.try_divide(F.col("sum_le").cast("double"), F.col("sum_all").cast("double"))
    dim = recipients.select("recipient_id", "recipient_name", "city", "state", "specialty")
    return (ranked.where(F.col("total_life_spend") > 0)
            .join(dim, "recipient_id", "left")
            .select("recipient_id", "total_life_spend", pct_doctor.alias("pct_of_doctor"),
                    pct_spend.alias("pct_of_spend"),
                    tier(F.col("total_life_spend")).alias("recipient_tier"),
                    "recipient_name", "city", "state",
                    specialty_label(F.col("specialty")).alias("specialty")))


def product_spend_by_month(fact: DataFrame, calendar: DataFrame, recipients: DataFrame) -> DataFrame:
    """Spend and exact distinct recipients by month name and number (years merged),
    product, category, nature, recipient specialty and state."""
    cal = calendar.select(F.col("full_date").alias("payment_date"), "month_name", "month")
    dim = recipients.select("recipient_id", "specialty", "state")
    return (fact.join(cal, "payment_date").join(dim, "recipient_id")
            .groupBy("month_name", "month", "product_name",
                     F.coalesce("product_category", F.lit(UNCATEGORIZED)).alias("product_category"),
                     "payment_nature", specialty_label(F.col("specialty")).alias("specialty"),
                     "state")
            .agg(F.sum("amount_usd").cast(SPEND).alias("total_spend"),
                 F.count_distinct("recipient_id").alias("total_physicians")))


def risk_matrix(fact: DataFrame, recipients: DataFrame, reference: DataFrame,
                min_total: float = 5000) -> DataFrame:
    """By five-digit ZIP, state (reference first), specialty and nature: distinct
    recipients and the sum, mean and largest payment; sums above ``min_total`` only."""
    dim = (recipients.where(F.col("zip").isNotNull() & (F.col("zip") != ""))
           .select("recipient_id", F.substring("zip", 1, 5).alias("zip"),
                   F.col("state").alias("dim_state"), "specialty"))
    ref = reference.select(F.col("zip_code").alias("zip"), F.col("state_id").alias("ref_state"))
    return (fact.join(dim, "recipient_id").join(ref, "zip", "left")
            .groupBy("zip", F.coalesce("ref_state", "dim_state").alias("state"),
                     specialty_label(F.col("specialty")).alias("specialty"), "payment_nature")
            .agg(F.count_distinct("recipient_id").alias("total_physicians"),
                 F.sum("amount_usd").cast(SPEND).alias("total_risk_exposure"),
                 mean_of(F.col("amount_usd")).alias("avg_payment_size"),
                 F.max("amount_usd").alias("max_payment_size"))
            .where(F.col("total_risk_exposure") > min_total)
            .select("zip", "state", "specialty", "payment_nature", "total_physicians",
                    "total_risk_exposure", "avg_payment_size", "max_payment_size"))


def great_circle_miles(lat1: Column, lng1: Column, lat2: float, lng2: float) -> Column:
    """Haversine distance in miles on a sphere of :data:`EARTH_RADIUS_M` metres."""
    p1, p2 = F.radians(lat1), F.lit(math.radians(lat2))
    dlat = F.lit(math.radians(lat2)) - p1
    dlng = F.lit(math.radians(lng2)) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a)) / F.lit(METRES_PER_MILE)


def nearest_hub_miles(lat: Column, lng: Column, hubs=HUBS) -> Column:
    distances = [great_circle_miles(lat, lng, h_lat, h_lng) for _, h_lat, h_lng in hubs]
    return distances[0] if len(distances) == 1 else F.least(*distances)


def active_demand_signals(forecast: DataFrame) -> DataFrame:
    """Forecast rows signalling a change in demand for a civilian US location."""
    signal, state, city = F.col("forecast_signal"), F.col("state"), F.col("city")
    keep = (signal.isNotNull() & (F.lower(signal) != STABLE_SIGNAL.lower())
            & state.isNotNull() & (F.trim(state) != "")
            & ~F.upper(state).isin(MILITARY_STATES)
            & city.isNotNull() & ~F.upper(F.trim(city)).isin(MILITARY_CITIES))
    return forecast.where(keep)


def forecast_lookup(forecast: DataFrame) -> DataFrame:
    """One signal per (city, state, product) ignoring case: the greatest non-null one.
    Removing repeated keys first keeps the device-cluster join from fanning out."""
    return (forecast.where(F.col("forecast_signal").isNotNull())
            .groupBy(F.lower("city").alias("_f_city"), F.lower("state").alias("_f_state"),
                     F.lower("product_name").alias("_f_product"))
            .agg(F.max("forecast_signal").alias("forecast_signal")))


def remote_device_clusters(fact: DataFrame, recipients: DataFrame, forecast: DataFrame,
                           min_miles: float = 250, hubs=HUBS) -> DataFrame:
    """Device payments far from every hub: count and value by location rounded to two
    places, state, city, category, demand signal and hub distance."""
    dim = recipients.where(F.col("lat").isNotNull()).select("recipient_id", "lat", "lng", "city", "state")
    rows = (fact.where(F.lower("product_type").contains("device"))
            .select("recipient_id", "product_name", "product_category", "amount_usd")
            .join(dim, "recipient_id"))
    signals = forecast_lookup(forecast)
    rows = rows.join(signals, (F.lower("city") == F.col("_f_city"))
                     & (F.lower("state") == F.col("_f_state"))
                     & (F.lower("product_name") == F.col("_f_product")), "left")
    distance = nearest_hub_miles(F.col("lat").cast("double"), F.col("lng").cast("double"), hubs)
    return (rows.withColumn("nearest_hub_distance_miles", distance)
            .where(F.col("nearest_hub_distance_miles") > min_miles)
            .groupBy(F.round("lat", 2).cast("decimal(10,2)").alias("lat_cluster"),
                     F.round("lng", 2).cast("decimal(10,2)").alias("lng_cluster"),
                     "state", "city", "product_category",
                     F.coalesce("forecast_signal", F.lit(NO_SIGNAL)).alias("forecast_signal"),
                     "nearest_hub_distance_miles")
            .agg(F.count(F.lit(1)).alias("total_unit_volume"),
                 F.sum("amount_usd").cast(SPEND).alias("total_cluster_value")))


def tiered_spend_sample(fact: DataFrame, calendar: DataFrame, natures: DataFrame,
                        start: str = "2024-01-01", end: str = "2024-03-31",
                        n: int = 5000) -> DataFrame:
    """Within one period: recipients tiered on their spend in that period, then spend
    and distinct payments by month, product, typed nature and tier; first ``n`` groups."""
    period = fact.where(F.col("payment_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    tiers = recipient_totals(period, "_period_total").select(
        "recipient_id", tier(F.col("_period_total")).alias("recipient_tier"))
    cal = calendar.select(F.col("full_date").alias("payment_date"), "month_name", "month")
    nat = natures.select("record_id", F.col("payment_nature").alias("typed_nature"))
    grouped = (period.join(cal, "payment_date").join(tiers, "recipient_id")
               .join(nat, "record_id")
               .groupBy("month_name", "month", "product_name",
                        F.col("typed_nature").alias("payment_nature"), "recipient_tier")
               .agg(F.sum("amount_usd").cast(SPEND).alias("total_spend"),
                    F.count_distinct("record_id").alias("total_transactions")))
    return grouped.orderBy(*[F.col(c).asc_nulls_first() for c in
                             ("month", "month_name", "product_name", "payment_nature",
                              "recipient_tier")]).limit(n)


def allocation_risk_sample(fact: DataFrame, recipients: DataFrame, min_payment: float = 100,
                           min_total: float = 5000, n: int = 5000) -> DataFrame:
    """Material payments by recipient ZIP, specialty and whether a product is attached:
    mean, largest and total; totals above ``min_total``; first ``n`` groups."""
    dim = recipients.select("recipient_id", F.col("zip").alias("recipient_zip"), "specialty")
    status = F.when(F.col("product_name") == "Unknown", F.lit("Unallocated")).otherwise(F.lit("Allocated"))
    grouped = (fact.where(F.col("amount_usd") > min_payment).join(dim, "recipient_id", "left")
               .groupBy("recipient_zip", "specialty", status.alias("allocation_status"))
               .agg(mean_of(F.col("amount_usd")).alias("avg_payment_size"),
                    F.max("amount_usd").alias("max_payment_size"),
                    F.sum("amount_usd").cast(SPEND).alias("total_risk_exposure"))
               .where(F.col("total_risk_exposure") > min_total))
    return grouped.orderBy(*[F.col(c).asc_nulls_first() for c in
                             ("recipient_zip", "specialty", "allocation_status")]).limit(n)


def hub_box(lat: Column, lng: Column, boxes=HUB_BOXES) -> Column:
    out = None
    for label, lat0, lat1, lng0, lng1 in boxes:
        cond = lat.between(lat0, lat1) & lng.between(lng0, lng1)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(NATIONAL_DC))


def hub_assignment_sample(payments: DataFrame, recipients: DataFrame, n: int = 5000,
                          boxes=HUB_BOXES) -> DataFrame:
    """Device and supply payments (by mapped slot-1 category) counted by location
    rounded to one place and first containing hub box; first ``n`` groups.
    ``payments`` carries ``recipient_id`` and the mapped ``product_category``."""
    dim = recipients.where(F.col("lat").isNotNull()).select("recipient_id", "lat", "lng")
    rows = (payments.where(F.lower("product_category").contains("device")
                           | F.lower("product_category").contains("supply"))
            .select("recipient_id").join(dim, "recipient_id"))
    grouped = (rows.groupBy(F.round("lat", 1).cast("decimal(10,1)").alias("lat_cluster"),
                            F.round("lng", 1).cast("decimal(10,1)").alias("lng_cluster"),
                            hub_box(F.col("lat"), F.col("lng"), boxes).alias("logistics_hub_assignment"))
               .agg(F.count(F.lit(1)).alias("total_unit_volume")))
    return grouped.orderBy("lat_cluster", "lng_cluster", "logistics_hub_assignment").limit(n)


def zscore_alerts(fact: DataFrame, recipients: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Recipients whose total lies more than ``threshold`` sample deviations above the
    mean of their specialty peers (including themselves). Peer statistics are one
    aggregate per specialty, joined back by specialty."""
    totals = recipient_totals(fact, "total_spend")
    dim = recipients.select("recipient_id", specialty_label(F.col("specialty")).alias("specialty"))
    rows = totals.join(dim, "recipient_id", "left").withColumn(
        "specialty", F.coalesce("specialty", F.lit(UNKNOWN_SPECIALTY)))
    peers = rows.groupBy("specialty").agg(
        mean_of(F.col("total_spend")).alias("peer_mean"),
        F.stddev_samp(F.col("total_spend").cast("double")).alias("peer_stddev"))
    z = F.try_divide(F.col("total_spend").cast("double") - F.col("peer_mean"), F.col("peer_stddev"))
    return (rows.join(peers, "specialty")
            .where(F.col("peer_stddev").isNotNull() & (F.col("peer_stddev") > 0))
            .withColumn("z_score", z)
            .where(F.col("z_score") > threshold)
            .select("recipient_id", "specialty", "total_spend", "peer_mean", "peer_stddev", "z_score"))


def rank_payers(fact_with_names: DataFrame, company_col: str = "company") -> DataFrame:
    """Spend, payment count, share of all spend and rank per company. Companies are a
    small set after aggregation; the share and rank use the same range technique as the
    Lorenz curve so no single task sees every company."""
    per = (fact_with_names.where(F.col(company_col).isNotNull())
           .groupBy(company_col)
           .agg(F.sum("amount_usd").cast(SPEND).alias("total_spend"),
                F.count(F.lit(1)).alias("payments")))
    neg = per.withColumn("_neg", -F.col("total_spend"))
    dist = cumulative_distribution(neg, "_neg")
    return (neg.join(dist, "_neg")
            .select(company_col, "total_spend", "payments",
                    F.try_divide(F.col("total_spend").cast("double"),
                                 (-F.col("sum_all")).cast("double")).alias("spend_share"),
                    (F.col("n_less") + 1).cast("int").alias("spend_rank")))


def profile_payments(cleaned: DataFrame) -> DataFrame:
    """Row count, total and average spend, and distinct hospitals, cities, specialties."""
    non_blank = lambda c: F.when(c != "", c)
    return cleaned.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast(SPEND).alias("total_spend"),
        mean_of(F.col("amount_usd")).alias("avg_spend"),
        F.count_distinct(non_blank(F.trim("teaching_hospital_ccn"))).alias("distinct_hospitals"),
        F.count_distinct(non_blank(F.upper(F.trim("recipient_city")))).alias("distinct_cities"),
        F.count_distinct(non_blank(F.trim("covered_recipient_specialty_1"))).alias("distinct_specialties"))


def system_spend(payments: DataFrame, hospital_rules: DataFrame, company_rules: DataFrame) -> DataFrame:
    """Spend of parent companies at health systems, with each one's share of the system's receipts.

    ``payments`` has hospital, city, state, payer_name, teaching_hospital_ccn and amount_usd. They are
    summed up by the names as recorded, so the rules see each of those once."""
    names = ["hospital", "city", "state", "payer_name"]
    summed = payments.groupBy(*names, "teaching_hospital_ccn").agg(F.sum("amount_usd").alias("spend"), F.count("*").alias("payments"))
    named = entities.resolve_hospital_systems(summed, hospital_rules, "hospital", "city", "state", "health_system", seen=payments)
    named = entities.resolve_parent_companies(named, company_rules, "payer_name", "parent_company", seen=payments)
    pairs = named.groupBy("health_system", "parent_company").agg(
        F.sum("spend").cast("decimal(25,2)").alias("total_spend"), F.sum("payments").alias("payments"),
        F.count_distinct("teaching_hospital_ccn").alias("hospitals"))
    received = F.sum("total_spend").over(Window.partitionBy("health_system")).cast("double")
    return pairs.withColumn("system_share", F.when(received != 0, F.col("total_spend").cast("double") / received))


def restated_spend(versions: DataFrame, payments: DataFrame, company_rules: DataFrame) -> DataFrame:
    """What records said first and say now, per parent company of their payer.

    ``versions`` are typed rows, each published version of a record among them; ``payments`` holds
    the latest version of each. A record is restated if it was published on several days and its
    first and current amounts differ. Of versions published on the first day, the largest counts."""
    published = versions.where(F.col("record_id").isNotNull() & F.col("publication_date").isNotNull())
    firsts = published.groupBy("record_id", "publication_date").agg(F.max("amount_usd").alias("amount")).groupBy("record_id").agg(
        F.min_by(F.struct("amount"), "publication_date").alias("first"), F.count("*").alias("days"))
    records = payments.select("record_id", "payer_name", "amount_usd").join(firsts, "record_id", "left")
    restated = F.coalesce((F.col("days") > 1) & ~F.col("first.amount").eqNullSafe(F.col("amount_usd")), F.lit(False))
    by_payer = records.withColumn("restated", restated).groupBy("payer_name").agg(
        F.count("*").alias("records"), F.count_if("restated").alias("restated"),
        F.sum(F.when(F.col("restated"), F.col("first.amount"))).alias("first"),
        F.sum(F.when(F.col("restated"), F.col("amount_usd"))).alias("current"))
    named = entities.resolve_parent_companies(by_payer, company_rules, "payer_name", "parent_company", seen=payments)
    money = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(SPEND)
    return named.groupBy("parent_company").agg(
        F.sum("records").alias("records"), F.sum("restated").alias("restated_records"),
        money("first").alias("first_spend"), money("current").alias("current_spend"))


def hidden_products(payments: DataFrame, slots: list[str]) -> DataFrame:
    """Per product, the payments that name it in any of ``slots``, and those that a report on the first
    slot alone misses. A payment counts once per product; its whole amount counts for each, so
    ``hidden_spend`` must not be added up over products."""
    named = payments.select("amount_usd", F.col(slots[0]).alias("_first"),
                            F.explode(F.array_distinct(F.array_compact(F.array(*slots)))).alias("product_name"))
    hidden = ~F.col("product_name").eqNullSafe(F.col("_first"))
    counted = named.groupBy("product_name").agg(
        F.count("*").alias("payments"), F.count_if(hidden).alias("hidden_payments"),
        F.coalesce(F.sum(F.when(hidden, F.col("amount_usd"))), F.lit(0)).cast(SPEND).alias("hidden_spend"))
    return counted.select("product_name", "payments", "hidden_payments",
                          (F.col("hidden_payments") / F.col("payments")).alias("hidden_share"), "hidden_spend")
