"""The two pipelines end to end, the dashboard extract refresh and the full refresh.

Tables are written as new versions below the shared folder and then published together (see
``spendhouse.published``), so readers switch at once and nothing is overwritten while it
may be read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendhouse.operators import analytics, facts, quality
from spendhouse.plans.queries import star_dimensions
from spendhouse.plans.warehouse import Warehouse
from spendhouse.published import Published
from spendhouse.session import shared_dir
from spendhouse.streaming.incremental import load_incrementally, read_sink


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at ``path`` and return its row count, observed while writing
    (no second pass over the data)."""
    from pyspark.sql import Observation
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def _publish(spark: SparkSession, run_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table below ``run_dir``, publish them together, and return (table_name, row_count, path)."""
    rows = [(name, write_counted(df, f"{run_dir}/{name}"), f"{run_dir}/{name}") for name, df in tables.items()]
    Published(spark).publish({name: path for name, _, path in rows})
    return spark.createDataFrame(rows, "table_name string, row_count long, path string")


def _run_dir(spark: SparkSession, pipeline: str) -> str:
    return f"{shared_dir(spark)}/spendhouse/{pipeline}/run-{uuid.uuid4().hex}"


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """First pipeline: cleaned payments, five keyed dimensions, the payment fact and a
    checksum of rows and money at the raw, cleaned and fact stages. Dimensions and fact are
    built from the payments as cleaned, with their final names, places and products."""
    w = Warehouse(spark, folder, share=True)
    run_dir = _run_dir(spark, "star")
    w.fully_cleaned.write.parquet(f"{run_dir}/general_payments")
    cleaned = spark.read.parquet(f"{run_dir}/general_payments")
    w.use_cleaned(cleaned)
    fact = facts.build_payment_fact(w.cleaned, w.category_lookup, more_columns=("product_ndc",))
    fact.write.parquet(f"{run_dir}/payment_fact_natural")
    fact = spark.read.parquet(f"{run_dir}/payment_fact_natural")
    dims = star_dimensions(w, fact)
    keyed = facts.key_payment_fact(fact, dims["dim_date"], dims["dim_recipient"],
                                   dims["dim_payer"], dims["dim_product"], dims["dim_nature"])
    checksum = quality.reconcile_stages([("raw", w.typed), ("cleaned", w.cleaned), ("fact", fact)])
    return _publish(spark, run_dir, {**dims, "fact_payments": keyed, "audit_checksum": checksum})


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Second pipeline: staged relation, six dimensions, product-grain fact; returns the
    29 declared checks with their failing-row counts."""
    w = Warehouse(spark, folder, share=True)
    run_dir = _run_dir(spark, "marts")
    published = {}
    for name, df in w.marts().items():
        df.write.parquet(f"{run_dir}/{name}")
        published[name] = spark.read.parquet(f"{run_dir}/{name}")
    checks = quality.mart_checks(published)
    checks.write.parquet(f"{run_dir}/_checks")
    Published(spark).publish({name: f"{run_dir}/{name}" for name in published})
    return spark.read.parquet(f"{run_dir}/_checks")


def extract_tables(w: Warehouse) -> dict[str, DataFrame]:
    forecast = w.table("demand_forecast")
    return {
        "spend_concentration": analytics.spend_concentration(w.payment_fact, w.dim_recipient),
        "product_spend_by_month": analytics.product_spend_by_month(w.payment_fact, w.calendar_v1,
                                                                   w.dim_recipient),
        "risk_matrix": analytics.risk_matrix(w.payment_fact, w.dim_recipient, w.full_reference),
        "remote_device_clusters": analytics.remote_device_clusters(w.payment_fact, w.dim_recipient,
                                                                   forecast),
        "active_demand_signals": analytics.active_demand_signals(forecast),
        "tiered_spend_sample": analytics.tiered_spend_sample(w.payment_fact, w.calendar_v1, w.cleaned),
        "allocation_risk_sample": analytics.allocation_risk_sample(w.payment_fact, w.dim_recipient),
        "hub_assignment_sample": analytics.hub_assignment_sample(w.slot1_categories, w.dim_recipient),
    }


def _extract_inputs(spark: SparkSession, folder: str, run_dir: str) -> Warehouse:
    """A warehouse whose fact and recipient dimension are written once, so each extract reads them
    instead of recomputing the cleaning chain."""
    w = Warehouse(spark, folder, share=True)
    for name in ("payment_fact", "dim_recipient"):
        getattr(w, name).write.parquet(f"{run_dir}/_{name}")
        w.__dict__[name] = spark.read.parquet(f"{run_dir}/_{name}")
    return w


def refresh_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the eight dashboard extracts together."""
    run_dir = _run_dir(spark, "extracts")
    return _publish(spark, run_dir, extract_tables(_extract_inputs(spark, folder, run_dir)))


def release_extracts(w: Warehouse, run_dir: str) -> DataFrame:
    """Publish the eight extracts if the money of the cleaned payments is accounted for, else none.

    Returns extract_name, row_count and released; counts are null where nothing was released."""
    tables = extract_tables(w)
    if quality.money_is_complete(w.cleaned, w.payment_fact):
        written = _publish(w.spark, run_dir, tables)
        return written.select(F.col("table_name").alias("extract_name"), "row_count", F.lit(True).alias("released"))
    return w.spark.createDataFrame([(name, None, False) for name in tables], "extract_name string, row_count long, released boolean")


def release_checked_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Check the money first, and only then publish the extracts."""
    run_dir = _run_dir(spark, "extracts")
    return release_extracts(_extract_inputs(spark, folder, run_dir), run_dir)


def _load_name(folder: str) -> str:
    return f"payments_by_record/{hashlib.sha1(folder.encode()).hexdigest()[:12]}"


def load_new_payments(spark: SparkSession, folder: str, afresh: bool = False) -> DataFrame:
    """Load what ``folder`` has new since the last load, and return the whole table. ``afresh`` starts
    an empty table, which later loads continue."""
    published, name = Published(spark), _load_name(folder)
    base = published.current().get(name)
    if afresh or base is None:
        base = _run_dir(spark, "incremental_payment_load")
    load_incrementally(spark, f"{folder.rstrip('/')}/general_payments*.parquet", f"{base}/sink", f"{base}/checkpoint")
    if published.current().get(name) != base:
        published.publish({name: base})
    return read_sink(spark, f"{base}/sink")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both pipelines and the extracts from raw input into fresh versions, and start the
    incremental load afresh: it goes on from here. Earlier versions stop being current."""
    star = build_star(spark, folder).withColumn("pipeline", F.lit("star"))
    checks = build_marts(spark, folder)
    marts = checks.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("mart_checks").alias("table_name"), "row_count", F.lit(None).cast("string").alias("path"),
        F.lit("marts").alias("pipeline"))
    extracts = refresh_extracts(spark, folder).withColumn("pipeline", F.lit("extracts"))
    loaded = load_new_payments(spark, folder, afresh=True)
    base = Published(spark).current()[_load_name(folder)]
    loaded = loaded.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("incremental_payments").alias("table_name"), "row_count",
        F.lit(f"{base}/sink").alias("path"), F.lit("incremental").alias("pipeline"))
    return star.unionByName(marts).unionByName(extracts).unionByName(loaded)
