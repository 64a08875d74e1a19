"""Plan properties that matter at scale."""

import os

import pytest

from spendhouse.plans import pipelines
from spendhouse.plans import queries as q


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", ["spend_concentration", "build_dim_recipient", "risk_matrix",
                                  "product_spend_by_month", "clean_payments_v1", "build_product_fact"])
def test_no_python_in_plans(spark, folder, name):
    plan = plan_of(getattr(q, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lorenz_has_no_single_partition_window_over_recipients(spark, folder):
    df = q.spend_concentration(spark, folder)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The only unpartitioned windows run over the per-range summary (one row per range).
    assert "_range" in plan and "percentile" not in plan


def test_scans_prune_columns(spark, folder):
    plan = plan_of(q.profile_payments(spark, folder))
    assert "contextual_information" not in plan


def test_star_is_built_from_cleaned_payments(spark, folder):
    """The star's payers carry the names that the cleaning chain gave them, and no two products share a key."""
    paths = {r["table_name"]: r["path"] for r in pipelines.build_star(spark, folder).collect()}
    read = lambda name: spark.read.parquet(paths[name])
    cleaned = spark.read.parquet(paths["fact_payments"].replace("fact_payments", "general_payments"))
    names = {r[0] for r in cleaned.select("payer_name").distinct().collect()}
    assert {r[0] for r in read("dim_payer").select("payer_name").distinct().collect()} <= names
    products = read("dim_product")
    assert "product_ndc" in products.columns
    assert products.count() == products.select("product_key").distinct().count()
    assert products.count() == products.drop("product_key").distinct().count()
    facts = read("fact_payments")
    assert facts.count() == facts.select("record_id").distinct().count() > 0


def test_deduplication_reads_only_needed_columns(spark, folder):
    """The scan's own schema, as the plan text shortens long lists of columns."""
    def scanned(df):
        leaf = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        return set(leaf.requiredSchema().fieldNames())

    read = scanned(q.purge_corrupt_payments(spark, folder))
    assert read == {"record_id", "program_year", "submitting_applicable_mfr_or_gpo_name", "date_of_payment",
                    "payment_publication_date", "total_amount_of_payment_usdollars"}
    assert "contextual_information" not in scanned(q.profile_payments(spark, folder))
