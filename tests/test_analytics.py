import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendhouse.operators import analytics, keys
from spendhouse.operators.analytics import hidden_products, restated_spend
from spendhouse.operators.history import place_history


def fact_of(spark, totals):
    rows = [(f"r{i}", Decimal(str(t)), dt.date(2024, 1, 1), "P", "Cat", "Device", "Food")
            for i, t in enumerate(totals)]
    return spark.createDataFrame(
        rows, "recipient_id string, amount_usd decimal(15,2), payment_date date, product_name string, "
              "product_category string, product_type string, payment_nature string")


def dim_of(spark, n, lat=None, lng=None):
    rows = [(f"r{i}", f"Name {i}", "City", "ST", "Spec", "12345", lat, lng) for i in range(n)]
    return spark.createDataFrame(rows, "recipient_id string, recipient_name string, city string, state string, "
                                       "specialty string, zip string, lat decimal(10,6), lng decimal(10,6)")


def test_lorenz_ties_share_rank_and_share(spark):
    out = analytics.spend_concentration(fact_of(spark, [0, 10, 10, 80]), dim_of(spark, 4))
    got = sorted((float(r.total_life_spend), r.pct_of_doctor, r.pct_of_spend) for r in out.collect())
    assert got == [(10.0, 1 / 3, 0.2), (10.0, 1 / 3, 0.2), (80.0, 1.0, 1.0)]


def test_lorenz_matches_a_single_window_on_many_values(spark):
    totals = [((i * 7919) % 1000) / 4 for i in range(3000)]
    out = analytics.spend_concentration(fact_of(spark, totals), dim_of(spark, 3000))
    n, srt = len(totals), sorted(totals)
    grand = sum(totals)
    for r in out.sample(0.05, seed=1).collect():
        t = float(r.total_life_spend)
        assert r.pct_of_doctor == pytest.approx(sum(1 for x in srt if x < t) / (n - 1))
        assert r.pct_of_spend == pytest.approx(sum(x for x in srt if x <= t) / grand)


def test_tiers(spark):
    got = [r[0] for r in spark.createDataFrame([(Decimal("10000.00"),), (Decimal("50000.00"),), (Decimal("50000.01"),)],
                                                "t decimal(25,2)").select(analytics.tier(F.col("t"))).collect()]
    assert got == ["Standard", "Gold (Top 10%)", "Platinum (Top 1%)"]


def test_hub_distance(spark):
    df = spark.createDataFrame([(41.87, -87.62)], "lat double, lng double")
    only_houston = df.select(analytics.nearest_hub_miles(F.col("lat"), F.col("lng"),
                                                         [("Houston", 29.76, -95.36)])).first()[0]
    assert only_houston == pytest.approx(941.42, abs=0.5)
    assert df.select(analytics.nearest_hub_miles(F.col("lat"), F.col("lng"))).first()[0] == pytest.approx(0, abs=1e-6)


def test_risk_matrix_threshold_is_strict(spark):
    fact = fact_of(spark, [5000, 5000.01]).withColumn("payment_nature", F.concat(F.lit("N"), F.col("recipient_id")))
    ref = spark.createDataFrame([("12345", "ST")], "zip_code string, state_id string")
    out = analytics.risk_matrix(fact, dim_of(spark, 2), ref).collect()
    assert [float(r.total_risk_exposure) for r in out] == [5000.01]


def test_dense_keys_are_1_to_n_and_extend(spark):
    first = spark.createDataFrame([(f"id{i}",) for i in range(100)], "recipient_id string")
    k1 = keys.assign_surrogate_keys(first, "recipient_id", "k")
    assert sorted(r.k for r in k1.collect()) == list(range(1, 101))
    more = spark.createDataFrame([(f"id{i}",) for i in range(150)], "recipient_id string")
    k2 = keys.assign_surrogate_keys(more, "recipient_id", "k", k1)
    assert sorted(r.k for r in k2.collect()) == list(range(101, 151))
    again = keys.assign_surrogate_keys(more, "recipient_id", "k", k1.unionByName(k2))
    assert again.count() == 0


def test_history_returns_to_an_earlier_place(spark):
    # Made-up payments: places A, B, A again, with a day on which the later record decides.
    rows = [("r", "2024-01-01", "1", "A", "1"), ("r", "2024-01-03", "2", "A", "1"), ("r", "2024-01-05", "3", "A", "1"), ("r", "2024-01-05", "4", "B", None),
            ("r", "2024-01-09", "5", "B", None), ("r", "2024-01-10", "6", "A", "1"), ("s", "2024-02-01", "7", None, "9")]
    payments = spark.createDataFrame(rows, "recipient_id string, date string, record_id string, state string, zip string").select(
        "*", F.lit(2).cast("decimal(15,2)").alias("amount_usd")).withColumn("date", F.col("date").cast("date"))
    got = [(r.recipient_id, r.state, r.zip, str(r.valid_from), str(r.valid_to), r.is_current, r.payments, int(r.total_spend))
           for r in place_history(payments).orderBy("recipient_id", "valid_from").collect()]
    assert got == [("r", "A", "1", "2024-01-01", "2024-01-04", False, 2, 4), ("r", "B", None, "2024-01-05", "2024-01-09", False, 3, 6),
                   ("r", "A", "1", "2024-01-10", "None", True, 1, 2), ("s", None, "9", "2024-02-01", "None", True, 1, 2)]


def test_hidden_products_count_each_payment_once(spark):
    rows = [(10, "A", "B", "B"), (20, "B", "A", None), (None, None, "B", None), (5, None, None, None)]
    df = spark.createDataFrame(rows, "amount_usd int, s1 string, s2 string, s3 string").withColumn("amount_usd", F.col("amount_usd").cast("decimal(15,2)"))
    got = {r.product_name: (r.payments, r.hidden_payments, int(r.hidden_spend)) for r in hidden_products(df, ["s1", "s2", "s3"]).collect()}
    assert got == {"A": (2, 1, 20), "B": (3, 2, 10)}


def test_restated_records_compare_first_and_last_amounts(spark):
    # Made-up versions: record 1 restated, 2 sent twice on one day, 3 restated to nothing, 4 never changed.
    rows = [("1", "2024-01-01", 5), ("1", "2024-01-01", 7), ("1", "2024-06-01", 9), ("2", "2024-01-01", 1), ("2", "2024-01-01", 2),
            ("3", "2024-01-01", 4), ("3", "2024-06-01", None), ("4", "2024-01-01", 3), ("4", "2024-06-01", 3)]
    versions = spark.createDataFrame(rows, "record_id string, publication_date string, amount_usd int").withColumn(
        "amount_usd", F.col("amount_usd").cast("decimal(15,2)"))
    latest = versions.groupBy("record_id").agg(F.max(F.struct("publication_date", "amount_usd"))["amount_usd"].alias("amount_usd")).withColumn(
        "payer_name", F.when(F.col("record_id") < 4, "Acme"))
    rules = spark.createDataFrame([(1, "acme", "Acme Group")], "rule_no bigint, name_pattern string, parent_company string")
    got = {r[0]: (r[1], r[2], int(r[3]), int(r[4])) for r in restated_spend(versions.union(versions), latest, rules).collect()}
    assert got == {"Acme Group": (3, 2, 11, 9), None: (1, 0, 0, 0)}
