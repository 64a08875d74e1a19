from pyspark.sql import functions as F

from spendhouse.operators import staging
from tests.helpers import raw_rows


def test_typing_blank_and_malformed_values(spark):
    raw = raw_rows(spark, [
        {"record_id": " 1 ", "total_amount_of_payment_usdollars": "", "date_of_payment": "1"},
        {"record_id": "2", "total_amount_of_payment_usdollars": "1,234.50", "date_of_payment": "1/5/2024"},
        {"record_id": "3", "total_amount_of_payment_usdollars": "12.345", "date_of_payment": "11/30/0002",
         "program_year": "2024"},
    ])
    rows = {r.record_id: r for r in staging.type_payments(raw).collect()}
    assert rows["1"].amount_usd is None and rows["1"].payment_date is None
    assert rows["2"].amount_usd is None and str(rows["2"].payment_date) == "2024-01-05"
    assert str(rows["3"].amount_usd) == "12.35" and rows["3"].payment_date.year == 2
    repaired = staging.repair_dates(staging.type_payments(raw)).where("record_id = '3'").first()
    assert str(repaired.repaired_date) == "2024-11-30" and repaired.repaired


def test_purge_keeps_nulls_and_digit_prefixed_names(spark):
    raw = raw_rows(spark, [
        {"record_id": "No", "program_year": "2024"},
        {"record_id": "1", "program_year": "1999"},
        {"record_id": "2", "submitting_applicable_mfr_or_gpo_name": "12345"},
        {"record_id": "3"},
        {"record_id": "4", "submitting_applicable_mfr_or_gpo_name": "3M Company"},
    ])
    kept = sorted(r.record_id for r in staging.purge_corrupt(staging.type_payments(raw)).collect())
    assert kept == ["3", "4"]


def test_dedup_prefers_latest_publication_then_amount(spark):
    raw = raw_rows(spark, [
        {"record_id": "1", "payment_publication_date": "06/30/2025", "total_amount_of_payment_usdollars": "5"},
        {"record_id": "1", "payment_publication_date": "01/30/2026", "total_amount_of_payment_usdollars": "4"},
        {"record_id": "1", "payment_publication_date": None, "total_amount_of_payment_usdollars": "9"},
        {"record_id": "2", "total_amount_of_payment_usdollars": "1"},
        {"record_id": "2", "total_amount_of_payment_usdollars": "3"},
        {"record_id": None, "total_amount_of_payment_usdollars": "3"},
    ])
    out = {r.record_id: r for r in staging.dedup_payments(staging.type_payments(raw)).collect()}
    assert set(out) == {"1", "2"}
    assert str(out["1"].amount_usd) == "4.00" and out["1"].copies == 3
    assert str(out["2"].amount_usd) == "3.00"


def test_dedup_survives_repartitioning(spark):
    raw = raw_rows(spark, [{"record_id": str(i % 7), "total_amount_of_payment_usdollars": str(i)}
                           for i in range(50)])
    a = sorted(staging.dedup_payments(staging.type_payments(raw)).select("record_id", "amount_usd").collect())
    b = sorted(staging.dedup_payments(staging.type_payments(raw.repartition(5))).select(
        "record_id", "amount_usd").collect())
    assert a == b


def test_dedup_shuffles_only_resent_records(spark, monkeypatch):
    raw = raw_rows(spark, [{"record_id": str(i % 40), "total_amount_of_payment_usdollars": str(i)} for i in range(43)])
    typed = staging.type_payments(raw)
    marks, is_marked = staging.resent_marks(typed)
    assert sorted(r.record_id for r in typed.join(marks, is_marked, "left_semi").collect()) == ["0", "0", "1", "1", "2", "2"]
    # With so few marks most ids share one, which must change nothing.
    expected = sorted((str(i), 40 + i if i < 3 else i, 2 if i < 3 else 1) for i in range(40))
    for n in (staging.RESENT_MARKS, 64, 1):
        monkeypatch.setattr(staging, "RESENT_MARKS", n)
        kept = staging.dedup_payments(typed).select("record_id", "amount_usd", "copies").collect()
        assert sorted((r.record_id, int(r.amount_usd), r.copies) for r in kept) == expected
