"""Accounts for every raw payment record: it is in the payment fact, or there is a reason why not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from spendhouse.operators.facts import FACT_DATE_RANGE
from spendhouse.operators.staging import (TYPED_COLUMNS, corrupt_record, latest_version_order, recipient_id,
                                          tie_breakers_for, type_payments)

IN_FACT = "in fact"
#: Outcomes in the order in which they are tested.
OUTCOMES = ["no record id", "superseded", "corrupt", "no amount", "date outside calendar", "no recipient", "no payer", IN_FACT]
#: Raw fields that decide an outcome, beside dates and amount.
_FIELDS = ["program_year", "submitting_applicable_mfr_or_gpo_name", "covered_recipient_profile_id", "teaching_hospital_ccn",
           "applicable_mfr_or_gpo_making_payment_id"]
#: Rows of one record_id are first compared in so many groups, as shifted records share an id.
GROUPS = 64


def _version_order() -> list[Column]:
    return [*latest_version_order(), *[F.col(c).asc_nulls_first() for c in tie_breakers_for(_FIELDS)]]


def outcomes(raw: DataFrame) -> DataFrame:
    """Every raw record, repeats included, in typed form with its ``outcome``.

    Of the versions of a record, the one that de-duplication keeps goes on, and the others are
    superseded. The best version of each group is found first, then the best of those, so
    an id that many records share never gathers in one task."""
    typed = type_payments(raw)
    group = F.pmod(F.xxhash64("publication_date", "amount_usd", "payment_date", *_FIELDS), F.lit(GROUPS))
    # Rows without an id aren't versions of each other; they are only spread.
    in_group = typed.withColumn("_group", group).withColumn("_place", F.row_number().over(
        Window.partitionBy("record_id", "_group").orderBy(*_version_order())))
    final = F.when((F.col("_place") > 1) | F.col("record_id").isNull(), F.col("_group"))
    ranked = in_group.withColumn("_final", final).withColumn("_rank", F.row_number().over(
        Window.partitionBy("record_id", "_final").orderBy(*_version_order())))
    start, end = (F.lit(day).cast("date") for day in FACT_DATE_RANGE)
    tests = [F.col("record_id").isNull(), (F.col("_place") > 1) | (F.col("_rank") > 1), corrupt_record(), F.col("amount_usd").isNull(),
             ~F.coalesce(F.col("payment_date").between(start, end), F.lit(False)), recipient_id().isNull(), F.col("subsidiary_id").isNull()]
    outcome = F.lit(IN_FACT)
    for name, test in reversed(list(zip(OUTCOMES, tests))):
        outcome = F.when(test, F.lit(name)).otherwise(outcome)
    return ranked.select(*TYPED_COLUMNS, "total_amount_of_payment_usdollars", "date_of_payment", outcome.alias("outcome"))


def quarantine(accounted: DataFrame, path: str) -> DataFrame:
    """Write the records that aren't in the fact to ``path``, with their outcome and their amount and date
    as delivered. Returns outcome, row_count and total_spend for all outcomes, counted on the way."""
    seen = Observation()
    sums = []
    for number, name in enumerate(OUTCOMES):
        here = F.col("outcome") == name
        sums += [F.count_if(here).alias(f"rows_{number}"),
                 F.coalesce(F.sum(F.when(here, F.col("amount_usd"))), F.lit(0)).cast("decimal(25,2)").alias(f"spend_{number}")]
    accounted.observe(seen, *sums).where(F.col("outcome") != IN_FACT).write.parquet(path)
    found = seen.get
    rows = [(name, found[f"rows_{number}"], found[f"spend_{number}"]) for number, name in enumerate(OUTCOMES)]
    return accounted.sparkSession.createDataFrame(rows, "outcome string, row_count bigint, total_spend decimal(25,2)")
