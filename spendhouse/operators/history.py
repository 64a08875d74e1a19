"""Recipients with history: one row for each period that a recipient spent in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def place_history(payments: DataFrame) -> DataFrame:
    """Periods of each recipient, without gaps or overlaps.

    ``payments`` has recipient_id, date, record_id, state, zip and amount_usd. A recipient's place on a
    day is that of the day's payment with the greatest record_id. Successive payment days in one
    place (null equals null) make a period; it lasts until the day before the next one begins,
    and the last one is open. A return to an earlier place is a period of its own.

    Payments are first summed up per recipient and day, so a very active recipient has no more rows
    to put in order than there are days."""
    days = payments.groupBy("recipient_id", "date").agg(
        F.max(F.struct("record_id", "state", "zip")).alias("last"), F.count("*").alias("payments"), F.sum("amount_usd").alias("spend"))
    in_order = Window.partitionBy("recipient_id").orderBy("date")
    place = F.struct("last.state", "last.zip")
    before = F.lag("place").over(in_order)
    moved = days.withColumn("place", place).withColumn("moved", (before.isNull() | ~before.eqNullSafe(F.col("place"))).cast("int"))
    periods = moved.withColumn("period", F.sum("moved").over(in_order)).groupBy("recipient_id", "period").agg(
        F.first("place").alias("place"), F.min("date").alias("valid_from"), F.sum("payments").alias("payments"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(25,2)").alias("total_spend"))
    next_from = F.lead("valid_from").over(Window.partitionBy("recipient_id").orderBy("valid_from"))
    return periods.withColumn("next_from", next_from).select(
        "recipient_id", "place.state", "place.zip", "valid_from", F.date_sub("next_from", 1).alias("valid_to"),
        F.col("next_from").isNull().alias("is_current"), "payments", "total_spend")
