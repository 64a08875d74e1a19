"""Demand signals per city, state and product, derived from the payment fact.

The signal compares a place's recent device and product payments with the period
before: payments in the most recent ``window_days`` against the ``window_days``
before them, both ending at the latest payment date in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Signal labels, as the device-cluster extract reads them.
GROWTH = "GROWTH (Rising Demand)"
DECLINE = "DECLINE (Falling Demand)"
NEW_MARKET = "NEW MARKET (First Orders)"
STABLE = "MAINTENANCE (Stable Demand)"
SURGE = "SURGE (Restock Now)"


def forecast_demand(fact: DataFrame, recipients: DataFrame, window_days: int = 182,
                    rise: float = 1.2, fall: float = 0.8, surge: float = 2.0) -> DataFrame:
    """One row per (city, state, product_name) with payments in either period."""
    latest = fact.agg(F.max("payment_date")).first()[0]
    if latest is None:
        return fact.sparkSession.createDataFrame(
            [], "city string, state string, product_name string, forecast_signal string, "
                "recent_payments long, prior_payments long")
    end = F.lit(latest).cast("date")
    recent = F.col("payment_date") > F.date_sub(end, window_days)
    prior = (F.col("payment_date") <= F.date_sub(end, window_days)) & (
        F.col("payment_date") > F.date_sub(end, 2 * window_days))
    rows = (fact.where(F.col("product_name") != "Unknown")
            .join(recipients.select("recipient_id", "city", "state"), "recipient_id")
            .where(F.col("city").isNotNull() & F.col("state").isNotNull()))
    per = (rows.groupBy(F.upper("city").alias("city"), "state", "product_name")
           .agg(F.count_if(recent).alias("recent_payments"), F.count_if(prior).alias("prior_payments"))
           .where((F.col("recent_payments") + F.col("prior_payments")) > 0))
    ratio = F.try_divide(F.col("recent_payments").cast("double"), F.col("prior_payments").cast("double"))
    signal = (F.when(F.col("prior_payments") == 0, F.lit(NEW_MARKET))
              .when(ratio >= surge, F.lit(SURGE))
              .when(ratio >= rise, F.lit(GROWTH))
              .when(ratio <= fall, F.lit(DECLINE))
              .otherwise(F.lit(STABLE)))
    return per.select("city", "state", "product_name", signal.alias("forecast_signal"),
                      "recent_payments", "prior_payments")
