"""Fact builders: payment grain (first pipeline) and product grain (second pipeline)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendhouse.functions.text import blank_to_null, title_v1
from spendhouse.operators.mappings import apply_synonyms
from spendhouse.operators.products import unpivot_product_slots
from spendhouse.operators.staging import recipient_id

UNKNOWN = "Unknown"
#: What tells products apart; the code is there where the fact carries it.
PRODUCT_COLUMNS = ["product_name", "product_category", "product_type", "product_ndc"]
FACT_DATE_RANGE = ("2020-01-01", "2030-12-14")

PAYMENT_FACT_COLUMNS = ["record_id", "recipient_id", "payer_id", "payment_date", "amount_usd",
                        "number_of_payments", "product_name", "product_category",
                        "product_type", "payment_nature"]


def slot1_product(df: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """First-style slot-1 product: title-cased name and category (category mapped through
    the synonym map), trimmed type; all three 'Unknown' when the name is blank."""
    name = F.when(F.trim("name_of_drug_or_biological_or_device_or_supply_1") != "",
                  title_v1(F.col("name_of_drug_or_biological_or_device_or_supply_1")))
    category = F.when(F.trim("product_category_or_therapeutic_area_1") != "",
                      title_v1(F.col("product_category_or_therapeutic_area_1")))
    out = df.withColumns({"product_name": name, "product_category": category,
                          "product_type": blank_to_null(F.col("indicate_drug_or_biological_or_device_or_supply_1"))})
    out = apply_synonyms(out, "product_category", category_lookup)
    known = F.col("product_name").isNotNull()
    return out.withColumns({
        "product_category": F.when(known, F.col("product_category")).otherwise(F.lit(UNKNOWN)),
        "product_type": F.when(known, F.col("product_type")).otherwise(F.lit(UNKNOWN)),
        "product_name": F.coalesce(F.col("product_name"), F.lit(UNKNOWN)),
    })


def build_payment_fact(cleaned: DataFrame, category_lookup: DataFrame,
                       date_range: tuple[str, str] = FACT_DATE_RANGE,
                       more_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned payment with an amount, a calendar date, a recipient and a
    payer; with its slot-1 product and nature ('Unknown' when absent), and any
    ``more_columns`` of the payments. Narrow except for a broadcast of the small category map."""
    start, end = (F.lit(d).cast("date") for d in date_range)
    eligible = (cleaned.withColumn("recipient_id", recipient_id())
                .where(F.col("amount_usd").isNotNull()
                       & F.col("payment_date").between(start, end)
                       & F.col("recipient_id").isNotNull()
                       & F.col("subsidiary_id").isNotNull())
                .withColumn("payer_id", F.col("subsidiary_id"))
                .withColumn("payment_nature", F.coalesce(F.col("payment_nature"), F.lit(UNKNOWN))))
    return slot1_product(eligible, category_lookup).select(*PAYMENT_FACT_COLUMNS, *more_columns)


PRODUCT_FACT_COLUMNS = [
    "payment_id", "record_id", "product_slot", "amount_usd", "payment_date", "program_year",
    "payment_nature", "payment_form", "subsidiary_id", "recipient_profile_id",
    "teaching_hospital_ccn", "recipient_type", "product_name", "product_category",
    "product_type", "product_ndc"]


def build_product_fact(staged: DataFrame) -> DataFrame:
    """One row per staged payment with an amount and each named product slot. The whole
    amount repeats in every slot, so the plain sum of ``amount_usd`` is not spend.
    ``payment_id`` is the MD5 of record_id, '-', and the slot number."""
    keep = ["record_id", "amount_usd", "payment_date", "program_year", "payment_nature",
            "payment_form", "subsidiary_id", "recipient_profile_id", "teaching_hospital_ccn",
            "recipient_type"]
    rows = unpivot_product_slots(staged.where(F.col("amount_usd").isNotNull()), keep, "v2")
    return (rows.withColumn("payment_id", F.md5(F.concat_ws("-", F.col("record_id"),
                                                              F.col("product_slot").cast("string"))))
            .select(*PRODUCT_FACT_COLUMNS))


def key_payment_fact(fact: DataFrame, dim_date: DataFrame, dim_recipient: DataFrame,
                     dim_payer: DataFrame, dim_product: DataFrame, dim_nature: DataFrame
                     ) -> DataFrame:
    """Swap natural keys for integer dimension keys. Date, recipient and payer keys are
    inner-joined (every fact row has them by construction); product (null-safe on the
    product columns that both sides have) and nature fall back to the unknown member, key -1."""
    f = (fact.join(dim_date.select(F.col("full_date").alias("payment_date"), "date_key"),
                   "payment_date")
         .join(dim_recipient.select("recipient_id", "recipient_key"), "recipient_id")
         .join(dim_payer.select("payer_id", "payer_key"), "payer_id"))
    shared = [c for c in PRODUCT_COLUMNS if c in fact.columns and c in dim_product.columns]
    p = dim_product.select("product_key", *[F.col(c).alias(f"_{c}") for c in shared])
    same = F.lit(True)
    for c in shared:
        same = same & f[c].eqNullSafe(p[f"_{c}"])
    f = f.join(p, same, "left")
    n = dim_nature.select("nature_key", F.col("payment_nature").alias("_n_nature"))
    f = f.join(n, f["payment_nature"] == n["_n_nature"], "left")
    return f.select(F.xxhash64("record_id").alias("fact_key"), "date_key", "recipient_key",
                    "payer_key", F.coalesce("product_key", F.lit(-1)).alias("product_key"),
                    F.coalesce("nature_key", F.lit(-1)).alias("nature_key"),
                    "amount_usd", "number_of_payments", "record_id")
