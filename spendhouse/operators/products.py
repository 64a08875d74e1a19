"""Product slots: cleaning and unpivoting the five repeating product groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendhouse.functions.text import (blank_to_null, clean_product_category,
                                       clean_product_name)
from spendhouse.sources.raw import PRODUCT_SLOTS

SLOT_TYPE = "indicate_drug_or_biological_or_device_or_supply_{n}"
SLOT_CATEGORY = "product_category_or_therapeutic_area_{n}"
SLOT_NAME = "name_of_drug_or_biological_or_device_or_supply_{n}"
SLOT_NDC = "associated_drug_or_biological_ndc_{n}"


def product_slots_array(style: str = "v2"):
    """All five slots as an array of cleaned structs (one generator, one scan)."""
    structs = []
    for n in PRODUCT_SLOTS:
        if style == "v2":
            ptype, ndc = F.col(SLOT_TYPE.format(n=n)), F.col(SLOT_NDC.format(n=n))
        else:
            ptype, ndc = blank_to_null(F.col(SLOT_TYPE.format(n=n))), blank_to_null(F.col(SLOT_NDC.format(n=n)))
        structs.append(F.struct(
            F.lit(n).alias("product_slot"),
            clean_product_name(F.col(SLOT_NAME.format(n=n)), style).alias("product_name"),
            clean_product_category(F.col(SLOT_CATEGORY.format(n=n)), style).alias("product_category"),
            ptype.alias("product_type"),
            ndc.alias("product_ndc")))
    return F.array(*structs)


def clean_product_slots(df: DataFrame, keep: list[str], style: str = "v2") -> DataFrame:
    """One row per input row and slot 1 to 5 with the slot's cleaned fields."""
    return (df.select(*keep, F.inline(product_slots_array(style))))


def unpivot_product_slots(df: DataFrame, keep: list[str], style: str = "v2") -> DataFrame:
    """One row per named product slot, keeping the slot number. Slots without a cleaned
    name give no row. A narrow transformation: no shuffle."""
    named = F.filter(product_slots_array(style), lambda s: s["product_name"].isNotNull())
    return df.select(*keep, F.inline(named))
