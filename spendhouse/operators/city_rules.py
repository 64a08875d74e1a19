"""Proposed city corrections for payment records (a dry run: nothing is overwritten).

Rules for single places come first (see ``spendhouse.operators.rules``). Where none fits, a
record's city is compared with the city that the ZIP reference gives for its ZIP. That city is proposed where the field holds an address or a number instead of a name, or where
the spelling is close but not the same. Other names only have a final abbreviation such as
Hts or Ft spelled out. A correct city gets no proposal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendhouse.functions.text import expand_city_suffix, title_v1
from spendhouse.operators.rules import first_rules

#: One wrong, missing or extra letter is allowed for so many letters of a name.
LETTERS_PER_TYPO = 4


def propose_city(rows: DataFrame, zip_reference: DataFrame, rules: DataFrame) -> DataFrame:
    """``rows`` has record_id, recipient_city, recipient_state and recipient_zip; adds
    ``proposed_city`` (null when the city needs no correction). ``rules`` has rule_no, city_pattern,
    state, zip_code and corrected_city."""
    rows = rows.withColumns({"_zip5": F.substring(F.trim("recipient_zip"), 1, 5), "_city": F.coalesce("recipient_city", F.lit(""))})
    rows = first_rules(rows, rules, "_city", "city_pattern", "_rule", {"state": "recipient_state", "zip_code": "_zip5"})
    reference = zip_reference.select(F.col("zip_code").alias("_zip"), title_v1(F.col("city")).alias("_right"))
    joined = rows.join(reference, F.col("_zip5") == F.col("_zip"), "left")
    city = expand_city_suffix(title_v1(F.col("recipient_city")))
    typos = F.levenshtein(F.lower(city), F.lower("_right"))
    close = typos <= F.greatest(F.lit(1), F.floor(F.length("_right") / LETTERS_PER_TYPO))
    misplaced = city.rlike(r"^[0-9,]")
    proposal = F.when((misplaced | close) & F.col("_right").isNotNull(), F.col("_right")).otherwise(city)
    proposal = F.coalesce(F.col("_rule")["corrected_city"], proposal)
    return joined.select("record_id", "recipient_city", "recipient_state", "recipient_zip",
                         F.when(~proposal.eqNullSafe(title_v1(F.col("recipient_city"))), proposal).alias("proposed_city"))
