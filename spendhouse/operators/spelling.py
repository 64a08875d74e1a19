"""Finds the right city for misspelled names by likeness of spelling, within a state.

Two names that differ by at most two single letters become equal if up to two letters are left out
of each. So every name is filed under itself and all such shortened forms, and only names that
meet under one of them are compared. No name is tried against all cities of its state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters that may differ, and how many at most in names of up to SHORT_NAME letters.
MOST_DIFFERENCES, SHORT_NAME, SHORT_DIFFERENCES = 2, 6, 1


def _one_letter_out(names: Column) -> Column:
    """Each of ``names`` with each of its letters left out."""
    def shorten(name: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: F.concat(name.substr(F.lit(1), at - 1), name.substr(at + 1, F.length(name))))
        return F.when(F.length(name) > 0, cut).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.transform(names, shorten)))


def _shortened(name: Column) -> Column:
    forms = [F.array(name)]
    for _ in range(MOST_DIFFERENCES):
        forms.append(_one_letter_out(forms[-1]))
    return F.array_distinct(F.concat(*forms))


def match_cities(places: DataFrame, lookup: DataFrame) -> DataFrame:
    """``places`` (city_upper, state_upper, payments) that ``lookup`` lacks, with matched_city and distance.

    The nearest city wins, then the most populous, then the first by name; both are null where none is
    near enough. ``lookup`` is a city lookup as made by ``spendhouse.operators.geography``."""
    unknown = places.join(lookup, ["city_upper", "state_upper"], "left_anti")
    # Much longer entries, such as whole addresses, can't match and have very many shortened forms.
    longest = (lookup.agg(F.max(F.length("city_upper"))).first()[0] or 0) + MOST_DIFFERENCES
    short = unknown.where(F.length("city_upper") <= longest).select("city_upper", "state_upper")
    filed = lookup.select("state_upper", F.struct("city_upper", "city", "population").alias("found"),
                          F.explode(_shortened(F.col("city_upper"))).alias("form"))
    met = short.withColumn("form", F.explode(_shortened(F.col("city_upper")))).join(filed, ["state_upper", "form"])
    compared = met.withColumn("distance", F.levenshtein("city_upper", "found.city_upper"))
    allowed = F.when(F.length("city_upper") <= SHORT_NAME, SHORT_DIFFERENCES).otherwise(MOST_DIFFERENCES)
    order = F.struct("distance", F.col("found.population").isNull(), -F.col("found.population"), "found.city_upper")
    best = compared.where(F.col("distance") <= allowed).groupBy("city_upper", "state_upper").agg(
        F.min_by(F.struct("found.city", "distance"), order).alias("best"))
    return unknown.join(best, ["city_upper", "state_upper"], "left").select(
        "city_upper", "state_upper", F.col("best.city").alias("matched_city"), F.col("best.distance").alias("distance"), "payments")
