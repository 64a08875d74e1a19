"""Entity resolution: hospitals to health systems, makers to parent companies and
operating names, and missing hospital names from address lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendhouse.functions.text import (blank_to_null, clean_company_name, collapse_spaces,
                                       expand_hospital_name, title_v1, title_v2)
from spendhouse.operators.rules import apply_on_distinct, first_rules, on_same



def resolve_hospital_systems(df: DataFrame, rules: DataFrame, name: str, city: str, state: str, out_col: str,
                             style: str = "v1", seen: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the health system that the rules (rule_no, name_pattern, city, state,
    health_system) give for a hospital's name as recorded. City and state tell namesakes apart.
    Other names are only tidied. For ``seen`` see :func:`~spendhouse.operators.rules.first_rules`."""
    tidy = expand_hospital_name(F.col(name)) if style == "v1" else title_v2(F.trim(name))
    out = first_rules(df, rules, name, "name_pattern", "_rule", {"city": city, "state": state}, seen)
    return out.withColumn(out_col, F.coalesce(F.col("_rule")["health_system"], tidy)).drop("_rule")


def resolve_parent_companies(df: DataFrame, rules: DataFrame, name: str, out_col: str, style: str = "v1",
                             seen: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the parent company that the rules (rule_no, name_pattern, parent_company) give
    for a maker's or brand's name as recorded. Other names are only tidied. With ``seen`` (see
    :func:`~spendhouse.operators.rules.first_rules`) each distinct name is tidied once, not in every row."""
    if seen is not None:
        resolved = resolve_parent_companies(seen.select(name).distinct(), rules, name, out_col, style)
        return on_same(df, F.broadcast(resolved), [name])
    tidy = clean_company_name(title_v1(F.col(name))) if style == "v1" else title_v2(collapse_spaces(F.col(name)))
    out = first_rules(df, rules, name, "name_pattern", "_rule")
    return out.withColumn(out_col, F.coalesce(F.col("_rule")["parent_company"], tidy)).drop("_rule")


# Phrasings that carry a paying entity's operating name, tested in this order.
_DIVISION = r"(?i),\s*A Division Of"
_DBA = r"(?i)\(D/b/a"
_AKA = r"(?i)\(A/k/a"
_SUBSIDIARY = r"(?i),\s*A Subsidiary Of"


def subsidiary_name_expr(c: Column) -> Column:
    """The operating name: before ', A Division Of'; after '(D/b/a'; before the first
    bracket of an '(A/k/a' name; before ', A Subsidiary Of'; else tidied title case."""
    return (F.when(c.rlike(_DIVISION), F.trim(F.regexp_extract(c, r"(?is)^(.*?),\s*A Division Of", 1)))
            .when(c.rlike(_DBA), F.trim(F.replace(F.regexp_extract(c, r"(?is)\(D/b/a\s*(.+)$", 1),
                                                   F.lit(")"), F.lit(""))))
            .when(c.rlike(_AKA), F.trim(F.regexp_extract(c, r"(?s)^(.*?)\s*\(", 1)))
            .when(c.rlike(_SUBSIDIARY), F.trim(F.regexp_extract(c, r"(?is)^(.*?),\s*A Subsidiary Of", 1)))
            .otherwise(title_v2(collapse_spaces(c))))


def extract_subsidiary_names(df: DataFrame, name_col: str, out_col: str, seen: DataFrame | None = None) -> DataFrame:
    return apply_on_distinct(df, [name_col], out_col, subsidiary_name_expr(F.col(name_col)), seen)


# Words that mark an address part as a facility name.
FACILITY_WORDS = ["hospital", "center", "clinic"]


def impute_hospital_name(name: Column, line1: Column, line2: Column) -> tuple[Column, Column]:
    """(hospital_name, imputed): a present name is kept; otherwise the first comma-
    separated part of address line 1, then line 2, that mentions a facility word."""
    parts = F.concat(F.coalesce(F.split(line1, ","), F.array().cast("array<string>")),
                     F.coalesce(F.split(line2, ","), F.array().cast("array<string>")))
    pattern = "(?i)(" + "|".join(FACILITY_WORDS) + ")"
    found = F.get(F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p.rlike(pattern)), 0)
    present = blank_to_null(name)
    return (F.coalesce(present, found),
            present.isNull() & found.isNotNull())
