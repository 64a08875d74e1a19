"""Ordered rules kept in tables: the matching rule with the lowest ``rule_no`` decides.

A rule has a pattern in which ``%`` stands for any text and every other character for itself,
and may be limited to places by further columns (null: anywhere). Case and outer white space
don't count.

Values aren't tried against every rule. A rule is filed under the first characters of its longest
fixed part, as any value that fits contains them. A value meets the rules filed under its own
character runs, and only those patterns are tried. Each distinct value is tried once, however many
payments carry it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the character runs under which rules are filed. Shorter fixed parts are filed whole.
RUN = 3


def _plain(value: Column) -> Column:
    return F.lower(F.trim(value))


def _filed_under(pattern: Column) -> Column:
    parts = F.transform(F.split(pattern, "%"), lambda part: F.struct(F.length(part).alias("length"), part.alias("part")))
    return F.substring(F.array_max(parts)["part"], 1, RUN)


def _runs(value: Column) -> Column:
    """All runs of up to RUN characters in ``value``, and the empty one; null without a value."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1)))
    cut = F.flatten(F.transform(starts, lambda at: F.array(*[F.substring(value, at, n) for n in range(1, RUN + 1)])))
    return F.array_distinct(F.concat(F.array(F.lit("")), cut))


def matching_rules(values: DataFrame, rules: DataFrame, value: str, pattern: str, limits: dict[str, str] | None = None) -> DataFrame:
    """Every rule that fits a row of ``values``: the row's columns with ``rule``, the whole rule.

    ``limits`` names the columns of ``rules`` that limit them, with the column of ``values`` that each
    is held against. Rows whose ``value`` is null fit no rule."""
    fixed = _plain(F.coalesce(F.col(pattern), F.lit("%")))
    filed = rules.select(F.struct("*").alias("rule"), _filed_under(fixed).alias("_run"),
                         F.regexp_replace(fixed, r"([\\_])", r"\\$1").alias("_pattern"))
    spread = values.withColumn("_value", _plain(F.col(value))).withColumn("_run", F.explode(_runs(F.col("_value"))))
    met = spread.join(filed, "_run").where("_value LIKE _pattern")
    for limit, held in (limits or {}).items():
        met = met.where(F.col("rule")[limit].isNull() | (_plain(F.col("rule")[limit]) == _plain(F.col(held))))
    return met.select(*values.columns, "rule")


def on_same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which nulls equal each other; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return left.join(renamed, same, "left").drop(*[f"_k_{k}" for k in keys])


def first_rules(df: DataFrame, rules: DataFrame, value: str, pattern: str, out_col: str,
                limits: dict[str, str] | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the whole rule that decides a row, null where none fits.

    ``seen`` has the same key columns and at least the values of ``df``. Give the table that they come
    from where ``df`` takes long to compute, so that it isn't computed for its values as well. The
    decisions are then broadcast: there must be few names, as of makers, and ``df`` isn't shuffled
    by them, which would bring all rows of a common name to one task."""
    keys = [value, *(limits or {}).values()]
    values = (df if seen is None else seen).select(*keys).where(F.col(value).isNotNull()).distinct()
    decided = matching_rules(values, rules, value, pattern, limits).groupBy(*keys).agg(
        F.min_by("rule", F.col("rule")["rule_no"]).alias(out_col))
    return on_same(df, decided if seen is None else F.broadcast(decided), keys)


def audit_rules(payments: DataFrame, rules: DataFrame, value: str, pattern: str, limits: dict[str, str] | None = None,
                amount: str = "amount_usd") -> DataFrame:
    """One row per rule, also for those that fit nothing: rule_no, matched_payments, decided_payments
    (no fitting rule comes before) and decided_spend. Payments are summed up per value first."""
    keys = [value, *(limits or {}).values()]
    summed = payments.groupBy(*keys).agg(F.count("*").alias("payments"), F.sum(amount).alias("spend"))
    matched = matching_rules(summed, rules, value, pattern, limits).withColumn("rule_no", F.col("rule")["rule_no"])
    first = matched.groupBy(*keys).agg(F.min("rule_no").alias("first_no"))
    decided = F.col("rule_no") == F.col("first_no")
    counts = on_same(matched, first, keys).groupBy("rule_no").agg(
        F.sum("payments").alias("matched"), F.sum(F.when(decided, F.col("payments"))).alias("decided"),
        F.sum(F.when(decided, F.col("spend"))).alias("spend"))
    zero = F.lit(0)
    return rules.select("rule_no").join(counts, "rule_no", "left").select(
        "rule_no", F.coalesce("matched", zero).cast("bigint").alias("matched_payments"),
        F.coalesce("decided", zero).cast("bigint").alias("decided_payments"),
        F.coalesce("spend", zero).cast("decimal(25,2)").alias("decided_spend"))


def apply_on_distinct(df: DataFrame, keys: list[str], out_col: str, expr: Column, seen: DataFrame | None = None) -> DataFrame:
    """Evaluate ``expr`` (over ``keys`` only) once per distinct combination of keys and join the
    result back, so that every input row stays exactly once. ``seen``: see :func:`first_rules`."""
    resolved = (df if seen is None else seen).select(*keys).distinct().withColumn(out_col, expr)
    return on_same(df, resolved if seen is None else F.broadcast(resolved), keys)
