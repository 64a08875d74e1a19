"""Synonym maps: maintaining them (upsert) and applying them one hop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendhouse.functions.text import blank_to_null


def synonym_lookup(synonyms: DataFrame, original_col: str, standard_col: str) -> DataFrame:
    """Group a synonym map by lower-cased original: one row per key with the smallest standard
    value of each spelling and of all. Synonym maps are curated lists of at most a few thousand
    entries, so the result is broadcast to the jobs that apply it."""
    spellings = (synonyms.where(F.col(original_col).isNotNull()).groupBy(F.col(original_col).alias("o"))
                 .agg(F.min(standard_col).alias("s")))
    return (spellings.groupBy(F.lower("o").alias("_syn_key"))
            .agg(F.map_from_entries(F.collect_list(F.struct("o", "s"))).alias("_syn_exact"), F.min("s").alias("_syn_any")))


def _resolve(value: Column) -> Column:
    """Pick the standard value for ``value`` from the joined synonyms: an exact-case match
    wins, then the smallest standard value; no match keeps the value."""
    return F.coalesce(F.col("_syn_exact")[value], F.col("_syn_any"), value)


def apply_synonyms(df: DataFrame, column: str, lookup: DataFrame, out_col: str | None = None
                   ) -> DataFrame:
    """Replace ``column`` by its standard synonym (matching ignores case), one hop."""
    joined = df.join(F.broadcast(lookup), F.lower(F.col(column)) == F.col("_syn_key"), "left")
    return (joined.withColumn(out_col or column, _resolve(F.col(column)))
            .drop("_syn_key", "_syn_exact", "_syn_any"))


def map_values(values: DataFrame, column: str, synonyms: DataFrame, original_col: str,
               standard_col: str) -> DataFrame:
    """For a table of distinct values: the value and its standard synonym."""
    lookup = synonym_lookup(synonyms, original_col, standard_col)
    return apply_synonyms(values, column, lookup, "standardized")


def upsert_mapping(target: DataFrame, updates: DataFrame, map_name: str) -> DataFrame:
    """Merge synonym edits into one map.

    ``target`` has ``original_value``, ``standardized_value`` and ``created_at``;
    ``updates`` has ``map_name``, ``original_value``, ``standardized_value`` and
    ``submitted_at``. Keys are the trimmed original text, compared exactly. Per key the
    latest edit wins (at equal times the greatest value). Existing keys keep their text
    and creation time and take the new value; new keys are inserted.
    """
    edits = (updates.where(F.col("map_name") == map_name)
             .select(blank_to_null(F.col("original_value")).alias("key"),
                     blank_to_null(F.col("standardized_value")).alias("value"),
                     F.col("submitted_at"))
             .where(F.col("key").isNotNull() & F.col("value").isNotNull()))
    w = Window.partitionBy("key").orderBy(F.col("submitted_at").desc_nulls_last(),
                                          F.col("value").desc())
    latest = (edits.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
              .select("key", F.col("value").alias("new_value"), "submitted_at"))
    current = target.select(F.trim("original_value").alias("key"),
                            F.col("original_value").alias("old_original"),
                            F.col("standardized_value").alias("old_value"),
                            F.col("created_at").alias("old_created"))
    merged = current.join(latest, "key", "full_outer")
    return merged.select(
        F.lit(map_name).alias("map_name"),
        F.coalesce("old_original", "key").alias("original_value"),
        F.coalesce("new_value", "old_value").alias("standardized_value"),
        F.when(F.col("old_original").isNotNull(), F.col("old_created"))
         .otherwise(F.col("submitted_at")).alias("created_at"))


def append_new(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Insert-if-absent: rows whose key (compared null-safely) is not in ``target``."""
    cond = None
    for k in key:
        c = target[k].eqNullSafe(rows[k])
        cond = c if cond is None else cond & c
    fresh = rows.join(target.select(*key), cond, "left_anti")
    return target.unionByName(fresh.select(*target.columns))
