"""Exact de-duplication: documents whose texts are the same but for white space.

Texts are compared without spaces, tabs, line breaks, form feeds and vertical tabs. Rows
are grouped by a 128-bit hash of what is left together with those bytes themselves, so two
texts that share a hash still end up in groups of their own. Each task first reduces its
own copies to one row, so a text that makes up a third of the corpus crosses the network
once per task.

Of equal texts, the row with the most code points in its original text stays, then the one
with the smallest id; rows without an id come last. Null text counts as empty, and all
empty texts are equal. Where a row is repeated, id included, one of its copies stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def bare(text: str) -> Column:
    """The text without its white space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, "")


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("length"),
        bare(text).alias("bare"),
    ).select("doc_id", "length", "bare", F.md5("bare").alias("hash"), F.sha2("bare", 256).alias("text_sha256"))


def _best_first(length: str, doc_id: str) -> Column:
    """Sorts the row that stays first: longest original, smallest id, null ids last."""
    return F.struct((-F.col(length)).alias("minus_length"), F.col(doc_id).isNull(), F.col(doc_id))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: hash, text_sha256, group_size, and of the row that stays keep_id and
    keep_length (code points of its original text)."""
    by_text = _keyed(docs, doc_id, text).groupBy("hash", "bare").agg(
        F.min(_best_first("length", "doc_id")).alias("best"), F.count("*").alias("group_size"))
    return by_text.select("hash", F.sha2("bare", 256).alias("text_sha256"),
                          F.col("best.doc_id").alias("keep_id"), (-F.col("best.minus_length")).alias("keep_length"),
                          "group_size")


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = _keyed(docs, doc_id, text).groupBy("hash", "text_sha256", "doc_id").agg(F.count("*").alias("times"))
    joined = rows.join(copy_groups(docs, doc_id, text), ["hash", "text_sha256"])
    copies = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return copies.select("doc_id", "keep_id", "group_size",
                         (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                         "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, in the columns they came with."""
    groups = copy_groups(docs, doc_id, text).withColumnRenamed("hash", "keep_hash")
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.md5(bare(text)).alias("hash"),
                        F.length(F.coalesce(F.col(text), F.lit(""))).alias("length"))
    # Rows may share an id, so the length tells which of them stays.
    stays = keyed.join(groups, (F.col("hash") == F.col("keep_hash")) & (F.col("length") == F.col("keep_length"))
                       & F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    return stays.dropDuplicates(["hash", "doc_id"]).select("row.*")
