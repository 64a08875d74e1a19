"""The text jobs over one input folder: functions of (spark, folder).

They read ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
Most return one row for each input row; the mixture repeats and leaves out documents by design,
whitening gives a row per component, and the search one per item and rank. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendhouse.llm import (byte_bpe, exact_dedup, host_rules, impact_search, mixing, ngram_join, phrase_index,
                            quality_model, token_files, toxic_sentences, url_cascade, whitening)
from spendhouse.llm.tables import fold, read_documents, stored

#: Hosts and starts of paths with the action for them and their subdomains.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules of their own and of their source."""
    docs = read_documents(spark, folder).select("doc_id", "text", "source")
    measured = stored(host_rules.measure(docs).drop("text"), "text_measures")
    judged = host_rules.judge(measured)
    return judged.select("doc_id", *[f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "verdict.base_failed", "verdict.kept", "verdict.host_failure_rate")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies every document belongs to, with its number of links."""
    return ngram_join.classes(read_documents(spark, folder))


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the corpus's stream of token ids, read back from its files."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    contents = token_files.write_token_files(read_documents(spark, folder), tokenizer, end_id=1)
    return token_files.read_token_files(contents)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, learnt without the held-out fifth."""
    docs = read_documents(spark, folder)
    described = stored(docs.select("doc_id", quality_model.describe(F.col("text")).alias("x")), "text_statistics")
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("y"))
    part = fold(F.col("doc_id"), 5)
    model = quality_model.fit(described.join(labels, "doc_id").where(part != 0), calibrate=part == 1)
    scored = described.select("doc_id", (part == 0).alias("held_out"), quality_model.score(F.col("x"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and digest of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = read_documents(spark, folder).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(read_documents(spark, folder))


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources lifted to the square root of their share, in random order."""
    return mixing.mix(read_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_cascade.judge_urls(_read(spark, folder, "pages"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic and its offending sentences, learnt
    without the held-out third."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = _read(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    model = toxic_sentences.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                         toxic_sentences.score(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                         F.col("found.sentences").alias("sentences"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every usable embedding."""
    return whitening.whiten(_read(spark, folder, "embeddings"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items, and of which items."""
    found = phrase_index.contamination(read_documents(spark, folder), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("bigint").alias("n_near_items"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return impact_search.search(read_documents(spark, folder), _read(spark, folder, "benchmark"))
