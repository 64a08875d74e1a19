"""From raw documents to token ids in five stages, each written before the next one reads it.

    quality rules -> exact copies -> near copies -> source mixture -> token ids

All stages but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendhouse.llm import byte_bpe, exact_dedup, host_rules, mixing, ngram_join
from spendhouse.llm.queries import tokenizer_file
from spendhouse.llm.tables import read_documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules, from hosts that mostly pass them."""
    return host_rules.keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return ngram_join.keep_one_of_each_class(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mix(docs, copy=None)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the text, each row decoded again as a check."""
    return byte_bpe.tokenize(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mixture", source_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
