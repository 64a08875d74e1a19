"""Ranked lexical search: the documents that score highest for each item of a query set.

A document is a vector of impacts, one for each of its words that the items use: how often it has
the word, damped by repetition and by its length. An item is a vector of word weights: the
rarer a word, the heavier. A document's score is the product of both vectors.

Vectors are ordered by length and dealt into buckets of similar length. By the Cauchy-Schwarz
inequality no score exceeds the product of both lengths, so a bucket is skipped for items that
already have better documents, and of an open bucket only its longer vectors count. Inside, an
item's heaviest words are multiplied out, and the rest of both vectors bounds what the other
words can add. Only documents that could still enter an item's ranking are scored, exactly and in
integers. The longest vectors are searched first, and their scores are the first thresholds.

Words are runs of letters, digits and other characters above ASCII; A-Z count as small letters.
Null texts have no words. Every row is a document of its own; of equal scores the smaller id
ranks first, and rows without an id come last. Documents that share no word with an item don't
rank, so an item may have fewer rows than asked for, or none.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spendhouse.llm.tables import stored

find_words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

RANKS = 50
#: Items are searched together up to so many characters of text; further ones take another pass.
ITEM_CHARS_AT_ONCE = 20_000_000
#: So many of the longest vectors set the first thresholds.
FIRST_VECTORS = 2000
#: Words of an item that are multiplied out before the bound is taken.
HEAVY_WORDS = 8
#: Bounds are raised by this part, so that rounding never excludes a document.
ROUNDING = 1e-9
NO_ID = np.iinfo(np.int64).max


def small_letters(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(_SMALL)


def word_weight(documents: int, holding: int) -> int:
    """A word's weight: ``holding`` of all ``documents`` with words have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def count_words(text: Column, terms: dict[str, int]) -> Column:
    """Column of (n, terms, times): a text's number of words, and how often it has each known word."""
    @F.arrow_udf("struct<n: bigint, terms: array<int>, times: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        sizes, known = [], []
        for text in texts.to_pylist():
            words = find_words(text or "")
            times: Counter = Counter()
            for word, count in Counter(words).items():
                term = terms.get(small_letters(word))
                if term is not None:
                    times[term] += count
            sizes.append(len(words))
            known.append(times)
        lists = [pa.array([list(part(times)) for times in known], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "times"])

    return counted(text)


def impact_vector(n: Column, times: Column, documents: int, words: int) -> Column:
    """Column of (length, impacts) for documents with ``n`` words; ``words`` counts those of all ``documents``."""
    @F.arrow_udf("struct<length: double, impacts: array<int>>")
    def impacts(sizes: pa.Array, lists: pa.Array) -> pa.Array:
        damping = np.array([50 + 50 * size * documents // words for size in sizes.to_pylist()], np.int64)
        counts = lists.value_lengths().to_numpy()
        tf = lists.flatten().to_numpy().astype(np.int64)
        values = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(damping, counts))
        ends = np.concatenate([[0], np.cumsum(counts)])
        squares = np.concatenate([[0.0], np.cumsum(values.astype(float) ** 2)])
        lengths = np.sqrt(squares[ends[1:]] - squares[ends[:-1]])
        return pa.StructArray.from_arrays(
            [pa.array(lengths), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))], ["length", "impacts"])

    return impacts(n, times)


@dataclass
class Query:
    """An item's words, the heaviest first, with their weights, and the best documents so far."""
    terms: np.ndarray
    weights: np.ndarray
    threshold: int
    scores: np.ndarray
    ids: np.ndarray

    def add(self, scores: np.ndarray, ids: np.ndarray, ranks: int) -> None:
        self.scores, self.ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort([self.ids, -self.scores])[:ranks]
        self.scores, self.ids = self.scores[best], self.ids[best]
        if len(best) == ranks:
            self.threshold = max(self.threshold, int(self.scores[-1]))


class Bucket:
    """Vectors in falling order of length, with the rows and impacts of each word."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.ids, self.lengths = ids, lengths
        self.rows, self.impacts = np.repeat(np.arange(len(ids)), counts)[order], impacts[order].astype(np.int64)
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.starts = np.append(starts, len(terms))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.terms, term)
        found = slice(*self.starts[at:at + 2]) if at < len(self.terms) and self.terms[at] == term else slice(0)
        return self.rows[found], self.impacts[found]

    def could_rank(self, query: Query) -> np.ndarray:
        """Rows whose bound reaches the query's threshold."""
        reach = math.sqrt(float((query.weights.astype(float) ** 2).sum())) * (1 + ROUNDING)
        # Lengths fall, so the vectors that are long enough come first.
        long_enough = int(np.searchsorted(-(self.lengths * reach), -float(query.threshold), side="right"))
        if not long_enough:
            return np.zeros(0, int)
        product, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for term, weight in zip(query.terms[:HEAVY_WORDS], query.weights[:HEAVY_WORDS]):
            rows, impacts = self.postings(term)
            product[rows] += weight * impacts
            squares[rows] += impacts.astype(float) ** 2
        rest = math.sqrt(float((query.weights[HEAVY_WORDS:].astype(float) ** 2).sum()))
        # Squares of equal numbers may differ in their last digits after adding up.
        left = np.sqrt(np.maximum(self.lengths ** 2 * (1 + ROUNDING) - squares, 0))
        return np.flatnonzero((product + rest * left)[:long_enough] * (1 + ROUNDING) >= query.threshold)

    def search(self, query: Query, ranks: int) -> None:
        rows = self.could_rank(query)
        if not len(rows):
            return
        alive, scores = np.zeros(len(self.ids), bool), np.zeros(len(self.ids), np.int64)
        alive[rows] = True
        for term, weight in zip(query.terms, query.weights):
            holding, impacts = self.postings(term)
            kept = alive[holding]
            scores[holding[kept]] += weight * impacts[kept]
        rows = rows[scores[rows] >= max(query.threshold, 1)]
        query.add(scores[rows], self.ids[rows], ranks)


def _search(vectors: DataFrame, items: list[tuple[int, np.ndarray, np.ndarray]], thresholds: dict[int, int], ranks: int) -> DataFrame:
    """Each task's best documents for every item: entry, doc_id and score."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        queries = [(entry, Query(terms, weights, thresholds.get(entry, 0), none, none)) for entry, terms, weights in items]
        for batch in batches:
            ids, lengths, terms, impacts = batch.columns
            bucket = Bucket(ids.fill_null(NO_ID).to_numpy(), lengths.to_numpy(), terms.value_lengths().to_numpy(),
                            terms.flatten().to_numpy(), impacts.flatten().to_numpy())
            for _, query in queries:
                bucket.search(query, ranks)
        for entry, query in queries:
            if len(query.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(query.ids), entry)), pa.array(query.ids, mask=query.ids == NO_ID),
                                                  pa.array(query.scores)], ["entry", "doc_id", "score"])

    return vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(best, "entry bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, items: list[Row], ranks: int) -> DataFrame:
    """The ranking of items (entry, text) that fit into memory: entry, doc_id and score."""
    item_terms = {item["entry"]: {small_letters(word) for word in find_words(item["text"] or "")} for item in items}
    terms = {word: number for number, word in enumerate(sorted(set().union(*item_terms.values())))}
    counted = stored(docs.select("doc_id", count_words(F.col("text"), terms).alias("c")).select("doc_id", "c.*"), "word_counts")
    documents, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([word_weight(documents, holding.get(number, 0)) for number in range(len(terms))], np.int64)
    queries = []
    for entry, used in item_terms.items():
        numbers = np.array(sorted(terms[word] for word in used), np.int64)
        heaviest = numbers[np.argsort(-weights[numbers], kind="stable")]
        queries.append((entry, heaviest, weights[heaviest]))
    vectors = counted.where(F.size("terms") > 0).select(
        "doc_id", "terms", impact_vector(F.col("n"), F.col("times"), documents, words or 1).alias("v")).select("doc_id", "terms", "v.*")
    by_length = [F.desc("length"), F.asc("doc_id")]
    vectors = stored(vectors.repartitionByRange(*by_length).sortWithinPartitions(*by_length), "impact_vectors")
    longest = _search(vectors.orderBy(*by_length).limit(FIRST_VECTORS), queries, {}, ranks)
    first = longest.groupBy("entry").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == ranks)
    return _search(vectors, queries, {row["entry"]: row["least"] for row in first.collect()}, ranks)


def search(docs: DataFrame, items: DataFrame, ranks: int = RANKS, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``ranks`` best documents of every item, the best as rank 1.

    Ids of documents are whole numbers."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    items = stored(items.select(F.monotonically_increasing_id().alias("entry"), F.col(item_id).alias("item_id"),
                                F.col(item_text).alias("text")), "search_items")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // ITEM_CHARS_AT_ONCE + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("entry"), F.lit(blocks)) == block).select("entry", "text").collect()
        part = _search_block(docs, rows, ranks)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("entry").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
    return ranked.join(items.select("entry", "item_id"), "entry").select("item_id", "rank", "doc_id", "score")
