"""Toxicity by multiple-instance learning: labels for documents, scores for sentences.

A document is toxic if any of its sentences is. So sentence probabilities p are combined by
noisy-or, 1 - prod(1 - p), and the sentence model is trained through that formula from
document labels alone. Its inputs are the words of a sentence and their beginnings, which
cover inflected forms. Terms are first screened over the training documents by how much
more often toxic documents hold them; the few that stand out are fitted.

The fit uses at most ``MAX_TRAINING_DOCUMENTS`` labelled documents, drawn by a hash of their
id. Null labels and ids teach nothing. Null and empty texts have one empty sentence, which
scores the model's base rate. Without toxic training documents every text scores 0.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendhouse.llm.tables import stored

MAX_TRAINING_DOCUMENTS = 30_000
MAX_TERMS = 4_000
#: Lengths of the word beginnings used as terms.
BEGINNINGS = (4, 5, 6)

_SENTENCE = re.compile(r"\w[^.!?\n]*")
_WORD = re.compile(r"\w+")


def terms_of(word: str) -> list[str]:
    """A word's terms: itself, and its beginnings marked with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def sentences(text: str) -> list[tuple[int, int]]:
    """(start, end) of the sentences, from their first word to a stop, mark or line break;
    a text without words is one sentence."""
    return [m.span() for m in _SENTENCE.finditer(text)] or [(0, len(text))]


@dataclass(frozen=True)
class ToxicModel:
    """Log-odds of a sentence: ``base`` and the weights of its distinct terms."""
    base: float
    weights: dict[str, float]

    def sentence_log_odds(self, sentence: str) -> float:
        found = {t for word in set(_WORD.findall(sentence.lower())) for t in terms_of(word) if t in self.weights}
        return self.base + sum(map(self.weights.__getitem__, found))

    def score(self, text: str, known: dict[str, list[str]] | None = None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability and its sentences of at least even odds (start, end, probability).

        ``known`` remembers the words with weighted terms of each chunk between white space.
        A sentence without any of them has base odds."""
        known = {} if known is None else known
        lowered, hot = text.lower(), set()
        for chunk in set(lowered.split()):
            if chunk not in known:
                known[chunk] = [w for w in _WORD.findall(chunk) if any(t in self.weights for t in terms_of(w))]
            hot.update(known[chunk])
        spans = sentences(text)
        clean, offending = _softplus(self.base) * len(spans), []
        if hot:
            # Lower case can be longer, so its sentences have places of their own.
            for (start, end), (low_start, low_end) in zip(spans, sentences(lowered)):
                sentence = lowered[low_start:low_end]
                if any(word in sentence for word in hot):
                    odds = self.sentence_log_odds(sentence)
                    clean += _softplus(odds) - _softplus(self.base)
                    if odds >= 0:
                        offending.append((start, end, 1 / (1 + exp(-odds))))
        return 1 - exp(-clean), offending


def _softplus(x: float) -> float:
    return max(x, 0.0) + log1p(exp(-abs(x)))


def count_terms(rows) -> dict[str, list[int]]:
    """For each term, the clean and the toxic documents that hold it; rows: (text, label)."""
    counts: dict[str, list[int]] = {}
    for text, label in rows:
        for term in {t for word in set(_WORD.findall((text or "").lower())) for t in terms_of(word)}:
            counts.setdefault(term, [0, 0])[label] += 1
    return counts


def noisy_or_fit(sentence_rows: list[tuple[int, int, int]], backgrounds: np.ndarray, labels: np.ndarray,
                 n_terms: int, steps: int = 400, rate: float = 0.1, penalty: float = 0.02) -> tuple[float, np.ndarray]:
    """(base, weights) that maximise the labels' likelihood under noisy-or.

    ``sentence_rows`` has (document, sentence, term) for all weighted terms, sentences being
    numbered over all documents; ``backgrounds`` counts each document's other sentences."""
    table = np.array(sentence_rows, np.int64).reshape(-1, 3)
    _, first, sentence = np.unique(table[:, 1], return_index=True, return_inverse=True)
    document, term, n = table[first, 0], table[:, 2], len(first)
    base, weights = -6.0, np.zeros(n_terms)
    moments = np.zeros((2, n_terms + 1))
    for step in range(1, steps + 1):
        odds = base + np.bincount(sentence, weights[term], n)
        p, p0 = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-base))
        total = (np.bincount(document, np.logaddexp(0, odds), len(labels)) + backgrounds * np.logaddexp(0, base))
        pull = np.where(labels == 1, 1 / np.expm1(np.clip(total, 1e-6, 500)), -1.0)
        by_sentence = pull[document] * p
        gradient = np.append(np.bincount(term, by_sentence[sentence], n_terms) - penalty * weights,
                             by_sentence.sum() + (pull * backgrounds).sum() * p0)
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        move = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, base = weights + move[:-1], base + move[-1]
    return float(base), weights


def choose_terms(counts: DataFrame, n_clean: int, n_toxic: int, most: int = MAX_TERMS) -> list[str]:
    """Terms of at least three toxic documents whose share there stands out by over four
    standard errors; counts: (term, clean, toxic)."""
    share = (F.col("clean") + F.col("toxic") + 1) / (n_clean + n_toxic + 2)
    surprise = (F.col("toxic") - n_toxic * share) / F.sqrt(n_toxic * share * (1 - share) * n_clean / (n_clean + n_toxic))
    standing = counts.where("toxic >= 3").select("term", surprise.alias("surprise")).where("surprise > 4")
    return [row["term"] for row in standing.orderBy(F.desc("surprise"), "term").limit(most).collect()]


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        most_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicModel:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) names."""
    drawn = labels.where("doc_id is not null and label is not null").select(
        "doc_id", F.col("label").cast("int").alias("label")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_documents)
    drawn = stored(drawn, "training_labels")
    # The drawn labels have a fixed bound, so every task can hold them.
    sample = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        F.broadcast(drawn), "doc_id").select("text", "label"), "training_texts")
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_toxic or not n_clean:
        return ToxicModel(-50.0 if not n_toxic else 0.0, {})

    def count(batches):
        counts = count_terms((t, y) for b in batches for t, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        terms = list(counts)
        for start in range(0, len(terms), 50_000):
            some = terms[start:start + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.string()), pa.array([counts[t][0] for t in some], pa.int64()),
                 pa.array([counts[t][1] for t in some], pa.int64())], ["term", "clean", "toxic"])

    counted = sample.mapInArrow(count, "term string, clean bigint, toxic bigint").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    terms = choose_terms(counted, n_clean, n_toxic)
    numbers = {term: i for i, term in enumerate(terms)}

    def locate(batches):
        for batch in batches:
            rows = []
            for body, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                body, held = (body or "").lower(), []
                spans = sentences(body)
                for start, end in spans:
                    found = {numbers[t] for w in set(_WORD.findall(body[start:end])) for t in terms_of(w) if t in numbers}
                    if found:
                        held.append(sorted(found))
                rows.append((label, len(spans) - len(held), held))
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for k in kinds], ["label", "others", "held"])

    # One short row for each drawn document, so what comes to the driver has a bound.
    table = sample.mapInArrow(locate, "label int, others int, held array<array<int>>").toArrow()
    triples, sentence = [], 0
    for document, held in enumerate(table.column("held").to_pylist()):
        for found in held:
            triples += [(document, sentence, term) for term in found]
            sentence += 1
    base, weights = noisy_or_fit(triples, table.column("others").to_numpy().astype(float),
                                 table.column("label").to_numpy(), len(terms))
    return ToxicModel(base, {term: float(w) for term, w in zip(terms, weights) if abs(w) > 1e-3})


def score(text: Column, model: ToxicModel) -> Column:
    """Struct of the document's score and its offending sentences (start, end, probability)."""
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                         T.StructField("probability", T.DoubleType())])
    kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))])
    known: dict[str, bool] = {}

    @F.arrow_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(span))]))
    def scores(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            if len(known) > 500_000:
                known.clear()
            total, found = model.score(t.as_py() or "", known)
            rows.append({"score": total, "sentences": [dict(zip(("start", "end", "probability"), f)) for f in found]})
        return pa.array(rows, kind)

    return scores(text)
