"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

import math
import random
import re

from pyspark.sql import functions as F

from spendhouse.llm import impact_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(SMALL))


def by_hand(docs, items, ranks):
    texts = [(doc_id, words(text)) for doc_id, text in docs]
    documents, total = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts)
    rows = []
    for item_id, item in items:
        scores = []
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in w for _, w in texts) + 1))) for t in set(words(item))}
        for doc_id, w in texts:
            m = 50 + 50 * len(w) * documents // total
            score = sum(weight * (10 ** 9 * w.count(t) // (1000 * w.count(t) + 20 * m)) for t, weight in weights.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:ranks], 1)]
    return rows


def test_rankings_equal_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "FIRST_VECTORS", 40)
    rng = random.Random(9)
    common, rare = ["the", "of", "Été", "x1", "İ", "K"], [f"rare{n}" for n in range(60)]
    text = lambda n: " ".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(n))
    docs = [(i, text(rng.choice([0, 3, 30, 200]))) for i in range(300)]
    docs += [(1000 + i, docs[9][1].upper()) for i in range(60)] + [(5, "the rare1"), (5, "the rare1"), (None, "rare2 rare3"), (None, "rare2 rare3"),
                                                                    (2000, None), (2001, "..."), (2002, "rare4 the " * 4000)]
    items = [(i, text(rng.choice([1, 5, 40]))) for i in range(20)] + [(50, None), (51, "unseen"), (None, "rare2"), (7, "THE rare4 the"), (52, "")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item_id", F.lit(1)).repartition(5)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    want = sorted(by_hand(docs, items, 15), key=str)
    assert sorted(map(tuple, impact_search.search(table, queries, 15).collect()), key=str) == want
    monkeypatch.setattr(impact_search, "ITEM_CHARS_AT_ONCE", 500)
    assert sorted(map(tuple, impact_search.search(table, queries, 15).collect()), key=str) == want


def test_bounds_leave_out_hopeless_vectors(spark):
    import numpy as np
    bucket = impact_search.Bucket(np.arange(4), np.array([50.0, 40.0, 30.0, 10.0]), np.array([1, 1, 1, 1]), np.array([2, 1, 2, 1]),
                                  np.array([50, 40, 30, 10]))
    query = impact_search.Query(np.array([1]), np.array([10]), 300, np.zeros(0, int), np.zeros(0, int))
    assert bucket.could_rank(query).tolist() == [1]


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert impact_search.search(docs.limit(0), items).count() == 0
    assert impact_search.search(docs, items.limit(0)).count() == 0
