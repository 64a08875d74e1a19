"""Passages of test items against a plain search. All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from spendhouse.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(SMALL))


def by_hand(doc, items):
    """Number of words, places inside windows, and ids of the items that the windows come from."""
    text, places, found = words(doc), set(), set()
    for item_id, item_text in items:
        item = words(item_text)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(text) - size + 1):
            if tuple(text[at:at + size]) in windows:
                places.update(range(at, at + size))
                found.add("" if item_id is None else str(item_id))
    return len(text), len(places), sorted(found)


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Été", "ÉTÉ", "É", "a1", "x", "İ", "naïve", "日本", "rare", "KelvinK", *"bcdefg"]
    def passage(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(passage(rng.choice([3, 10, 14, 40])))) for i in range(25)]
    items += [(100, None), (101, " ,. "), (None, "no id, but words"), (7, "second row of an id"), (102, "the"), (103, "Of the the of THE the of the of the the"),
              (104, "never seen unknownword here")]
    docs = []
    for i in range(120):
        text = passage(rng.choice([0, 5, 60]))
        for _ in range(rng.choice([0, 1, 3])):
            source = words(rng.choice(items)[1])
            start = rng.randrange(len(source) + 1)
            text += source[start:start + rng.choice([9, 10, 12, 99])] + passage(rng.choice([0, 1]))
        docs.append((i, rng.choice([" ", "-", ", ", "\n"]).join(text).upper() if i % 5 == 0 else " ".join(text) + rng.choice(["", ".", "  "])))
    docs += [(1, docs[1][1])] * 40 + [(None, docs[2][1]), (500, None), (501, ""), (502, "..."), (503, " the "), (504, "of the the of the the of the " * 900)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item_id", F.lit("another")).repartition(4)
    got = phrase_index.contamination(table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    want = [(doc_id, *by_hand(text, items)) for doc_id, text in docs]
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got), key=str) == sorted(want, key=str)


def test_near_matches_take_any_order_within_reach(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta the the the of"), (2, "omega"), (3, "alpha missing")], "item_id bigint, text string")
    far = " the" * 21
    docs = spark.createDataFrame([
        (1, "delta gamma the beta of alpha"), (2, f"alpha beta gamma{far} delta"), (3, "alpha beta delta of the"), (4, "Omega the"),
        (5, f"delta{' the' * 17} alpha beta gamma"), (6, "of of of of of")], "doc_id bigint, text string")
    words_used = phrase_index.item_words(items)
    index = phrase_index.build_index(docs, words_used)
    ids = index.where("term = 0").select("doc", "doc_id")
    found = phrase_index.near_matches(index, words_used).join(ids, "doc").select("doc_id", "item").distinct().collect()
    assert {(r["doc_id"], r["item"]) for r in found} == {(1, "1"), (4, "2"), (5, "1")}


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert phrase_index.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in phrase_index.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], [])]
