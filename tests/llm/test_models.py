"""Classifiers on held-out rows of made-up texts, and their parts on small numbers."""

import random

import numpy as np
from pyspark.sql import functions as F

from spendhouse.llm import quality_model, toxic_sentences


def sentence(draw, n=12):
    return " ".join(f"w{draw.randrange(300)}" for _ in range(n)).capitalize() + "."


def test_rising_means_never_fall():
    assert quality_model.rising_means(np.array([1.0, 3, 2, 2, 5]), np.array([1.0, 1, 1, 2, 1])).tolist() == [1, 2.25, 2.25, 2.25, 5]


def test_quality_of_held_out_texts(spark):
    draw = random.Random(3)
    rows = []
    for i in range(900):
        good = i % 3 > 0
        text = " ".join(sentence(draw) for _ in range(draw.randrange(3, 20)))
        rows.append((i, text if good else "*** ".join(text.split()[:9]) * draw.randrange(2, 9), int(good)))
    rows += [(None, None, None), (901, None, 1), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, y int").repartition(4)
    described = docs.select("doc_id", "y", quality_model.describe(F.col("text")).alias("x"))
    model = quality_model.fit(described.where("doc_id % 5 > 0"), calibrate=F.col("doc_id") % 5 == 1)
    scored = described.withColumn("score", quality_model.score(F.col("x"), model)).collect()
    held = [r for r in scored if r["doc_id"] is not None and r["doc_id"] % 5 == 0 and r["y"] is not None]
    assert np.mean([(r["score"] >= 0.3) == r["y"] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored)
    nothing = quality_model.fit(described.limit(0), calibrate=F.lit(False))
    assert described.withColumn("score", quality_model.score(F.col("x"), nothing)).first()["score"] == 0.5


def test_toxic_sentences_are_found_from_document_labels(spark):
    """``vilezor`` and words that begin with ``gronk`` are this test's insults."""
    draw = random.Random(4)
    rows = []
    for i in range(1200):
        parts = [sentence(draw) for _ in range(draw.randrange(1, 12))]
        if i % 4 == 0:
            parts[draw.randrange(len(parts))] = f"Some {draw.choice(['vilezor', 'gronk' + draw.choice('abcd')])} here."
        rows.append((i, " ".join(parts), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(None, None, 0), (5000, "", 0)], "doc_id bigint, text string, label int")
    model = toxic_sentences.fit(docs.select("doc_id", "text"), docs.where("doc_id % 3 <> 1").select("doc_id", "label"))
    scored = docs.withColumn("found", toxic_sentences.score(F.col("text"), model)).collect()
    held = [r for r in scored if r["doc_id"] is not None and r["doc_id"] % 3 == 1]
    assert np.mean([(r["found"]["score"] >= 0.7) == r["label"] for r in held]) > 0.97
    for row in held:
        if row["label"]:
            spans = [row["text"][s["start"]:s["end"]] for s in row["found"]["sentences"]]
            assert any("vilezor" in s or "gronk" in s for s in spans)
    empty = toxic_sentences.fit(docs.select("doc_id", "text"), docs.select("doc_id", "label").limit(0))
    assert empty.score("anything")[0] < 1e-9


def test_every_sentence_with_a_weighted_word_is_scored():
    """The texts are made up, and ``vilezor`` is their insult."""
    model = toxic_sentences.ToxicModel(-6.0, {"vilezor": 5.0, "vile*": 4.0})
    for text, offending in [
        ('He said: "You are a vilezor!" Then he left.', 'He said: "You are a vilezor'),
        ("It rained. (What a vilezor.)", "What a vilezor"),
        ('"Vilezor, go home", they said.', 'Vilezor, go home", they said'),
        ("You vilezor.You fool.", "You vilezor"),
        ("İİ stayed.You vilezor?No", "You vilezor"),
    ]:
        score, found = model.score(text)
        assert [text[start:end] for start, end, _ in found] == [offending]
        assert score > 0.9
