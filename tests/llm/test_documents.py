"""Filters, de-duplication and mixing against plain Python over small tables.

All texts here are made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spendhouse.llm import exact_dedup, host_rules, mixing, ngram_join

SCHEMA = "doc_id bigint, text string, source string, kept string, score double"


def table(spark, rows):
    """Documents (doc_id, text, source) with two extra columns whose names the jobs use too."""
    return spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


ODD = [(900, None, "a"), (901, "", "a"), (None, "no id here", None), (902, "x " * 60000, None), (902, "x " * 60000, None),
       (903, "\u00a0 \x1c", "b"), (904, "one", "a")]


def test_measures_of_a_text():
    m = host_rules.measure_text("a b c d\na b c e\n\na b c e\n# é|é")
    assert m == {"n_words": 14, "word_chars": 16, "n_symbols": 2, "n_lines": 4, "n_dup_lines": 1, "n_repeat_words": 11}
    assert host_rules.repeated_words(["a"] * 4) == 4
    assert host_rules.repeated_words(["a"] * 3) == 0


def test_a_failing_host_loses_its_good_documents(spark):
    rows = [(i, " ".join(words(i, 80)), "good") for i in range(40)]
    rows += [(100 + i, " ".join(words(i, 80 if i < 4 else 5)), "bad") for i in range(60)]
    rows += [(200, " ".join(words(200, 80)), None)] + ODD
    kept = host_rules.keep_good_documents(table(spark, rows))
    assert kept.columns == table(spark, []).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(40), 200]


def test_few_documents_hardly_move_a_host(spark):
    """With many hosts at a tenth, one failure out of one is no verdict on its host."""
    hosts = spark.createDataFrame([(f"h{i}", 100, 8 + i % 5) for i in range(30)] + [("tiny", 1, 1)],
                                  "host string, docs bigint, failures bigint")
    alpha, beta = host_rules.beta_prior(hosts)
    assert (1 + alpha) / (1 + alpha + beta) < 0.3
    assert host_rules.beta_prior(hosts.limit(0)) == (1.0, 1.0)


def test_exact_copies_against_plain_python(spark):
    rows = [(1, "a b", "s"), (2, "ab", "s"), (3, " a  b", "s"), (4, "a\nb ", "s"), (5, "AB", "s"), (6, "é", "s"), (6, "é", "s")] + ODD
    got = exact_dedup.mark_copies(table(spark, rows)).collect()
    assert len(got) == len(rows)
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is None, doc_id))
    wanted = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in groups.items()}
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in got} == wanted
    assert sum(r["kept"] for r in got) == len(groups)
    stays = exact_dedup.drop_copies(table(spark, rows))
    assert stays.columns == table(spark, []).columns
    assert sorted(bare(r["text"]) for r in stays.collect()) == sorted(groups)


def near_copies():
    """Families of edited texts, unrelated texts, and short ones around the shingle length."""
    rows, number = [], 0
    for family in range(8):
        base = words(family, 200)
        for edit in range(6):
            text = list(base)
            for place in random.Random(family * 100 + edit).sample(range(200), edit * 2):
                text[place] = f"new{number}"
            rows.append((number, " ".join(text), "s"))
            number += 1
    for short in ("a b c d", "a b c d", "a b c d e", "a b c d f"):
        rows.append((number, short, "s"))
        number += 1
    return rows + ODD


def classes_by_brute_force(rows):
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [0] * len(rows)
    shingles = [ngram_join.shingles(text or "") for _, text, _ in rows]
    for i, j in combinations(range(len(rows)), 2):
        a, b = shingles[i], shingles[j]
        if len(a & b) >= 0.8 * len(a | b):
            parent[root(i)] = root(j)
            links[i], links[j] = links[i] + 1, links[j] + 1
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(root(i), []).append(i)
    smallest = {r: min((rows[i][0] for i in g if rows[i][0] is not None), default=None) for r, g in groups.items()}
    return sorted(((rows[i][0] if rows[i][0] is not None else -1), smallest[root(i)], links[i]) for i in range(len(rows)))


def as_rows(classes):
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["class_id"], r["n_links"]) for r in classes.collect())


def test_near_copies_against_all_pairs(spark):
    rows = near_copies()
    assert as_rows(ngram_join.classes(table(spark, rows))) == classes_by_brute_force(rows)


def test_large_families_lose_no_link(spark, monkeypatch):
    """With low limits, families are compared in blocks, and every link still counts."""
    monkeypatch.setattr(ngram_join, "ALL_PAIRS_UP_TO", 3)
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 2)
    rows = near_copies() + [(300 + i, text, source) for i, (_, text, source) in enumerate(near_copies()[:9])]
    assert as_rows(ngram_join.classes(table(spark, rows))) == classes_by_brute_force(rows)


def test_the_longest_of_equal_texts_stays_among_rows_of_one_id(spark):
    rows = [(1, "ab", "x"), (1, "a b", "y"), (1, "a    b", "z"), (1, "a    b", "z"), (None, "c", "u"), (None, " c ", "v"), (2, None, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    assert {tuple(r) for r in exact_dedup.drop_copies(docs).collect()} == {(1, "a    b", "z"), (None, " c ", "v"), (2, None, "w")}
    assert exact_dedup.drop_copies(docs).count() == 3


def test_one_of_each_class_stays(spark):
    rows = [r for r in near_copies() if r[0] is not None and r[0] < 48]
    left = ngram_join.keep_one_of_each_class(table(spark, rows))
    assert left.columns == table(spark, []).columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({w[1] for w in classes_by_brute_force(rows)})


def test_one_row_of_each_class_stays_with_shared_and_missing_ids(spark):
    one, two, three, other = (words(seed, 200) for seed in (50, 51, 52, 53))
    edited = lambda text: " ".join([*text[:-1], "edited"])
    rows = [(1, " ".join(one), "s"), (2, edited(one), "s"), (2, " ".join(other), "s"),
            (None, " ".join(two), "s"), (None, edited(two), "s"), (None, edited(two), "s"),
            (None, " ".join(three), "s"), (9, edited(three), "s"), (9, edited(three), "s")]
    left = [(r["doc_id"], r["text"].split()[0]) for r in ngram_join.keep_one_of_each_class(table(spark, rows)).collect()]
    assert sorted(left, key=str) == sorted([(1, one[0]), (2, other[0]), (None, two[0]), (9, three[0])], key=str)


@pytest.mark.parametrize("job", [ngram_join.classes, ngram_join.keep_one_of_each_class, exact_dedup.mark_copies,
                                 exact_dedup.drop_copies, host_rules.keep_good_documents, mixing.mix])
def test_empty_tables_give_empty_results(spark, job):
    assert job(table(spark, [])).count() == 0


def test_poisson_steps_match_the_distribution():
    assert mixing.poisson_steps(0.0) == [1.0]
    for mean in (0.3, 2.0, 800.0):
        steps = mixing.poisson_steps(mean)
        assert steps == sorted(steps) and abs(steps[-1] - 1) < 1e-9
        assert abs(sum(1 - s for s in steps) - mean) < 1e-6 * max(mean, 1)


def test_mixture_reaches_its_weights(spark):
    rows = [(i, "a word or two", "big" if i % 10 else "small") for i in range(20000)]
    mixed = mixing.mix(table(spark, rows + ODD), {"big": 1, "small": 1, "a": 0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert abs(counts["small"] / counts["big"] - 1) < 0.06
    again = mixing.mix(table(spark, rows + ODD), {"big": 1, "small": 1, "a": 0})
    key = F.sum(F.xxhash64("doc_id", "copy_no") % 1000003)
    assert mixed.agg(key).first() == again.agg(key).first()
    ids = [r["doc_id"] for r in mixed.limit(200).collect()]
    assert ids != sorted(ids)
