"""Whitening against plain integer arithmetic. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from spendhouse.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def by_hand(vectors):
    """Distinct vectors in whole steps, their exact sums and their covariance."""
    xs = sorted({tuple(math.floor(256 * c) for c in v) for v in vectors})
    n = len(xs)
    sums = [sum(column) for column in zip(*xs)]
    d = range(len(sums))
    covariance = [[sum((n * x[i] - sums[i]) * (n * x[j] - sums[j]) for x in xs) / n ** 3 for j in d] for i in d]
    return n, sums, np.array(covariance)


def test_whitened_vectors_match_plain_arithmetic(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 5).astype(np.float32).tolist()
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7], 0) for i in range(200)]
    odd = [(1, vectors[1], 1), (None, vectors[2], None), (2001, None, 1), (2002, [], 1), (2003, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1),
           (2004, [float("nan")] * 6, 1), (2005, [float("-inf")] * 6, 1), (2006, [-0.0] * 6, 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    n, sums, covariance = by_hand([*vectors, [0.0] * 6])
    values, axes = np.linalg.eigh(covariance)
    kept = {**{i: v for i, v, _ in rows}, None: vectors[2], 2006: [0.0] * 6}
    assert len(got) == 4 * (len(rows) + 3)
    signs = {}
    for row in got:
        x = [math.floor(256 * c) for c in kept[row["vec_id"]]]
        k = row["component"]
        assert row["n"] == n
        assert row["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert row["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        want = (np.array(x) - np.array(sums) / n) @ axes[:, -k] / math.sqrt(values[-k])
        sign = signs.setdefault(k, 1 if want * row["whitened"] > 0 else -1)
        assert row["whitened"] == pytest.approx(sign * want, abs=1e-8)
        assert row["identity_error"] < 1e-9


def test_products_are_exact_for_any_size_of_entries(spark):
    top = 2 ** 62
    rows = [[top - i, -top + i * i, i, -3] for i in range(130)]
    vectors = spark.createDataFrame([(r,) for r in rows], "x array<bigint>").repartition(3)
    products = whitening.sums_of_products(vectors, -top, top, 4)
    shifted = [[*(c + top for c in r), 1] for r in rows]
    assert products.tolist() == [[sum(r[i] * r[j] for r in shifted) for j in range(5)] for i in range(5)]
    huge = spark.createDataFrame([(1, [3e38, 0.0], 0), (2, [-3e38, 1.0], 0), (3, [1.0, 2.0], 0)], SCHEMA)
    assert {r["vec_id"]: r["deviation"] is None for r in whitening.whiten(huge).collect()} == {1: True, 2: True, 3: False}


def test_no_rows_no_variance_and_mixed_lengths(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, 1)], SCHEMA)).columns[0] == "vec_id"
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1)], SCHEMA)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in same] == [(1, 0, None, None)] * 4
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0], 1) for i in range(3)], SCHEMA)).collect()
    assert {(r["component"], r["whitened"] is None) for r in line} == {(1, False), (2, True)}
    with pytest.raises(ValueError, match="one length"):
        whitening.whiten(spark.createDataFrame([(1, [0.5], 1), (2, [0.5, 0.5], 1)], SCHEMA))
