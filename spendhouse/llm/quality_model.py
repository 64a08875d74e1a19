"""Quality scores from document statistics by an approximate Gaussian kernel.

A text is described by a few statistics of its form: length, variety and repetition of
words, letters, digits, capitals, marks and symbols, lines. Random Fourier features turn
them into coordinates in which dot products approximate a Gaussian kernel, so that a linear
fit follows curved borders. Tasks sum the normal equations of their own rows, the sums are
added up, and the ridge fit is solved once. Isotonic regression on rows kept out of the fit
then turns raw scores into probabilities.

Every labelled row of the training folds is used. Rows whose label or id is null teach
nothing, repeated labels count as often as they occur, and null text is scored as empty.
Without any labels of both kinds, all texts score the share of label 1, or 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendhouse.llm.tables import per_text

SYMBOLS, MARKS = b"#*$%&|<>~^=_{}[]\\/@+", b".,;:!?'\"()-"
DIGITS, CAPITALS = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def statistics(text: str) -> list[float]:
    """Numbers between 0 and about 1 that describe the form of a text."""
    raw = text.encode()
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    share = lambda letters: (len(raw) - len(raw.translate(None, letters))) / size
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [
        log1p(len(words)) / 10, log1p(size / n) / 4,
        len(counts) / n, pairs / max(len(words) - 1, 1), max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        min(20 * share(SYMBOLS), 2.0), min(5 * share(MARKS), 2.0), min(5 * raw.count(b"!") / size, 2.0),
        min(5 * share(DIGITS), 2.0), min(3 * share(CAPITALS), 2.0), 1 - len(set(lines)) / max(len(lines), 1),
        min(log1p(len(lines)) / log1p(n), 1.0), 1 - len(text) / size,
    ]


_statistics = per_text(statistics, T.ArrayType(T.DoubleType()))


def describe(text: Column) -> Column:
    return _statistics(text)


@dataclass(frozen=True)
class QualityModel:
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(x), self.raw, self.calibrated)


def rising_means(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest sequence to ``values`` that never falls (pool adjacent violators)."""
    blocks = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1], last[2] = last[1] + w, last[2] + n
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks]) if blocks else np.zeros(0)


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def fit(rows: DataFrame, calibrate: Column, n_features: int = 300, width: float = 0.5, ridge: float = 1e-3,
        bins: int = 400, seed: int = 5) -> QualityModel:
    """Fit on ``rows`` (x: statistics, y: 0 or 1); rows where ``calibrate`` holds set the
    probabilities, the others the ridge scores."""
    random = np.random.default_rng(seed)
    n_inputs = len(statistics(""))
    model = QualityModel(random.normal(0, 1 / width, (n_inputs, n_features)), random.uniform(0, 2 * np.pi, n_features),
                         np.zeros(n_features + 1), np.array([0.0]), np.array([0.5]))
    size = n_features + 1

    def normal_equations(batches):
        left, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                z, y = model.features(_matrix(batch.column(0))), batch.column(1).to_numpy().astype(float)
                left += z.T @ z
                right += z.T @ y
        cells = np.concatenate([left[np.triu_indices(size)], right])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    known = rows.where("x is not null and y is not null").select("x", F.col("y").cast("int").alias("y"), calibrate.alias("_later"))
    sums = known.where("not _later").select("x", "y").mapInArrow(normal_equations, "cell bigint, value double")
    cells = np.zeros(size * (size + 1) // 2 + size)
    for cell, value in sums.groupBy("cell").agg(F.sum("value")).toPandas().itertuples(index=False):
        cells[cell] = value
    left = np.zeros((size, size))
    left[np.triu_indices(size)] = cells[:-size]
    left = left + np.triu(left, 1).T
    count = left[-1, -1]
    if not count:
        return model
    penalty = np.diag([ridge * count / n_features] * n_features + [0.0])
    weights = np.linalg.lstsq(left + penalty, cells[-size:], rcond=None)[0]
    model = QualityModel(model.directions, model.phases, weights, model.raw, model.calibrated)

    @F.arrow_udf(T.IntegerType())
    def bin_of(x: pa.Array) -> pa.Array:
        return pa.array((np.clip(model.raw_scores(_matrix(x)), -0.5, 1.5) * bins).astype(np.int32))

    held = known.where("_later").groupBy(bin_of("x").alias("bin")).agg(
        F.avg("y").alias("mean"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if not len(held):
        return QualityModel(model.directions, model.phases, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    risen = rising_means(held["mean"].to_numpy(), held["n"].to_numpy(float))
    return QualityModel(model.directions, model.phases, weights, (held["bin"].to_numpy() + 0.5) / bins, risen)


def score(x: Column, model: QualityModel) -> Column:
    """Probability of label 1 for a column of statistics."""
    @F.arrow_udf(T.DoubleType())
    def scores(x: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.scores(_matrix(x)), 0, 1))

    return scores(x)
