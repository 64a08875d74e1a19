"""Bloom filters built and probed with Spark's own functions.

A filter is a short list of 64-bit words, so it travels with the query plan; tasks set its
bits and only the finished words come to the driver."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 4 MB of filter words go to every task at most.
MAX_FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class Filter:
    """64-bit words, number of hash functions, and the seed they start from."""
    words: tuple[int, ...]
    hashes: int
    seed: int


def bits_for(count: int, error: float) -> int:
    """Bits that ``count`` keys need for the given rate of false positives."""
    return max(64, math.ceil(count * math.log2(1 / error) / math.log(2)))


def _positions(key: Column, hashes: int, bits: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(bits)) for i in range(hashes)]


def build(keys: DataFrame, count: int, error: float, seed: int = 0) -> Filter:
    """A filter over ``keys`` (key), of which there are ``count``. At the size limit the rate
    of false positives rises beyond ``error``; no key is ever missed."""
    n_words = math.ceil(min(bits_for(count, error), MAX_FILTER_BITS) / 64)
    hashes = max(1, round(math.log2(1 / error)))
    ones = keys.select(F.explode(F.array(*_positions(F.col("key"), hashes, n_words * 64, seed))).alias("bit"))
    rows = ones.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value")).collect()
    words = [0] * n_words
    for row in rows:
        words[row["word"]] = row["value"]
    return Filter(tuple(words), hashes, seed)


def might_hold(key: Column, level: Filter) -> Column:
    words = F.from_json(F.lit(json.dumps(level.words)), "array<bigint>")
    found = F.lit(True)
    for bit in _positions(key, level.hashes, len(level.words) * 64, level.seed):
        word = F.element_at(words, (F.floor(bit / 64) + 1).cast("int"))
        found = found & (F.getbit(word, (bit % 64).cast("int")) == 1)
    return found
