"""Quality rules with a say for the host a document came from.

Every document is measured and held against simple rules. Failures are then counted per
host, and each host's failure rate is shrunk towards the corpus: a beta prior is fitted to
the spread of rates between hosts, so that a host with three documents is judged mostly by
the prior and a host with millions by its own record. A host whose shrunk rate is too high
loses all of its documents; elsewhere only the failing documents go.

Words are runs of characters other than space, tab, line breaks, form feed and vertical
tab. Null text counts as empty: no words, so it fails. Documents without a host are judged
by their own rules alone. Repeated rows are judged alike, and each comes back.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendhouse.llm.tables import per_text, stored

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Limits:
    """What a document and a host may reach before they are rejected."""
    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.2
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.5


def repeated_words(words: list) -> int:
    """Words that lie in a window of three words found at least twice, first time included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure_text(text: str) -> dict:
    """The counts of :data:`MEASURES` for one text."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(raw) + len(raw.translate(None, BLANKS)),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


_measure = per_text(measure_text, T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct column of the text's measures."""
    return docs.withColumn(into, _measure(F.col(text)))


def base_failed(m: str, limits: Limits):
    """Too few words, or too many of them inside repeated three-word windows."""
    return ((F.col(f"{m}.n_words") < limits.min_words)
            | (100 * F.col(f"{m}.n_repeat_words") > limits.max_repeat_percent * F.col(f"{m}.n_words")))


def _fails_alone(m: str, limits: Limits):
    return (base_failed(m, limits)
            | (F.col(f"{m}.n_symbols") > limits.max_symbols_per_word * F.col(f"{m}.n_words"))
            | (F.col(f"{m}.n_dup_lines") > limits.max_dup_line_share * F.col(f"{m}.n_lines")))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of host failure rates, by the method of moments over (docs, failures).

    The spread between hosts beyond what sampling explains sets the prior's strength;
    without such spread all hosts share one rate."""
    row = hosts.agg(
        F.count("*").alias("hosts"), F.sum("docs").alias("docs"), F.sum("failures").alias("failures"),
        F.sum(F.col("docs").cast("double") * F.col("docs")).alias("docs_squared"),
        F.sum(F.col("failures").cast("double") * F.col("failures") / F.col("docs")).alias("rate_squares"),
    ).first()
    if not row["docs"]:
        return 1.0, 1.0
    mean = (row["failures"] + 0.5) / (row["docs"] + 1)
    noise = (row["hosts"] - 1) * mean * (1 - mean)
    spread = row["rate_squares"] - row["docs"] * mean * mean - noise
    room = row["docs"] - row["docs_squared"] / row["docs"] - (row["hosts"] - 1)
    between = spread / room if room > 0 else 0.0
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6) if between > 0 else 1e6
    if row["hosts"] == 1:
        strength = 1.0
    return mean * strength, (1 - mean) * strength


def judge(measured: DataFrame, host: str = "source", limits: Limits = Limits(),
          measures: str = "measures", into: str = "verdict") -> DataFrame:
    """Add a struct (base_failed, host_failure_rate, kept) to measured documents.

    The per-host counts are one partial aggregation, so a host with a third of all
    documents sends one row per task; the prior is a single row on the driver."""
    counted = measured.select(F.col(host).alias("_host"), _fails_alone(measures, limits).alias("_fails"))
    hosts = stored(counted.where("_host is not null").groupBy("_host").agg(
        F.count("*").alias("docs"), F.sum(F.col("_fails").cast("bigint")).alias("failures")), "host_failures")
    alpha, beta = beta_prior(hosts)
    rates = hosts.select("_host", ((F.col("failures") + alpha) / (F.col("docs") + alpha + beta)).alias("_rate"))
    joined = measured.join(rates, measured[host] == rates["_host"], "left")
    verdict = F.struct(
        base_failed(measures, limits).alias("base_failed"),
        F.col("_rate").alias("host_failure_rate"),
        (~_fails_alone(measures, limits)
         & (F.coalesce("_rate", F.lit(0.0)) <= limits.max_host_failure_rate)).alias("kept"))
    return joined.withColumn(into, verdict).drop("_host", "_rate")


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source",
                        limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with the columns they came with.

    The texts are measured twice, once for the hosts and once for the filter, so that no
    copy of them is written in between."""
    judged = judge(measure(docs, text, "_measures"), host, limits, "_measures", "_verdict")
    return judged.where("_verdict.kept").select(*[judged[f"`{c}`"] for c in docs.columns])
