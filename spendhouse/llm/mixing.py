"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: the characters it should contribute over those it has.
A document's number of copies is drawn from a Poisson distribution with that mean, by
inverting the distribution at a number hashed from the document's id, its text and a seed.
So a rate of 2.4 repeats a source 2.4 times on average, every copy is decided without
looking at other rows, and a run that is repeated or loses executors draws the same copies.
Copies are then dealt out and ordered by another hash, which shuffles them globally and
spreads even the largest source evenly.

Rows without a source form a source of their own. Empty and null texts take part in the
draw but weigh nothing. Repeated rows are drawn alike.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendhouse.llm.tables import stored


def poisson_steps(mean: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2 ... copies, up to where they reach 1 in a double.

    A uniform number is turned into a count by counting the steps at or below it."""
    steps, total, count = [], 0.0, 0
    while mean > 0 and (count <= mean or total < 1 - 2 ** -52):
        p = math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        if count > mean and total + p == total:
            break
        total += p
        steps.append(min(total, 1.0))
        count += 1
    return steps or [1.0]


def repetition_rates(docs: DataFrame, weights: dict | None = None, flatten: float = 0.5,
                     size: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """Rows (source, share, target, rate), one for each source of ``docs``.

    ``weights`` gives the wanted share of characters by source; sources it doesn't name
    get none. Without it, shares are raised to the power ``flatten``, which lifts small
    sources. ``size`` is the wanted size of the mixture over that of ``docs``."""
    counted = stored(docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.length(F.coalesce(F.col(text), F.lit(""))).cast("double")).alias("chars")), "source_sizes")
    if weights is None:
        wanted = F.pow("chars", F.lit(flatten))
    else:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(wanted)
    weighed = counted.withColumn("wanted", F.when(F.col("chars") > 0, wanted).otherwise(0.0))
    total = weighed.agg(F.sum("chars").alias("chars"), F.sum("wanted").alias("wanted")).first()
    chars, all_wanted = total["chars"] or 1.0, total["wanted"] or 1.0
    return weighed.select(
        "source", (F.col("chars") / chars).alias("share"), (F.col("wanted") / all_wanted).alias("target"),
        F.when(F.col("chars") > 0, F.col("wanted") / all_wanted * size * chars / F.col("chars"))
         .otherwise(0.0).alias("rate"))


def mix(docs: DataFrame, weights: dict | None = None, flatten: float = 0.5, size: float = 1.0, seed: int = 17,
        doc_id: str = "doc_id", source: str = "source", text: str = "text", copy: str | None = "copy_no") -> DataFrame:
    """``docs`` repeated to the target weights in random order, with the number of each copy
    in the column ``copy`` (None: no such column)."""
    steps = F.udf(lambda rate: poisson_steps(rate), "array<double>")
    rates = repetition_rates(docs, weights, flatten, size, source, text).select(
        F.col("source").alias("_source"), steps("rate").alias("_steps"))
    drawn = docs.withColumn("_draw", F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)))
    uniform = F.shiftrightunsigned("_draw", 11) / F.lit(float(2 ** 53))
    joined = drawn.withColumn("_uniform", uniform).join(rates, drawn[source].eqNullSafe(rates["_source"]))
    count = F.size(F.filter("_steps", lambda step: step <= F.col("_uniform")))
    copies = joined.withColumn("_count", count).where("_count > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
    place = copies.withColumn("_place", F.xxhash64("_draw", "_copy", F.lit(seed + 1)))
    mixed = place.repartition("_place").sortWithinPartitions("_place")
    kept = [f"`{c}`" for c in docs.columns if c != copy]
    return mixed.select(*kept, *([F.col("_copy").alias(copy)] if copy else []))
