"""URL rules decided by a cascade of Bloom filters.

Rules name a host and the start of a path, and cover the host's subdomains. A URL so has a
small set of candidate keys: each suffix of its host that has as many labels as some rule's host, with
each rule length's start of its path. Whether a key is listed is answered by a cascade of filters. The first encodes the
listed keys. The second encodes those unlisted keys of the corpus that the first lets
through by mistake, the third the listed keys that the second lets through, and so on until
no mistake is left. Because the mistakes are taken from all keys that the corpus holds, the
answers for this corpus are exact, and no URL is joined with the list.

The filters' size depends on the list, not on the corpus: the first filter is made sparse
enough that the mistakes of later levels are about as many as the listed keys. A list whose
filters would exceed ``bloom.MAX_FILTER_BITS`` is joined on the keys instead.

A URL that is null or has no ``://`` has an empty host and path and fits no rule. Repeated
rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendhouse.llm import bloom
from spendhouse.llm.tables import stored


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[bloom.Filter] | None:
    """Filters that tell the ``listed`` keys among all keys of ``universe`` (both: key).

    Returns None if the first filter would exceed the size limit."""
    listed = listed.select("key").distinct()
    n_listed, n_all = listed.count(), universe.agg(F.approx_count_distinct("key")).first()[0]
    if not n_listed:
        return []
    error = min(0.5, n_listed / max(n_all, 1))
    if bloom.bits_for(n_listed, error) > bloom.MAX_FILTER_BITS:
        return None
    levels = [bloom.build(listed, n_listed, error, 0)]
    inside = listed
    outside = stored(universe.where(bloom.might_hold(F.col("key"), levels[0])).select("key").distinct()
                     .join(listed, "key", "left_anti"), "filter_mistakes")
    while n_wrong := outside.count():
        levels.append(bloom.build(outside, n_wrong, 0.5, len(levels)))
        inside, outside = outside, stored(inside.where(bloom.might_hold(F.col("key"), levels[-1])), "filter_mistakes")
    return levels


def is_listed(key: Column, levels: list[bloom.Filter]) -> Column:
    """Whether a key of the universe is listed: decided by the first level that rejects it."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in range(len(levels) - 1, -1, -1):
        answer = F.when(~bloom.might_hold(key, levels[number]), F.lit(number % 2 == 1)).otherwise(answer)
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _candidate_keys(host: Column, path: Column, label_counts: list[int], path_lengths: list[int]) -> Column:
    """Every suffix of the host and start of the path that are as long as some rule's."""
    suffixes = F.array_compact(F.array(*[
        F.when(F.size(F.split(host, r"\.")) >= n, F.substring_index(host, ".", -n)) for n in label_counts]))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


def _ranked(key: Column, action: Column) -> Column:
    """Sorts rules that fit: the longest last, and of equally long ones the longer host."""
    return F.struct(F.length(key).alias("length"), F.instr(key, "/").alias("host_end"), key.alias("rule"),
                    action.alias("action"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has (host, path, action); the longest rule that fits decides, and of equally
    long ones the one with the longer host. ``otherwise`` is the verdict where none fits."""
    keyed_rules = rules.select(F.concat("host", "path").alias("key"), "action", F.length("path").alias("path_length"),
                               F.size(F.split("host", r"\.")).alias("labels"))
    # Both lists are as short as the rules' hosts and paths are long.
    lengths, label_counts = (sorted(r[0] for r in keyed_rules.select(c).distinct().collect()) for c in ("path_length", "labels"))
    host, path = split_url(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("keys", _candidate_keys(F.col("host"), F.col("path"), label_counts or [1], lengths or [0]))
    universe = parts.select(F.explode("keys").alias("key"))
    actions = [r[0] for r in keyed_rules.select("action").distinct().orderBy("action").collect()]
    cascades = {action: build_cascade(keyed_rules.where(F.col("action") == action), universe) for action in actions}
    if None in cascades.values():
        return _judge_by_join(parts, keyed_rules, otherwise)
    def fitting(action: str) -> Column:
        return F.transform(F.filter("keys", lambda key: is_listed(key, cascades[action])),
                           lambda key: _ranked(key, F.lit(action)))

    found = F.flatten(F.array(*map(fitting, actions))) if actions else F.array()
    best = F.array_max(found.cast("array<struct<length:int,host_end:int,rule:string,action:string>>"))
    return parts.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(otherwise)).alias("verdict"))


def _judge_by_join(parts: DataFrame, keyed_rules: DataFrame, otherwise: str) -> DataFrame:
    rows = parts.withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "url_keys")
    best = rows.select("row", F.explode("keys").alias("key")).join(keyed_rules, "key").groupBy("row").agg(
        F.max(_ranked(F.col("key"), F.col("action"))).alias("best"))
    return rows.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(otherwise)).alias("verdict"))
