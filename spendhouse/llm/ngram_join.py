"""N-gram Jaccard join: finds texts that share most of their five-word shingles.

A text's shingles are all runs of five consecutive words (a shorter text has one, made of
all its words). Two texts are linked when the Jaccard similarity of their shingle sets is
at least the threshold.

Candidates come from MinHash banding. A signature is cut into bands of equal length, and
texts that agree on a whole band meet under that band's hash. Number and length of the
bands are chosen for the wanted recall at the threshold. Every candidate pair is then
verified on the full shingle sets, so no false pair survives.

Identical texts count as one node throughout. A bucket of moderate size pairs up its nodes.
Larger buckets are filled by large families of near copies and mostly hold the same nodes in
every band. Buckets that share nodes are merged into one family, which is cut into blocks of
bounded size; every two blocks are compared once, in a task of their own. Tasks count links
and say which texts hang together, so no list of a family's pairs is ever written, and no
link is lost. Comparing a family takes work that grows with the square of its distinct texts.

Null and empty texts have no shingles and are copies of each other. Repeated rows each come
back, in the same class.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendhouse.llm import bloom
from spendhouse.llm.components import components
from spendhouse.llm.tables import per_text, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
#: A bucket with more nodes than this is compared in blocks, not as a list of pairs.
ALL_PAIRS_UP_TO = 24
#: A block of a large family holds about so many texts or characters, whichever is fewer.
BLOCK_TEXTS, BLOCK_CHARS = 500, 2_000_000
#: Shingles whose permuted hashes are held at a time.
SHINGLES_AT_ONCE = 512


@lru_cache
def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, chance: float = 0.02) -> tuple[int, int]:
    """(bands, rows): the shortest bands that let pairs of half the threshold's similarity
    meet in one given band with at most ``chance``, and as many as ``recall`` needs."""
    rows = max(1, math.ceil(math.log(chance) / math.log(threshold / 2)))
    bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
    return bands, rows


def shingles(text: str, n: int = SHINGLE_WORDS) -> frozenset:
    words = text.split()
    if len(words) < n:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[i:] for i in range(n))))


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of the shingle sets; two texts without words are alike."""
    one, other = _recent_shingles(a), _recent_shingles(b)
    shared = len(one & other)
    return shared / (len(one) + len(other) - shared) if one or other else 1.0


@lru_cache(maxsize=4)
def _recent_shingles(text: str) -> frozenset:
    return shingles(text)


@lru_cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    return (random.integers(0, 2 ** 31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 2 ** 32, (count, 1), dtype=np.uint32))


@lru_cache
def _workspace(count: int) -> np.ndarray:
    """Memory that a process uses for all of its texts; fresh arrays would cost more than the sums."""
    return np.empty((count, SHINGLES_AT_ONCE), np.uint32)


def _word_numbers(words: list[str]) -> np.ndarray:
    """A 64-bit number for every word, the same in all processes."""
    from xxhash import xxh3_64_intdigest
    numbers = {word: xxh3_64_intdigest(word) for word in set(words)}
    return np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))


def band_hashes(text: str, threshold: float = THRESHOLD, recall: float = RECALL) -> list[int]:
    """One 64-bit hash for each band of the text's MinHash signature; none without words."""
    words = text.split()
    if not words:
        return []
    bands, rows = choose_bands(threshold, recall)
    numbers = _word_numbers(words)
    size = min(SHINGLE_WORDS, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + numbers[i:len(words) - size + 1 + i]
        hashes ^= hashes >> np.uint64(29)
    factors, offsets = _permutations(bands * rows)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, np.iinfo(np.uint32).max, np.uint32)
    workspace = _workspace(bands * rows)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        some = hashes[start:start + SHINGLES_AT_ONCE]
        permuted = np.multiply(factors, some, out=workspace[:, :len(some)])
        permuted += offsets
        np.minimum(least, permuted.min(axis=1), out=least)
    keys = np.zeros(bands, np.uint64)
    for row in least.reshape(bands, rows).T.astype(np.uint64):
        keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64).tolist()


_bands_of = per_text(band_hashes, T.ArrayType(T.LongType()))


@F.arrow_udf(T.DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similarity(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def _node(text: str) -> Column:
    """Identity of a text: 128 bits of its content. All blank texts are one."""
    return F.unhex(F.md5(F.when(F.col(text).rlike(r"(?U)[^\s\x1C-\x1F]"), F.col(text)).otherwise("")))


def _candidates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to compare, from (node, bands): distinct pairs (a, b), a < b, and large families
    (node, family). No pair lies within one family."""
    members = signatures.select("node", F.posexplode("bands").alias("band", "key")).select(
        "node", F.xxhash64("band", "key").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("least")).where("size > 1")
    full = stored(members.join(shared, "key"), "shared_buckets")
    families = components(full.where(F.col("size") > ALL_PAIRS_UP_TO).select(F.col("least").alias("a"), F.col("node").alias("b")))
    families = stored(families.select("node", F.col("root").alias("family")), "families")
    lists = full.where(F.col("size") <= ALL_PAIRS_UP_TO).groupBy("key").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    pairs = lists.select(F.posexplode("nodes").alias("at", "a"), "nodes").select(
        "a", F.explode(F.expr("slice(nodes, at + 2, size(nodes))")).alias("b")).distinct()
    if not families.isEmpty():
        for side in "ab":
            pairs = pairs.join(families.select(F.col("node").alias(side), F.col("family").alias(f"family_{side}")), side, "left")
        pairs = pairs.where("family_a is null or family_b is null or family_a <> family_b").select("a", "b")
    return stored(pairs, "candidate_pairs"), families


def _texts_of(wanted: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(node, text) for the wanted nodes, written to the shared folder."""
    wanted = stored(wanted.distinct(), "candidate_nodes")
    # The filter only spares most other texts the shuffle; the join decides.
    likely = bloom.build(wanted.select(F.col("node").alias("key")), wanted.count(), 0.01)
    texts = docs.select(_node(text).alias("node"), F.col(text).alias("text")).where(bloom.might_hold(F.col("node"), likely))
    return stored(texts.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")), "candidate_texts")


def links_within(texts: list[str], parts: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts are linked, as a square matrix. With two parts, only links between them count."""
    numbers: dict[tuple, int] = {}
    sets = [[numbers.setdefault(s, len(numbers)) for s in shingles(text)] for text in texts]
    sizes = np.array([len(s) for s in sets])
    row, column = np.repeat(np.arange(len(texts)), sizes), np.concatenate([np.array(s, np.int64) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    several = np.bincount(column)[column] > 1
    row, column = row[several], np.unique(column[several], return_inverse=True)[1]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for first in range(0, column[-1] + 1 if len(column) else 0, 4096):
        start, end = np.searchsorted(column, [first, first + 4096])
        held = np.zeros((len(texts), 4096), np.float32)
        held[row[start:end], column[start:end] - first] = 1
        shared += held @ held.T
    linked = shared / (sizes[:, None] + sizes - shared.astype(float)) >= threshold
    if len(np.unique(parts)) > 1:
        return linked & (parts[:, None] != parts)
    np.fill_diagonal(linked, False)
    return linked


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that it hangs together with."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start]) if first[start] < 0 else np.array([], int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def _compare_families(members: DataFrame, threshold: float) -> DataFrame:
    """Links within large families; members: (node, family, copies, text).

    Returns rows (node, root, partners): texts linked within two blocks share a root, and the
    partners of all rows of a node add up to the copies of the texts it is linked to."""
    sizes = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("blocks"))
    placed = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "copies", "text", "block")

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        parts = rows.column("block").to_numpy()
        if key[1].as_py() != key[2].as_py() and len(np.unique(parts)) < 2:
            return rows.slice(0, 0).select(["node", "node", "copies"]).rename_columns(["node", "root", "partners"])
        linked = links_within(rows.column("text").to_pylist(), parts, threshold)
        nodes = rows.column("node")
        return pa.table({"node": nodes, "root": nodes.take(pa.array(first_connected(linked))),
                         "partners": pa.array(linked @ rows.column("copies").to_numpy(), pa.int64())})

    return dealt.groupBy("family", "low", "high").applyInArrow(compare, "node binary, root binary, partners bigint")


def text_signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row (node, bands) for each distinct text with words, written to the shared folder."""
    signed = docs.select(_node(text).alias("node"), _bands_of(F.col(text)).alias("bands"))
    return stored(signed.where(F.size("bands") > 0).groupBy("node").agg(F.first("bands").alias("bands")), "signatures")


def _placed_nodes(rows: DataFrame, docs: DataFrame, text: str, threshold: float) -> DataFrame:
    """One row for each distinct text: node, first_id (its smallest doc_id), copies, root (the
    same for all texts of a class) and n_links; rows: (doc_id, node) of all ``docs``."""
    nodes = stored(rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "nodes")
    copies = nodes.select("node", "copies")
    pairs, families = _candidates(text_signatures(docs, text))
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).union(families.select("node")), docs, text)
    both = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"))
    verified = stored(both.where(_similarity("text_a", "text_b") >= threshold).select("a", "b"), "verified_links")
    within = stored(_compare_families(families.join(texts, "node").join(copies, "node"), threshold), "family_links")
    links = verified.union(within.select("node", "root"))
    both_ways = verified.union(verified.select("b", "a")).toDF("node", "b")
    partners = both_ways.join(copies.toDF("b", "partners"), "b").select("node", "partners").union(
        within.select("node", "partners")).groupBy("node").agg(F.sum("partners").alias("partners"))
    return stored(nodes.join(components(links), "node", "left").join(partners, "node", "left").select(
        "node", "first_id", "copies", F.coalesce("root", "node").alias("root"),
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "placed_nodes")


def _document_nodes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return stored(docs.select(F.col(doc_id).alias("doc_id"), _node(text).alias("node")), "document_nodes")


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and class_size.

    A class holds all texts connected by links, and is named by its smallest doc_id. A
    document is linked to its copies and to all copies of the texts that its own is linked to."""
    rows = _document_nodes(docs, doc_id, text)
    placed = _placed_nodes(rows, docs, text, threshold)
    named = placed.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    return rows.join(placed.join(named, "root"), "node").select("doc_id", "class_id", "n_links", "class_size")


def keep_one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each class of near copies, in the columns they came with.

    The row with the smallest id stays; rows without an id come last. Where texts of one class
    share that id, their hashes decide, and where a row is repeated, one of its copies stays."""
    placed = _placed_nodes(_document_nodes(docs, doc_id, text), docs, text, THRESHOLD)
    best = F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "node")).alias("best")
    stay = placed.groupBy("root").agg(best).select(F.col("best.node").alias("_stays"), F.col("best.first_id").alias("_first_id"))
    keyed = docs.withColumn("_node", _node(text))
    kept = keyed.join(stay, (keyed["_node"] == stay["_stays"]) & keyed[doc_id].eqNullSafe(stay["_first_id"]), "left_semi")
    return kept.dropDuplicates(["_node", doc_id]).select(*[f"`{c}`" for c in docs.columns])
