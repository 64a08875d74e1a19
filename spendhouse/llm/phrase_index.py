"""Finds passages of test items in a corpus through a positional inverted index.

Words are runs of letters, digits and other characters above ASCII; A-Z count as small letters.
The index holds where in which document each word stands: its postings. Every task writes the
postings of its own documents, sorted by word, so the index is built in one pass without a
shuffle, and keeps only words that occur in the items, as no others can match.

A match is a run of ten successive item words, or all words of a shorter item. Each such window
is looked up by its rarest word. A posting of it, less the word's offset in the item, says where
the item would start in the document. These starts are held against the postings of the
window's next rarest word, shifted by its own offset. For starts that are still possible,
all of the item's words are fetched, and their unbroken runs are the matches. So common
words are only looked up where rare ones fit. A second search finds items whose rarest words
merely stand close together, in any order.

Null texts have no words. Each row is a document of its own, also where ids are repeated or
null. Items without words match nothing; rows of one item_id count as one item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendhouse.llm import bloom
from spendhouse.llm.tables import stored
from spendhouse.operators.keys import dense_number

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Stands behind the last word of every document; no word contains a space. Its number is 0.
END = " "
#: An item is near a place if this many of its rarest words stand within so many words of each other.
NEAR_TERMS, NEAR_WORDS = 4, 20


def words_of(text: Column) -> Column:
    """The words of a text in order, with an empty one before the first or after the last where
    the text doesn't start or end with a word."""
    return F.split(F.coalesce(text, F.lit("")), NOT_WORD)


def small_letters(word: Column) -> Column:
    """A-Z in lower case and nothing else changed. ASCII words take the quick way."""
    plain = F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(plain)


def item_words(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The words of all items: entry (number of the item's row), item (its id as a string), size,
    offset, word and term (the word's number), written to the shared folder."""
    words = F.filter(words_of(F.col(text)), lambda word: word != "")
    split = items.select(F.monotonically_increasing_id().alias("entry"),
                         F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words.alias("words"))
    split = stored(split.select("entry", "item", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
                   .withColumn("word", small_letters(F.col("word"))), "item_texts")
    return stored(split.join(dense_number(split.select("word").distinct(), "word", "term"), "word"), "item_words")


def build_index(docs: DataFrame, words: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (doc, term, at, doc_id) of the numbered ``words`` (word, term), written to the shared folder.

    ``doc`` numbers the rows of ``docs``. Each has a posting of :data:`END` as well, which tells its
    doc_id and, as ``at``, its number of words."""
    end = docs.sparkSession.range(1).select(F.lit(END).alias("word"), F.lit(0).alias("term"))
    numbers = stored(words.select("word", "term").distinct().unionByName(end), "word_numbers")
    split = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(doc_id).alias("id"), words_of(F.col(text)).alias("words"))
    before = (F.get("words", F.lit(0)) == "").cast("int")
    after = ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    placed = split.select("doc", "id", before.alias("before"), after.alias("after"),
                          F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("at", "word"))
    known = placed.withColumn("word", small_letters(F.col("word"))).join(numbers, "word")
    last = F.col("term") == 0
    return stored(known.select(
        "doc", "term", (F.col("at") - F.col("before") - F.when(last, F.col("after")).otherwise(0)).alias("at"),
        F.when(last, F.col("id")).alias("doc_id")).sortWithinPartitions("term"), "postings")


def _with_frequency(words: DataFrame, index: DataFrame) -> DataFrame:
    """``words`` with ``times``: how often the index has them, 0 included."""
    counts = index.groupBy("term").agg(F.count("*").alias("times"))
    return words.join(counts, "term", "left").withColumn("times", F.coalesce("times", F.lit(0)))


def _rare_words(words: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest words of each window: entry, offset, term, and offset_2 and term_2 (null in
    windows of one word). Windows with a word that the index lacks are left out."""
    last_start = F.greatest(F.col("size") - WINDOW_WORDS, F.lit(0))
    starts = F.sequence(F.greatest(F.col("offset") - WINDOW_WORDS + 1, F.lit(0)), F.least("offset", last_start))
    in_windows = _with_frequency(words, index).withColumn("start", F.explode(starts))
    rarest = F.sort_array(F.collect_list(F.struct("times", "offset", "term")))
    windows = in_windows.groupBy("entry", "start").agg(rarest.alias("rarest")).where(F.col("rarest")[0]["times"] > 0)
    one, two = F.get("rarest", F.lit(0)), F.get("rarest", F.lit(1))
    return windows.select("entry", one["offset"].alias("offset"), one["term"].alias("term"),
                          two["offset"].alias("offset_2"), two["term"].alias("term_2")).distinct()


def _postings_for(index: DataFrame, wanted: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of ``terms`` (term) in documents of ``wanted`` (doc), and few others.

    This only spares most postings the shuffle; the join that follows decides. ``terms`` are words of
    the items, so there are far fewer of them than postings."""
    docs = wanted.select(F.col("doc").alias("key")).distinct()
    likely = bloom.build(docs, max(docs.count(), 1), 0.03)
    return index.join(terms.select("term").distinct(), "term", "left_semi").where(
        bloom.might_hold(F.col("doc"), likely)).select("doc", "term", "at")


def phrase_matches(index: DataFrame, words: DataFrame) -> DataFrame:
    """Where runs of item words occur: doc, item, at (the first word's place) and size, the number
    of words, written to the shared folder."""
    postings = index.select("doc", "term", "at")
    rare = stored(_rare_words(words, index), "rare_words")
    starts = postings.join(rare, "term").select("entry", "doc", (F.col("at") - F.col("offset")).alias("start"), "term_2", "offset_2")
    starts = stored(starts.distinct(), "possible_starts")
    second = starts.where("term_2 is not null").select("entry", "doc", "start", F.col("term_2").alias("term"),
                                                       (F.col("start") + F.col("offset_2")).alias("at"))
    near = _postings_for(index, second, rare.select(F.col("term_2").alias("term")))
    likely = near.join(second, ["doc", "term", "at"]).select("entry", "doc", "start").union(
        starts.where("term_2 is null").select("entry", "doc", "start"))
    likely = stored(likely.distinct(), "likely_starts")
    texts = words.select("entry", "item", F.col("size").alias("item_size"), "term", "offset")
    wanted = stored(likely.join(texts, "entry").withColumn("at", F.col("start") + F.col("offset")), "wanted_words")
    found = wanted.join(_postings_for(index, likely, words), ["doc", "term", "at"])
    # Words of one run have the same difference between their offset and their rank.
    rank = F.row_number().over(Window.partitionBy("entry", "doc", "start").orderBy("offset"))
    runs = found.withColumn("run", F.col("offset") - rank).groupBy("entry", "doc", "start", "run").agg(
        F.first("item").alias("item"), F.first("item_size").alias("item_size"), F.min("at").alias("at"), F.count("*").alias("size"))
    return stored(runs.where(F.col("size") >= F.least("item_size", F.lit(WINDOW_WORDS))).select("doc", "item", "at", "size"), "phrase_matches")


def near_matches(index: DataFrame, words: DataFrame, terms: int = NEAR_TERMS, within: int = NEAR_WORDS) -> DataFrame:
    """Documents in which an item's ``terms`` rarest words stand within ``within`` words of the
    rarest one: doc, item and at (a place of the rarest word). Shorter items need all of their words."""
    used = _with_frequency(words.select("entry", "item", "word", "term").distinct(), index)
    rank = F.row_number().over(Window.partitionBy("entry").orderBy("times", "word"))
    ranked = stored(used.withColumn("rank", rank).where(F.col("rank") <= terms).select("entry", "item", "term", "rank"), "rarest_words")
    postings = index.select("doc", "term", "at")
    anchors = postings.join(ranked.where("rank = 1").select("entry", "item", "term"), "term").select(
        "entry", "item", "doc", F.col("at").alias("anchor"))
    # Places are compared within blocks as long as the allowed distance, and with both neighbours.
    block = F.floor(F.col("anchor") / within)
    wanted = stored(anchors.join(ranked.where("rank > 1").select("entry", "term"), "entry").withColumn(
        "block", F.explode(F.array(block - 1, block, block + 1))), "wanted_blocks")
    nearby = _postings_for(index, wanted, ranked).withColumn("block", F.floor(F.col("at") / within))
    close = wanted.join(nearby, ["doc", "term", "block"]).where(
        F.abs(F.col("at") - F.col("anchor")) <= within)
    found = close.groupBy("entry", "item", "doc", "anchor").agg(F.count_distinct("term").alias("found"))
    needed = ranked.groupBy("entry").agg((F.count("*") - 1).alias("needed"))
    single = anchors.join(needed.where("needed = 0"), "entry").select("doc", "item", "anchor")
    return found.join(needed, "entry").where("found = needed").select("doc", "item", "anchor").union(single).select(
        "doc", "item", F.col("anchor").alias("at"))


def _items_by_document(matches: DataFrame, name: str) -> DataFrame:
    return matches.select("doc", "item").distinct().groupBy("doc").agg(F.sort_array(F.collect_list("item")).alias(name))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (its words inside a match), items (whose passages
    it holds, as sorted strings) and near_items (whose rarest words stand close together in it)."""
    words = item_words(items, item_id, item_text)
    index = build_index(docs, words, doc_id, text)
    matches = phrase_matches(index, words)
    places = matches.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at")).distinct()
    found = places.groupBy("doc").agg(F.count("*").alias("n_hit")).join(_items_by_document(matches, "items"), "doc").join(
        _items_by_document(near_matches(index, words), "near_items"), "doc", "full_outer")
    marks = index.where("term = 0").select("doc", "doc_id", F.col("at").cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    return marks.join(stored(found, "matched_documents"), "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
