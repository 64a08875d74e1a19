"""Token ids against the tokenizer libraries, and files of ids against their round trip."""

import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendhouse.llm import byte_bpe, token_files

# Made-up texts with everything that splits words oddly.
TEXTS = ["", " ", "plain words, and more.", "It's 12 345 o'clock'S \t\n\n x  ", "ΑΣ ΑΣ. İ e\u0301 ́x 日本語 👩‍👧",
         "<|endoftext|> <|startoftext|>x", "\x1c a\x1cb \x00 \u00a0\u2003c", "a" * 3000, "the the The THE. the, the.,",
         "H\u0331amas J\u030c T\u0308 W\u030aA, Y\u030a. CAF\u00c9 h\u0331amas"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_rank_encoder(spark):
    import tiktoken
    ranks = path("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))})
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id bigint, text string")
    coded = docs.withColumn("ids", byte_bpe.encode(F.col("text"), ranks))
    for row in coded.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        assert row["ids"] == plain.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "").encode()
    assert byte_bpe.tokenize(docs, ranks).columns == ["doc_id", "token_ids"]
    assert byte_bpe.tokenize(docs, ranks).count() == len(TEXTS) + 1


def test_latin_texts_are_split_alike_and_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 50)
    codec = byte_bpe.Codec(path("byte_bpe_multi_50k.tiktoken"))
    latin = [*TEXTS, *(f" a{chr(n)}b {chr(n)}{chr(n)} 1{chr(n)}" for n in range(0x260)), "it's _x_ 3³ ½", "a \x85 b"]
    for text in latin:
        assert codec.split(text) == codec.split_any(text)
    words = [f"zz{n}qx" for n in range(1000)]
    apart = [codec.encode([word])[0] for word in words]
    assert len(codec.known) + len(codec.older) <= 110
    assert codec.encode(words) == apart
    codec.forget()
    assert not codec.known and not codec.older


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_every_document(spark, file):
    from tokenizers import Tokenizer
    name = path(file)
    tokenizer = Tokenizer.from_file(name)
    tokenizer.encode_special_tokens = True
    rows = [(7 * i % 101, TEXTS[i % len(TEXTS)]) for i in range(100)] + [(None, "no id"), (500, None), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    contents = token_files.write_token_files(docs, name, end_id=1)
    got = token_files.read_token_files(contents).orderBy("start").collect()
    assert len(got) == len(rows)
    ids = {}
    for doc_id, text in rows:
        ids.setdefault(doc_id, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    start = 0
    order = [r["doc_id"] for r in got]
    assert order == sorted(order, key=lambda d: (d is not None, d))
    for row in got:
        assert row["start"] == start
        start += row["n_tokens"]
        sums = [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids[row["doc_id"]]]
        assert row["ids_crc32"] in sums
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), name, 1)).count() == 0


def test_only_the_fitting_tokenizer_is_fed_chunks():
    assert type(token_files.text_encoder(path("word_bpe_49k.json"))) is token_files.ChunkEncoder
    assert type(token_files.text_encoder(path("byte_bpe_50k.json"))) is token_files.TextEncoder


class Kept(io.BytesIO):
    def close(self):
        pass


def test_reader_unpacks_only_the_wanted_frames():
    import zstandard
    file = Kept()
    writer = token_files.TokenFileWriter(file, frame_bytes=400)
    bodies = {i: np.arange(i, i + 30, dtype="<u4").tobytes() for i in range(50)}
    for doc_id, body in bodies.items():
        writer.add(doc_id, body)
    writer.close()
    data = file.getvalue()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(bodies.values())
    damaged = io.BytesIO(bytes([data[0] ^ 1]) + data[1:])
    assert dict(token_files.TokenFileReader(damaged).read({20, 49})) == {20: bodies[20], 49: bodies[49]}
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.TokenFileReader(damaged).read())
