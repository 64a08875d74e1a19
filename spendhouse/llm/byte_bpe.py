"""Byte-level BPE encoding and decoding through a SentencePiece model built from ranks.

A rank file lists byte strings with their merge ranks. Each byte is mapped to a character
of its own, which turns the byte strings into pieces; a piece scores its negative rank, so
SentencePiece merges in rank order. The model is written straight in its wire format, with
identity normalisation and without any training. Texts are cut into pre-tokens by a split
pattern and every pre-token is encoded by itself; decoding maps ids back to their bytes.

Null text counts as empty and has no ids; decoding gives back the text's UTF-8 bytes exactly.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pattern for Latin text, where the standard library splits twice as fast.
_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
LATIN_PATTERN = rf""" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+"""
#: A character that the two patterns may treat differently.
_NOT_LATIN = re.compile(r"[^\x00-\x1b\x20-\x84\x86-±´-¸»¿-ɏ]").search
#: A task remembers the ids of at least so many recent pre-tokens, and of twice as many at most
#: (about 250 bytes each).
REMEMBERED = 120_000
#: Texts whose new pre-tokens go through the model together.
TEXTS_AT_ONCE = 100

#: Byte b is the character U+0100 + b: none is white space or changes under normalisation.
_CHARACTERS = {b: 0x100 + b for b in range(256)}


def as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTERS)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (lines of base64 and rank), in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value) -> bytes:
    """One protobuf field: text and messages by length, floats fixed, numbers as varints."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks of ``tokens``.

    The model must know an unknown piece; it comes last, as id ``len(tokens)``."""
    pieces = [_field(1, _field(1, as_piece(token)) + _field(2, -float(rank))) for rank, token in enumerate(tokens)]
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)))
    identity = _field(3, _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + identity


class Codec:
    """Encodes texts to ids and ids to bytes by one rank file."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        from sentencepiece import SentencePieceProcessor
        self.tokens = read_ranks(path)
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.model = SentencePieceProcessor(model_proto=model_bytes(self.tokens))
        self.split_any = regex.compile(pattern).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else None
        self.forget()

    def forget(self) -> None:
        """Empty the memory of pre-tokens, of which ``older`` holds those not used lately."""
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        if self.split_latin and not _NOT_LATIN(text):
            return self.split_latin(text)
        return self.split_any(text)

    def _learn(self, pretokens: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        merged = []
        for pretoken in pretokens:
            if pretoken not in self.known:
                if pretoken in self.older:
                    self.known[pretoken] = self.older[pretoken]
                    continue
                rank = self.ranks.get(pretoken.encode())
                if rank is None:
                    merged.append(pretoken)
                else:
                    self.known[pretoken] = struct.pack("<i", rank)
        for pretoken, ids in zip(merged, self.model.encode([as_piece(p.encode()) for p in merged], num_threads=1)):
            self.known[pretoken] = struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit little-endian numbers."""
        split = [self.split(text) for text in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pretokens)) for pretokens in split]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = SPLIT_PATTERN) -> Codec:
    """The codec of a rank file; each Python process builds it once."""
    return Codec(path, pattern)


def encode(text: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Column of ids (array<int>) for a text column.

    What a task remembers of pre-tokens is dropped when it ends; its process keeps the model."""
    def ids(texts: pa.Array) -> pa.Array:
        coded = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts.slice(start, TEXTS_AT_ONCE).to_pylist()
            coded += codec(ranks, pattern).encode([text or "" for text in some])
        ends = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(coded), np.int32)))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            yield from map(ids, batches)
        finally:
            codec(ranks, pattern).forget()

    return ids_of(text)


def decode(ids: Column, ranks: str) -> Column:
    """Column of bytes for a column of ids."""
    @F.arrow_udf(T.BinaryType())
    def bytes_of(lists: pa.Array) -> pa.Array:
        return pa.array([codec(ranks).decode(i.values.to_pylist()) if i.is_valid else b"" for i in lists], pa.binary())

    return bytes_of(ids)


def tokenize(docs: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with its text replaced by a column of token ids.

    Every row is decoded again and held against its text; a row that differs fails the job."""
    coded = docs.withColumn(ids, encode(F.col(text), ranks))
    same = decode(F.col(ids), ranks) == F.coalesce(F.col(text), F.lit("")).cast("binary")
    checked = F.when(same, F.col(ids)).otherwise(F.raise_error(F.lit("decoding doesn't give the text back")))
    return coded.withColumn(ids, checked).drop(text)
