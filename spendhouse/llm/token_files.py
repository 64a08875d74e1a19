"""Files of token ids that hand out single documents.

A file is a row of independent zstandard frames and a seek table at its end. Each frame
holds whole documents' ids as unsigned 32-bit little-endian numbers, in ascending document
order. The seek table is a skippable frame, so any zstandard tool can unpack a whole file
to the plain stream of ids. It lists every frame's size and checksum and its documents'
ids and lengths, and a reader fetches and unpacks only the frames of the documents it wants.

    frame ... frame | 0x184D2A5E, size | compressed table | table size, "SEEK"

Documents are dealt to tasks by ranges of their id, and every task writes one file under a
name of its own. A table of contents lists the files of the tasks that finished, so what a
lost task left behind is never read. Null text is empty and has just the end id. Rows
without an id come first, and repeated rows are written each time.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendhouse.llm.tables import stored
from spendhouse.session import new_version_dir

FRAME_BYTES = 1 << 20
SKIPPABLE, MARK = 0x184D2A5E, b"SEEK"
#: Chunks of text a Python process remembers before it starts afresh.
REMEMBERED = 1_000_000
#: A special token whose id marks where one chunk ends and the next begins.
BREAK = "<|startoftext|>"
#: How a tokenizer must prepare texts for its chunks to be encoded one by one, in lower case.
CHUNK_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
CHUNK_SPLIT = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "behavior": "Removed", "invert": True,
     "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}

CONTENTS = "path string, first_doc_id bigint, n_docs bigint, n_tokens bigint"


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` adds the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        import zstandard
        self.out, self.frame_bytes = out, frame_bytes
        self.compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.documents, self.pending, self.size = [], [], 0
        self.frames = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.pending.append(ids)
        self.documents.append((doc_id is not None, doc_id or 0, len(ids) // 4))
        self.size += len(ids)
        if self.size >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        frame = self.compress(b"".join(self.pending))
        self.out.write(frame)
        self.frames.append((len(frame), zlib.crc32(frame), len(self.pending)))
        self.pending, self.size = [], 0

    def close(self) -> None:
        if self.pending:
            self._end_frame()
        table = self.compress(struct.pack("<QQ", len(self.frames), len(self.documents))
                              + np.array(self.frames, "<u8").tobytes() + np.array(self.documents, "<i8").tobytes())
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 8) + table + struct.pack("<I", len(table)) + MARK)
        self.out.close()


class TokenFileReader:
    """Reads documents from a seekable binary file through its seek table."""

    def __init__(self, file):
        import zstandard
        self.file, self.unpack = file, zstandard.ZstdDecompressor().decompress
        end = file.seek(0, 2)
        file.seek(end - 8)
        size, mark = struct.unpack("<I4s", file.read(8))
        if mark != MARK:
            raise ValueError("the file has no seek table at its end")
        file.seek(end - 8 - size)
        table = self.unpack(file.read(size))
        n_frames, n_documents = struct.unpack_from("<QQ", table)
        self.frames = np.frombuffer(table, "<u8", n_frames * 3, 16).reshape(-1, 3).astype(np.int64)
        self.documents = np.frombuffer(table, "<i8", n_documents * 3, 16 + n_frames * 24).reshape(-1, 3)

    def read(self, wanted: set[int] | None = None):
        """(doc_id, ids as bytes) of the wanted documents, or of all of them, in order."""
        offset = first = 0
        for size, checksum, count in self.frames.tolist():
            held = self.documents[first:first + count].tolist()
            if wanted is None or any(known and doc_id in wanted for known, doc_id, _ in held):
                self.file.seek(offset)
                frame = self.file.read(size)
                if zlib.crc32(frame) != checksum:
                    raise ValueError(f"the frame at byte {offset} is damaged")
                ids, at = self.unpack(frame), 0
                for known, doc_id, length in held:
                    if wanted is None or known and doc_id in wanted:
                        yield (doc_id if known else None), ids[at:at + 4 * length]
                    at += 4 * length
            offset, first = offset + size, first + count


def fits_chunks(path: str) -> bool:
    """Whether a tokenizer file is of the kind that ``ChunkEncoder`` is made for."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    special = settings["added_tokens"]
    return (settings["normalizer"] == CHUNK_NORMALIZER and settings["pre_tokenizer"] == CHUNK_SPLIT
            and not settings["model"].get("dropout") and BREAK in [token["content"] for token in special]
            and all(token["special"] and not token["normalized"] and not token["single_word"]
                    and token["content"].startswith("<|") for token in special))


class TextEncoder:
    """Encodes whole texts with any tokenizer. Special tokens in a text are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.plain.no_truncation()
        self.plain.no_padding()

    def encode(self, text: str) -> bytes:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class ChunkEncoder(TextEncoder):
    """Encodes texts with a tokenizer that drops white space, one remembered chunk at a time.

    The tokenizer must also put texts into lower case, so ASCII chunks are remembered in lower case.
    None of its tokens spans white space, so a text's ids are those of its chunks. New chunks
    go through the tokenizer together, parted by a special token."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__(path)
        self.parted = Tokenizer.from_file(path)
        self.parted.no_truncation()
        self.parted.no_padding()
        self.break_id = self.parted.token_to_id(BREAK)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, chunks: set[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        # Letters and a mark after them are always separate tokens, so a word is encoded
        # once for all marks that follow it.
        marked = [c for c in new if c[-1:] in (b",", b".") and c[-2:-1].isalpha()]
        parts = set(new).difference(marked).union((c[:-1] for c in marked), (c[-1:] for c in marked))
        parts = [c for c in parts if c not in self.known]
        simple = [c for c in parts if b"<|" not in c]
        if simple:
            text = BREAK.join(c.decode() for c in simple)
            ids = self.parted.encode(text, add_special_tokens=False).ids
            start = 0
            for chunk in simple[:-1]:
                end = ids.index(self.break_id, start)
                self.known[chunk] = struct.pack(f"<{end - start}I", *ids[start:end])
                start = end + 1
            self.known[simple[-1]] = struct.pack(f"<{len(ids) - start}I", *ids[start:])
        for chunk in set(parts).difference(simple):
            self.known[chunk] = super().encode(chunk.decode())
        for chunk in marked:
            self.known[chunk] = self.known[chunk[:-1]] + self.known[chunk[-1:]]

    def encode(self, text: str) -> bytes:
        # A capital and the mark after it can be one character, which only the tokenizer lowers rightly.
        chunks = [c.lower() if c.isascii() else c for c in text.encode().split()]
        try:
            return b"".join(map(self.known.__getitem__, chunks))
        except KeyError:
            self._learn(set(chunks))
            return b"".join(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; each Python process builds it once."""
    return ChunkEncoder(path) if fits_chunks(path) else TextEncoder(path)


def _open(path: str, mode: str):
    system, name = fs.FileSystem.from_uri(path)
    return system.open_output_stream(name, compression=None) if mode == "w" else system.open_input_file(name)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` into files below ``folder`` (default: the shared folder) and return
    their table of contents: path, first_doc_id, n_docs, n_tokens.

    ``folder`` must be a path or address that every executor can write to."""
    target = folder or new_version_dir(docs.sparkSession, "token_files")
    end = struct.pack("<I", end_id)

    def write(batches):
        writer, path, first, count, tokens = None, None, None, 0, 0
        for batch in batches:
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    system, name = fs.FileSystem.from_uri(target)
                    system.create_dir(name, recursive=True)
                    path, first = f"{target}/{uuid.uuid4().hex}.ids.zst", number
                    writer = TokenFileWriter(_open(path, "w"))
                ids = text_encoder(tokenizer).encode(body.as_py() or "") + end
                writer.add(number, ids)
                count, tokens = count + 1, tokens + len(ids) // 4
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([first], pa.int64()), pa.array([count], pa.int64()),
                 pa.array([tokens], pa.int64())], ["path", "first_doc_id", "n_docs", "n_tokens"])

    ordered = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, CONTENTS), "token_file_contents")


def read_token_files(contents: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32, read frame by frame."""
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = contents.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                with _open(path, "r") as file:
                    rows = []
                    for number, ids in TokenFileReader(file).read():
                        rows.append((number, start, len(ids) // 4, zlib.crc32(ids)))
                        start += len(ids) // 4
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    n_files = max(contents.count(), 1)
    return placed.repartition(n_files, "path").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
