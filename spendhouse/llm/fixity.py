"""Fixity audit of web archives: finds where two copies of an archive differ.

Records are hashed, and the hashes are put into a tree for every archive file: a node covers
a range of byte offsets, and its hash is taken over its children's in offset order. Copies
are compared from the roots down. Only ranges whose hashes differ are opened, so two sound
copies cost one comparison per file, and damage is traced to single records.

Hashing a record takes its whole content; null content is told apart from empty content.
A record that is there twice at one offset counts as one node with both hashes.
"""

from __future__ import annotations

import io
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendhouse.llm.tables import stored

#: A node's range has so many bytes at the lowest level, and so many times more on each above.
RANGE_BYTES, FAN_OUT, LEVELS = 1 << 18, 16, 4
#: Records are read from a file in batches of about so many bytes.
BATCH_BYTES = 1 << 24


def lay_out(pages: DataFrame, url: str = "url", body: str = "html", record_id: str = "page_id",
            records_per_file: int = 1000) -> DataFrame:
    """WARC resource records of ``pages`` in archive files: file, offset, record_id, content.

    Pages go to files by ranges of their id. Pages without an id share one file per hash of
    their url, and null urls and bodies are written as empty."""
    payload = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(record_id).cast("string"), F.lit("none")), F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(F.col(url), F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.length(payload).cast("string"), F.lit("\r\n\r\n"))
    number = F.coalesce(F.floor(F.col(record_id) / records_per_file), -1 - F.pmod(F.xxhash64(F.col(url)), F.lit(1000)))
    records = pages.select(
        F.concat(F.lit("part-"), number.cast("string"), F.lit(".warc")).alias("file"), F.col(record_id).alias("record_id"),
        F.concat(F.encode(head, "UTF-8"), payload, F.lit(b"\r\n\r\n")).alias("content"))
    before = Window.partitionBy("file").orderBy("record_id", F.xxhash64("content")).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.length("content").cast("bigint")).over(before), F.lit(0)))


def _open(path: str) -> io.BufferedReader:
    """A file by the path that Spark lists it under."""
    scheme, colon, rest = path.partition(":")
    system, name = fs.FileSystem.from_uri(scheme + colon + quote(rest, safe="/:@"))
    return io.BufferedReader(system.open_input_stream(name, compression=None))


def _can_open(path: str) -> bool:
    try:
        _open(path).close()
        return True
    except (OSError, pa.ArrowException):
        return False


def read_records(file, batch_bytes: int = BATCH_BYTES):
    """Lists of (offset, record_id, content) from an open WARC file, each of about
    ``batch_bytes`` or one longer record."""
    rows, size, at = [], 0, 0
    while head := file.readline():
        while not head.endswith(b"\r\n\r\n"):
            line = file.readline()
            if not line:
                raise ValueError(f"the record at byte {at} has no end of its header")
            head += line
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
        content = head + file.read(int(fields[b"Content-Length"]) + 4)
        rows.append((at, fields.get(b"WARC-Record-ID", b"").decode(), content))
        at, size = at + len(content), size + len(content)
        if size >= batch_bytes:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed WARC files: file, offset, record_id, content.

    Tasks open the files themselves and read on as records are used, so files can have any
    length. From a store that only Spark can open, files come whole, with 2 GB at most."""
    files = spark.read.format("binaryFile").load(path)
    first = files.select("path").first()
    streamed = first is None or _can_open(first["path"])

    def parse(batches):
        kinds = [pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for row in range(batch.num_rows):
                address = batch.column(0)[row].as_py()
                with _open(address) if streamed else io.BytesIO(batch.column(1)[row].as_py()) as file:
                    for rows in read_records(file):
                        columns = [[address.rsplit("/", 1)[-1]] * len(rows), *zip(*rows)]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                         ["file", "offset", "record_id", "content"])

    return files.select("path", *([] if streamed else ["content"])).mapInArrow(
        parse, "file string, offset bigint, record_id string, content binary")


def hash_records(records: DataFrame) -> DataFrame:
    """The leaves of the trees: file, offset, record_id and hash of every record."""
    content = F.concat(F.when(F.col("content").isNull(), F.lit(b"\x00")).otherwise(F.lit(b"\x01")),
                       F.coalesce(F.col("content").cast("binary"), F.lit(b"")))
    return records.select("file", "offset", F.col("record_id").cast("string").alias("record_id"),
                          F.sha2(content, 256).alias("hash"))


def build_trees(leaves: DataFrame) -> DataFrame:
    """All inner nodes: file, level (0 is lowest), range (its number within the level), hash.

    The top level has one node per file, whatever the file's length."""
    below, trees = leaves.select("file", F.col("offset").alias("at"), "hash"), None
    for level in range(LEVELS + 1):
        width = RANGE_BYTES if level == 0 else FAN_OUT
        part = F.lit(0).cast("bigint") if level == LEVELS else F.floor(F.col("at") / width)
        nodes = below.groupBy("file", part.alias("range")).agg(
            F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "hash"))),
                                            lambda child: F.concat_ws(":", child["at"], child["hash"])), ","), 256).alias("hash"))
        nodes = nodes.select("file", F.lit(level).alias("level"), "range", "hash")
        trees = nodes if trees is None else trees.unionByName(nodes)
        below = nodes.select("file", F.col("range").alias("at"), "hash")
    return stored(trees, "hash_trees")


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two copies of an archive differ.

    Both have file, offset, record_id and content. Returns file, offset, record_id, and
    fault: ``changed``, or ``missing`` or ``added`` as seen from the first copy."""
    one, two = stored(hash_records(first), "record_hashes"), stored(hash_records(second), "record_hashes")
    trees, others = build_trees(one), build_trees(two)

    def differing(level: int, open_ranges: DataFrame | None) -> DataFrame:
        sides = []
        for tree in (trees, others):
            nodes = tree.where(F.col("level") == level).select("file", "range", "hash")
            if open_ranges is not None:
                above = F.lit(0).cast("bigint") if level == LEVELS - 1 else F.floor(F.col("range") / FAN_OUT)
                nodes = nodes.withColumn("above", above).join(
                    open_ranges.withColumnRenamed("range", "above"), ["file", "above"], "left_semi").drop("above")
            sides.append(nodes)
        joined = sides[0].join(sides[1].withColumnRenamed("hash", "other"), ["file", "range"], "full_outer")
        return stored(joined.where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "range"), "open_ranges")

    open_ranges = None
    for level in range(LEVELS, -1, -1):
        open_ranges = differing(level, open_ranges)
    suspects = [side.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).join(
        open_ranges, ["file", "range"], "left_semi").groupBy("file", "offset").agg(
        F.min("record_id").alias("record_id"), F.sort_array(F.collect_list("hash")).alias("hashes")) for side in (one, two)]
    a, b = suspects[0].alias("a"), suspects[1].alias("b")
    joined = a.join(b, (F.col("a.file") == F.col("b.file")) & (F.col("a.offset") == F.col("b.offset")), "full_outer")
    fault = (F.when(F.col("b.hashes").isNull(), "missing").when(F.col("a.hashes").isNull(), "added").otherwise("changed"))
    return joined.where(~F.col("a.hashes").eqNullSafe(F.col("b.hashes"))).select(
        F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.offset", "b.offset").alias("offset"),
        F.coalesce("a.record_id", "b.record_id").alias("record_id"), fault.alias("fault"))
