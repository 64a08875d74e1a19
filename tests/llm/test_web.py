"""URL rules and archive audits against plain Python. Hosts and pages are made up."""

import io

import pytest
from pyspark.sql import functions as F

from spendhouse.llm import bloom, fixity, url_cascade

RULES = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow"), ("net", "/es/", "block")]
URLS = [None, "", "nothing", "http://BAD.com/en/x?y", "https://www.bad.com/en/", "http://a.www.bad.com/en/a#b", "http://notbad.com/en/",
        "http://x.net/es/1", "http://x.net/esp", "http://com/", "http://com", "ftp://a.org/q://b.com/en/", "http://bad.com/EN/",
        "http://bad.com?x=/en/", "://net/es/", "http://a.net/es/\n2"]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = rest[:end].lower()
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, a) for h, p, a in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.mark.parametrize("limit", [bloom.MAX_FILTER_BITS, 1])
def test_verdicts_by_filters_and_by_join(spark, monkeypatch, limit):
    monkeypatch.setattr(bloom, "MAX_FILTER_BITS", limit)
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = url_cascade.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [expected(u) for u in URLS * 2]
    assert url_cascade.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_cascade.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_hosts_of_many_labels(spark):
    """The work for a URL depends on the rules, not on the number of labels in its host."""
    rules = spark.createDataFrame([("net", "/", "block"), ("b.example.net", "/", "allow")], "host string, path string, action string")
    long = "http://" + "a." * 20000
    pages = spark.createDataFrame([(1, long + "b.example.net/x"), (2, long + "net/"), (3, long + "org/"), (4, "http://net/"), (5, "http://xnet/")],
                                  "page_id long, url string")
    found = url_cascade.judge_urls(pages, rules, otherwise="allow").select("page_id", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=lambda row: row[0]) == [
        (1, "b.example.net/", "allow"), (2, "net/", "block"), (3, None, "allow"), (4, "net/", "block"), (5, None, "allow")]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("key like '%7'")
    levels = url_cascade.build_cascade(listed, universe)
    wrong = universe.where(url_cascade.is_listed(F.col("key"), levels) != F.col("key").like("%7"))
    assert len(levels) > 1 and wrong.count() == 0


def test_audit_finds_every_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "é" * (i % 50) + "x" * 3000) for i in range(2500)]
                                  + [(None, None, None), (7, "http://h/7", "again")], "page_id bigint, url string, html string")
    records = fixity.lay_out(pages)
    assert fixity.audit(records, records).count() == 0
    damaged = records.withColumn("content", F.when(F.col("record_id").isin(3, 1700), F.lit(b"rot")).when(
        F.col("record_id") == 9, F.lit(None)).otherwise(F.col("content"))).where("record_id is null or record_id <> 2222")
    found = {(r["record_id"], r["fault"]) for r in fixity.audit(records, damaged).collect()}
    assert found == {("3", "changed"), ("1700", "changed"), ("9", "changed"), ("2222", "missing")}
    assert {r["fault"] for r in fixity.audit(records.limit(0), records.limit(5)).collect()} == {"added"}


def test_archives_are_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "é\r\n\r\n" * i) for i in range(5)], "page_id bigint, url string, html string")
    records = fixity.lay_out(pages).orderBy("offset").collect()
    (tmp_path / "part-0.warc").write_bytes(b"".join(r["content"] for r in records))
    read = fixity.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r["file"], r["offset"], bytes(r["content"])) for r in read] == \
        [(r["file"], r["offset"], bytes(r["content"])) for r in records]


def test_archives_longer_than_a_binary_value_are_read(spark, tmp_path):
    """A low limit on Spark's binary files stands for a very long archive."""
    pages = spark.createDataFrame([(i, f"http://h/{i}", "x" * 500) for i in range(9)], "page_id bigint, url string, html string")
    records = [bytes(r["content"]) for r in fixity.lay_out(pages).orderBy("offset").collect()]
    (tmp_path / "part 0%20.warc").write_bytes(b"".join(records))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        read = fixity.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert [bytes(r["content"]) for r in read] == records
    assert {r["file"] for r in read} == {"part 0%20.warc"}
    batches = list(fixity.read_records(io.BytesIO(b"".join(records)), batch_bytes=1000))
    assert [len(b) for b in batches] == [2, 2, 2, 2, 1]


def test_archives_come_through_spark_where_tasks_cannot_open_them(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(1, "http://h/1", "x")], "page_id bigint, url string, html string")
    content = bytes(fixity.lay_out(pages).first()["content"])
    (tmp_path / "part-0.warc").write_bytes(content)
    monkeypatch.setattr(fixity, "_can_open", lambda path: False)
    assert [bytes(r["content"]) for r in fixity.read_archives(spark, str(tmp_path)).collect()] == [content]
