import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendhouse.operators.mappings import append_new, upsert_mapping
from spendhouse.sources.raw import RAW_COLUMNS, land_raw_payments, read_raw_csv, schema_from_fields


def test_csv_keeps_quoted_newlines_and_doubled_quotes(spark):
    # Three made-up records: a quoted line break, doubled quotes and an empty field.
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(RAW_COLUMNS)

    def record(rid, context):
        values = ["" for _ in RAW_COLUMNS]
        values[RAW_COLUMNS.index("record_id")] = rid
        values[RAW_COLUMNS.index("contextual_information")] = context
        return ",".join(values)

    body = "\n".join([header, record("1", '"first line\nsecond line"'),
                      record("2", '"he said ""yes"""'), record("3", "")])
    with open(os.path.join(folder, "payments.csv"), "w") as f:
        f.write(body + "\n")
    df = read_raw_csv(spark, folder)
    rows = {r.record_id: r.contextual_information for r in df.collect()}
    assert rows == {"1": "first line\nsecond line", "2": 'he said "yes"', "3": None}
    assert land_raw_payments(df, os.path.join(folder, "landed")) == 3


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_blocks_may_be_cut_anywhere(spark, tmp_path, end):
    """Files cut into blocks of any size give the rows that one task reads from each whole file."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "note", "more")])
    notes = ["plain", "", '"a, b"', f'"two{end}lines"', f'"{end}{end}"', '"say ""yes"""', f'"""{end}"","', '""', "é" * 30,
             f'"x{end}""quoted"" line{end}' + "long " * 40 + '"']
    for part in range(2):
        rows = [f"{part}{n},{note},{notes[(n * 7 + part) % 10]}" for n, note in enumerate(notes * 3)]
        (tmp_path / f"{part}.csv").write_bytes(end.join(["id,note,more", *rows[:9], "", *rows[9:]]).encode() + end.encode() * part)
    whole = spark.read.schema(schema).csv(str(tmp_path), header=True, multiLine=True, quote='"', escape='"')
    want = sorted(map(str, whole.collect()))
    assert len(want) == 60
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (17, 64, 301, 100000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(str, read_raw_csv(spark, str(tmp_path), schema).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_schema_from_json_fields():
    schema = schema_from_fields([{"name": "a", "type": "STRING", "mode": "NULLABLE"},
                                 {"name": "b", "type": "STRING", "mode": "REQUIRED"}])
    assert [(f.name, f.nullable) for f in schema.fields] == [("a", True), ("b", False)]


def test_upsert_overwrites_and_insert_if_absent_keeps(spark):
    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([("a", "1", t0)], "original_value string, standardized_value string, created_at timestamp")
    updates = spark.createDataFrame([("category", "a", "2", dt.datetime(2025, 1, 1)),
                                     ("category", "b", "3", dt.datetime(2025, 1, 2))],
                                    "map_name string, original_value string, standardized_value string, submitted_at timestamp")
    merged = {r.original_value: (r.standardized_value, r.created_at)
              for r in upsert_mapping(target, updates, "category").collect()}
    assert merged == {"a": ("2", t0), "b": ("3", dt.datetime(2025, 1, 2))}
    rows = updates.select("original_value", "standardized_value")
    kept = append_new(target.select("original_value", "standardized_value"), rows, ["original_value"])
    assert sorted(tuple(r) for r in kept.collect()) == [("a", "1"), ("b", "3")]
