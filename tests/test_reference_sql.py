"""Every query with reference SQL returns the same rows as that SQL on the folder of odd
rows (nulls, repeated rows, repeated keys)."""

import os

import pytest

from spendhouse.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_for, rows_of_duckdb, rows_of_spark
from tests.helpers import query

FOLDERS = ["odd"]


@pytest.fixture(scope="module")
def connections():
    return {f: duckdb_for(os.path.join(os.environ["TEST_DATA_DIR"], f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, connections, folder, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = query(name)(spark, path)
    got = rows_of_spark(df)
    want = rows_of_duckdb(connections[folder], REFERENCE_SQL[name], df.columns)
    assert diff(got, want) == ""
