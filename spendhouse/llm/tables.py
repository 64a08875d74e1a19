"""What the text jobs share: reading inputs, intermediate tables, and row-wise Arrow functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from spendhouse.session import new_version_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared folder and read it back.

    Later steps read the files instead of computing ``df`` again, and a lost executor
    costs nothing that was already written."""
    path = new_version_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(function, returns: T.DataType):
    """A column function from text to ``function(text)``, run in Arrow batches.

    Null text is passed as the empty text, so the result is never null."""
    kind = to_arrow_type(returns)

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(t.as_py() or "") for t in texts], type=kind)

    return apply


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``folds``.
    Documents without an id go to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")
