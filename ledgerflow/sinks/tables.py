"""Materialise a DataFrame as Parquet below the session's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.session import new_output_path


def write_and_read(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` (overwriting ``path`` when given, else a fresh folder) and return the read-back.

    The read-back has a short lineage: a lost executor recomputes from the
    written files, not from the whole upstream plan.
    """
    target = path or new_output_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has appended below ``path`` so far; an empty table before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)  # without the batch that is in the folder's name
    except AnalysisException:
        return spark.createDataFrame([], schema)
