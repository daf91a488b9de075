"""The versioned read model: charges, accounts and ledger published together.

Layout below a target folder::

    v<batch_id>-<attempt>/<table>/   Parquet data of one publish attempt
    _commits/batch=<batch_id>/       commit marker (JSON: row counts and the attempt), written last

A version exists for readers only once its marker is complete, so a reader sees
all three tables of a version or none of them.  Every attempt writes a fresh
folder, so a retry after a failure never overwrites anything; the marker names
the attempt that counts.  Publishing a batch whose marker already exists does
nothing and returns the recorded counts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("batch_id", T.LongType()),
                              T.StructField("row_count", T.LongType()),
                              T.StructField("attempt", T.StringType())])


def _marker(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/_commits/batch={batch_id}"


def version_path(target: str, batch_id: int, table: str, attempt: str | None = None) -> str:
    """Folder of one table of a version; without ``attempt``, the committed one (looked up by the caller)."""
    suffix = f"-{attempt}" if attempt else ""
    return f"{target.rstrip('/')}/v{batch_id}{suffix}/{table}"


def committed_counts(spark: SparkSession, target: str, batch_id: int | None = None) -> DataFrame | None:
    """Recorded row counts of one committed batch (or of all), or None when nothing is committed."""
    path = _marker(target, batch_id) if batch_id is not None else f"{target.rstrip('/')}/_commits"
    try:
        df = spark.read.schema(COUNTS_SCHEMA).json(path)
        if batch_id is None:
            df = df.drop("batch")
        return df if not df.isEmpty() else None
    except AnalysisException:
        return None


def publish_read_model(spark: SparkSession, tables: dict[str, DataFrame], target: str, batch_id: int) -> DataFrame:
    """Write every table under version ``batch_id``, then the commit marker; repeat-safe."""
    done = committed_counts(spark, target, batch_id)
    if done is not None:
        return done.select("table_name", "batch_id", "row_count")
    attempt = uuid.uuid4().hex
    counts = []
    for name, df in tables.items():
        path = version_path(target, batch_id, name, attempt)
        df.write.parquet(path)
        counts.append((name, int(batch_id), spark.read.parquet(path).count(), attempt))
    marker = spark.createDataFrame(counts, COUNTS_SCHEMA)
    # An earlier failed attempt may have left an empty marker folder (a complete marker returned above).
    marker.coalesce(1).write.mode("append").json(_marker(target, batch_id))
    return committed_counts(spark, target, batch_id).select("table_name", "batch_id", "row_count")


def committed_path(spark: SparkSession, target: str, batch_id: int, table: str) -> str:
    """Folder of ``table`` in the committed attempt of ``batch_id``."""
    counts = committed_counts(spark, target, batch_id)
    if counts is None:
        raise FileNotFoundError(f"batch {batch_id} is not committed under {target}")
    attempt = counts.select("attempt").first()["attempt"]
    return version_path(target, batch_id, table, attempt)


def latest_batch(spark: SparkSession, target: str) -> int | None:
    counts = committed_counts(spark, target)
    if counts is None:
        return None
    return counts.agg(F.max("batch_id")).first()[0]


def read_model_table(spark: SparkSession, target: str, table: str, batch_id: int | None = None) -> DataFrame:
    """A table of the latest committed version (or of ``batch_id``)."""
    batch = latest_batch(spark, target) if batch_id is None else batch_id
    if batch is None:
        raise FileNotFoundError(f"no committed read model under {target}")
    return spark.read.parquet(committed_path(spark, target, batch, table))
