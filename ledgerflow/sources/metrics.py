"""Load-test exports: JSON lines (plain or gzipped) with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow import schemas


def read_metric_exports(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Export lines -> (export_file, type, metric, data).

    Lenient reads skip malformed lines (latency analysis); strict reads fail on
    them (audits).  Gzipped files are decompressed by the reader.  An export is named by its folder
    ``export_file=<name>``, or else by its file.
    """
    mode = "FAILFAST" if strict else "DROPMALFORMED"
    lines = spark.read.schema(schemas.METRIC_EXPORT).option("mode", mode).json(path)
    return lines.select(F.coalesce("export_file", "_metadata.file_name").alias("export_file"), "type", "metric", "data")
