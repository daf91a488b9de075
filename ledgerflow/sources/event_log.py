"""The gateway's event topics as one log table (Kafka-shaped rows), batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow import schemas
from ledgerflow.operators.events import TOPICS

LOG_KEY = ["topic", "partition", "offset"]


def keep_gateway_topics(log: DataFrame) -> DataFrame:
    return log.filter(F.col("topic").isin(*TOPICS))


def read_event_log(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the charge, VA and payment topics with the declared log schema.

    Batch reads collapse re-read copies of a record (same topic, partition,
    offset); a producer retry at another offset stays a separate row.  A stream
    resumes from its checkpoint's file offsets; per-batch deduplication is left
    to the consumer, whose upserts are idempotent.
    """
    if streaming:
        reader = spark.readStream.schema(schemas.EVENT_LOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return keep_gateway_topics(reader.parquet(path))
    log = spark.read.schema(schemas.EVENT_LOG).parquet(path)
    # Re-read copies are identical rows.
    return keep_gateway_topics(log).distinct()
