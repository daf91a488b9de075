"""Outbox of payment notifications and the de-duplicated event-log stream.

The outbox is an append-only file sink with its own checkpoint: exactly one
notification per PaymentReceived record, producer retries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.operators import events as ev
from ledgerflow.operators import projection


def collapse_rereads(log_stream: DataFrame) -> DataFrame:
    """Drop re-read copies of a record (same topic, partition, offset); producer retries at other offsets stay.

    A record counts however late it comes, since a lost payment is lost money. The positions seen are kept
    in the stream's state store for good.
    """
    return log_stream.dropDuplicates(["topic", "partition", "offset"])


def outbox_query(log_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start appending notifications of a streaming event log to Parquet at ``path``."""
    notes = projection.notification_outbox(ev.route_events(collapse_rereads(log_stream)))
    writer = (notes.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def log_copy_query(log_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Land the raw log with re-read copies collapsed, resuming from checkpointed offsets.

    Copies of a record share (topic, partition, offset).
    """
    deduped = collapse_rereads(log_stream)
    writer = (deduped.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

