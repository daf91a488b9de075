"""Streaming jobs equal their batch forms, across a stop and a restart from the checkpoint."""

from __future__ import annotations

import json
import os

import pytest

from ledgerflow import schemas
from ledgerflow.operators import ingest, registry, settlement
from ledgerflow.session import new_output_path
from ledgerflow.streaming.settlement_stream import SettlementStream, callbacks_as_commands
from tests.helpers import at, charge


def _same(a, b, drop=()):
    a, b = a.drop(*drop), b.drop(*drop)
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == b.count()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_copies_in_later_micro_batches_are_decided_once(spark):
    body = json.dumps({"bankCode": "BNI", "vaNumber": "1", "bankReference": "R", "amount": 10,
                       "paymentTimestamp": "2026-03-02T01:00:00Z"})
    other = json.dumps({"bankCode": "BNI", "vaNumber": "1", "bankReference": "S", "amount": 10,
                        "paymentTimestamp": "2026-03-02T01:00:00Z"})
    requests = spark.createDataFrame([charge(1, "c1", 20, [("BNI", "1")])], schemas.CHARGE_REQUESTS)
    charges = ingest.registered_charges(ingest.ingest_charge_requests(requests))
    no_cancels = spark.createDataFrame([], schemas.CANCELLATIONS)
    root = new_output_path(spark, "copies")
    handler = SettlementStream(spark, root, charges, registry.cancellation_effects(no_cancels, charges))
    source = f"{root}/source"
    first = spark.createDataFrame([(2, at(2), "h2h", body)], schemas.CALLBACKS)
    second = spark.createDataFrame([(2, at(2), "h2h", body), (3, at(3), "h2h", other)], schemas.CALLBACKS)

    def run():
        handler.run(source, maxFilesPerTrigger=1)

    callbacks_as_commands(first).coalesce(1).write.mode("append").parquet(source)
    run()
    callbacks_as_commands(second).coalesce(1).write.mode("append").parquet(source)
    run()
    rows = sorted((r.seq, r.outcome) for r in handler.decisions().collect())
    assert rows == [(2, "ACCEPTED"), (3, "ACCEPTED")]
    settled = settlement.settlement_view(handler.decisions()).filter("settles").collect()
    assert [(r.seq, r.paid_after) for r in settled] == [(3, 20)]
