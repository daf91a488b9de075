"""Builders for small hand-written gateway inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.operators import ingest, registry, settlement

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seq: int) -> datetime:
    return T0 + timedelta(seconds=seq)


def charge(seq, charge_id, total, siblings, charge_type="CLOSED", client="client-a", description="Bill"):
    return (seq, at(seq), charge_id, client, None, charge_type,
            None if total is None else Decimal(str(total)), description,
            None if siblings is None else [{"bank_code": b, "va_number": v} for b, v in siblings])


def callback(seq, bank, va, ref, amount, ts="2026-03-02T01:00:00Z", dialect=0, channel="h2h"):
    names = [("bankCode", "vaNumber", "bankReference", "amount", "paymentTimestamp"),
             ("bank_code", "va_number", "bank_reference", "paid_amount", "payment_timestamp"),
             ("kodeBank", "virtualAccountNo", "referenceNo", "paidAmount", "paymentTimestamp")][dialect]
    body = {}
    for name, value in zip(names, (bank, va, ref, amount, ts)):
        if value is not None:
            body[name] = value
    return (seq, at(seq), channel, json.dumps(body))


def cancel(seq, charge_id, reason="requested"):
    return (seq, at(seq), charge_id, reason)


class Scenario:
    """Settle hand-written commands with the library operators."""

    def __init__(self, spark: SparkSession, charges=(), callbacks=(), cancellations=()):
        self.spark = spark
        self.requests = spark.createDataFrame(list(charges), schemas.CHARGE_REQUESTS)
        self.raw_callbacks = spark.createDataFrame(list(callbacks), schemas.CALLBACKS)
        self.raw_cancels = spark.createDataFrame(list(cancellations), schemas.CANCELLATIONS)
        self.charges = ingest.registered_charges(ingest.ingest_charge_requests(self.requests))
        self.versions = registry.account_versions(self.charges)
        self.effects = registry.cancellation_effects(self.raw_cancels, self.charges)
        self.applied = registry.applied_cancellations(self.effects)
        self.callbacks = ingest.normalize_callbacks(self.raw_callbacks)
        self.decisions = settlement.settle_payments(self.callbacks, self.charges, self.versions, self.applied)

    def outcomes(self) -> list[str]:
        return [r.outcome for r in self.decisions.orderBy("seq").collect()]

    def rows(self) -> list:
        return self.decisions.orderBy("seq").collect()

    def state(self) -> dict:
        st = settlement.charge_state(self.charges, self.decisions, self.applied)
        return {r.charge_id: r for r in st.collect()}

    def accounts(self) -> dict:
        acc = settlement.account_state(self.versions, self.decisions)
        return {(r.bank_code, r.va_number): r.status for r in acc.collect()}


def rows_of(df: DataFrame, *cols) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
