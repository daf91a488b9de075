"""State that jobs publish: migrated balances, reporting tables, and how long payments take to reach them."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import projection
from ledgerflow.plans import projection_jobs
from ledgerflow.streaming.projection_stream import ACCOUNT_STATE, CHARGE_STATE, apply_batch
from tests.helpers import T0
from tests.test_projection import CID, created, flag, paid, rec, routed_of, tables, uid


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def _legacy_tables(spark, folder, callbacks=()):
    """A made-up snapshot: one charge half paid, one overpaid, one of type OPEN, one without an amount."""
    money = Decimal
    _write(spark, folder, "legacy_charges", [
        ("half", "c", "CLOSED", money(100), money(40), "ACTIVE", T0), ("over", "c", "CLOSED", money(50), money(70), "PAID", T0),
        ("open", "c", "OPEN", money(10), None, "ACTIVE", T0), ("blank", "c", "CLOSED", None, None, "ACTIVE", T0)])
    _write(spark, folder, "legacy_accounts", [
        ("1", "half", "B", "11", "ACTIVE", T0), ("2", "over", "B", "12", "ACTIVE", T0), ("3", "open", "B", "13", "ACTIVE", None),
        ("4", "blank", "B", "14", "ACTIVE", T0), ("5", "half", "B", "13", "ACTIVE", None), ("6", "over", " ", "15", "ACTIVE", T0)])
    _write(spark, folder, "migrated_callbacks", list(callbacks))


def _log(spark, folder, records):
    spark.createDataFrame(records, schemas.EVENT_LOG).write.mode("append").parquet(f"{folder}/event_log.parquet")


RECORDS = [rec(0, created(1, 100), "charge-events"), rec(1, paid(2, "R", 60)), rec(2, paid(3, "S", 60)), rec(3, flag(4, "S", 60))]


def test_publishing_a_batch_again_changes_nothing(spark, tmp_path):
    _log(spark, tmp_path, RECORDS)
    first = sorted(projection_jobs.write_read_model(spark, str(tmp_path)).collect())
    _log(spark, tmp_path, [rec(9, paid(9, "T", 1))])
    assert sorted(projection_jobs.write_read_model(spark, str(tmp_path)).collect()) == first
    assert {r.table_name: r.row_count for r in first} == {"charges": 1, "accounts": 0, "ledger": 2}


def test_lag_counts_payments_and_not_flags(spark):
    ledger, _ = tables(spark, [rec(0, paid(1, "R", 5)), rec(1, paid(2, "S", 5)), rec(2, paid(3, "T", 5)), rec(50, flag(4, "U", 5))])
    assert projection.projection_lag(ledger).first().payment_id == uid(3)
    event_time = datetime(2026, 3, 2, 1, tzinfo=timezone.utc)
    stored = spark.createDataFrame([(uid(1), event_time + timedelta(milliseconds=100)), (uid(1), event_time + timedelta(days=1)),
                                    (uid(2), event_time - timedelta(microseconds=1500)), (uid(4), event_time)], schemas.PROJECTION_LOG)
    row, = projection.projection_lag_profile(ledger, stored).collect()
    assert (row.payments, row.not_stored, row.p50_ms, row.max_ms) == (3, 1, 49.5, 100)


def test_a_redelivered_payment_without_a_bank_stays_one_row(spark):
    batch = routed_of(spark, [rec(0, created(1, 100), "charge-events"), rec(1, paid(2, "R", 60, bank=None))])
    ledger = spark.createDataFrame([], schemas.LEDGER).withColumn("event_time", F.lit(None).cast("timestamp"))
    charges = spark.createDataFrame([], schemas.CHARGES).select(*CHARGE_STATE)
    accounts = spark.createDataFrame([], schemas.ACCOUNTS).select(*ACCOUNT_STATE)
    once = apply_batch(batch, ledger, charges, accounts)
    twice = apply_batch(batch, once["ledger"], once["charges"], once["accounts"])
    assert twice["ledger"].count() == once["ledger"].count() == 1
    assert [(r.id, r.paid_amount) for r in twice["charges"].collect()] == [(CID, Decimal(60))]
