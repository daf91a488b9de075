"""Event-log jobs: routing, the rebuilt reporting tables and the reports over them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.operators import events as ev
from ledgerflow.operators import audit, projection, reports
from ledgerflow.operators.ingest import normalize_callbacks
from ledgerflow.sinks.read_model import publish_read_model, read_model_table
from ledgerflow.session import cut_lineage, shared_dir
from ledgerflow.sinks.tables import write_and_read
from ledgerflow.sources.event_log import read_event_log
from ledgerflow.sources.tables import read_table, table_path

CUT_DEFAULT = "2026-03-16 00:00:00"


class EventLog:
    """Views of the projection side over one folder of tables.

    The routed log is checkpointed once per job (it feeds every projection and
    parses JSON); the projections themselves stay lazy.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool = True):
        self.spark, self.tables_dir, self.materialize = spark, tables_dir, materialize
        self._routed: DataFrame | None = None

    def log(self) -> DataFrame:
        return read_event_log(self.spark, table_path(self.tables_dir, "event_log"))

    def routed(self) -> DataFrame:
        if self._routed is None:
            routed = projection.with_log_order(ev.route_events(self.log()))
            self._routed = cut_lineage(routed) if self.materialize else routed
        return self._routed

    def ledger(self) -> DataFrame:
        return projection.rebuild_ledger(self.routed())

    def charges(self) -> DataFrame:
        routed = self.routed()
        return projection.rebuild_charges(routed, projection.rebuild_ledger(routed))

    def accounts(self) -> DataFrame:
        return projection.rebuild_accounts(self.routed())


def read_event_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EventLog(spark, tables_dir).log()


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every record, publish the quarantine and one table per event type, return the routing."""
    routed = EventLog(spark, tables_dir).routed()
    write_and_read(spark, ev.quarantine(routed).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "quarantine_reason"), "event_quarantine")
    for event_type in (ev.CHARGE_CREATED, ev.CHARGE_CANCELLED, ev.SIBLING_VA_REGISTERED, ev.PAYMENT_RECEIVED,
                       ev.DOUBLE_SETTLEMENT_DETECTED):
        write_and_read(spark, ev.typed_events(routed, event_type), f"events_{event_type}")
    return routed.select("topic", "partition", "offset", "event_type", "event_id", "charge_id",
                         "quarantine_reason")


def rebuild_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the ledger; returns the published rows."""
    ledger = projection.ledger_view(EventLog(spark, tables_dir).ledger())
    return write_and_read(spark, ledger, "ledger")


def rebuild_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_and_read(spark, EventLog(spark, tables_dir).charges(), "charges")


def rebuild_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_and_read(spark, EventLog(spark, tables_dir).accounts(), "accounts")


def published_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the reporting tables of one tables folder are published: the same place in every run."""
    return f"{shared_dir(spark)}/ledgerflow/read_model-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def write_read_model(spark: SparkSession, tables_dir: str, batch_id: int = 1,
                     target: str | None = None) -> DataFrame:
    """Publish charges, accounts and ledger as one version; returns row counts per table.

    Without a ``target`` they go to ``published_folder``. A batch that is already there stays as it is.
    """
    e = EventLog(spark, tables_dir)
    routed = e.routed()
    ledger = projection.rebuild_ledger(routed)
    tables = {"charges": projection.rebuild_charges(routed, ledger),
              "accounts": projection.rebuild_accounts(routed),
              "ledger": projection.ledger_view(ledger)}
    return publish_read_model(spark, tables, target or published_folder(spark, tables_dir), batch_id)


def audit_published_balances(spark: SparkSession, tables_dir: str, batch_id: int = 1) -> DataFrame:
    """Check the balances of the published tables, as their readers see them."""
    write_read_model(spark, tables_dir, batch_id)
    folder = published_folder(spark, tables_dir)
    return audit.audit_published_balances(read_model_table(spark, folder, "charges", batch_id),
                                          read_model_table(spark, folder, "ledger", batch_id))


def notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projection.notification_outbox(EventLog(spark, tables_dir).routed())


def merge_flags_incremental(spark: SparkSession, tables_dir: str, cut: str = CUT_DEFAULT) -> DataFrame:
    _, merged = projection.merge_flags_incremental(EventLog(spark, tables_dir).routed(),
                                                   F.to_timestamp(F.lit(cut)))
    return merged.select("id", "charge_id", "bank_code", "va_number", "bank_reference", "amount",
                         "payment_timestamp", "is_double_settlement")


def retract_late_flags(spark: SparkSession, tables_dir: str, cut: str = CUT_DEFAULT) -> DataFrame:
    _, merged = projection.merge_flags_incremental(EventLog(spark, tables_dir).routed(),
                                                   F.to_timestamp(F.lit(cut)))
    return projection.retracted_by_late_flags(merged)


def late_flag_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projection.late_flag_delays(EventLog(spark, tables_dir).routed())


def projection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projection.projection_lag(EventLog(spark, tables_dir).ledger())


def projection_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projection.projection_lag_profile(EventLog(spark, tables_dir).ledger(),
                                             read_table(spark, tables_dir, "projection_log"))


def charge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.charge_report(EventLog(spark, tables_dir).charges())


def payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_history(EventLog(spark, tables_dir).ledger())


def account_owner_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = normalize_callbacks(read_table(spark, tables_dir, "callbacks")).filter(~F.col("invalid"))
    return reports.account_owner_lookup(keys, EventLog(spark, tables_dir).accounts())


def outstanding_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outstanding_by_client(EventLog(spark, tables_dir).charges())


def bank_day_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bank_day_collections(EventLog(spark, tables_dir).ledger())
