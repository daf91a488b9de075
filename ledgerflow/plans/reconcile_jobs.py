"""Statement reconciliation jobs against the rebuilt ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import reconcile
from ledgerflow.plans.projection_jobs import EventLog
from ledgerflow.sinks.tables import write_and_read
from ledgerflow.sources.tables import read_table


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "statement_lines"), EventLog(spark, tables_dir).ledger()


def reconcile_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile every statement file; publish failures (with the offending line) and results."""
    raw, ledger = _inputs(spark, tables_dir)
    write_and_read(spark, reconcile.failed_files(reconcile.statement_lines(raw)), "failed_statements")
    return write_and_read(spark, reconcile.reconcile_statements(raw, ledger), "reconciliation_results")


def reconcile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, ledger = _inputs(spark, tables_dir)
    return reconcile.reconcile_lines(reconcile.statement_lines(raw), ledger).select(
        "file_name", "line_no", "bank_reference", "amount", "result", "ledger_amount")


def reconciliation_by_bank_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, ledger = _inputs(spark, tables_dir)
    return reconcile.reconciliation_by_bank_date(raw, reconcile.reconcile_statements(raw, ledger))


def settlement_day_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the bank and the ledger disagree on, per settlement day; publishes the failed files."""
    raw, ledger = _inputs(spark, tables_dir)
    write_and_read(spark, reconcile.failed_files(reconcile.statement_lines(raw)), "failed_statements")
    return write_and_read(spark, reconcile.day_discrepancies(raw, ledger), "settlement_day_discrepancies")
