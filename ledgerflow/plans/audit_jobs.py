"""Load-run audits, balance checks and latency profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import audit, latency, projection
from ledgerflow.plans.gateway import Gateway
from ledgerflow.plans.projection_jobs import EventLog
from ledgerflow.session import cut_lineage
from ledgerflow.sinks.tables import write_and_read
from ledgerflow.sources.metrics import read_metric_exports
from ledgerflow.sources.tables import read_table


def _points(spark, tables_dir):
    return read_table(spark, tables_dir, "metric_points")


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.classify_responses(read_table(spark, tables_dir, "responses"))


def ground_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run client outcomes; publishes the per-file verdicts (failed files with the reason)."""
    points = _points(spark, tables_dir)
    write_and_read(spark, audit.run_files(points), "run_files")
    return audit.ground_truth(points)


def audit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_outcomes(audit.ground_truth(_points(spark, tables_dir)), EventLog(spark, tables_dir).ledger())


def audit_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = EventLog(spark, tables_dir)
    routed = e.routed()
    ledger = projection.rebuild_ledger(routed)
    return audit.audit_state(audit.ground_truth(_points(spark, tables_dir)), ledger,
                             projection.rebuild_charges(routed, ledger), Gateway(spark, tables_dir).state())


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every run; publishes a sample of at most 50 mismatches per check and file."""
    points = _points(spark, tables_dir)
    routed = EventLog(spark, tables_dir).routed()
    ledger = projection.rebuild_ledger(routed)
    truth = write_and_read(spark, audit.ground_truth(points), "ground_truth")
    # Both findings feed the sample and the summary.
    outcomes = cut_lineage(audit.audit_outcomes(truth, ledger))
    state = cut_lineage(audit.audit_state(truth, ledger, projection.rebuild_charges(routed, ledger),
                                          Gateway(spark, tables_dir).state()))
    write_and_read(spark, audit.mismatch_sample(outcomes, state), "audit_mismatch_sample")
    return audit.audit_summary(audit.run_files(points), outcomes, state)


def payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.payment_totals(EventLog(spark, tables_dir).ledger())


def audit_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = EventLog(spark, tables_dir)
    routed = e.routed()
    ledger = projection.rebuild_ledger(routed)
    charges = audit.projection_for_audit(projection.rebuild_charges(routed, ledger))
    return audit.audit_balances(charges, ledger)


def conform_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy charges in the audit schema; publishes the conformed payments."""
    write_and_read(spark, audit.conform_legacy_payments(read_table(spark, tables_dir, "legacy_payments")),
                   "conformed_payments")
    return audit.conform_legacy_charges(read_table(spark, tables_dir, "legacy_charges"))


def audit_legacy_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    charges = audit.conform_legacy_charges(read_table(spark, tables_dir, "legacy_charges"))
    payments = audit.conform_legacy_payments(read_table(spark, tables_dir, "legacy_payments"))
    return audit.audit_balances(charges, payments)


def latency_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.latency_points(_points(spark, tables_dir))


def stage_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.stage_latency_profile(latency.latency_points(_points(spark, tables_dir)))


def profile_export_files(spark: SparkSession, exports_path: str) -> DataFrame:
    """Latency per ramp stage of the load tool's export files; malformed and empty lines are skipped."""
    # Every branch of the profile reads the points, so the files are parsed once.
    points = cut_lineage(latency.latency_base(read_metric_exports(spark, exports_path)))
    return latency.stage_latency_profile(latency.with_elapsed(points))


def stage_latency_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.stage_latency_profile_approx(latency.latency_points(_points(spark, tables_dir)))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.run_summary(latency.latency_points(_points(spark, tables_dir)))


def stage_outcome_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.stage_outcome_mix(_points(spark, tables_dir))
