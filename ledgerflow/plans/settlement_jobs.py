"""Settlement jobs: ingestion, registry, decisions and the state derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.operators import ingest, registry, settlement
from ledgerflow.plans.gateway import Gateway
from ledgerflow.session import cut_lineage
from ledgerflow.sinks.tables import write_and_read

AS_OF_DEFAULT = "2026-03-16 00:00:00"


def ingest_charge_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate charge requests, publish registered charges and rejections, return the per-seq result."""
    g = Gateway(spark, tables_dir)
    ingested = g.ingested()
    write_and_read(spark, g.charges(), "registered_charges")
    write_and_read(spark, ingest.rejected_requests(ingested), "rejected_charge_requests")
    return ingested.select("seq", "charge_id", "valid", "reasons", "registered", "sibling_count")


def normalize_callbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Gateway(spark, tables_dir).callbacks()


def normalize_inquiries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_inquiries(Gateway(spark, tables_dir).table("inquiries"))


def account_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Gateway(spark, tables_dir).versions()


def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Gateway(spark, tables_dir)
    valid = g.callbacks().filter(~F.col("invalid"))
    return registry.resolve_accounts(valid, g.versions()).select(
        "seq", "bank_code", "va_number", "match", "charge_id")


def cancellation_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Gateway(spark, tables_dir).cancellation_effects().select("seq", "charge_id", "reason", "effect")


def settle_callbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide every callback and publish the decisions table; returns the published rows."""
    g = Gateway(spark, tables_dir)
    return settlement.settlement_view(write_and_read(spark, g.decisions(), "decisions"))


def settle_collection_rush(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide the callbacks of a rush, in which one charge may receive a large share of all payments."""
    g = Gateway(spark, tables_dir, callbacks_table="rush_callbacks")
    return settlement.settlement_view(write_and_read(spark, g.decisions(), "rush_decisions"))


def idempotency_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.idempotency_claims(Gateway(spark, tables_dir).decisions())


def charge_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Gateway(spark, tables_dir).state()


def charge_state_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """charge_state counting only commands received strictly before ``as_of`` (UTC).

    Decisions of earlier callbacks depend only on lower seq, so the full-run
    decisions are filtered rather than recomputed.
    """
    g = Gateway(spark, tables_dir)
    cut = F.to_timestamp(F.lit(as_of))
    charges = g.charges().filter(F.col("received_at") < cut)
    decisions = g.decisions().filter(F.col("received_at") < cut)
    applied = g.applied_cancels().filter(F.col("cancelled_at") < cut)
    return (settlement.charge_state(charges, decisions, applied)
            .select("charge_id", "client_id", "charge_type", "total_amount", "paid_amount",
                    "settled_seq", "cancelled_seq", "status"))


def account_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Gateway(spark, tables_dir)
    return settlement.account_state(g.versions(), g.decisions())


def double_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Gateway(spark, tables_dir)
    return settlement.double_settlements(g.decisions(), g.charges(), g.applied_cancels())


def collection_by_client_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = Gateway(spark, tables_dir)
    decisions = cut_lineage(g.decisions())
    return (settlement.collection_by_client_type(g.charges(), decisions, g.state(decisions))
            .select("client_id", "charge_type", "charges", "paid_charges", "accepted_count",
                    "collected", "refund_count", "refund_amount"))


def daily_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.daily_outcome_counts(Gateway(spark, tables_dir).decisions())


def va_reuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.operators.reports import va_reuse_report as report
    return report(Gateway(spark, tables_dir).versions())


def callback_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bank and local payment date: delay from payment to callback (p50, p95, max, late count)."""
    return settlement.callback_delays(Gateway(spark, tables_dir).callbacks())
