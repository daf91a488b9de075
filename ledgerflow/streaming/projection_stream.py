"""Streaming projection of the event log into the charges, accounts and ledger tables.

Per micro-batch, in order: new charges, accounts and payments (first per key
wins, never replaced), then double-settlement flags (flip a known unflagged row
keeping its fields, or insert a flagged row for an unknown key).  Paid amounts
are recomputed for the charges the batch touched, so a flag subtracts the
stored row's amount exactly once however late it comes.  Each batch publishes
the three tables together as one read-model version (commit marker last), and
a batch that is already published is skipped, so redelivery and restarts change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow import schemas
from ledgerflow.functions.money import MONEY
from ledgerflow.operators import events as ev
from ledgerflow.operators import projection
from ledgerflow.session import cut_lineage
from ledgerflow.sinks.read_model import committed_counts, committed_path, latest_batch, publish_read_model

LEDGER_STATE = ["id", "charge_id", "bank_code", "va_number", "bank_reference", "amount", "payment_timestamp",
                "is_double_settlement", "created_at", "event_time"]
CHARGE_STATE = ["id", "client_id", "charge_type", "total_amount", "paid_amount", "remaining_amount", "status",
                "description", "created_at", "updated_at"]
ACCOUNT_STATE = ["id", "charge_id", "bank_code", "va_number", "status", "created_at", "updated_at"]


class ProjectionStream:
    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")

    def _current(self, batch_id: int):
        prev = self._latest_below(batch_id)
        if prev is None:
            empty = self.spark.createDataFrame
            return (empty([], _schema(LEDGER_STATE, LEDGER_TYPES)), empty([], schemas.CHARGES),
                    empty([], schemas.ACCOUNTS))
        def read(name):
            return self.spark.read.parquet(committed_path(self.spark, self.target, prev, name))
        return read("ledger"), read("charges"), read("accounts")

    def _latest_below(self, batch_id: int):
        counts = committed_counts(self.spark, self.target)
        if counts is None:
            return None
        return counts.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if committed_counts(self.spark, self.target, batch_id) is not None:
            return
        ledger, charges, accounts = self._current(batch_id)
        routed = projection.with_log_order(ev.route_events(batch.distinct()))
        routed = routed.persist()
        try:
            tables = apply_batch(routed, ledger, charges, accounts)
            publish_read_model(self.spark, tables, self.target, batch_id)
        finally:
            routed.unpersist()

    def table(self, name: str) -> DataFrame:
        batch = latest_batch(self.spark, self.target)
        return self.spark.read.parquet(committed_path(self.spark, self.target, batch, name))


LEDGER_TYPES = {f.name: f.dataType for f in schemas.LEDGER.fields}
LEDGER_TYPES["event_time"] = schemas.TS


def _schema(cols, types):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c, types[c], True) for c in cols])


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with null equal to null; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys]
    return left.join(renamed, same, how).drop(*[f"_right_{key}" for key in keys])


def apply_batch(routed: DataFrame, ledger: DataFrame, charges: DataFrame, accounts: DataFrame) -> dict:
    """The three tables after applying one batch of routed events to the current ones."""
    keys = ["bank_code", "bank_reference"]
    # Payments first: the first payment of a key the ledger lacks inserts a row.
    cand = projection.ledger_candidates(routed)
    known = ledger.select(*keys, F.col("is_double_settlement").alias("_was_flagged"), F.lit(True).alias("_known"))
    c = _join_keys(cand, known, keys, "left")
    pay, flag = F.col("_pay"), F.col("_flag")
    inserted = c.filter(F.col("_known").isNull())
    new_rows = inserted.select(
        F.coalesce(pay["event_id"], flag["event_id"]).alias("id"),
        F.coalesce(pay["charge_id"], flag["charge_id"]).alias("charge_id"), *keys,
        F.coalesce(pay["va_number"], flag["va_number"]).alias("va_number"),
        F.when(pay.isNotNull(), pay["amount"]).otherwise(flag["amount"]).alias("amount"),
        F.when(pay.isNotNull(), pay["payment_timestamp"]).otherwise(flag["event_time"]).alias("payment_timestamp"),
        F.col("_any_flag").alias("is_double_settlement"),
        F.when(pay.isNotNull(), pay["timestamp"]).otherwise(flag["timestamp"]).alias("created_at"),
        F.when(pay.isNotNull(), pay["event_time"]).otherwise(flag["event_time"]).alias("event_time"))
    # Then flags: flip known unflagged rows, keeping their fields.
    flips = c.filter(F.col("_known") & F.col("_any_flag") & ~F.col("_was_flagged")).select(
        *keys, F.lit(True).alias("_flip"))
    updated = (_join_keys(ledger, flips, keys, "left")
               .withColumn("is_double_settlement", F.col("is_double_settlement") | F.coalesce("_flip", F.lit(False)))
               .drop("_flip"))
    # The new ledger feeds the ledger table, the touched charges and the paid sums: compute it once.
    new_ledger = cut_lineage(updated.select(*LEDGER_STATE).unionByName(new_rows.select(*LEDGER_STATE)))
    touched = (new_rows.select("charge_id")
               .unionByName(_join_keys(ledger, flips, keys, "left_semi").select("charge_id")))

    created = ev.typed_events(routed, ev.CHARGE_CREATED)
    first_created = (created.groupBy("charge_id")
                     .agg(F.min(F.struct("order_key", "client_id", "charge_type", "total_amount",
                                         "description", "event_time")).alias("_c"))
                     .join(charges.select(F.col("id").alias("charge_id")), "charge_id", "left_anti"))
    new_charges = first_created.select(
        F.col("charge_id").alias("id"), F.col("_c.client_id").alias("client_id"),
        F.col("_c.charge_type").alias("charge_type"), F.col("_c.total_amount").alias("total_amount"),
        F.col("_c.description").alias("description"), F.col("_c.event_time").alias("created_at"))
    base = (charges.select("id", "client_id", "charge_type", "total_amount", "description", "created_at")
            .unionByName(new_charges))
    touched_ids = touched.unionByName(new_charges.select(F.col("id").alias("charge_id"))).distinct()
    paid = (new_ledger.filter(~F.col("is_double_settlement"))
            .join(touched_ids, "charge_id", "left_semi")
            .groupBy("charge_id").agg(F.sum("amount").alias("_paid"), F.max("created_at").alias("_last")))
    recomputed = (base.join(touched_ids.withColumnRenamed("charge_id", "id"), "id", "left_semi")
                  .join(paid.withColumnRenamed("charge_id", "id"), "id", "left")
                  .withColumn("paid_amount", F.coalesce("_paid", F.lit(0)).cast(MONEY))
                  .withColumn("updated_at", F.coalesce("_last", "created_at")))
    recomputed = projection.balance_columns(recomputed).select(*CHARGE_STATE)
    untouched = charges.join(touched_ids.withColumnRenamed("charge_id", "id"), "id", "left_anti").select(
        *CHARGE_STATE)
    new_charges_table = untouched.unionByName(recomputed)

    regs = ev.typed_events(routed, ev.SIBLING_VA_REGISTERED)
    first_regs = _join_keys(
        regs.groupBy("bank_code", "va_number")
        .agg(F.min(F.struct("order_key", "event_id", "charge_id", "event_time")).alias("_r")),
        accounts.select("bank_code", "va_number"), ["bank_code", "va_number"], "left_anti")
    new_accounts = first_regs.select(
        F.col("_r.event_id").alias("id"), F.col("_r.charge_id").alias("charge_id"), "bank_code", "va_number",
        F.lit("ACTIVE").alias("status"), F.col("_r.event_time").alias("created_at"),
        F.col("_r.event_time").alias("updated_at"))
    return {"charges": new_charges_table, "accounts": accounts.select(*ACCOUNT_STATE).unionByName(new_accounts),
            "ledger": new_ledger}
