"""Event-log projections: the charges, accounts and ledger reporting tables.

Inputs are routed events (see ``events.route_events``) with an ``order_key``
column giving log order: (timestamp, partition, offset) for the delivered log,
(source_seq, position) for an emitted one.  "First per key" is a min over
structs led by the order key, an aggregate with map-side combine, so a hot key
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.functions.money import MONEY
from ledgerflow.operators import events as ev
from ledgerflow.operators.quantiles import exact_quantiles


def with_log_order(log: DataFrame) -> DataFrame:
    """order_key for the delivered log: (timestamp, partition, offset)."""
    return log.withColumn("order_key", F.struct("timestamp", "partition", "offset"))


def with_emitted_order(log: DataFrame) -> DataFrame:
    """order_key for an emitted log: (source_seq, position)."""
    return log.withColumn("order_key", F.struct("source_seq", "position"))


def _first(cond: Column, *cols: str) -> Column:
    """The row fields of the first row (by order_key) satisfying ``cond``."""
    return F.min(F.when(cond, F.struct(F.col("order_key").alias("o"), *[F.col(c) for c in cols])))


LEDGER_FIELDS = ("event_id", "charge_id", "va_number", "amount", "payment_timestamp", "event_time",
                 "timestamp")


def ledger_candidates(routed: DataFrame) -> DataFrame:
    """Per (bank_code, bank_reference): the first payment, the first flag, and whether any flag exists."""
    pays = routed.filter(F.col("event_type").isin(ev.PAYMENT_RECEIVED, ev.DOUBLE_SETTLEMENT_DETECTED))
    is_pay = F.col("event_type") == ev.PAYMENT_RECEIVED
    is_flag = F.col("event_type") == ev.DOUBLE_SETTLEMENT_DETECTED
    return (pays.groupBy("bank_code", "bank_reference")
            .agg(_first(is_pay, *LEDGER_FIELDS).alias("_pay"),
                 _first(is_flag, *LEDGER_FIELDS).alias("_flag"),
                 F.max(is_flag).alias("_any_flag")))


def _ledger_row(cand: DataFrame) -> DataFrame:
    src = F.coalesce(F.col("_pay"), F.col("_flag"))
    pay_time = F.when(F.col("_pay").isNotNull(), F.col("_pay.payment_timestamp")).otherwise(
        F.col("_flag.event_time"))
    return cand.select(
        src["event_id"].alias("id"), src["charge_id"].alias("charge_id"), "bank_code",
        src["va_number"].alias("va_number"), "bank_reference", src["amount"].alias("amount"),
        pay_time.alias("payment_timestamp"), F.col("_any_flag").alias("is_double_settlement"),
        src["timestamp"].alias("created_at"), src["event_time"].alias("event_time"),
        src["o"].alias("order_key"), F.col("_pay").isNotNull().alias("has_payment"))


def rebuild_ledger(routed: DataFrame) -> DataFrame:
    """One row per (bank_code, bank_reference): the first payment's fields, else the first flag's;
    flagged when any flag exists.  Extra columns: event_time and order_key of the source event, and
    has_payment (false for a flag whose payment never came)."""
    return _ledger_row(ledger_candidates(routed))


def ledger_view(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", "charge_id", "bank_code", "va_number", "bank_reference", "amount",
                         "payment_timestamp", "is_double_settlement", "created_at")


def rebuild_accounts(routed: DataFrame) -> DataFrame:
    """First SiblingVaRegistered per (bank_code, va_number); status stays ACTIVE."""
    regs = ev.typed_events(routed, ev.SIBLING_VA_REGISTERED)
    first = (regs.groupBy("bank_code", "va_number")
             .agg(F.min(F.struct("order_key", "event_id", "charge_id", "event_time")).alias("_r")))
    return first.select(
        F.col("_r.event_id").alias("id"), F.col("_r.charge_id").alias("charge_id"), "bank_code",
        "va_number", F.lit("ACTIVE").alias("status"), F.col("_r.event_time").alias("created_at"),
        F.col("_r.event_time").alias("updated_at"))


def balance_columns(df: DataFrame) -> DataFrame:
    """remaining_amount and status from total_amount, paid_amount and charge_type.

    Without a total nobody can say what remains: the amount is null, and a payment makes the charge PARTIALLY_PAID.
    """
    total, paid = F.col("total_amount"), F.col("paid_amount")
    is_open = F.coalesce(F.col("charge_type") == "OPEN", F.lit(False))
    raw = (total - paid).cast(MONEY)
    remaining = (F.when(paid <= 0, raw).when(is_open, raw)
                 .when(raw < 0, F.lit(0).cast(MONEY)).otherwise(raw))
    status = (F.when(paid <= 0, F.lit("ACTIVE")).when(is_open, F.lit("PARTIALLY_PAID"))
              .when(remaining == 0, F.lit("FULLY_PAID")).otherwise(F.lit("PARTIALLY_PAID")))
    return df.withColumn("remaining_amount", remaining).withColumn("status", status)


def rebuild_charges(routed: DataFrame, ledger: DataFrame, apply_cancellations: bool = False) -> DataFrame:
    """One row per charge with a ChargeCreated event, balances net of double settlements.

    updated_at is the projection time of the last unflagged payment, else created_at.
    Cancellations are not projected by default (the reporting table has no
    cancelled state); ``apply_cancellations=True`` marks cancelled charges CANCELLED.
    """
    created = (ev.typed_events(routed, ev.CHARGE_CREATED).groupBy("charge_id")
               .agg(F.min(F.struct("order_key", "client_id", "charge_type", "total_amount",
                                   "description", "event_time")).alias("_c")))
    paid = (ledger.filter(~F.col("is_double_settlement")).groupBy("charge_id")
            .agg(F.sum("amount").alias("_paid"), F.max("created_at").alias("_last")))
    joined = created.join(paid, "charge_id", "left").select(
        F.col("charge_id").alias("id"), F.col("_c.client_id").alias("client_id"),
        F.col("_c.charge_type").alias("charge_type"), F.col("_c.total_amount").alias("total_amount"),
        F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY).alias("paid_amount"),
        F.col("_c.description").alias("description"), F.col("_c.event_time").alias("created_at"),
        F.coalesce(F.col("_last"), F.col("_c.event_time")).alias("updated_at"))
    out = balance_columns(joined)
    if apply_cancellations:
        cancelled = (ev.typed_events(routed, ev.CHARGE_CANCELLED).select(F.col("charge_id").alias("id"))
                     .distinct().withColumn("_cancelled", F.lit(True)))
        out = (out.join(cancelled, "id", "left")
               .withColumn("status", F.when(F.col("_cancelled"), F.lit("CANCELLED")).otherwise(F.col("status"))))
    return out.select(
        "id", "client_id", "charge_type", "total_amount", "paid_amount", "remaining_amount", "status",
        "description", "created_at", "updated_at")


def merge_flags_incremental(routed: DataFrame, cut: Column) -> tuple[DataFrame, DataFrame]:
    """Project the log in two batches split at record time ``cut``.

    Returns (ledger after batch 1, ledger after batch 2).  Batch 2 inserts only
    keys the ledger lacks; its flags flip known rows keeping their fields, so a
    key flagged in batch 1 keeps the flag's fields when its payment comes later.
    """
    first = rebuild_ledger(routed.filter(F.col("timestamp") < cut))
    second = rebuild_ledger(routed.filter(~(F.col("timestamp") < cut)))
    keys = ["bank_code", "bank_reference"]
    cols = ["id", "charge_id", "va_number", "amount", "payment_timestamp", "created_at", "event_time"]
    a = first.select(*keys, *[F.col(c).alias(f"a_{c}") for c in cols],
                     F.col("is_double_settlement").alias("a_flag"))
    b = second.select(*keys, *[F.col(c).alias(f"b_{c}") for c in cols],
                      F.col("is_double_settlement").alias("b_flag"))
    known = F.col("a_flag").isNotNull()
    b = b.select(*[F.col(k).alias(f"b_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    same_key = [F.col(k).eqNullSafe(F.col(f"b_{k}")) for k in keys]
    merged = a.join(b, same_key, "full_outer").select(
        *[F.when(known, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in cols[:2]],
        *[F.when(known, F.col(k)).otherwise(F.col(f"b_{k}")).alias(k) for k in keys],
        *[F.when(known, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in cols[2:]],
        (F.coalesce(F.col("a_flag"), F.lit(False)) | F.coalesce(F.col("b_flag"), F.lit(False)))
        .alias("is_double_settlement"),
        (known & ~F.col("a_flag") & F.coalesce(F.col("b_flag"), F.lit(False))).alias("flipped"))
    return first, merged


def retracted_by_late_flags(merged: DataFrame) -> DataFrame:
    """Per stored charge_id: rows flipped by a later batch's flags and their stored amounts."""
    return (merged.filter(F.col("flipped")).groupBy("charge_id")
            .agg(F.count(F.lit(1)).alias("rows_flipped"),
                 F.sum("amount").cast("decimal(19,2)").alias("retracted_amount")))


def late_flag_delays(routed: DataFrame) -> DataFrame:
    """Per key with a payment and a flag: record times of the first of each and the delay in ms."""
    cand = ledger_candidates(routed)
    pay_t, flag_t = F.col("_pay.timestamp"), F.col("_flag.timestamp")
    return (cand.filter(F.col("_pay").isNotNull() & F.col("_flag").isNotNull())
            .select("bank_code", "bank_reference", pay_t.alias("payment_time"), flag_t.alias("flag_time"),
                    F.expr("(unix_micros(_flag.timestamp) - unix_micros(_pay.timestamp)) div 1000")
                    .alias("delay_ms")))


def projection_lag(ledger: DataFrame) -> DataFrame:
    """Lag of the last projected payment: projection time minus event time, in ms.

    One row; null values before the first payment.
    """
    lag = F.expr("unix_millis(created_at) - unix_millis(event_time)")
    last = F.max_by(F.struct(F.col("id"), F.col("created_at"), lag.alias("lag_ms")),
                    F.struct("created_at", "order_key"))
    return ledger.where("has_payment").agg(last.alias("_l")).select(
        F.col("_l.id").alias("payment_id"), F.col("_l.created_at").alias("projected_at"),
        F.col("_l.lag_ms").alias("lag_ms"))


def projection_lag_profile(ledger: DataFrame, stored: DataFrame) -> DataFrame:
    """Per hour of the payments' event times: payments, those never stored, and the lag in ms.

    ``stored`` has one row (event_id, projected_at) per write to the reporting tables; the first one of
    an event counts. Payments without a readable event time are counted under a null hour.
    """
    first = stored.groupBy(F.col("event_id").alias("id")).agg(F.min("projected_at").alias("_stored_at"))
    lags = ledger.where("has_payment").join(first, "id", "left").select(
        F.date_trunc("hour", "event_time").alias("hour"), "_stored_at",
        F.expr("(unix_micros(_stored_at) - unix_micros(event_time)) div 1000").alias("_lag"))
    quantiles = exact_quantiles(lags, ["hour"], "_lag", [0.5, 0.95])
    return (lags.groupBy("hour").agg(F.count("*").alias("payments"), F.count_if(F.col("_stored_at").isNull()).alias("not_stored"),
                                     F.max("_lag").alias("max_ms"))
            .join(quantiles, "hour", "left")
            .select("hour", "payments", "not_stored", F.col("quantiles")[0].alias("p50_ms"),
                    F.col("quantiles")[1].alias("p95_ms"), "max_ms"))


def notification_outbox(routed: DataFrame) -> DataFrame:
    """One notification per PaymentReceived record (producer retries included)."""
    return ev.typed_events(routed, ev.PAYMENT_RECEIVED).select(
        "topic", "partition", "offset", "event_id", "charge_id", "bank_code", "bank_reference", "amount")
