"""The gateway's event log: emitting events from decisions, and routing untagged events.

Events carry no type tag; a reader recognises them by which keys they hold.
Emitted JSON therefore keeps null fields (a key with a null value still counts as
present) and microsecond timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from ledgerflow.functions.ids import stable_uuid
from ledgerflow.functions.money import PARSE_DECIMAL, MONEY
from ledgerflow.functions.text import is_blank, is_uuid
from ledgerflow.operators.ingest import parse_iso_instant, parse_text_object

CHARGE_TOPIC = "charge-events"
VA_TOPIC = "va-events"
PAYMENT_TOPIC = "payment-events"
TOPICS = (CHARGE_TOPIC, VA_TOPIC, PAYMENT_TOPIC)

CHARGE_CREATED = "ChargeCreated"
CHARGE_CANCELLED = "ChargeCancelled"
SIBLING_VA_REGISTERED = "SiblingVaRegistered"
PAYMENT_RECEIVED = "PaymentReceived"
DOUBLE_SETTLEMENT_DETECTED = "DoubleSettlementDetected"

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

EVENT_FIELDS = T.StructType([
    T.StructField("eventId", T.StringType()), T.StructField("chargeId", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("clientId", T.StringType()),
    T.StructField("chargeType", T.StringType()), T.StructField("totalAmount", PARSE_DECIMAL),
    T.StructField("description", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("bankCode", T.StringType()), T.StructField("vaNumber", T.StringType()),
    T.StructField("bankReference", T.StringType()),
    T.StructField("externalCorrelationId", T.StringType()), T.StructField("amount", PARSE_DECIMAL),
    T.StructField("paymentTimestamp", T.StringType()), T.StructField("existingBankCode", T.StringType()),
])


def _event(event_type: str, topic: str, source_seq: Column, position: Column, charge_id: Column,
           event_id: Column, timestamp: Column, fields: list[Column]) -> list[Column]:
    value = F.to_json(F.struct(event_id.alias("eventId"), charge_id.alias("chargeId"),
                               timestamp.alias("timestamp"), *fields), JSON_OPTIONS)
    return [F.lit(event_type).alias("event_type"), source_seq.alias("source_seq"),
            position.cast("int").alias("position"), F.lit(topic).alias("topic"),
            charge_id.alias("key"), value.alias("value"), timestamp.alias("timestamp")]


def _default_id(event_type: str, seq: Column, position: Column, charge_id: Column) -> Column:
    return stable_uuid(F.lit(event_type), seq, position, charge_id)


def emit_events(charges: DataFrame, cancellations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Event log rows (event_type, source_seq, position, topic, key, value, timestamp).

    ChargeCreated per registered charge and SiblingVaRegistered per usable
    sibling entry (position = list index) at the request seq; ChargeCancelled per
    cancellation command, even for unknown charges; PaymentReceived per ACCEPTED
    and DoubleSettlementDetected per REJECTED_CHARGE_CLOSED decision.
    """
    seq, cid, ts, zero = F.col("seq"), F.col("charge_id"), F.col("received_at"), F.lit(0)
    created = charges.select(*_event(
        CHARGE_CREATED, CHARGE_TOPIC, seq, zero, cid, _default_id(CHARGE_CREATED, seq, zero, cid), ts,
        [F.col("client_id").alias("clientId"), F.col("charge_type").alias("chargeType"),
         F.col("total_amount").alias("totalAmount"), F.col("description")]))
    entries = (charges.select("seq", "charge_id", "received_at",
                              F.posexplode("sibling_vas").alias("pos", "va"))
               .filter(~is_blank(F.col("va.bank_code")) & ~is_blank(F.col("va.va_number"))))
    pos = F.col("pos")
    registered = entries.select(*_event(
        SIBLING_VA_REGISTERED, VA_TOPIC, seq, pos, cid, _default_id(SIBLING_VA_REGISTERED, seq, pos, cid),
        ts, [F.col("va.bank_code").alias("bankCode"), F.col("va.va_number").alias("vaNumber")]))
    cancelled = (cancellations.select("seq", "received_at", "charge_id", "reason").distinct().select(*_event(
        CHARGE_CANCELLED, CHARGE_TOPIC, seq, zero, cid, _default_id(CHARGE_CANCELLED, seq, zero, cid), ts,
        [F.col("reason")])))
    paid = decisions.filter(F.col("outcome") == "ACCEPTED").select(*_event(
        PAYMENT_RECEIVED, PAYMENT_TOPIC, seq, zero, cid, F.col("event_id"), ts,
        [F.col("bank_code").alias("bankCode"), F.col("va_number").alias("vaNumber"),
         F.col("bank_reference").alias("bankReference"),
         F.col("bank_reference").alias("externalCorrelationId"), F.col("amount"),
         F.col("payment_timestamp").alias("paymentTimestamp")]))
    flagged = decisions.filter(F.col("outcome") == "REJECTED_CHARGE_CLOSED").select(*_event(
        DOUBLE_SETTLEMENT_DETECTED, PAYMENT_TOPIC, seq, zero, cid, F.col("event_id"), ts,
        [F.col("bank_code").alias("bankCode"), F.col("va_number").alias("vaNumber"),
         F.col("bank_reference").alias("bankReference"), F.col("amount"),
         F.col("bank_code").alias("existingBankCode")]))
    return (created.unionByName(registered).unionByName(cancelled)
            .unionByName(paid).unionByName(flagged))


def route_events(log: DataFrame) -> DataFrame:
    """Recognise each record by key presence; quarantine unusable ones.

    Keeps the log's columns and adds event_type, event_id, charge_id,
    quarantine_reason and the typed fields: event_time, client_id, charge_type,
    total_amount, description, reason, bank_code, va_number, bank_reference,
    amount, payment_timestamp, existing_bank_code.
    """
    keys = F.json_object_keys(F.col("value"))

    def has(name):
        return F.array_contains(F.col("_keys"), name)

    shape = (F.when(has("clientId") & has("totalAmount"), F.lit(CHARGE_CREATED))
             .when(has("bankCode") & has("vaNumber") & ~has("bankReference"), F.lit(SIBLING_VA_REGISTERED))
             .when(has("bankReference") & ~has("existingBankCode"), F.lit(PAYMENT_RECEIVED))
             .when(has("existingBankCode"), F.lit(DOUBLE_SETTLEMENT_DETECTED))
             .when(has("reason"), F.lit(CHARGE_CANCELLED)))
    j = F.col("_j")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("_keys").isNull(), F.lit("bad_json"))
              .when(F.col("_shape").isNull(), F.lit("unknown_shape"))
              .when(~is_uuid(j["eventId"]) | ~is_uuid(j["chargeId"]), F.lit("bad_uuid")))
    _, ok = parse_text_object(F.col("value"), T.StructType([T.StructField("eventId", T.StringType())]))
    routed = (log.withColumn("_j", F.from_json(F.col("value"), EVENT_FIELDS))
              .withColumn("_keys", F.when(ok, keys))
              .withColumn("_shape", shape)
              .withColumn("quarantine_reason", reason))
    ok_json = F.col("_keys").isNotNull()
    return (routed
            .withColumn("event_type", F.when(F.col("quarantine_reason").isNull(), F.col("_shape")))
            .withColumn("event_id", F.when(ok_json, j["eventId"]))
            .withColumn("charge_id", F.when(ok_json, j["chargeId"]))
            .withColumn("event_time", parse_iso_instant(j["timestamp"]))
            .withColumn("client_id", j["clientId"])
            .withColumn("charge_type", j["chargeType"])
            .withColumn("total_amount", _exact(j["totalAmount"]))
            .withColumn("description", j["description"])
            .withColumn("reason", j["reason"])
            .withColumn("bank_code", j["bankCode"])
            .withColumn("va_number", j["vaNumber"])
            .withColumn("bank_reference", j["bankReference"])
            .withColumn("amount", _exact(j["amount"]))
            .withColumn("payment_timestamp", parse_iso_instant(j["paymentTimestamp"]))
            .withColumn("existing_bank_code", j["existingBankCode"])
            .drop("_keys", "_j", "_shape"))


def _exact(col: Column) -> Column:
    as_money = col.try_cast(MONEY)
    return F.when(as_money == col, as_money)


def typed_events(routed: DataFrame, event_type: str) -> DataFrame:
    return routed.filter(F.col("event_type") == event_type)


def quarantine(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("quarantine_reason").isNotNull())
