"""Event-log routing and projections: ledger, charges, accounts, late flags and replays."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import events as ev
from ledgerflow.operators import projection

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
CID = "3f1c2a44-5b6d-4e7f-8a9b-0c1d2e3f4a5b"
CID2 = "7a8b9c0d-1e2f-4a3b-8c4d-5e6f7a8b9c0d"


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def rec(offset, value, topic="payment-events", minutes=None, partition=0):
    ts = T0 + timedelta(minutes=offset if minutes is None else minutes)
    return (topic, partition, offset, CID, value if value is None or isinstance(value, str) else json.dumps(value), ts)


def created(n, total, cid=CID, ctype="CLOSED"):
    return {"eventId": uid(n), "chargeId": cid, "timestamp": "2026-03-02T00:00:00Z", "clientId": "client",
            "chargeType": ctype, "totalAmount": total, "description": "d"}


def paid(n, ref, amount, bank="BNI", cid=CID):
    return {"eventId": uid(n), "chargeId": cid, "timestamp": "2026-03-02T01:00:00Z", "bankCode": bank,
            "vaNumber": "1", "bankReference": ref, "externalCorrelationId": ref, "amount": amount,
            "paymentTimestamp": "2026-03-02T00:59:00Z"}


def flag(n, ref, amount, bank="BNI", cid=CID):
    return {"eventId": uid(n), "chargeId": cid, "timestamp": "2026-03-02T02:00:00Z", "bankCode": bank,
            "vaNumber": "1", "bankReference": ref, "amount": amount, "existingBankCode": bank}


def routed_of(spark, records):
    log = spark.createDataFrame(records, schemas.EVENT_LOG)
    return projection.with_log_order(ev.route_events(log))


def tables(spark, records):
    routed = routed_of(spark, records)
    ledger = projection.rebuild_ledger(routed)
    return ledger, projection.rebuild_charges(routed, ledger)


def test_routing_and_quarantine(spark):
    records = [rec(0, created(1, 100), "charge-events"),
               rec(1, {"eventId": uid(2), "chargeId": CID, "timestamp": "t", "bankCode": "B", "vaNumber": None},
                   "va-events"),
               rec(2, paid(3, "R", 10)), rec(3, flag(4, "R", 10)),
               rec(4, {"eventId": uid(5), "chargeId": CID, "timestamp": "t", "reason": "x"}, "charge-events"),
               rec(5, None), rec(6, "{trunc"), rec(7, "[1]"), rec(8, {"eventId": uid(9), "chargeId": CID}),
               rec(9, {**paid(10, "R2", 1), "chargeId": "not-a-uuid"})]
    got = {r.offset: (r.event_type, r.quarantine_reason) for r in routed_of(spark, records).collect()}
    assert got == {0: ("ChargeCreated", None), 1: ("SiblingVaRegistered", None), 2: ("PaymentReceived", None),
                   3: ("DoubleSettlementDetected", None), 4: ("ChargeCancelled", None), 5: (None, "null_value"),
                   6: (None, "bad_json"), 7: (None, "bad_json"), 8: (None, "unknown_shape"), 9: (None, "bad_uuid")}


def test_late_flag_retracts_the_payment(spark):
    ledger, charges = tables(spark, [rec(0, created(1, 3200000), "charge-events"), rec(1, paid(2, "R", 3200000)),
                                     rec(2, flag(3, "R", 3200000))])
    row = ledger.first()
    assert row.is_double_settlement and row.id == uid(2) and ledger.count() == 1
    c = charges.first()
    assert c.paid_amount == Decimal("0.00") and c.status == "ACTIVE"


def test_lone_flag_inserts_a_flagged_row(spark):
    ledger, charges = tables(spark, [rec(0, created(1, 450000), "charge-events"), rec(1, flag(2, "R", 450000))])
    row = ledger.first()
    assert row.is_double_settlement and row.payment_timestamp == datetime(2026, 3, 2, 2, 0)
    assert charges.first().paid_amount == Decimal("0.00")


def test_two_banks_and_a_replay_fill_the_charge(spark):
    ledger, charges = tables(spark, [rec(0, created(1, 5000000), "charge-events"), rec(1, paid(2, "R", 2000000)),
                                     rec(2, paid(5, "R", 2000000)), rec(3, paid(3, "R", 3000000, bank="BRI"))])
    assert ledger.count() == 2
    c = charges.first()
    assert (c.remaining_amount, c.status) == (Decimal("0.00"), "FULLY_PAID")


def test_open_charge_projection_goes_negative(spark):
    _, charges = tables(spark, [rec(0, created(1, 100, ctype="OPEN"), "charge-events"), rec(1, paid(2, "A", 80)),
                                rec(2, paid(3, "B", 80))])
    c = charges.first()
    assert (c.paid_amount, c.remaining_amount, c.status) == (Decimal("160.00"), Decimal("-60.00"), "PARTIALLY_PAID")


def test_replaying_the_log_twice_changes_nothing(spark):
    records = [rec(0, created(1, 100), "charge-events"), rec(1, paid(2, "A", 60)), rec(2, paid(3, "B", 60)),
               rec(3, flag(4, "B", 60))]
    once_l, once_c = tables(spark, records)
    again = records + [(t, p, o + 100, k, v, ts + timedelta(days=1)) for (t, p, o, k, v, ts) in records]
    twice_l, twice_c = tables(spark, again + records)
    cols = ["id", "charge_id", "bank_code", "bank_reference", "amount", "is_double_settlement"]
    assert sorted(once_l.select(*cols).collect()) == sorted(twice_l.select(*cols).collect())
    assert once_c.select("paid_amount", "status").collect() == twice_c.select("paid_amount", "status").collect()


def test_flags_across_two_batches(spark):
    records = [rec(0, created(1, 1000), "charge-events"),
               rec(1, paid(2, "A", 100), minutes=10), rec(2, flag(3, "B", 50), minutes=20),
               rec(3, flag(4, "A", 100), minutes=3000), rec(4, paid(5, "B", 50), minutes=3100)]
    routed = routed_of(spark, records)
    cut = F.lit(T0 + timedelta(days=1))
    _, merged = projection.merge_flags_incremental(routed, cut)
    rows = {r.bank_reference: r for r in merged.collect()}
    assert rows["A"].is_double_settlement and rows["A"].id == uid(2)
    assert rows["B"].id == uid(3) and rows["B"].is_double_settlement
    retracted = projection.retracted_by_late_flags(merged).collect()
    assert [(r.charge_id, r.rows_flipped, r.retracted_amount) for r in retracted] == [(CID, 1, Decimal("100.00"))]
    delays = {r.bank_reference: r.delay_ms for r in projection.late_flag_delays(routed).collect()}
    assert delays == {"A": 2990 * 60000, "B": -3080 * 60000}


def test_accounts_first_registration_wins(spark):
    def reg(n, cid, minutes):
        return rec(n, {"eventId": uid(n), "chargeId": cid, "timestamp": "2026-03-02T00:00:00Z", "bankCode": "BNI",
                       "vaNumber": "7"}, "va-events", minutes=minutes)
    accounts = projection.rebuild_accounts(routed_of(spark, [reg(2, CID2, 5), reg(1, CID, 1)])).collect()
    assert [(a.charge_id, a.status) for a in accounts] == [(CID, "ACTIVE")]


def test_read_model_publish_is_all_or_nothing_and_repeat_safe(spark):
    from ledgerflow.session import new_output_path
    from ledgerflow.sinks.read_model import latest_batch, publish_read_model, read_model_table
    records = [rec(0, created(1, 100), "charge-events"), rec(1, paid(2, "A", 60))]
    routed = routed_of(spark, records)
    ledger = projection.rebuild_ledger(routed)
    tables = {"charges": projection.rebuild_charges(routed, ledger), "accounts": projection.rebuild_accounts(routed),
              "ledger": projection.ledger_view(ledger)}
    target = new_output_path(spark, "model")
    assert latest_batch(spark, target) is None
    first = sorted(publish_read_model(spark, tables, target, 1).collect())
    again = sorted(publish_read_model(spark, {k: v.limit(0) for k, v in tables.items()}, target, 1).collect())
    assert first == again and dict((r.table_name, r.row_count) for r in first) == {"charges": 1, "accounts": 0,
                                                                                   "ledger": 1}
    assert latest_batch(spark, target) == 1 and read_model_table(spark, target, "ledger").count() == 1


def test_cancellations_project_only_when_asked(spark):
    records = [rec(0, created(1, 100), "charge-events"),
               rec(1, {"eventId": uid(2), "chargeId": CID, "timestamp": "2026-03-02T03:00:00Z", "reason": "x"},
                   "charge-events")]
    routed = routed_of(spark, records)
    ledger = projection.rebuild_ledger(routed)
    assert projection.rebuild_charges(routed, ledger).first().status == "ACTIVE"
    assert projection.rebuild_charges(routed, ledger, apply_cancellations=True).first().status == "CANCELLED"


def test_balance_without_a_total_stays_open(spark):
    charges = spark.createDataFrame([("CLOSED", None, 5), ("CLOSED", None, 0), ("OPEN", None, 5), ("CLOSED", 5, 7), ("CLOSED", 9, 7)],
                                    "charge_type string, total_amount int, paid_amount int")
    got = [(r.remaining_amount, r.status) for r in projection.balance_columns(charges).collect()]
    assert got == [(None, "PARTIALLY_PAID"), (None, "ACTIVE"), (None, "PARTIALLY_PAID"), (0, "FULLY_PAID"), (2, "PARTIALLY_PAID")]
