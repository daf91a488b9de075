"""Settlement outcomes, balances and account retirement on hand-written histories."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import settlement
from tests.helpers import Scenario, callback, charge

C1 = "11111111-1111-1111-1111-111111111111"
C2 = "22222222-2222-2222-2222-222222222222"


def test_full_payment_is_accepted_and_settles(spark):
    s = Scenario(spark, [charge(1, C1, 2500000, [("BNI", "880001")])],
                 [callback(2, "BNI", "880001", "R1", 2500000)])
    row = s.rows()[0]
    assert row.outcome == "ACCEPTED" and row.settles and row.paid_after == Decimal("2500000.00")
    assert s.state()[C1].status == "PAID"


def test_replay_is_duplicate_with_the_same_event_id(spark):
    s = Scenario(spark, [charge(1, C1, 2500000, [("BNI", "880001")])],
                 [callback(2, "BNI", "880001", "R1", 1000000), callback(3, "BNI", "880001", "R1", 1000000)])
    first, second = s.rows()
    assert (first.outcome, second.outcome) == ("ACCEPTED", "DUPLICATE")
    assert first.event_id == second.event_id and second.charge_id == C1
    assert s.state()[C1].paid_amount == Decimal("1000000.00")


def test_unknown_account_is_rejected(spark):
    s = Scenario(spark, [charge(1, C1, 100, [("BNI", "880001")])], [callback(2, "BNI", "999999", "R1", 10)])
    assert s.outcomes() == ["REJECTED_INVALID_VA"] and s.rows()[0].charge_id is None


def test_payment_after_settlement_is_a_double_settlement(spark):
    s = Scenario(spark, [charge(1, C1, 500000, [("BNI", "880001")])],
                 [callback(2, "BNI", "880001", "R1", 500000), callback(3, "BNI", "880001", "R2", 500000)])
    assert s.outcomes() == ["ACCEPTED", "REJECTED_CHARGE_CLOSED"]
    flags = settlement.double_settlements(s.decisions, s.charges, s.applied).collect()
    assert [(f.bank_reference, f.closed_as, f.existing_bank_code) for f in flags] == [("R2", "PAID", "BNI")]


def test_invalid_requests(spark):
    s = Scenario(spark, [charge(1, C1, 100, [("BNI", "880001")])],
                 [callback(2, "", "880001", "R1", 10), callback(3, "BNI", "880001", "R2", -50000),
                  callback(4, "BNI", "880001", "R3", 10, ts=None), callback(5, "BNI", "880001", "R4", 10.005),
                  callback(6, " \t", "880001", "R5", 10)])
    assert s.outcomes() == ["REJECTED_INVALID_REQUEST"] * 5


def test_race_of_fifty_full_payments(spark):
    calls = [callback(10 + i, "BNI", "880001", f"R{i}", 1000000) for i in range(50)]
    s = Scenario(spark, [charge(1, C1, 1000000, [("BNI", "880001")])], calls)
    out = s.outcomes()
    assert out.count("ACCEPTED") == 1 and out.count("REJECTED_CHARGE_CLOSED") == 49
    st = s.state()[C1]
    assert st.paid_amount == Decimal("1000000.00") and st.status == "PAID"


def test_overshoot_and_open_charges(spark):
    s = Scenario(spark, [charge(1, C1, 100, [("BNI", "1")]), charge(2, C2, 100, [("BNI", "2")], "OPEN")],
                 [callback(3, "BNI", "1", "A", 60), callback(4, "BNI", "1", "B", 60), callback(5, "BNI", "1", "C", 10),
                  callback(6, "BNI", "2", "D", 80), callback(7, "BNI", "2", "E", 80)])
    assert s.outcomes() == ["ACCEPTED", "ACCEPTED", "REJECTED_CHARGE_CLOSED", "ACCEPTED", "ACCEPTED"]
    st = s.state()
    assert st[C1].paid_amount == Decimal("120.00") and st[C1].status == "PAID"
    assert st[C2].paid_amount == Decimal("160.00") and st[C2].status == "ACTIVE"


def test_retry_after_a_miss_and_retry_of_a_flag(spark):
    s = Scenario(spark, [charge(1, C1, 10, [("BNI", "1")])],
                 [callback(2, "BNI", "404", "X", 5), callback(3, "BNI", "1", "X", 10), callback(4, "BNI", "404", "X", 5),
                  callback(5, "BNI", "1", "Y", 10), callback(6, "BNI", "1", "Y", 10)])
    assert s.outcomes() == ["REJECTED_INVALID_VA", "ACCEPTED", "DUPLICATE", "REJECTED_CHARGE_CLOSED", "DUPLICATE"]
    claims = {(r.bank_code, r.bank_reference): r for r in settlement.idempotency_claims(s.decisions).collect()}
    assert claims[("BNI", "X")].earlier_rejections == 1 and claims[("BNI", "X")].duplicates == 1


def test_same_reference_at_two_banks_is_two_payments(spark):
    s = Scenario(spark, [charge(1, C1, 5000000, [("BNI", "1"), ("BRI", "2")])],
                 [callback(2, "BNI", "1", "R", 2000000), callback(3, "BRI", "2", "R", 3000000)])
    assert s.outcomes() == ["ACCEPTED", "ACCEPTED"]
    assert s.state()[C1].status == "PAID"


def test_alias_fallback_settles_and_retires_every_sibling(spark):
    s = Scenario(spark, [charge(1, C1, 100, [("BNI", "1"), ("BRI", "2")])],
                 [callback(2, "XYZ", "1", "R", 100)])
    row = s.rows()[0]
    assert row.outcome == "ACCEPTED" and row.match == "number"
    assert s.accounts() == {("BNI", "1"): "CANCELLED", ("BRI", "2"): "CANCELLED"}


def test_exact_settlement_marks_the_paying_account_paid(spark):
    s = Scenario(spark, [charge(1, C1, 100, [("BNI", "1"), ("BRI", "2")])],
                 [callback(2, "BRI", "2", "R0", 40), callback(3, "BNI", "1", "R", 60)])
    assert s.accounts() == {("BNI", "1"): "PAID", ("BRI", "2"): "CANCELLED"}


def test_reused_number_credits_the_latest_charge(spark):
    s = Scenario(spark, [charge(1, C1, 100, [("BNI", "7")]), charge(3, C2, 100, [("BNI", "7")])],
                 [callback(2, "BNI", "7", "A", 10), callback(4, "BNI", "7", "B", 10)])
    assert [r.charge_id for r in s.rows()] == [C1, C2]


def test_result_ignores_input_order_and_partitioning(spark):
    chs = [charge(1, C1, 100, [("BNI", "1")]), charge(2, C2, 50, [("BNI", "2")], "INSTALLMENT")]
    calls = [callback(10 + i, "BNI", str(1 + i % 2), f"R{i % 7}", 10 + i) for i in range(40)]
    base = Scenario(spark, chs, calls)
    shuffled = Scenario(spark, list(reversed(chs)), list(reversed(calls)) + calls[:5])
    cols = ["seq", "outcome", "charge_id", "paid_after", "settles"]
    a = base.decisions.select(*cols).collect()
    b = shuffled.decisions.repartition(7).select(*cols).collect()
    assert sorted(a) == sorted(b)


def test_at_most_one_settling_payment_per_charge(spark):
    calls = [callback(10 + i, "BNI", "1", f"R{i}", 30) for i in range(20)]
    s = Scenario(spark, [charge(1, C1, 100, [("BNI", "1")])], calls)
    assert s.decisions.filter(F.col("settles")).count() == 1
