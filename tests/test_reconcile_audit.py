"""Statement reconciliation, load-run audits, balance checks and latency profiles."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.operators import latency, reconcile

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
LEDGER = "id string, charge_id string, bank_code string, va_number string, bank_reference string, " \
         "amount decimal(19,2), payment_timestamp timestamp, is_double_settlement boolean, created_at timestamp"


def ledger(spark, rows):
    return spark.createDataFrame([(f"id{i}", c, b, "v", r, Decimal(a), T0, f, T0) for i, (c, b, r, a, f) in enumerate(rows)],
                                 LEDGER)


def statement(spark, name, lines, bank="BNI"):
    return [(name, bank, date(2026, 3, 2), i + 1, line) for i, line in enumerate(lines)]


def test_statement_counts(spark):
    led = ledger(spark, [("c", "BNI", "r1", "10.00", False)])
    rows = (statement(spark, "f1", ["va_number,bank_reference,amount,date", "v,r1,10.0", "v,r1,10.0", "v,r1,11",
                                    "v,r2,5", "v,r3", "v,r4,", ""])
            + statement(spark, "f2", ["header", "v,r1,abc"]) + statement(spark, "f3", ["header only"]))
    raw = spark.createDataFrame(rows + rows[:2], schemas.STATEMENT_LINES)
    result = {r.file_name: r for r in reconcile.reconcile_statements(raw, led).collect()}
    assert set(result) == {"f1", "f3"}
    f1 = result["f1"]
    assert (f1.total_records, f1.matched_records, f1.discrepancy_records) == (4, 2, 2)
    assert (result["f3"].total_records, result["f3"].matched_records) == (0, 0)
    failed = reconcile.failed_files(reconcile.statement_lines(raw)).collect()
    assert [(f.file_name, f.line) for f in failed] == [("f2", "v,r1,abc")]
    labels = sorted((r.line_no, r.result) for r in reconcile.reconcile_lines(reconcile.statement_lines(raw), led).collect())
    assert labels == [(2, "MATCHED"), (3, "MATCHED"), (4, "AMOUNT_DIFFERS"), (5, "MISSING")]
    by_day = reconcile.reconciliation_by_bank_date(raw, reconcile.reconcile_statements(raw, led)).first()
    assert (by_day.files, by_day.failed_files, by_day.total_records) == (2, 1, 4)


def test_statement_trims_control_characters(spark):
    led = ledger(spark, [("c", "BNI", "r1", "10.00", False)])
    raw = spark.createDataFrame(statement(spark, "f", ["h", "v,\tr1 , 10 ,d"]), schemas.STATEMENT_LINES)
    assert reconcile.reconcile_statements(raw, led).first().matched_records == 1


def _points(spark, rows):
    return spark.createDataFrame(rows, schemas.METRIC_POINTS)


def _pt(file, seconds, metric, value, **tags):
    return (file, "Point", metric, (T0 + timedelta(seconds=seconds), value, tags))


def test_exact_percentiles_and_stage_edges(spark):
    f = "loadtest-x.json.gz"
    rows = [_pt(f, s, "http_req_duration", v, status="200", group="") for s, v in
            [(0, 1.0), (1, 2.0), (2, 4.0), (3, 10.0), (15, 5.0), (95, 7.0)]]
    rows.append(_pt(f, -5, "http_req_duration", 99.0, status="200", group="::setup"))
    lat = latency.latency_points(_points(spark, rows))
    prof = {r.stage: r for r in latency.stage_latency_profile(lat).collect()}
    assert prof[1].requests == 4
    assert (prof[1].p50, prof[1].p95, prof[1].p99) == pytest.approx((3.0, 9.1, 9.82))
    assert (prof[2].requests, prof[3].requests, prof[4].requests) == (1, 0, 1)
    assert prof[3].p50 is None and prof[3].rate == 0.0
    approx = {r.stage: r for r in latency.stage_latency_profile_approx(lat).collect()}
    assert approx[1].p50 == 3.0 and approx[3].p99 is None
    summary = latency.run_summary(lat).first()
    assert summary.requests == 6 and summary.duration_s == 95.0 and summary.passed


def test_approximate_profile_rank_error_on_a_large_stage(spark):
    f = "loadtest-y.json.gz"
    rows = [_pt(f, (i % 1400) / 100.0, "http_req_duration", float((i * 7919) % 5003), status="200") for i in range(5000)]
    lat = latency.latency_points(_points(spark, rows))
    approx = {r.stage: r for r in latency.stage_latency_profile_approx(lat).collect()}
    values = sorted(r.duration_ms for r in lat.collect())
    n = len(values)

    def exact(p):
        k = (n - 1) * p
        lo, hi = int(k), min(int(k) + 1, n - 1)
        return values[lo] + (values[hi] - values[lo]) * (k - lo)

    for p, got in ((0.5, approx[1].p50), (0.95, approx[1].p95), (0.99, approx[1].p99)):
        assert exact(max(0.0, p - 0.01)) <= got <= exact(min(1.0, p + 0.01))
