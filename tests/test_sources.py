"""Readers of raw statement files and load-test exports."""

from __future__ import annotations

import gzip
import json
import os
import re
import tempfile
from decimal import Decimal

import pytest

from ledgerflow.plans.import_jobs import import_charge_files
from ledgerflow.sources.charge_files import read_charge_files
from ledgerflow.sources.metrics import read_metric_exports
from ledgerflow.sources.statements import read_statement_files
from ledgerflow.streaming.reconcile_stream import ReconcileStream


def test_statement_files_become_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "eod_BNI_20260318_00000.csv"), "w") as fh:
        fh.write("va_number,bank_reference,amount,date\nv,r1,10.00,2026-03-18\n\nv,r2,5\n")
    rows = read_statement_files(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "va_number,bank_reference,amount,date"),
                                                   (2, "v,r1,10.00,2026-03-18"), (3, ""), (4, "v,r2,5")]
    assert rows[0].bank_code == "BNI" and str(rows[0].settlement_date) == "2026-03-18"


def test_metric_exports_lenient_and_strict(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = {"type": "Point", "metric": "http_req_duration",
            "data": {"time": "2026-03-20T16:00:02.773481Z", "value": 3.3, "tags": {"status": "200"}}}
    with gzip.open(os.path.join(folder, "loadtest-lt9.json.gz"), "wt") as fh:
        fh.write(json.dumps(good) + "\n" + "{broken line\n" + json.dumps({"type": "Metric", "metric": "x"}) + "\n")
    rows = read_metric_exports(spark, folder).collect()
    assert len(rows) == 2 and rows[0].export_file == "loadtest-lt9.json.gz"
    assert rows[0].data.value == 3.3
    with pytest.raises(Exception, match="FAILED_READ_FILE|Malformed"):
        read_metric_exports(spark, folder, strict=True).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_lines_are_numbered_over_the_parts_of_a_split_file(spark, line_end):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = {f"eod_B{n}_20260318_0.csv": [f"v,r{i},{i}.00" * (i % 4) for i in range(400 * n)] for n in (1, 2)}
    for name, rows in lines.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(line_end.join(rows) + line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_statement_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(
        (name, i, line) for name, rows in lines.items() for i, line in enumerate(rows, 1))


def test_landed_files_are_taken_in_once_and_failures_name_their_line(spark):
    root, landing = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    ledger = spark.createDataFrame([("014", "r1", Decimal("5.00"))], "bank_code string, bank_reference string, amount decimal(19,2)")

    def land(name: str, text: str) -> None:
        folder = os.path.join(landing, "bank_code=014", "settlement_date=2026-03-18", f"file_name={name}")
        os.makedirs(folder)
        with open(os.path.join(folder, "statement.csv"), "w") as fh:
            fh.write(text)

    land("good", "header\n\nv,r1,5.0,x\nv,r2,5\n")
    ReconcileStream(spark, root, ledger).take_in(landing)
    land("bad", "header\nv,r1,5\nv,r1,five\nv,r1,six\n")
    stream = ReconcileStream(spark, root, ledger)  # as after a restart
    stream.take_in(landing)
    stream.take_in(landing)
    assert sorted(tuple(r) for r in stream.files().drop("settlement_date").collect()) == [
        ("bad", "014", "FAILED", None, None, None, 3, "v,r1,five"), ("good", "014", "RECONCILED", 2, 1, 1, None, None)]


def test_charge_files_register_what_is_readable(spark):
    """Damaged files and elements are made up for this test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def request(charge, amount=10.5, **more):
        return {"chargeId": charge, "clientId": "c", "chargeType": "OPEN", "totalAmount": amount,
                "siblingVas": [{"bankCode": "014", "vaNumber": "0012"}, "odd"], **more}

    good = json.dumps([request("a", description="two\nlines"), "x", None, request("b", 0), request("a", 7), [request("c")]], indent=2)
    for name, text in {"1.json": good, "2-cut.json": good[:-40], "3-twice.json": "[]" + good, "4-object.json": json.dumps(request("d")),
                       "5-empty.json": "[]", "6-blank.json": "\n", "7.json": json.dumps([request("a"), request("e", 0.1)])}.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = {(r.file_name, r.position): (r.charge_id, r.status, r.reasons) for r in import_charge_files(spark, folder).collect()}
    unreadable = (None, "UNREADABLE", [])
    assert got == {
        ("1.json", 1): ("a", "REGISTERED", []), ("1.json", 2): unreadable, ("1.json", 3): unreadable,
        ("1.json", 4): ("b", "REJECTED", ["total_amount"]), ("1.json", 5): ("a", "REPEATED", []), ("1.json", 6): unreadable,
        ("2-cut.json", 0): unreadable, ("3-twice.json", 0): unreadable, ("4-object.json", 0): unreadable, ("6-blank.json", 0): unreadable,
        ("7.json", 1): ("a", "REPEATED", []), ("7.json", 2): ("e", "REGISTERED", [])}
    first = read_charge_files(spark, folder).where("charge_id = 'a'").orderBy("seq").first()
    assert (first.description, first.total_amount, first.sibling_vas[0].va_number) == ("two\nlines", Decimal("10.50"), "0012")


def test_elements_of_a_charge_file_do_not_carry_its_array_along(spark):
    """A row per element that held the whole array would grow with the square of the file; the requests are made up."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "many.json"), "w") as fh:
        json.dump([{"chargeId": str(i)} for i in range(3)], fh)
    rows = read_charge_files(spark, folder)
    assert [r.charge_id for r in rows.orderBy("seq").collect()] == ["0", "1", "2"]
    # The plan lists the columns that end where the array is taken apart.
    assert re.search(r"Generate posexplode\(entries#\d+\), \[\d+\]", rows._jdf.queryExecution().optimizedPlan().toString())
