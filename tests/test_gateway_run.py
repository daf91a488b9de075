"""The whole gateway in one run, live settlement, the day's discrepancies, and audits that must find faults."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from ledgerflow import schemas
from ledgerflow.operators import reconcile


def _lines(*rows, name="f1", bank="BNI", day=date(2026, 3, 2)):
    return [(name, bank, day, i, line) for i, line in enumerate(("va,ref,amount,date", *rows), 1)]


def test_day_discrepancies_name_the_first_reason(spark):
    raw = spark.createDataFrame(
        _lines("v, ok ,10.0", "v,gone,5", "v,gone,5", "v,low,9.99", "v,twice,7", "v,twice,7.00", "v,tiny,10.0000000000000000001")
        + _lines("v,unread,x", name="f2", day=date(2026, 3, 3)), schemas.STATEMENT_LINES)
    evening, night = datetime(2026, 3, 2, 16, 59), datetime(2026, 3, 2, 17, 0)
    ledger = spark.createDataFrame(
        [(ref, "c", "BNI", "v", ref, Decimal(amount), paid, False, paid) for ref, amount, paid in (
            ("ok", "10", evening), ("low", "10", evening), ("twice", "7", evening), ("tiny", "10", evening), ("silent", "3", evening),
            ("next-day", "3", night), ("unread", "3", night))], schemas.LEDGER)
    found = {r.bank_reference: (r.reason, r.lines, r.listed_amount, r.ledger_amount) for r in reconcile.day_discrepancies(raw, ledger).collect()}
    assert found == {
        "gone": ("UNMATCHED_CREDIT", 2, 10, None), "low": ("AMOUNT_MISMATCH", 1, Decimal("9.99"), 10),
        "twice": ("DUPLICATE_PAYMENT", 2, 14, 7), "tiny": ("AMOUNT_MISMATCH", 1, 10, 10), "silent": ("UNREPORTED", 0, 0, 3)}
