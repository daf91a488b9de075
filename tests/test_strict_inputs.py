"""Damaged and unusual input rows; all of them are made up for these tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.functions import is_json, is_json_object, is_uuid
from ledgerflow.operators import ingest, reconcile
from tests.helpers import at, callback


@pytest.mark.parametrize("text, value, single_object", [
    ('{"a":1}', True, True), ('{"a":1} ', True, True), ('{"a":1,"a":2}', True, True), ("{}", True, True), ("[1]", True, False),
    ('{"a":1} tail', False, False), ('{"a":1}{"b":2}', False, False), ('{"a":1},{"b":2}', False, False), ('{"a":1}]', False, False),
    ('{"a":1', False, False), ("", False, False), (None, False, False)])
def test_json_is_one_whole_value(spark, text, value, single_object):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json(df.t), is_json_object(df.t)).first() == (value, single_object)


@pytest.mark.parametrize("amount, time, expected", [
    ("1000.00", "2026-03-02T01:00:00Z", Decimal("1000.00")), ("1,000.00", "2026-03-02T01:00:00Z", None),
    ("10.0000000000000000001", "2026-03-02T01:00:00Z", None), ("10.00000000000000000001e0", "2026-03-02T01:00:00Z", None),
    ("1000000000000000000001e-20", "2026-03-02T01:00:00Z", None), ("1.05e1", "2026-03-02T01:00:00Z", Decimal("10.50")),
    ("1050e-2", "2026-03-02T01:00:00Z", Decimal("10.50")), ("100000e-4", "2026-03-02T01:00:00Z", Decimal("10.00")), ("10.000", "2026-03-02T01:00Z", Decimal("10.00")),
    (25, "2026-03-02T01:00+07:00", Decimal("25.00"))])
def test_amounts_are_exact_and_seconds_optional(spark, amount, time, expected):
    raw = spark.createDataFrame([callback(1, "ARDA", "1", "r", amount, time)], schemas.CALLBACKS)
    row = ingest.normalize_callbacks(raw).first()
    assert (row.amount, row.invalid) == (expected, expected is None) and row.payment_timestamp is not None


def test_statement_line_that_ends_in_a_carriage_return_keeps_its_last_field(spark):
    rows = [("f", "ARDA", at(1).date(), 1, "header"), ("f", "ARDA", at(1).date(), 2, "v,r1,,\r"), ("f", "ARDA", at(1).date(), 3, "v,r2,10.0000000000000000001")]
    lines = reconcile.statement_lines(spark.createDataFrame(rows, schemas.STATEMENT_LINES)).orderBy("line_no").collect()
    assert [(r.line_no, r.bad_amount, r.amount) for r in lines] == [(2, True, None), (3, False, None)]


def test_a_line_break_at_the_end_is_no_part_of_an_id_or_a_time(spark):
    ids = spark.createDataFrame([("4f6b2c9e-1d3a-4e8b-9c2f-000000000001" + end,) for end in ("", "\n")], "t string")
    assert [r[0] for r in ids.select(is_uuid(ids.t)).collect()] == [True, False]
    raw = spark.createDataFrame([callback(1, "ARDA", "1", "r", 5, "2026-03-02T01:00:00Z\n")], schemas.CALLBACKS)
    assert ingest.normalize_callbacks(raw).first().invalid
