"""Feed conformance: callbacks, inquiries, charge requests and the signed dialect."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.operators import ingest
from tests.helpers import at, charge

SECRET = "test-secret"  # made up for the test


def _callbacks(spark, bodies):
    return spark.createDataFrame([(i, at(i), "h2h", b) for i, b in enumerate(bodies)], schemas.CALLBACKS)


def test_callback_dialects_and_validation(spark):
    bodies = [
        json.dumps({"bankCode": "BNI", "vaNumber": "1", "bankReference": "R", "amount": 10,
                    "paymentTimestamp": "2026-03-02T08:00:00+07:00"}),
        json.dumps({"bank_code": "BNI", "va_number": "1", "bank_reference": "R", "paid_amount": "12.50",
                    "payment_timestamp": "2026-03-02T01:00:00Z"}),
        json.dumps({"kodeBank": "BNI", "virtualAccountNo": "1", "referenceNo": "R", "paidAmount": 7,
                    "paymentTimestamp": "2026-03-02T01:00:00Z", "partnerReferenceNo": "x"}),
        '{"bankCode":"BNI","vaNumber":"1","bankRef',                      # truncated
        json.dumps({"bankCode": "BNI", "vaNumber": "1", "bankReference": "R", "amount": 1.005,
                    "paymentTimestamp": "2026-03-02T01:00:00Z"}),           # three decimals
        json.dumps({"bankCode": "BNI", "vaNumber": "1", "bankReference": "R", "amount": 1e20,
                    "paymentTimestamp": "2026-03-02T01:00:00Z"}),           # too large
        json.dumps({"bankCode": "BNI", "vaNumber": "1", "bankReference": "R", "amount": 5,
                    "paymentTimestamp": "2026-03-02T01:00:00"}),            # no zone
        json.dumps({"bankCode": " ", "vaNumber": "1", "bankReference": "R", "amount": 5,
                    "paymentTimestamp": "2026-03-02T01:00:00Z"}),           # blank bank
        json.dumps({"bankCode": None, "bank_code": "BRI", "vaNumber": "1", "bankReference": "R", "amount": 5,
                    "paymentTimestamp": "2026-03-02T01:00:00Z"}),           # first non-null alias
        "[1, 2]",
    ]
    rows = {r.seq: r for r in ingest.normalize_callbacks(_callbacks(spark, bodies)).collect()}
    assert not rows[0].invalid and rows[0].payment_timestamp == datetime(2026, 3, 2, 1, 0)
    assert rows[1].amount == Decimal("12.50") and not rows[1].invalid
    assert rows[2].bank_code == "BNI" and rows[2].amount == Decimal("7.00") and not rows[2].invalid
    assert all(rows[i].invalid for i in (3, 4, 5, 6, 7, 9))
    assert rows[4].amount is None and rows[5].amount is None and rows[6].payment_timestamp is None
    assert rows[7].bank_code == " "
    assert rows[8].bank_code == "BRI" and not rows[8].invalid


def test_copies_of_a_delivery_collapse(spark):
    body = json.dumps({"bankCode": "BNI", "vaNumber": "1", "bankReference": "R", "amount": 5,
                       "paymentTimestamp": "2026-03-02T01:00:00Z"})
    df = spark.createDataFrame([(1, at(1), "h2h", body)] * 3, schemas.CALLBACKS)
    assert ingest.normalize_callbacks(df).count() == 1


def test_inquiry_dialects(spark):
    bodies = [json.dumps({"bankCode": "BNI", "vaNumber": "1"}),
              json.dumps({"partnerServiceId": "     BNI", "virtualAccountNo": "2", "inquiryRequestId": "q"}),
              json.dumps({"kodeBank": "BSI", "nomorPembayaran": "3"}),
              json.dumps({"bankCode": "", "vaNumber": "1"}), json.dumps({"bankCode": "BNI", "vaNumber": "\t"}),
              "{not json"]
    df = spark.createDataFrame([(i, at(i), b) for i, b in enumerate(bodies)], schemas.INQUIRIES)
    rows = {r.seq: r for r in ingest.normalize_inquiries(df).collect()}
    assert (rows[1].bank_code, rows[1].va_number) == ("     BNI", "2") and not rows[1].invalid
    assert (rows[2].bank_code, rows[2].va_number) == ("BSI", "3")
    assert [rows[i].invalid for i in range(6)] == [False, False, False, True, True, True]


def test_charge_request_validation_and_registration(spark):
    reqs = [charge(1, "c1", 100, [("BNI", "1"), ("", "2"), ("BRI", " ")]),
            charge(2, "c1", 200, [("BNI", "9")]),
            charge(3, "c2", 0, None),
            (4, at(4), "c3", "\t", "header-client", " ", None, None, []),
            charge(5, "c4", 100, None, charge_type=" OPEN"),
            charge(5, "c4", 100, None, charge_type=" OPEN")]
    df = spark.createDataFrame(reqs, schemas.CHARGE_REQUESTS)
    rows = {r.seq: r for r in ingest.ingest_charge_requests(df).collect()}
    assert len(rows) == 5
    assert rows[1].registered and rows[1].sibling_count == 1
    assert rows[2].valid and not rows[2].registered
    assert rows[3].reasons == ["total_amount"] and rows[3].sibling_count == 0
    assert rows[4].reasons == ["client_id", "charge_type", "total_amount"]
    assert rows[5].registered


def test_unvalidated_load_falls_back_to_header_then_default_client(spark):
    reqs = [(1, at(1), "c1", " ", "hdr", "CLOSED", Decimal(5), None, None),
            (2, at(2), "c2", None, None, "CLOSED", Decimal(5), None, None)]
    df = spark.createDataFrame(reqs, schemas.CHARGE_REQUESTS)
    rows = {r.charge_id: r for r in ingest.registered_charges(ingest.ingest_charge_requests(df, validate=False)).collect()}
    assert rows["c1"].client_id == "hdr" and rows["c2"].client_id == ingest.DEFAULT_CLIENT
