"""Declared schemas of every input and reporting table (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerflow.functions.money import MONEY

S, L, I, TS, D, B, DBL = (T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(),
                          T.DateType(), T.BooleanType(), T.DoubleType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SIBLING = _struct(("bank_code", S), ("va_number", S))

CHARGE_REQUESTS = _struct(
    ("seq", L), ("received_at", TS), ("charge_id", S), ("client_id", S), ("header_client_id", S),
    ("charge_type", S), ("total_amount", MONEY), ("description", S),
    ("sibling_vas", T.ArrayType(SIBLING)))
CANCELLATIONS = _struct(("seq", L), ("received_at", TS), ("charge_id", S), ("reason", S))
CALLBACKS = _struct(("seq", L), ("received_at", TS), ("channel", S), ("body", S))
INQUIRIES = _struct(("seq", L), ("received_at", TS), ("body", S))
SIGNED_MESSAGES = _struct(
    ("seq", L), ("received_at", TS), ("action", S), ("checksum", S), ("nomor_pembayaran", S),
    ("nomor_invoice", S), ("id_transaksi", S), ("nilai", MONEY), ("tanggal_transaksi", S),
    ("kode_bank", S), ("kode_channel", S), ("kode_terminal", S))
EVENT_LOG = _struct(("topic", S), ("partition", I), ("offset", L), ("key", S), ("value", S),
                    ("timestamp", TS))
STATEMENT_LINES = _struct(("file_name", S), ("bank_code", S), ("settlement_date", D),
                          ("line_no", I), ("line", S))
METRIC_DATA = _struct(("time", TS), ("value", DBL), ("tags", T.MapType(S, S)))
METRIC_POINTS = _struct(("export_file", S), ("type", S), ("metric", S), ("data", METRIC_DATA))
# One JSON line of a load-test export, as written by the load tool.
METRIC_LINE = _struct(("type", S), ("metric", S), ("data", METRIC_DATA))
# The same with the name of the folder that holds an export.
METRIC_EXPORT = _struct(*[(f.name, f.dataType) for f in METRIC_LINE], ("export_file", S))
RESPONSES = _struct(("bank_reference", S), ("sent_at", TS), ("http_status", I), ("body", S))
PROJECTION_LOG = _struct(("event_id", S), ("projected_at", TS))
LEGACY_CHARGES = _struct(("id", S), ("id_consumer", S), ("charge_type", S), ("amount", MONEY),
                         ("cumulative_paid", MONEY), ("status", S), ("created_at", TS))
LEGACY_ACCOUNTS = _struct(("id", S), ("id_charge", S), ("bank_code", S), ("va_number", S),
                          ("status", S), ("created_at", TS))
LEGACY_PAYMENTS = _struct(("id", S), ("id_charge", S), ("bank_reference", S), ("amount", MONEY),
                          ("created_at", TS))

TABLES = {
    "charge_requests": CHARGE_REQUESTS,
    "cancellations": CANCELLATIONS,
    "callbacks": CALLBACKS,
    "inquiries": INQUIRIES,
    "signed_messages": SIGNED_MESSAGES,
    "event_log": EVENT_LOG,
    "statement_lines": STATEMENT_LINES,
    "metric_points": METRIC_POINTS,
    "responses": RESPONSES,
    "legacy_charges": LEGACY_CHARGES,
    "legacy_accounts": LEGACY_ACCOUNTS,
    "legacy_payments": LEGACY_PAYMENTS,
    "migrated_callbacks": CALLBACKS,
    "rush_callbacks": CALLBACKS,
    "projection_log": PROJECTION_LOG,
}

# Reporting tables (the read model).
CHARGES = _struct(
    ("id", S), ("client_id", S), ("charge_type", S), ("total_amount", MONEY), ("paid_amount", MONEY),
    ("remaining_amount", MONEY), ("status", S), ("description", S), ("created_at", TS),
    ("updated_at", TS))
ACCOUNTS = _struct(("id", S), ("charge_id", S), ("bank_code", S), ("va_number", S), ("status", S),
                   ("created_at", TS), ("updated_at", TS))
LEDGER = _struct(
    ("id", S), ("charge_id", S), ("bank_code", S), ("va_number", S), ("bank_reference", S),
    ("amount", MONEY), ("payment_timestamp", TS), ("is_double_settlement", B), ("created_at", TS))
