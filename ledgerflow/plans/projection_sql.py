"""Reference SQL (DuckDB dialect, tables as views under their own names) for the
event-log jobs: routing, the rebuilt reporting tables and the reports over them.
Set the DuckDB time zone to UTC before running them."""

_UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def _instant(path: str) -> str:
    return (f"CASE WHEN regexp_full_match(json_extract_string(value, '{path}'), '{_ISO}') "
            f"THEN TRY_CAST(json_extract_string(value, '{path}') AS TIMESTAMPTZ) END")


def _money(path: str) -> str:
    wide = f"TRY_CAST(json_extract_string(value, '{path}') AS DECIMAL(38,18))"
    return f"CASE WHEN TRY_CAST({wide} AS DECIMAL(19,2)) = {wide} THEN TRY_CAST({wide} AS DECIMAL(19,2)) END"


ROUTED = f"""
WITH log AS (SELECT DISTINCT * FROM event_log WHERE topic IN ('charge-events', 'va-events', 'payment-events')),
k AS (SELECT *, CASE WHEN coalesce(try(json_type(value)) = 'OBJECT', false) THEN json_keys(value) END AS keys
      FROM log),
s AS (
  SELECT *,
    CASE WHEN list_contains(keys, 'clientId') AND list_contains(keys, 'totalAmount') THEN 'ChargeCreated'
         WHEN list_contains(keys, 'bankCode') AND list_contains(keys, 'vaNumber')
              AND NOT list_contains(keys, 'bankReference') THEN 'SiblingVaRegistered'
         WHEN list_contains(keys, 'bankReference') AND NOT list_contains(keys, 'existingBankCode')
              THEN 'PaymentReceived'
         WHEN list_contains(keys, 'existingBankCode') THEN 'DoubleSettlementDetected'
         WHEN list_contains(keys, 'reason') THEN 'ChargeCancelled' END AS shape,
    CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.eventId') END AS event_id,
    CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.chargeId') END AS charge_id
  FROM k),
q AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value' WHEN keys IS NULL THEN 'bad_json'
         WHEN shape IS NULL THEN 'unknown_shape'
         WHEN NOT coalesce(regexp_full_match(event_id, '{_UUID}'), false)
              OR NOT coalesce(regexp_full_match(charge_id, '{_UUID}'), false) THEN 'bad_uuid' END
      AS quarantine_reason
  FROM s),
routed AS (
  SELECT topic, partition, "offset", key, value, timestamp, quarantine_reason,
         CASE WHEN quarantine_reason IS NULL THEN shape END AS event_type, event_id, charge_id,
         CASE WHEN keys IS NOT NULL THEN {_instant('$.timestamp')} END AS event_time,
         CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.clientId') END AS client_id,
         CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.chargeType') END AS charge_type,
         CASE WHEN keys IS NOT NULL THEN {_money('$.totalAmount')} END AS total_amount,
         CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.description') END AS description,
         CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.bankCode') END AS bank_code,
         CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.vaNumber') END AS va_number,
         CASE WHEN keys IS NOT NULL THEN json_extract_string(value, '$.bankReference') END AS bank_reference,
         CASE WHEN keys IS NOT NULL THEN {_money('$.amount')} END AS amount,
         CASE WHEN keys IS NOT NULL THEN {_instant('$.paymentTimestamp')} END AS payment_timestamp
  FROM q)
"""

_LEDGER = ROUTED + """
, pays AS (
  SELECT *, row_number() OVER (PARTITION BY bank_code, bank_reference, event_type
                               ORDER BY timestamp, partition, "offset") AS rn
  FROM routed WHERE event_type IN ('PaymentReceived', 'DoubleSettlementDetected')),
p AS (SELECT * FROM pays WHERE rn = 1 AND event_type = 'PaymentReceived'),
f AS (SELECT * FROM pays WHERE rn = 1 AND event_type = 'DoubleSettlementDetected'),
keys AS (SELECT DISTINCT bank_code, bank_reference FROM pays),
ledger AS (
  SELECT coalesce(p.event_id, f.event_id) AS id, CASE WHEN p.event_id IS NOT NULL OR p.timestamp IS NOT NULL
           THEN p.charge_id ELSE f.charge_id END AS charge_id,
         k.bank_code, CASE WHEN p.timestamp IS NOT NULL THEN p.va_number ELSE f.va_number END AS va_number,
         k.bank_reference, CASE WHEN p.timestamp IS NOT NULL THEN p.amount ELSE f.amount END AS amount,
         CASE WHEN p.timestamp IS NOT NULL THEN p.payment_timestamp ELSE f.event_time END AS payment_timestamp,
         f.timestamp IS NOT NULL AS is_double_settlement,
         CASE WHEN p.timestamp IS NOT NULL THEN p.timestamp ELSE f.timestamp END AS created_at
  FROM keys k
  LEFT JOIN p ON p.bank_code IS NOT DISTINCT FROM k.bank_code AND p.bank_reference IS NOT DISTINCT FROM k.bank_reference
  LEFT JOIN f ON f.bank_code IS NOT DISTINCT FROM k.bank_code AND f.bank_reference IS NOT DISTINCT FROM k.bank_reference)
"""

_CHARGES = _LEDGER + """
, created AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY charge_id ORDER BY timestamp, partition, "offset") AS rn
                 FROM routed WHERE event_type = 'ChargeCreated') WHERE rn = 1),
paid AS (SELECT charge_id, sum(amount) AS s FROM ledger WHERE NOT is_double_settlement GROUP BY 1),
base AS (
  SELECT c.charge_id AS id, c.client_id, c.charge_type, c.total_amount,
         CAST(coalesce(p.s, 0) AS DECIMAL(19,2)) AS paid_amount, c.description, c.event_time AS created_at
  FROM created c LEFT JOIN paid p USING (charge_id)),
charges AS (
  SELECT id, client_id, charge_type, total_amount, paid_amount,
         CASE WHEN paid_amount <= 0 OR charge_type = 'OPEN' THEN total_amount - paid_amount
              WHEN total_amount < paid_amount THEN 0 ELSE total_amount - paid_amount END AS remaining_amount,
         CASE WHEN paid_amount <= 0 THEN 'ACTIVE' WHEN charge_type = 'OPEN' THEN 'PARTIALLY_PAID'
              WHEN total_amount <= paid_amount THEN 'FULLY_PAID' ELSE 'PARTIALLY_PAID' END AS status,
         description, created_at
  FROM base)
"""

ROUTE_EVENTS_SQL = ROUTED + """
SELECT topic, partition, "offset", event_type, event_id, charge_id, quarantine_reason FROM routed
"""

REBUILD_LEDGER_SQL = _LEDGER + """
SELECT id, charge_id, bank_code, va_number, bank_reference, amount, payment_timestamp, is_double_settlement,
       created_at
FROM ledger
"""

REBUILD_CHARGES_SQL = _CHARGES + """
, last_paid AS (SELECT charge_id, max(created_at) AS last FROM ledger WHERE NOT is_double_settlement GROUP BY 1)
SELECT c.*, coalesce(l.last, c.created_at) AS updated_at
FROM charges c LEFT JOIN last_paid l ON l.charge_id = c.id
"""

REBUILD_ACCOUNTS_SQL = ROUTED + """
SELECT event_id AS id, charge_id, bank_code, va_number, 'ACTIVE' AS status, event_time AS created_at,
       event_time AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY bank_code, va_number ORDER BY timestamp, partition, "offset") AS rn
      FROM routed WHERE event_type = 'SiblingVaRegistered')
WHERE rn = 1
"""

PAYMENT_TOTALS_SQL = _LEDGER + """
SELECT count(*) AS total_payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,2)) AS total_volume,
       count(*) FILTER (WHERE is_double_settlement) AS double_settlements
FROM ledger
"""

PAYMENT_HISTORY_SQL = _LEDGER + """
SELECT id, charge_id, bank_code, va_number, bank_reference, amount, payment_timestamp,
       CASE WHEN is_double_settlement THEN 'DOUBLE SETTLEMENT' ELSE 'SUCCESS' END AS label
FROM ledger
"""

OUTSTANDING_BY_CLIENT_SQL = _CHARGES + """
SELECT client_id, count(*) AS charges, count(*) FILTER (WHERE status = 'ACTIVE') AS active,
       count(*) FILTER (WHERE status = 'PARTIALLY_PAID') AS partially_paid,
       count(*) FILTER (WHERE status = 'FULLY_PAID') AS fully_paid,
       CAST(sum(total_amount) AS DECIMAL(19,2)) AS total_amount, CAST(sum(paid_amount) AS DECIMAL(19,2)) AS paid_amount,
       CAST(sum(remaining_amount) AS DECIMAL(19,2)) AS remaining_amount
FROM charges GROUP BY 1
"""

BANK_DAY_COLLECTIONS_SQL = _LEDGER + """
SELECT bank_code, CAST(timezone('UTC', payment_timestamp) + INTERVAL 7 HOUR AS DATE) AS local_date,
       count(*) FILTER (WHERE NOT is_double_settlement) AS payments,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT is_double_settlement), 0) AS DECIMAL(19,2)) AS amount,
       count(*) FILTER (WHERE is_double_settlement) AS flagged,
       CAST(coalesce(sum(amount) FILTER (WHERE is_double_settlement), 0) AS DECIMAL(19,2)) AS flagged_amount
FROM ledger GROUP BY 1, 2
"""

AUDIT_BALANCES_SQL = _CHARGES + """
, sums AS (SELECT charge_id, sum(amount) AS s, count(*) AS n FROM ledger GROUP BY 1),
bal AS (
  SELECT c.id AS charge_id, c.charge_type, c.total_amount AS total, c.paid_amount AS paid,
         c.remaining_amount AS remaining, c.status, CAST(coalesce(s.s, 0) AS DECIMAL(29,2)) AS payment_sum,
         coalesce(s.n, 0) AS payment_count, greatest(c.total_amount - c.paid_amount, 0) AS expected_remaining
  FROM charges c LEFT JOIN sums s ON s.charge_id = c.id),
checks AS (
  SELECT *, CASE WHEN expected_remaining = 0 THEN 'FULLY_PAID' WHEN paid > 0 THEN 'PARTIALLY_PAID'
                 ELSE 'ACTIVE' END AS expected_status,
         coalesce(abs(paid - payment_sum) < 0.01, false) AS paid_ok,
         coalesce(charge_type = 'OPEN' OR abs(remaining - expected_remaining) < 0.01, false) AS remaining_ok
  FROM bal),
verdict AS (
  SELECT *, coalesce(status = expected_status OR (expected_status = 'FULLY_PAID' AND status = 'PAID')
                     OR (charge_type = 'OPEN' AND status = 'ACTIVE'), false) AS status_ok
  FROM checks)
SELECT charge_id, payment_sum, payment_count, paid_ok, remaining_ok, status_ok,
       paid_ok AND remaining_ok AND status_ok AS passed
FROM verdict
"""

LATE_FLAG_DELAYS_SQL = ROUTED + """
, pays AS (
  SELECT *, row_number() OVER (PARTITION BY bank_code, bank_reference, event_type
                               ORDER BY timestamp, partition, "offset") AS rn
  FROM routed WHERE event_type IN ('PaymentReceived', 'DoubleSettlementDetected'))
SELECT p.bank_code, p.bank_reference, p.timestamp AS payment_time, f.timestamp AS flag_time,
       CAST(trunc((epoch_us(f.timestamp) - epoch_us(p.timestamp)) / 1000) AS BIGINT) AS delay_ms
FROM pays p JOIN pays f ON p.bank_code IS NOT DISTINCT FROM f.bank_code
     AND p.bank_reference IS NOT DISTINCT FROM f.bank_reference
WHERE p.rn = 1 AND f.rn = 1 AND p.event_type = 'PaymentReceived' AND f.event_type = 'DoubleSettlementDetected'
"""

NOTIFICATION_OUTBOX_SQL = ROUTED + """
SELECT topic, partition, "offset", event_id, charge_id, bank_code, bank_reference, amount
FROM routed WHERE event_type = 'PaymentReceived'
"""

CHARGE_REPORT_SQL = _CHARGES + """
SELECT id, client_id, charge_type, status,
       'Rp ' || CASE WHEN total_amount < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(CAST(total_amount AS DOUBLE)))
         AS total_display,
       'Rp ' || CASE WHEN paid_amount < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(CAST(paid_amount AS DOUBLE)))
         AS paid_display,
       'Rp ' || CASE WHEN remaining_amount < 0 THEN '-' ELSE '' END
             || format('{:,.2f}', abs(CAST(remaining_amount AS DOUBLE))) AS remaining_display
FROM charges
"""

_STATEMENTS = _LEDGER + """
, sl AS (SELECT DISTINCT * FROM statement_lines),
heads AS (SELECT file_name, min(line_no) AS head FROM sl GROUP BY 1),
parts AS (
  SELECT sl.file_name, sl.bank_code, sl.settlement_date, sl.line_no, sl.line,
         string_split(regexp_replace(sl.line, ',+$', ''), ',') AS f
  FROM sl JOIN heads h ON h.file_name = sl.file_name AND sl.line_no <> h.head),
counted AS (
  SELECT file_name, bank_code, settlement_date, line_no, line,
         regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS bank_reference,
         regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS amount_text
  FROM parts WHERE len(f) >= 3),
typed AS (
  SELECT *, regexp_full_match(amount_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS literal,
         TRY_CAST(amount_text AS DECIMAL(38,18)) AS amount
  FROM counted),
failed AS (SELECT DISTINCT file_name FROM typed WHERE NOT literal),
files AS (SELECT file_name, min(bank_code) AS bank_code, min(settlement_date) AS settlement_date FROM sl GROUP BY 1),
labelled AS (
  SELECT t.file_name, t.bank_code, t.settlement_date, t.line_no, t.bank_reference, t.amount,
         CASE WHEN l.bank_reference IS NULL THEN 'MISSING' WHEN t.amount = l.amount THEN 'MATCHED'
              ELSE 'AMOUNT_DIFFERS' END AS result, l.amount AS ledger_amount
  FROM typed t LEFT JOIN ledger l ON l.bank_code = t.bank_code AND l.bank_reference = t.bank_reference
  WHERE t.file_name NOT IN (SELECT file_name FROM failed)),
results AS (
  SELECT f.file_name, f.bank_code, f.settlement_date, count(l.line_no) AS total_records,
         count(l.line_no) FILTER (WHERE l.result = 'MATCHED') AS matched_records,
         count(l.line_no) - count(l.line_no) FILTER (WHERE l.result = 'MATCHED') AS discrepancy_records
  FROM files f LEFT JOIN labelled l ON l.file_name = f.file_name
  WHERE f.file_name NOT IN (SELECT file_name FROM failed)
  GROUP BY 1, 2, 3)
"""

RECONCILE_STATEMENTS_SQL = _STATEMENTS + "SELECT * FROM results"

RECONCILE_LINES_SQL = _STATEMENTS + """
SELECT file_name, line_no, bank_reference, amount, result, ledger_amount FROM labelled
"""

RECONCILIATION_BY_BANK_DATE_SQL = _STATEMENTS + """
SELECT f.bank_code, f.settlement_date,
       count(*) FILTER (WHERE f.file_name NOT IN (SELECT file_name FROM failed)) AS files,
       count(*) FILTER (WHERE f.file_name IN (SELECT file_name FROM failed)) AS failed_files,
       coalesce(sum(r.total_records), 0) AS total_records, coalesce(sum(r.matched_records), 0) AS matched_records,
       coalesce(sum(r.discrepancy_records), 0) AS discrepancy_records
FROM files f LEFT JOIN results r ON r.file_name = f.file_name
GROUP BY 1, 2
"""


def _ledger_over(name: str, where: str) -> str:
    """CTEs building a ledger ``name`` from the routed records matching ``where``."""
    return f"""
, {name}_pays AS (
  SELECT *, row_number() OVER (PARTITION BY bank_code, bank_reference, event_type
                               ORDER BY timestamp, partition, "offset") AS rn
  FROM routed WHERE event_type IN ('PaymentReceived', 'DoubleSettlementDetected') AND ({where})),
{name}_keys AS (SELECT DISTINCT bank_code, bank_reference FROM {name}_pays),
{name}_p AS (SELECT * FROM {name}_pays WHERE rn = 1 AND event_type = 'PaymentReceived'),
{name}_f AS (SELECT * FROM {name}_pays WHERE rn = 1 AND event_type = 'DoubleSettlementDetected'),
{name} AS (
  SELECT k.bank_code, k.bank_reference,
         CASE WHEN p.timestamp IS NOT NULL THEN p.event_id ELSE f.event_id END AS id,
         CASE WHEN p.timestamp IS NOT NULL THEN p.charge_id ELSE f.charge_id END AS charge_id,
         CASE WHEN p.timestamp IS NOT NULL THEN p.va_number ELSE f.va_number END AS va_number,
         CASE WHEN p.timestamp IS NOT NULL THEN p.amount ELSE f.amount END AS amount,
         CASE WHEN p.timestamp IS NOT NULL THEN p.payment_timestamp ELSE f.event_time END AS payment_timestamp,
         f.timestamp IS NOT NULL AS is_double_settlement
  FROM {name}_keys k
  LEFT JOIN {name}_p p ON p.bank_code IS NOT DISTINCT FROM k.bank_code
       AND p.bank_reference IS NOT DISTINCT FROM k.bank_reference
  LEFT JOIN {name}_f f ON f.bank_code IS NOT DISTINCT FROM k.bank_code
       AND f.bank_reference IS NOT DISTINCT FROM k.bank_reference)
"""


_CUT = "TIMESTAMPTZ '2026-03-16 00:00:00+00'"

_TWO_BATCHES = ROUTED + _ledger_over("first_batch", f"timestamp < {_CUT}") \
    + _ledger_over("second_batch", f"NOT (timestamp < {_CUT})") + """
, merged AS (
  SELECT coalesce(a.bank_code, b.bank_code) AS bank_code, coalesce(a.bank_reference, b.bank_reference) AS bank_reference,
         CASE WHEN a.is_double_settlement IS NOT NULL THEN a.id ELSE b.id END AS id,
         CASE WHEN a.is_double_settlement IS NOT NULL THEN a.charge_id ELSE b.charge_id END AS charge_id,
         CASE WHEN a.is_double_settlement IS NOT NULL THEN a.va_number ELSE b.va_number END AS va_number,
         CASE WHEN a.is_double_settlement IS NOT NULL THEN a.amount ELSE b.amount END AS amount,
         CASE WHEN a.is_double_settlement IS NOT NULL THEN a.payment_timestamp ELSE b.payment_timestamp END
           AS payment_timestamp,
         coalesce(a.is_double_settlement, false) OR coalesce(b.is_double_settlement, false) AS is_double_settlement,
         a.is_double_settlement IS NOT NULL AND NOT a.is_double_settlement
           AND coalesce(b.is_double_settlement, false) AS flipped
  FROM first_batch a FULL OUTER JOIN second_batch b
    ON a.bank_code IS NOT DISTINCT FROM b.bank_code AND a.bank_reference IS NOT DISTINCT FROM b.bank_reference)
"""

MERGE_FLAGS_INCREMENTAL_SQL = _TWO_BATCHES + """
SELECT id, charge_id, bank_code, va_number, bank_reference, amount, payment_timestamp, is_double_settlement
FROM merged
"""

RETRACT_LATE_FLAGS_SQL = _TWO_BATCHES + """
SELECT charge_id, count(*) AS rows_flipped, CAST(sum(amount) AS DECIMAL(19,2)) AS retracted_amount
FROM merged WHERE flipped GROUP BY 1
"""
