"""Reference SQL (DuckDB dialect, tables as views under their own names) for the
audit, latency and migration jobs.  Tests compare each job with its statement.
Set the DuckDB time zone to UTC before running them."""

CONFORM_LEDGER_SQL = """
SELECT id AS charge_id, id_consumer AS client_id, charge_type, amount AS total_amount,
       cumulative_paid AS paid_amount, amount - cumulative_paid AS remaining_amount, status, created_at
FROM legacy_charges
"""

AUDIT_LEGACY_BALANCES_SQL = """
WITH c AS (
  SELECT id AS charge_id, charge_type, amount AS total, cumulative_paid AS paid,
         amount - cumulative_paid AS remaining, status
  FROM legacy_charges),
p AS (SELECT id_charge AS charge_id, sum(amount) AS s, count(*) AS n FROM legacy_payments GROUP BY 1),
j AS (
  SELECT c.*, CAST(coalesce(p.s, 0) AS DECIMAL(29,2)) AS payment_sum, coalesce(p.n, 0) AS payment_count,
         CASE WHEN total - paid IS NOT NULL THEN greatest(total - paid, 0) END AS expected_remaining
  FROM c LEFT JOIN p USING (charge_id)),
k AS (
  SELECT *, CASE WHEN expected_remaining IS NULL THEN NULL WHEN expected_remaining = 0 THEN 'FULLY_PAID' WHEN paid > 0 THEN 'PARTIALLY_PAID'
                 ELSE 'ACTIVE' END AS expected_status
  FROM j)
SELECT charge_id, payment_sum, payment_count,
       coalesce(abs(paid - payment_sum) < 0.01, false) AS paid_ok,
       coalesce((charge_type = 'OPEN' AND remaining - expected_remaining IS NOT NULL) OR abs(remaining - expected_remaining) < 0.01, false) AS remaining_ok,
       coalesce(status = expected_status OR (expected_status = 'FULLY_PAID' AND status = 'PAID')
                OR (charge_type = 'OPEN' AND status = 'ACTIVE' AND expected_status IS NOT NULL), false) AS status_ok,
       coalesce(abs(paid - payment_sum) < 0.01, false)
         AND coalesce((charge_type = 'OPEN' AND remaining - expected_remaining IS NOT NULL) OR abs(remaining - expected_remaining) < 0.01, false)
         AND coalesce(status = expected_status OR (expected_status = 'FULLY_PAID' AND status = 'PAID')
                      OR (charge_type = 'OPEN' AND status = 'ACTIVE' AND expected_status IS NOT NULL), false) AS passed
FROM k
"""

MIGRATE_OPENING_BALANCES_SQL = """
SELECT id AS charge_id, id_consumer AS client_id, charge_type,
       CASE WHEN cumulative_paid IS NULL THEN CAST(amount AS DECIMAL(20,2)) ELSE amount - cumulative_paid END
         AS total_amount,
       CAST(0 AS DECIMAL(19,2)) AS paid_amount, 'ACTIVE' AS status, created_at
FROM legacy_charges
"""

MIGRATE_ACCOUNTS_SQL = """
SELECT a.id, a.id_charge AS charge_id, a.bank_code, a.va_number, 'ACTIVE' AS status, a.created_at
FROM legacy_accounts a
WHERE a.id_charge IN (SELECT id FROM legacy_charges)
"""

_LATENCY_BASE = """
WITH k AS (
  SELECT export_file, data.time AS time, data.value AS duration_ms, data.tags['status'] AS status
  FROM metric_points
  WHERE type = 'Point' AND metric = 'http_req_duration' AND data.time IS NOT NULL AND data.value IS NOT NULL
    AND (data.tags['group'] IS NULL OR data.tags['group'] <> '::setup')),
lat AS (
  SELECT export_file, time, duration_ms, status,
         (epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY export_file)) / 1000000.0 AS elapsed_s
  FROM k)
"""

LATENCY_POINTS_SQL = _LATENCY_BASE + "SELECT * FROM lat"

_STAGES = """
stages(stage, label, lo, hi, nominal) AS (VALUES
  (1, 'Ramp 50->500 TPS', 0.0, 15.0, 15.0), (2, 'Ramp 500->1000 TPS', 15.0, 45.0, 30.0),
  (3, 'Ramp 1000->2000 TPS', 45.0, 75.0, 30.0), (4, 'Ramp-down 2000->0 TPS', 75.0, NULL, 15.0))
"""

STAGE_LATENCY_PROFILE_SQL = _LATENCY_BASE + "," + _STAGES + """
, staged AS (
  SELECT l.export_file, s.stage, l.duration_ms FROM lat l JOIN stages s
    ON l.elapsed_s >= s.lo AND (s.hi IS NULL OR l.elapsed_s < s.hi)),
agg AS (
  SELECT export_file, stage, count(*) AS requests, quantile_cont(duration_ms, 0.5) AS p50,
         quantile_cont(duration_ms, 0.95) AS p95, quantile_cont(duration_ms, 0.99) AS p99
  FROM staged GROUP BY 1, 2)
SELECT f.export_file, s.stage, s.label, coalesce(a.requests, 0) AS requests,
       coalesce(a.requests, 0) / s.nominal AS rate, a.p50, a.p95, a.p99
FROM (SELECT DISTINCT export_file FROM lat) f CROSS JOIN stages s
LEFT JOIN agg a ON a.export_file = f.export_file AND a.stage = s.stage
"""

RUN_SUMMARY_SQL = _LATENCY_BASE + """
, agg AS (
  SELECT export_file, count(*) AS requests, (epoch_us(max(time)) - epoch_us(min(time))) / 1000000.0 AS duration_s,
         min(duration_ms) AS min, quantile_cont(duration_ms, 0.5) AS med, avg(duration_ms) AS avg,
         quantile_cont(duration_ms, 0.9) AS p90, quantile_cont(duration_ms, 0.95) AS p95,
         quantile_cont(duration_ms, 0.99) AS p99, max(duration_ms) AS max,
         avg(CASE WHEN status = '200' THEN 0.0 ELSE 1.0 END) AS failure_rate
  FROM lat GROUP BY 1)
SELECT export_file, requests, duration_s, CASE WHEN duration_s > 0 THEN requests / duration_s END AS rate,
       min, med, avg, p90, p95, p99, max, failure_rate, p99 < 500 AND failure_rate < 0.01 AS passed
FROM agg
"""

STAGE_OUTCOME_MIX_SQL = _LATENCY_BASE + "," + _STAGES + """
, starts AS (SELECT export_file, min(time) AS start FROM lat GROUP BY 1),
o AS (
  SELECT m.export_file, m.data.tags['outcome'] AS outcome,
         (epoch_us(m.data.time) - epoch_us(s.start)) / 1000000.0 AS e
  FROM metric_points m JOIN starts s USING (export_file)
  WHERE m.type = 'Point' AND m.metric = 'payment_outcomes' AND m.data.time IS NOT NULL
    AND (m.data.tags['group'] IS NULL OR m.data.tags['group'] <> '::setup'))
SELECT o.export_file, s.stage, o.outcome, count(*) AS points
FROM o JOIN stages s ON o.e >= s.lo AND (s.hi IS NULL OR o.e < s.hi)
GROUP BY 1, 2, 3
"""

_OUTCOME_POINTS = """
WITH op AS (
  SELECT export_file, regexp_replace(regexp_replace(export_file, '^loadtest-', ''), '\\.json\\.gz$', '') AS run_id,
         data.time AS time, data.tags['bankReference'] AS bank_reference, data.tags['outcome'] AS outcome,
         data.tags['httpStatus'] AS http_status
  FROM metric_points WHERE type = 'Point' AND metric = 'payment_outcomes'),
files AS (
  SELECT export_file,
         count(*) FILTER (WHERE bank_reference IS NULL OR bank_reference = '' OR outcome IS NULL OR outcome = '')
           AS malformed,
         count(*) FILTER (WHERE starts_with(bank_reference, run_id)) AS in_run
  FROM op GROUP BY 1),
ok AS (SELECT export_file FROM files WHERE malformed = 0 AND in_run > 0),
truth AS (
  SELECT export_file, bank_reference,
         arg_max(outcome, (time, outcome, http_status)) AS outcome,
         arg_max(http_status, (time, outcome, http_status)) AS http_status,
         count(*) AS points, count(DISTINCT outcome) > 1 AS conflicting
  FROM op WHERE export_file IN (SELECT export_file FROM ok) AND starts_with(bank_reference, run_id)
  GROUP BY 1, 2)
"""

GROUND_TRUTH_SQL = _OUTCOME_POINTS + "SELECT * FROM truth"

CLASSIFY_RESPONSES_SQL = """
SELECT bank_reference, sent_at, http_status,
  CASE
    WHEN http_status <> 200 THEN 'HTTP_' || CAST(http_status AS VARCHAR)
    WHEN body IS NULL OR NOT json_valid(body) THEN 'UNPARSEABLE_RESPONSE'
    WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.responseCode') IS NULL
      THEN 'UNMAPPED_RESPONSE_CODE_undefined'
    WHEN json_type(body, '$.responseCode') = 'VARCHAR' THEN
      CASE json_extract_string(body, '$.responseCode')
        WHEN '00' THEN 'ACCEPTED_OR_DUPLICATE' WHEN '03' THEN 'REJECTED_INVALID_VA'
        WHEN '12' THEN 'REJECTED_INVALID_ACTION' WHEN '13' THEN 'REJECTED_CHARGE_CLOSED_OR_INVALID_AMOUNT'
        WHEN '25' THEN 'REJECTED_INVALID_CHECKSUM' WHEN '30' THEN 'REJECTED_INVALID_REQUEST'
        WHEN '99' THEN 'ERROR'
        ELSE 'UNMAPPED_RESPONSE_CODE_' || json_extract_string(body, '$.responseCode') END
    ELSE 'UNMAPPED_RESPONSE_CODE_' || CAST(json_extract(body, '$.responseCode') AS VARCHAR)
  END AS outcome
FROM responses
"""
