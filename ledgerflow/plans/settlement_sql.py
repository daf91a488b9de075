"""Reference SQL (DuckDB dialect, tables as views under their own names) for the
ingestion and registry jobs.  Tests compare each job with its statement."""

# Blank: null, or only Unicode white space (same class as the library's pattern).
_BLANK = "({x} IS NULL OR regexp_full_match({x}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*'))"


def _blank(x: str) -> str:
    return _BLANK.format(x=x)


_CHECKED = f"""
WITH r AS (SELECT DISTINCT * FROM charge_requests),
checked AS (
  SELECT *, list_filter([CASE WHEN {_blank('client_id')} THEN 'client_id' END,
                         CASE WHEN {_blank('charge_type')} THEN 'charge_type' END,
                         CASE WHEN total_amount IS NULL OR total_amount <= 0 THEN 'total_amount' END],
                        lambda x: x IS NOT NULL) AS reasons
  FROM r),
flagged AS (
  SELECT *, len(reasons) = 0 AS valid,
         coalesce(seq = min(seq) FILTER (WHERE len(reasons) = 0) OVER (PARTITION BY charge_id), false) AS registered
  FROM checked),
registered AS (SELECT * FROM flagged WHERE registered)
"""

INGEST_CHARGE_REQUESTS_SQL = _CHECKED + f"""
SELECT seq, charge_id, valid, reasons, registered,
       CAST(coalesce(len(list_filter(sibling_vas, lambda s: NOT {_blank('s.bank_code')}
                                                     AND NOT {_blank('s.va_number')})), 0) AS INTEGER)
         AS sibling_count
FROM flagged
"""

CANCELLATION_EFFECTS_SQL = _CHECKED + """
, c AS (SELECT DISTINCT seq, charge_id, reason FROM cancellations),
k AS (
  SELECT c.*, coalesce(g.seq < c.seq, false) AS known FROM c LEFT JOIN registered g USING (charge_id)),
a AS (SELECT charge_id, min(seq) AS applied FROM k WHERE known GROUP BY 1)
SELECT k.seq, k.charge_id, k.reason,
       CASE WHEN NOT k.known THEN 'UNKNOWN_CHARGE' WHEN k.seq = a.applied THEN 'APPLIED' ELSE 'REPEATED' END AS effect
FROM k LEFT JOIN a USING (charge_id)
"""

_VERSIONS = _CHECKED + f"""
, entries AS (
  SELECT g.charge_id, g.seq, s.bank_code, s.va_number
  FROM registered g, unnest(g.sibling_vas) AS u(s)
  WHERE NOT {_blank('s.bank_code')} AND NOT {_blank('s.va_number')}),
keys AS (
  SELECT DISTINCT 'exact' AS kind, bank_code, va_number, charge_id, seq FROM entries
  UNION ALL
  SELECT DISTINCT 'number' AS kind, CAST(NULL AS VARCHAR) AS bank_code, va_number, charge_id, seq FROM entries),
versions AS (
  SELECT kind, bank_code, va_number, charge_id, seq AS valid_from_seq,
         lead(seq) OVER (PARTITION BY kind, bank_code, va_number ORDER BY seq) AS valid_to_seq
  FROM keys)
"""

ACCOUNT_VERSIONS_SQL = _VERSIONS + "SELECT * FROM versions"

VA_REUSE_REPORT_SQL = _VERSIONS + """
SELECT bank_code, va_number, count(*) AS versions, arg_min(charge_id, valid_from_seq) AS first_charge_id,
       arg_max(charge_id, valid_from_seq) AS current_charge_id
FROM versions WHERE kind = 'exact' GROUP BY 1, 2 HAVING count(*) >= 2
"""

NORMALIZE_INQUIRIES_SQL = """
WITH q AS (SELECT DISTINCT seq, received_at, body, coalesce(try(json_type(body)) = 'OBJECT', false) AS obj
           FROM inquiries),
f AS (
  SELECT seq, received_at,
         CASE WHEN obj THEN coalesce(json_extract_string(body, '$.bankCode'), json_extract_string(body, '$.bank_code'),
                                     json_extract_string(body, '$.kodeBank'),
                                     json_extract_string(body, '$.partnerServiceId')) END AS bank_code,
         CASE WHEN obj THEN coalesce(json_extract_string(body, '$.vaNumber'), json_extract_string(body, '$.va_number'),
                                     json_extract_string(body, '$.virtualAccountNo'),
                                     json_extract_string(body, '$.nomorPembayaran')) END AS va_number,
         obj
  FROM q)
SELECT seq, received_at, bank_code, va_number,
       NOT obj OR """ + _blank("bank_code") + " OR " + _blank("va_number") + """ AS invalid
FROM f
"""


def _present(alias: str) -> str:
    return f"coalesce(json_type(body, '$.{alias}') NOT IN ('NULL'), false)"


def _amount_text(alias: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{alias}') = 'VARCHAR' THEN "
            f"CASE WHEN regexp_full_match(json_extract_string(body, '$.{alias}'), "
            f"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN json_extract_string(body, '$.{alias}') END "
            f"WHEN json_type(body, '$.{alias}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN json_extract_string(body, '$.{alias}') END")


NORMALIZE_CALLBACKS_SQL = f"""
WITH c AS (SELECT DISTINCT seq, received_at, body, coalesce(try(json_type(body)) = 'OBJECT', false) AS obj
           FROM callbacks),
f AS (
  SELECT seq, received_at, obj,
    CASE WHEN obj THEN coalesce(json_extract_string(body, '$.bankCode'), json_extract_string(body, '$.bank_code'),
                                json_extract_string(body, '$.kodeBank')) END AS bank_code,
    CASE WHEN obj THEN coalesce(json_extract_string(body, '$.vaNumber'), json_extract_string(body, '$.va_number'),
                                json_extract_string(body, '$.virtualAccountNo')) END AS va_number,
    CASE WHEN obj THEN coalesce(json_extract_string(body, '$.bankReference'),
                                json_extract_string(body, '$.bank_reference'),
                                json_extract_string(body, '$.referenceNo')) END AS bank_reference,
    CASE WHEN obj THEN TRY_CAST(CASE WHEN {_present('amount')} THEN {_amount_text('amount')}
                                     WHEN {_present('paid_amount')} THEN {_amount_text('paid_amount')}
                                     WHEN {_present('paidAmount')} THEN {_amount_text('paidAmount')} END
                                AS DECIMAL(38,18)) END AS wide,
    CASE WHEN obj THEN coalesce(json_extract_string(body, '$.paymentTimestamp'),
                                json_extract_string(body, '$.payment_timestamp')) END AS ts_text
  FROM c),
g AS (
  SELECT *, TRY_CAST(wide AS DECIMAL(19,2)) AS narrow,
         CASE WHEN regexp_full_match(ts_text,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)')
              THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS payment_timestamp
  FROM f)
SELECT seq, received_at, bank_code, va_number, bank_reference,
       CASE WHEN narrow = wide THEN narrow END AS amount, payment_timestamp,
       NOT obj OR {_blank('bank_code')} OR {_blank('va_number')} OR {_blank('bank_reference')}
         OR NOT coalesce(narrow = wide AND wide > 0, false) OR payment_timestamp IS NULL AS invalid
FROM g
"""


def _callbacks_cte() -> str:
    body = NORMALIZE_CALLBACKS_SQL.strip()
    assert body.startswith("WITH ")
    # Rename the normalization's CTEs so they can sit beside the registry's.
    body = body[len("WITH "):].replace("c AS (", "cb_raw AS (", 1).replace("FROM c)", "FROM cb_raw)", 1)
    body = body.replace("f AS (", "cb_fields AS (", 1).replace("FROM f)", "FROM cb_fields)", 1)
    body = body.replace("g AS (", "cb_typed AS (", 1)
    head, select = body.rsplit("\nSELECT ", 1)
    assert select.endswith("FROM g")
    return head + ",\ncallbacks_n AS (SELECT " + select[: -len("FROM g")] + "FROM cb_typed)"


_DECISION_STEPS = """
, cancels AS (SELECT DISTINCT seq, charge_id FROM cancellations),
applied AS (
  SELECT c.charge_id, min(c.seq) AS cancelled_seq
  FROM cancels c JOIN registered g ON g.charge_id = c.charge_id AND g.seq < c.seq GROUP BY 1),
resolved AS (
  SELECT cb.*, coalesce(e.charge_id, n.charge_id) AS resolved_charge,
         CASE WHEN e.charge_id IS NOT NULL THEN 'exact' WHEN n.charge_id IS NOT NULL THEN 'number' END AS match
  FROM {src} cb
  LEFT JOIN versions e ON NOT cb.invalid AND e.kind = 'exact' AND e.bank_code = cb.bank_code
       AND e.va_number = cb.va_number AND e.valid_from_seq < cb.seq AND (e.valid_to_seq IS NULL OR e.valid_to_seq > cb.seq)
  LEFT JOIN versions n ON NOT cb.invalid AND n.kind = 'number' AND n.va_number = cb.va_number
       AND n.valid_from_seq < cb.seq AND (n.valid_to_seq IS NULL OR n.valid_to_seq > cb.seq)),
claims AS (
  SELECT bank_code, bank_reference, min(seq) AS claim_seq, arg_min(resolved_charge, seq) AS claim_charge
  FROM resolved WHERE NOT invalid AND resolved_charge IS NOT NULL GROUP BY 1, 2),
labelled AS (
  SELECT r.*, k.claim_seq, k.claim_charge,
         CASE WHEN r.invalid THEN 'invalid' WHEN r.seq = k.claim_seq THEN 'claim'
              WHEN r.seq > k.claim_seq THEN 'duplicate' ELSE 'unresolved' END AS role
  FROM resolved r LEFT JOIN claims k ON NOT r.invalid AND k.bank_code = r.bank_code
                                      AND k.bank_reference = r.bank_reference),
priors AS (
  SELECT l.*, sum(l.amount) OVER (PARTITION BY l.claim_charge ORDER BY l.seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM labelled l WHERE role = 'claim'),
judged AS (
  SELECT p.*, g.charge_type, g.total_amount,
         (a.cancelled_seq IS NULL OR p.seq < a.cancelled_seq)
           AND (g.charge_type = 'OPEN' OR p.prior IS NULL OR p.prior < g.total_amount) AS accepted
  FROM priors p JOIN registered g ON g.charge_id = p.claim_charge LEFT JOIN applied a ON a.charge_id = p.claim_charge),
decisions AS (
  SELECT seq, {extra}received_at, bank_code, va_number, bank_reference, amount,
         CASE WHEN accepted THEN 'ACCEPTED' ELSE 'REJECTED_CHARGE_CLOSED' END AS outcome, claim_charge AS charge_id,
         CASE WHEN accepted THEN CAST(coalesce(prior, 0) + amount AS DECIMAL(19,2)) END AS paid_after,
         accepted AND charge_type <> 'OPEN' AND coalesce(prior, 0) + amount >= total_amount AS settles, match,
         claim_seq
  FROM judged
  UNION ALL
  SELECT seq, {extra}received_at, bank_code, va_number, bank_reference, amount,
         CASE role WHEN 'invalid' THEN 'REJECTED_INVALID_REQUEST' WHEN 'duplicate' THEN 'DUPLICATE'
                   ELSE 'REJECTED_INVALID_VA' END,
         CASE WHEN role = 'duplicate' THEN claim_charge END, NULL, false, match,
         CASE WHEN role = 'duplicate' THEN claim_seq END
  FROM labelled WHERE role <> 'claim'),
state AS (
  SELECT g.charge_id, g.client_id, g.charge_type, g.total_amount, g.description,
         CAST(coalesce(sum(d.amount) FILTER (WHERE d.outcome = 'ACCEPTED'), 0) AS DECIMAL(19,2)) AS paid_amount,
         min(d.seq) FILTER (WHERE d.settles) AS settled_seq, a.cancelled_seq
  FROM registered g LEFT JOIN decisions d ON d.charge_id = g.charge_id
  LEFT JOIN applied a ON a.charge_id = g.charge_id
  GROUP BY g.charge_id, g.client_id, g.charge_type, g.total_amount, g.description, a.cancelled_seq)
"""

_DECISIONS = _VERSIONS + ",\n" + _callbacks_cte() + _DECISION_STEPS.format(src="callbacks_n", extra="")

SETTLE_CALLBACKS_SQL = _DECISIONS + """
SELECT seq, bank_code, va_number, bank_reference, amount, outcome, charge_id, paid_after, settles FROM decisions
"""

SETTLE_COLLECTION_RUSH_SQL = SETTLE_CALLBACKS_SQL.replace("FROM callbacks)", "FROM rush_callbacks)")

CHARGE_STATE_SQL = _DECISIONS + """
SELECT *, CASE WHEN cancelled_seq IS NOT NULL THEN 'CANCELLED' WHEN settled_seq IS NOT NULL THEN 'PAID'
               ELSE 'ACTIVE' END AS status
FROM state
"""

DOUBLE_SETTLEMENTS_SQL = _DECISIONS + """
SELECT d.seq, d.charge_id, g.client_id, d.bank_code, d.va_number, d.bank_reference, d.amount,
       d.bank_code AS existing_bank_code,
       CASE WHEN a.cancelled_seq < d.seq THEN 'CANCELLED' ELSE 'PAID' END AS closed_as
FROM decisions d JOIN registered g USING (charge_id) LEFT JOIN applied a USING (charge_id)
WHERE d.outcome = 'REJECTED_CHARGE_CLOSED'
"""

IDEMPOTENCY_CLAIMS_SQL = _DECISIONS + """
SELECT bank_code, bank_reference,
       min(seq) FILTER (WHERE outcome IN ('ACCEPTED', 'REJECTED_CHARGE_CLOSED')) AS claim_seq,
       arg_min(charge_id, seq) FILTER (WHERE outcome IN ('ACCEPTED', 'REJECTED_CHARGE_CLOSED')) AS charge_id,
       arg_min(outcome, seq) FILTER (WHERE outcome IN ('ACCEPTED', 'REJECTED_CHARGE_CLOSED')) AS claim_outcome,
       count(*) FILTER (WHERE outcome = 'DUPLICATE') AS duplicates,
       count(*) FILTER (WHERE outcome = 'REJECTED_INVALID_VA') AS earlier_rejections
FROM decisions WHERE outcome <> 'REJECTED_INVALID_REQUEST'
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE outcome IN ('ACCEPTED', 'REJECTED_CHARGE_CLOSED')) > 0
"""

COLLECTION_BY_CLIENT_TYPE_SQL = _DECISIONS + """
, per_charge AS (
  SELECT charge_id, count(*) FILTER (WHERE outcome = 'ACCEPTED') AS accepted_count,
         sum(amount) FILTER (WHERE outcome = 'ACCEPTED') AS collected,
         count(*) FILTER (WHERE outcome = 'REJECTED_CHARGE_CLOSED') AS refund_count,
         sum(amount) FILTER (WHERE outcome = 'REJECTED_CHARGE_CLOSED') AS refund_amount
  FROM decisions WHERE charge_id IS NOT NULL GROUP BY 1)
SELECT s.client_id, s.charge_type, count(*) AS charges,
       count(*) FILTER (WHERE s.cancelled_seq IS NULL AND s.settled_seq IS NOT NULL) AS paid_charges,
       coalesce(sum(p.accepted_count), 0) AS accepted_count,
       CAST(coalesce(sum(p.collected), 0) AS DECIMAL(19,2)) AS collected,
       coalesce(sum(p.refund_count), 0) AS refund_count,
       CAST(coalesce(sum(p.refund_amount), 0) AS DECIMAL(19,2)) AS refund_amount
FROM state s LEFT JOIN per_charge p USING (charge_id)
GROUP BY 1, 2
"""

DAILY_OUTCOME_COUNTS_SQL = _DECISIONS + """
SELECT bank_code, CAST(timezone('UTC', received_at) + INTERVAL 7 HOUR AS DATE) AS local_date, outcome,
       count(*) AS callbacks, CAST(coalesce(sum(amount), 0) AS DECIMAL(29,2)) AS amount
FROM decisions GROUP BY 1, 2, 3
"""

CALLBACK_DELAYS_SQL = """
WITH n AS (""" + NORMALIZE_CALLBACKS_SQL + """),
d AS (
  SELECT bank_code, CAST(timezone('UTC', payment_timestamp) + INTERVAL 7 HOUR AS DATE) AS local_date,
         (epoch_us(received_at) - epoch_us(payment_timestamp)) / 1000000.0 AS delay
  FROM n WHERE NOT invalid)
SELECT bank_code, local_date, count(*) AS callbacks, quantile_cont(delay, 0.5) AS p50_delay_s,
       quantile_cont(delay, 0.95) AS p95_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 86400) AS late_callbacks
FROM d GROUP BY 1, 2
"""

CHARGE_STATE_AS_OF_SQL = _DECISIONS + """
, cut AS (SELECT TIMESTAMPTZ '2026-03-16 00:00:00+00' AS t),
first_cancel AS (
  SELECT c.charge_id, min(c.seq) AS cancelled_seq, arg_min(c.received_at, c.seq) AS cancelled_at
  FROM (SELECT DISTINCT seq, received_at, charge_id FROM cancellations) c
  JOIN registered g ON g.charge_id = c.charge_id AND g.seq < c.seq GROUP BY 1),
then_state AS (
  SELECT g.charge_id, g.client_id, g.charge_type, g.total_amount,
         CAST(coalesce(sum(d.amount) FILTER (WHERE d.outcome = 'ACCEPTED'), 0) AS DECIMAL(19,2)) AS paid_amount,
         min(d.seq) FILTER (WHERE d.settles) AS settled_seq,
         min(f.cancelled_seq) FILTER (WHERE f.cancelled_at < (SELECT t FROM cut)) AS cancelled_seq
  FROM registered g
  LEFT JOIN decisions d ON d.charge_id = g.charge_id AND d.received_at < (SELECT t FROM cut)
  LEFT JOIN first_cancel f ON f.charge_id = g.charge_id
  WHERE g.received_at < (SELECT t FROM cut)
  GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN cancelled_seq IS NOT NULL THEN 'CANCELLED' WHEN settled_seq IS NOT NULL THEN 'PAID'
               ELSE 'ACTIVE' END AS status
FROM then_state
"""


def _inquiries_cte() -> str:
    body = NORMALIZE_INQUIRIES_SQL.strip()
    assert body.startswith("WITH ")
    body = body[len("WITH "):].replace("q AS (", "inq_raw AS (", 1).replace("FROM q)", "FROM inq_raw)", 1)
    body = body.replace("f AS (", "inq_fields AS (", 1)
    head, select = body.rsplit("\nSELECT ", 1)
    assert select.endswith("FROM f")
    return head + ",\ninquiries_n AS (SELECT " + select[: -len("FROM f")] + "FROM inq_fields)"


ANSWER_INQUIRIES_SQL = _DECISIONS + ",\n" + _inquiries_cte() + """
, settled AS (SELECT charge_id, min(seq) AS settled_seq FROM decisions WHERE settles GROUP BY 1),
asked AS (
  SELECT i.*, coalesce(e.charge_id, n.charge_id) AS owner
  FROM inquiries_n i
  LEFT JOIN versions e ON NOT i.invalid AND e.kind = 'exact' AND e.bank_code = i.bank_code
       AND e.va_number = i.va_number AND e.valid_from_seq < i.seq AND (e.valid_to_seq IS NULL OR e.valid_to_seq > i.seq)
  LEFT JOIN versions n ON NOT i.invalid AND n.kind = 'number' AND n.va_number = i.va_number
       AND n.valid_from_seq < i.seq AND (n.valid_to_seq IS NULL OR n.valid_to_seq > i.seq)),
answered AS (
  SELECT a.seq, a.bank_code, a.va_number, a.owner, g.description, g.total_amount,
         CASE WHEN a.invalid THEN 'INVALID_REQUEST' WHEN a.owner IS NULL THEN 'INVALID_VA'
              WHEN g.charge_id IS NULL THEN 'INVALID_CHARGE'
              WHEN coalesce(s.settled_seq < a.seq, false) OR coalesce(c.cancelled_seq < a.seq, false) THEN 'INVALID_VA'
              ELSE 'SUCCESS' END AS status
  FROM asked a LEFT JOIN registered g ON g.charge_id = a.owner
  LEFT JOIN settled s ON s.charge_id = a.owner LEFT JOIN applied c ON c.charge_id = a.owner)
SELECT seq, bank_code, va_number, status,
       CASE WHEN status = 'SUCCESS' THEN owner END AS charge_id,
       CASE WHEN status = 'SUCCESS' THEN coalesce(description, 'Customer') END AS description,
       CASE WHEN status = 'SUCCESS' THEN total_amount END AS amount
FROM answered
"""

ACCOUNT_STATE_SQL = _DECISIONS + """
, settling AS (SELECT charge_id, seq, match, bank_code AS sb, va_number AS sv FROM decisions WHERE settles)
SELECT v.bank_code, v.va_number, v.charge_id,
       CASE WHEN s.seq IS NULL THEN 'ACTIVE'
            WHEN s.match = 'exact' AND s.sb = v.bank_code AND s.sv = v.va_number THEN 'PAID'
            ELSE 'CANCELLED' END AS status
FROM versions v LEFT JOIN settling s ON s.charge_id = v.charge_id
WHERE v.kind = 'exact' AND v.valid_to_seq IS NULL
"""

# The signed dialect's shared secret used by the registered screening job.
_SIGNED_SECRET = "sandbox-7c1e-shared-key"

SCREEN_SIGNED_MESSAGES_SQL = """
WITH m AS (
  SELECT *, lower(coalesce(action, '')) AS act,
         CASE WHEN regexp_full_match(tanggal_transaksi, '[0-9]{14}')
              THEN try_strptime(tanggal_transaksi, '%Y%m%d%H%M%S') - INTERVAL 7 HOUR END AS ts
  FROM (SELECT DISTINCT * FROM signed_messages)),
c AS (
  SELECT *,
    CASE WHEN checksum IS NULL
              OR lower(checksum) <> sha1(coalesce(nomor_pembayaran, '') || '""" + _SIGNED_SECRET + """'
                                         || coalesce(tanggal_transaksi, '')) THEN '25'
         WHEN act NOT IN ('inquiry', 'payment') THEN '12'
         WHEN act = 'payment' AND ts IS NULL THEN '30' END AS response_code
  FROM m)
SELECT seq, lower(action) AS action, response_code,
       CASE WHEN response_code IS NULL THEN 'BSI' END AS bank_code,
       CASE WHEN response_code IS NULL THEN nomor_pembayaran END AS va_number,
       CASE WHEN response_code IS NULL AND act = 'payment' THEN id_transaksi END AS bank_reference,
       CASE WHEN response_code IS NULL AND act = 'payment' THEN nilai END AS amount,
       CASE WHEN response_code IS NULL AND act = 'payment' THEN ts END AS payment_timestamp
FROM c
"""

_ALL_CHANNELS = (_VERSIONS + ",\n" + _callbacks_cte() + """
, sm AS (
  SELECT *, lower(coalesce(action, '')) AS act,
         CASE WHEN regexp_full_match(tanggal_transaksi, '[0-9]{14}')
              THEN try_strptime(tanggal_transaksi, '%Y%m%d%H%M%S') - INTERVAL 7 HOUR END AS ts
  FROM (SELECT DISTINCT * FROM signed_messages)),
signed_ok AS (
  SELECT seq, received_at, 'BSI' AS bank_code, nomor_pembayaran AS va_number, id_transaksi AS bank_reference,
         nilai AS amount, CAST(ts AS TIMESTAMPTZ) AS payment_timestamp,
         """ + _blank("nomor_pembayaran") + " OR " + _blank("id_transaksi") + """
           OR nilai IS NULL OR NOT coalesce(nilai > 0, false) OR ts IS NULL AS invalid
  FROM sm
  WHERE checksum IS NOT NULL
    AND lower(checksum) = sha1(coalesce(nomor_pembayaran, '') || '""" + _SIGNED_SECRET + """'
                               || coalesce(tanggal_transaksi, ''))
    AND act = 'payment' AND ts IS NOT NULL),
payments_n AS (
  SELECT 'callback' AS source, * FROM callbacks_n
  UNION ALL BY NAME
  SELECT 'signed' AS source, * FROM signed_ok)
""" + _DECISION_STEPS.format(src="payments_n", extra="source, "))

SETTLE_ALL_CHANNELS_SQL = _ALL_CHANNELS + """
SELECT seq, source, bank_code, va_number, bank_reference, amount, outcome, charge_id, paid_after, settles
FROM decisions
"""


def _account_owner_lookup_sql() -> str:
    from ledgerflow.plans.projection_sql import ROUTED
    return ROUTED + ",\n" + _callbacks_cte() + """
, accounts AS (
  SELECT charge_id, bank_code, va_number
  FROM (SELECT *, row_number() OVER (PARTITION BY bank_code, va_number ORDER BY timestamp, partition, "offset") AS rn
        FROM routed WHERE event_type = 'SiblingVaRegistered')
  WHERE rn = 1),
siblings AS (SELECT charge_id, count(*) AS n FROM accounts GROUP BY 1),
asked AS (SELECT DISTINCT bank_code, va_number FROM callbacks_n WHERE NOT invalid)
SELECT a.bank_code, a.va_number, o.charge_id, coalesce(s.n, 0) AS siblings
FROM asked a
LEFT JOIN accounts o ON o.bank_code = a.bank_code AND o.va_number = a.va_number
LEFT JOIN siblings s ON s.charge_id = o.charge_id
"""


ACCOUNT_OWNER_LOOKUP_SQL = _account_owner_lookup_sql()

BUILD_REPLIES_SQL = _DECISIONS + """
, ids AS (
  SELECT *, md5(coalesce('payment', '') || '|' || coalesce(bank_code, '') || '|' || coalesce(bank_reference, '')
               || '|' || coalesce(CAST(claim_seq AS VARCHAR), '')) AS h
  FROM decisions)
SELECT seq, outcome,
       CASE outcome WHEN 'ACCEPTED' THEN 200 WHEN 'DUPLICATE' THEN 200 WHEN 'REJECTED_INVALID_VA' THEN 404
                    ELSE 400 END AS http_status,
       CASE outcome WHEN 'ACCEPTED' THEN '00' WHEN 'DUPLICATE' THEN '00' WHEN 'REJECTED_INVALID_VA' THEN '03'
                    WHEN 'REJECTED_CHARGE_CLOSED' THEN '13' ELSE '30' END AS response_code,
       CASE WHEN claim_seq IS NOT NULL THEN substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4)
                 || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS event_id
FROM ids
"""
