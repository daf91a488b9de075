"""Acknowledgements: HTTP status and bank response code for each decision or message."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Outcome -> (HTTP status, bank response code) of the callback API.
OUTCOME_REPLIES = {
    "ACCEPTED": (200, "00"),
    "DUPLICATE": (200, "00"),
    "REJECTED_INVALID_VA": (404, "03"),
    "REJECTED_CHARGE_CLOSED": (400, "13"),
    "REJECTED_INVALID_AMOUNT": (400, "13"),
    "REJECTED_INVALID_REQUEST": (400, "30"),
}

# Inquiry status -> bank response code of the signed dialect.
INQUIRY_CODES = {"SUCCESS": "00", "INVALID_VA": "03", "INVALID_CHARGE": "03", "INVALID_REQUEST": "30"}


def _lookup(col, mapping, pick):
    expr = None
    for key, value in mapping.items():
        v = pick(value)
        expr = F.when(col == key, F.lit(v)) if expr is None else expr.when(col == key, F.lit(v))
    return expr


def build_replies(decisions: DataFrame) -> DataFrame:
    """seq, outcome, http_status, response_code, event_id for every callback decision."""
    outcome = F.col("outcome")
    return decisions.select(
        "seq", "outcome",
        _lookup(outcome, OUTCOME_REPLIES, lambda v: v[0]).cast("int").alias("http_status"),
        _lookup(outcome, OUTCOME_REPLIES, lambda v: v[1]).alias("response_code"),
        "event_id")


def signed_replies(screened: DataFrame, payment_decisions: DataFrame, inquiry_answers: DataFrame) -> DataFrame:
    """One reply per signed message; HTTP is always 200 and the code sits in the body."""
    pay = payment_decisions.select("seq", F.col("outcome").alias("_outcome"))
    inq = inquiry_answers.select("seq", F.col("status").alias("_status"), F.col("amount").alias("_amount"))
    joined = screened.join(pay, "seq", "left").join(inq, "seq", "left")
    code = F.coalesce(F.col("response_code"),
                      _lookup(F.col("_outcome"), OUTCOME_REPLIES, lambda v: v[1]),
                      _lookup(F.col("_status"), INQUIRY_CODES, lambda v: v))
    return joined.select(
        "seq", "action", F.lit(200).alias("http_status"), code.alias("response_code"),
        F.when(F.col("_status") == "SUCCESS", F.col("_amount")).alias("amount"))


# Wordings of the signed dialect per response code, where the outcome does not say more.
SIGNED_MESSAGES = {"03": "Virtual account not found", "13": "Charge is closed", "25": "Invalid Checksum", "30": "Invalid request"}


def signed_reply_bodies(messages: DataFrame, replies: DataFrame, payment_decisions: DataFrame,
                        inquiry_answers: DataFrame) -> DataFrame:
    """The body fields of every signed reply: code, message and, with code '00', the echoed request.

    ``replies`` comes from ``signed_replies``. A payment adds the event id of the payment that claimed its
    reference; an inquiry adds the customer's name and the amount due. Empty texts become null.
    """
    pay = payment_decisions.select("seq", F.col("outcome").alias("_outcome"), F.col("event_id").alias("_event"))
    inq = inquiry_answers.select("seq", F.col("description").alias("_name"))
    request = messages.distinct().drop("action")
    joined = replies.join(request, "seq").join(pay, "seq", "left").join(inq, "seq", "left")
    code, answered = F.col("response_code"), F.col("response_code") == "00"
    message = (F.when(F.col("_outcome") == "ACCEPTED", F.lit("Payment accepted"))
               .when(F.col("_outcome") == "DUPLICATE", F.lit("bankReference already processed for bankCode BSI"))
               .when(answered, F.lit("OK"))
               .when(code == "12", F.concat(F.lit("Action "), F.lower(F.coalesce("action", F.lit(""))), F.lit(" tidak dikenal")))
               .otherwise(_lookup(code, SIGNED_MESSAGES, lambda text: text)))

    def text(source: str, name: str):
        return F.when(answered & (F.col(source) != ""), F.col(source)).alias(name)

    due = F.when(answered, F.col("amount"))
    return joined.select(
        "seq", "response_code", message.alias("response_message"), text("nomor_pembayaran", "nomor_pembayaran"),
        text("_event", "referensi_pembayaran"), text("_name", "nama"), due.alias("tagihan_total"), due.alias("tagihan_efektif"),
        *[text(name, name) for name in ("tanggal_transaksi", "id_transaksi", "kode_bank", "kode_channel", "kode_terminal")])


def as_json_bodies(bodies: DataFrame) -> DataFrame:
    """``seq`` and the reply as JSON in the bank's field names (camel case), without null fields."""
    def camel(name: str) -> str:
        first, *rest = name.split("_")
        return first + "".join(part.capitalize() for part in rest)

    fields = [F.col(name).alias(camel(name)) for name in bodies.columns if name != "seq"]
    return bodies.select("seq", F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("body"))
