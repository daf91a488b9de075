"""Conform raw command feeds: charge requests, callbacks, inquiries and signed messages.

Every feed is deduplicated on ``seq`` (rows with equal ``seq`` are one delivery
repeated) and validated without defaulting anything: invalid rows stay in the
output with an ``invalid`` flag or a list of reasons, so downstream decisions can
answer them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from ledgerflow.functions.money import MONEY, PARSE_DECIMAL
from ledgerflow.functions.text import is_blank, is_json_object

# Field aliases of the callback dialects, in precedence order.
CALLBACK_ALIASES = {
    "bank_code": ["bankCode", "bank_code", "kodeBank"],
    "va_number": ["vaNumber", "va_number", "virtualAccountNo"],
    "bank_reference": ["bankReference", "bank_reference", "referenceNo"],
    "amount": ["amount", "paid_amount", "paidAmount"],
    "payment_timestamp": ["paymentTimestamp", "payment_timestamp"],
}

# Field aliases of the inquiry dialects, in precedence order.
INQUIRY_ALIASES = {
    "bank_code": ["bankCode", "bank_code", "kodeBank", "partnerServiceId"],
    "va_number": ["vaNumber", "va_number", "virtualAccountNo", "nomorPembayaran"],
}

# A JSON number, bare or quoted.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# ISO-8601 date-time that carries 'Z' or a numeric offset.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def dedupe_deliveries(df: DataFrame) -> DataFrame:
    """One row per ``seq``: equal ``seq`` means the same delivery repeated.

    Copies are identical rows, so a hash aggregate over all columns collapses
    them (map-side combined; no sort-based first-value aggregate).
    """
    return df.distinct()


CORRUPT = "_corrupt_record"


def parse_text_object(body: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(parsed struct, whether ``body`` is a well-formed JSON object) for an all-text schema.

    Text fields never fail conversion, so the parser's corrupt-record column
    flags exactly the malformed documents (truncated, raw control characters
    inside strings), which a lenient key scan would let through.
    """
    assert all(isinstance(f.dataType, T.StringType) for f in schema.fields)
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    parsed = F.from_json(body, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT})
    ok = is_json_object(body) & parsed[CORRUPT].isNull()
    return parsed, ok


def _string_struct(names):
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset, as a UTC timestamp; anything else is null."""
    with_seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(ISO_WITH_OFFSET), with_seconds.try_cast(T.TimestampType()))


def decimal_places(number: Column) -> Column:
    """Digits after the point that a number's text needs, however long it is; negative for whole tens and up.

    Decimal types round such digits off, so they are counted in the text: those up to the last one that is
    not zero, moved by the exponent.
    """
    exponent = F.coalesce(F.regexp_extract(number, r"[eE]([+-]?\d+)", 1).try_cast("int"), F.lit(0))
    fraction = F.length(F.regexp_extract(number, r"\.(\d*[1-9])", 1))
    zeros = F.length(F.regexp_extract(number, r"[1-9](0*)(?:\.0*)?(?:[eE]|\s*$)", 1))
    return F.when(fraction > 0, fraction).otherwise(-zeros) - exponent


def conform_callback_bodies(raw: DataFrame) -> DataFrame:
    """Typed callback fields from the JSON body, keeping every other column of ``raw``."""
    text_fields = [a for k in ("bank_code", "va_number", "bank_reference", "payment_timestamp")
                   for a in CALLBACK_ALIASES[k]]
    amount_aliases = CALLBACK_ALIASES["amount"]
    typed_schema = T.StructType(
        [T.StructField(n, T.StringType(), True) for n in text_fields]
        + [T.StructField(n, PARSE_DECIMAL, True) for n in amount_aliases])
    # Amount aliases read as text only to tell a present value from a JSON null.
    presence_schema = _string_struct(amount_aliases)
    j = F.from_json("body", typed_schema)
    p, ok = parse_text_object(F.col("body"), presence_schema)
    parsed = raw.withColumn("_j", j).withColumn("_p", p).withColumn("_obj", ok)

    def first(key):
        return F.coalesce(*[F.col(f"_j.{a}") for a in CALLBACK_ALIASES[key]])

    amount_wide = F.lit(None).cast(PARSE_DECIMAL)
    amount_text = F.coalesce(*[F.col(f"_p.{alias}") for alias in amount_aliases])
    for alias in reversed(amount_aliases):
        amount_wide = F.when(F.col(f"_p.{alias}").isNotNull(), F.col(f"_j.{alias}")).otherwise(amount_wide)
    as_money = amount_wide.try_cast(MONEY)
    exact = (as_money.isNotNull() & (as_money == amount_wide) & amount_text.rlike(NUMBER)
             & (decimal_places(amount_text) <= 2))
    ts_text = first("payment_timestamp")
    out = (parsed
           .withColumn("bank_code", F.when(F.col("_obj"), first("bank_code")))
           .withColumn("va_number", F.when(F.col("_obj"), first("va_number")))
           .withColumn("bank_reference", F.when(F.col("_obj"), first("bank_reference")))
           .withColumn("amount", F.when(F.col("_obj") & exact, as_money))
           .withColumn("payment_timestamp", F.when(F.col("_obj"), parse_iso_instant(ts_text)))
           .withColumn("_amount_ok", exact & (amount_wide > 0)))
    invalid = (~F.col("_obj") | is_blank(F.col("bank_code")) | is_blank(F.col("va_number"))
               | is_blank(F.col("bank_reference")) | ~F.coalesce(F.col("_amount_ok"), F.lit(False))
               | F.col("payment_timestamp").isNull())
    return out.withColumn("invalid", invalid).drop("_j", "_p", "_obj", "_amount_ok")


def normalize_callbacks(raw: DataFrame) -> DataFrame:
    """Mixed-dialect callback feed -> one typed row per seq with an ``invalid`` flag.

    Columns: seq, received_at, bank_code, va_number, bank_reference, amount,
    payment_timestamp, invalid.  Strings are kept untrimmed; amount is null when it
    cannot be read exactly as decimal(19,2); nothing is defaulted.
    """
    return (conform_callback_bodies(dedupe_deliveries(raw.select("seq", "received_at", "body")))
            .select("seq", "received_at", "bank_code", "va_number", "bank_reference", "amount",
                    "payment_timestamp", "invalid"))


def conform_inquiry_bodies(raw: DataFrame) -> DataFrame:
    """(seq, received_at, bank_code, va_number, invalid) of each inquiry's JSON body, values untrimmed."""
    fields = [a for k in ("bank_code", "va_number") for a in INQUIRY_ALIASES[k]]
    j, ok = parse_text_object(F.col("body"), _string_struct(fields))
    df = raw.withColumn("_j", j).withColumn("_obj", ok)
    for key, aliases in INQUIRY_ALIASES.items():
        df = df.withColumn(key, F.when(F.col("_obj"), F.coalesce(*[F.col(f"_j.{a}") for a in aliases])))
    invalid = ~F.col("_obj") | is_blank(F.col("bank_code")) | is_blank(F.col("va_number"))
    return df.select("seq", "received_at", "bank_code", "va_number", invalid.alias("invalid"))


def normalize_inquiries(raw: DataFrame) -> DataFrame:
    """Inquiry feed -> one conformed row per seq."""
    return conform_inquiry_bodies(dedupe_deliveries(raw.select("seq", "received_at", "body")))


def _usable_sibling(x: Column) -> Column:
    return ~is_blank(x["bank_code"]) & ~is_blank(x["va_number"])


def validate_charge_requests(requests: DataFrame) -> DataFrame:
    """One row per seq with ``valid`` and ``reasons`` (failed rules, in rule order)."""
    reqs = dedupe_deliveries(requests)
    reasons = F.array_compact(F.array(
        F.when(is_blank(F.col("client_id")), F.lit("client_id")),
        F.when(is_blank(F.col("charge_type")), F.lit("charge_type")),
        F.when(F.col("total_amount").isNull() | (F.col("total_amount") <= 0), F.lit("total_amount"))))
    return (reqs.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .withColumn("sibling_count", F.coalesce(
                F.size(F.filter("sibling_vas", _usable_sibling)), F.lit(0)).cast("int")))


DEFAULT_CLIENT = "DEFAULT_CLIENT"


def effective_client(client_id: Column, header_client_id: Column) -> Column:
    """The body's client if non-blank, else the header's, else DEFAULT_CLIENT.

    Only reachable when requests bypass validation (a blank body client fails it).
    """
    return (F.when(~is_blank(client_id), client_id)
            .when(~is_blank(header_client_id), header_client_id)
            .otherwise(F.lit(DEFAULT_CLIENT)))


def ingest_charge_requests(requests: DataFrame, validate: bool = True) -> DataFrame:
    """Validated requests with ``registered`` marking the first valid request per charge_id.

    Later valid requests with the same id are resubmissions and change nothing.
    The first-per-charge pick is an aggregate joined back (skew-safe), not a window.
    With ``validate=False`` (trusted bulk loads) every request is valid and the
    client falls back to the header value, then DEFAULT_CLIENT.
    """
    checked = validate_charge_requests(requests)
    if not validate:
        checked = (checked.withColumn("client_id", effective_client(F.col("client_id"), F.col("header_client_id")))
                   .withColumn("reasons", F.array().cast("array<string>"))
                   .withColumn("valid", F.lit(True)))
    first_valid = (checked.filter("valid").groupBy("charge_id")
                   .agg(F.min("seq").alias("_first_seq")))
    return (checked.join(first_valid, "charge_id", "left")
            .withColumn("registered", F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False)))
            .drop("_first_seq"))


def registered_charges(ingested: DataFrame) -> DataFrame:
    """The registered charges: charge_id, seq, received_at, client_id, charge_type,
    total_amount, description, sibling_vas."""
    return ingested.filter("registered").select(
        "charge_id", "seq", "received_at", "client_id", "charge_type", "total_amount",
        "description", "sibling_vas")


def rejected_requests(ingested: DataFrame) -> DataFrame:
    return ingested.filter(~F.col("valid")).select("seq", "received_at", "charge_id", "reasons")
