"""Bank end-of-day statement reconciliation against the ledger.

A statement file is a header line followed by ``va_number,bank_reference,amount,date``
lines.  Lines split on every comma (no quoting); trailing empty fields are
dropped and lines with fewer than three fields are skipped.  Reference and
amount are trimmed of control characters and spaces.  One amount that is not a
decimal literal fails the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions.money import PARSE_DECIMAL
from ledgerflow.operators.signed import BANK_ZONE

DECIMAL_LITERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Decimals that the parsed type would round off; such an amount equals no ledger amount.
BELOW_PRECISION = r"\.\d{18}\d*[1-9]"
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _trim_control(col):
    return F.regexp_replace(col, EDGE_CONTROL, "")


def statement_lines(raw: DataFrame) -> DataFrame:
    """Raw lines -> counted lines with parsed fields and a per-line ``bad_amount`` flag.

    raw: file_name, bank_code, settlement_date, line_no, line.  Copies of a
    (file_name, line_no) collapse; the lowest line_no of each file is its header.
    """
    lines = raw.distinct()
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("_header_no"))
    fields = F.split(F.regexp_replace(F.col("line"), r",+\z", ""), ",", -1)
    body = (lines.join(headers, "file_name")
            .filter(F.col("line_no") != F.col("_header_no"))
            .withColumn("_f", fields)
            .filter(F.size("_f") >= 3))
    amount_text = _trim_control(F.col("_f")[2])
    return body.select(
        "file_name", "bank_code", "settlement_date", "line_no", "line",
        _trim_control(F.col("_f")[1]).alias("bank_reference"),
        F.when(amount_text.rlike(DECIMAL_LITERAL) & ~amount_text.rlike(BELOW_PRECISION), amount_text.try_cast(PARSE_DECIMAL))
        .alias("amount"),
        amount_text.try_cast(PARSE_DECIMAL).alias("listed_amount"),
        (~amount_text.rlike(DECIMAL_LITERAL)).alias("bad_amount"))


def statement_files(raw: DataFrame) -> DataFrame:
    """One row per file: file_name, bank_code, settlement_date."""
    return raw.groupBy("file_name").agg(F.min("bank_code").alias("bank_code"),
                                        F.min("settlement_date").alias("settlement_date"))


def failed_files(lines: DataFrame) -> DataFrame:
    """Files with an unparseable amount, with the first offending line."""
    return (lines.filter("bad_amount").groupBy("file_name")
            .agg(F.min(F.struct("line_no", "line")).alias("_l"))
            .select("file_name", F.col("_l.line_no").alias("line_no"), F.col("_l.line").alias("line")))


def reconcile_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Label counted lines of files that did not fail: MATCHED, AMOUNT_DIFFERS or MISSING."""
    good = lines.join(failed_files(lines).select("file_name"), "file_name", "left_anti")
    led = ledger.select(F.col("bank_code").alias("_lb"), F.col("bank_reference").alias("_lr"),
                        F.col("amount").alias("ledger_amount"))
    joined = good.join(led, (F.col("bank_code") == F.col("_lb")) & (F.col("bank_reference") == F.col("_lr")),
                       "left")
    result = (F.when(F.col("_lr").isNull(), F.lit("MISSING"))
              .when(F.col("amount") == F.col("ledger_amount"), F.lit("MATCHED"))
              .otherwise(F.lit("AMOUNT_DIFFERS")))
    return joined.select("file_name", "bank_code", "settlement_date", "line_no", "bank_reference",
                         "amount", result.alias("result"), "ledger_amount")


def reconcile_statements(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file that did not fail: total, matched and discrepancy counts (zeros for header-only files)."""
    lines = statement_lines(raw)
    labelled = reconcile_lines(lines, ledger)
    counts = (labelled.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("total_records"),
                   F.count_if(F.col("result") == "MATCHED").alias("matched_records")))
    files = statement_files(raw).join(failed_files(lines).select("file_name"), "file_name", "left_anti")
    return (files.join(counts, "file_name", "left")
            .select("file_name", "bank_code", "settlement_date",
                    F.coalesce("total_records", F.lit(0)).cast("long").alias("total_records"),
                    F.coalesce("matched_records", F.lit(0)).cast("long").alias("matched_records"))
            .withColumn("discrepancy_records", F.col("total_records") - F.col("matched_records")))


def file_outcomes(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every file, RECONCILED with its counts or FAILED with the first line that has no decimal amount."""
    failed = failed_files(statement_lines(raw)).select("file_name", F.col("line_no").cast("long").alias("error_line_no"),
                                                       F.col("line").alias("error_line"))
    counts = reconcile_statements(raw, ledger).drop("bank_code", "settlement_date")
    status = F.when(F.col("error_line_no").isNull(), "RECONCILED").otherwise("FAILED")
    return (statement_files(raw).join(counts, "file_name", "left").join(failed, "file_name", "left")
            .select("file_name", "bank_code", "settlement_date", status.alias("status"), "total_records", "matched_records",
                    "discrepancy_records", "error_line_no", "error_line"))


def day_discrepancies(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Worklist per (bank_code, settlement_date, bank_reference), with the first reason that applies.

    UNMATCHED_CREDIT: the ledger lacks a listed payment. AMOUNT_MISMATCH: a line's amount differs from the
    ledger's. DUPLICATE_PAYMENT: listed more than once that day. UNREPORTED: a ledger row that its bank lists on
    no day, though a file for its payment day (bank local time) reconciled. Files that fail are left out.
    Lines are summed up per reference first, so one join with the ledger finds all four.
    """
    lines = statement_lines(raw)
    failed = failed_files(lines).select("file_name")
    reported = (statement_files(raw).join(failed, "file_name", "left_anti")
                .select(F.col("bank_code").alias("_fb"), F.col("settlement_date").alias("_fd")).distinct())
    listed = (lines.join(failed, "file_name", "left_anti").groupBy("bank_code", "settlement_date", "bank_reference")
              .agg(F.count("*").alias("lines"), F.try_sum("listed_amount").cast(PARSE_DECIMAL).alias("listed_amount"),
                   F.min("amount").alias("_low"), F.max("amount").alias("_high"), F.count("amount").alias("_exact")))
    paid_on = F.to_date(F.from_utc_timestamp("payment_timestamp", BANK_ZONE))
    led = ledger.select(F.col("bank_code").alias("_lb"), F.col("bank_reference").alias("_lr"), F.col("amount").alias("ledger_amount"),
                        paid_on.alias("_ld"), F.lit(True).alias("_known"))
    both = listed.join(led, (F.col("bank_code") == F.col("_lb")) & (F.col("bank_reference") == F.col("_lr")), "full_outer")
    both = both.join(reported, F.col("lines").isNull() & (F.col("_lb") == F.col("_fb")) & (F.col("_ld") == F.col("_fd")), "left")
    amounts_agree = F.coalesce((F.col("_exact") == F.col("lines")) & (F.col("_low") == F.col("ledger_amount"))
                               & (F.col("_high") == F.col("ledger_amount")), F.lit(False))
    reason = (F.when(F.col("lines").isNull(), F.when(F.col("_fb").isNotNull(), F.lit("UNREPORTED")))
              .when(F.col("_known").isNull(), F.lit("UNMATCHED_CREDIT"))
              .when(~amounts_agree, F.lit("AMOUNT_MISMATCH"))
              .when(F.col("lines") > 1, F.lit("DUPLICATE_PAYMENT")))
    unlisted = F.col("lines").isNull()
    return both.withColumn("reason", reason).where("reason is not null").select(
        F.coalesce("bank_code", "_lb").alias("bank_code"), F.coalesce("settlement_date", "_ld").alias("settlement_date"),
        F.when(unlisted, F.col("_lr")).otherwise(F.col("bank_reference")).alias("bank_reference"), "reason",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.when(unlisted, F.lit(0).cast(PARSE_DECIMAL)).otherwise(F.col("listed_amount")).alias("listed_amount"), "ledger_amount")


def reconciliation_by_bank_date(raw: DataFrame, results: DataFrame) -> DataFrame:
    """Roll file results up to (bank_code, settlement_date), counting failed files too."""
    files = statement_files(raw).join(results.select("file_name", F.lit(True).alias("_ok")),
                                      "file_name", "left")
    per_day = files.groupBy("bank_code", "settlement_date").agg(
        F.count_if(F.col("_ok").isNotNull()).alias("files"),
        F.count_if(F.col("_ok").isNull()).alias("failed_files"))
    sums = results.groupBy("bank_code", "settlement_date").agg(
        F.sum("total_records").alias("t"), F.sum("matched_records").alias("m"),
        F.sum("discrepancy_records").alias("d"))
    return per_day.join(sums, ["bank_code", "settlement_date"], "left").select(
        "bank_code", "settlement_date", "files", "failed_files",
        F.coalesce("t", F.lit(0)).cast("long").alias("total_records"),
        F.coalesce("m", F.lit(0)).cast("long").alias("matched_records"),
        F.coalesce("d", F.lit(0)).cast("long").alias("discrepancy_records"))
