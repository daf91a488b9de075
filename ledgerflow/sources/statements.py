"""Bank end-of-day statement files, read as raw numbered lines.

A file of any size is read by many tasks. Each counts the lines of its own part, and the parts before it add
up to a line's number in the file. Lines may end in LF or CRLF; reconciliation applies its own rules to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerflow.session import cut_lineage

#: A landing folder keeps each file below ``bank_code=<code>/settlement_date=<date>/file_name=<name>``.
LANDED_FILE = "value string, bank_code string, settlement_date date, file_name string"


def read_statement_files(spark: SparkSession, path: str, bank_code: str | None = None,
                         settlement_date: str | None = None) -> DataFrame:
    """Statement files below ``path`` -> (file_name, bank_code, settlement_date, line_no, line).

    Without explicit values, bank and date come from names shaped
    ``eod_<BANK>_<yyyyMMdd>_<n>.csv``. A file of no bytes has no lines.
    """
    name = F.col("_metadata.file_name")
    parts = F.split(name, "_")
    bank = F.lit(bank_code) if bank_code is not None else F.get(parts, F.lit(1))
    day = (F.to_date(F.lit(settlement_date)) if settlement_date is not None
           else F.try_to_date(F.get(parts, F.lit(2)), "yyyyMMdd"))
    return number_lines(_with_places(spark.read.text(path), name, bank, day))


def landed_statement_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a landing folder as a stream, for ``number_lines`` to number in each micro-batch."""
    return _with_places(spark.readStream.schema(LANDED_FILE).text(path), *map(F.col, ("file_name", "bank_code", "settlement_date")))


def _with_places(lines: DataFrame, name: Column, bank: Column, day: Column) -> DataFrame:
    return lines.select(name.alias("file_name"), bank.alias("bank_code"), day.alias("settlement_date"), F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, empty lines included.

    Rows keep the order of the file within its part, so one row per part is all that is shuffled to find
    where a part starts.
    """
    placed = cut_lineage(lines.withColumn("place", F.monotonically_increasing_id()))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("path", "part").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
             .withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))))
    return placed.join(parts, ["path", "part"]).select(
        "file_name", "bank_code", "settlement_date", (F.col("before") + F.col("place") - F.col("first") + 1).cast("int").alias("line_no"), "line")
