"""Bulk charge files: each a JSON array of charge requests with nested accounts, over any number of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerflow.functions.money import MONEY


def read_charge_files(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` -> (file_name, position, readable, seq, and the fields of a charge request).

    One row per array element, with positions from 1. A file that is no complete JSON array gives one row with
    position 0; it and elements that are no objects are not ``readable``. Spark passes over files of no bytes. ``seq`` numbers all rows by file name and
    position; ``received_at`` is when the file was written. A file is named by its folder ``file_name=<name>``, or
    else by itself. A JSON array cannot be split, so one task reads a file whole: load many files, not one huge one.
    """
    files = spark.read.text(path, wholetext=True)
    name = F.col("file_name").cast("string") if "file_name" in files.columns else F.col("_metadata.file_name")
    # Inside another array, text after the end of the file's own array is an error too.
    wrapped = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), "array<array<variant>>")
    entries = (files.select(name.alias("file_name"), F.col("_metadata.file_path").alias("path"),
                            F.col("_metadata.file_modification_time").alias("received_at"), wrapped.alias("arrays"))
               .withColumn("entries", F.when(F.size("arrays") == 1, F.col("arrays")[0]))
               .withColumn("rows", F.when(F.col("entries").isNull(), 1).otherwise(F.size("entries"))))
    # One row per file, so a single task can order them.
    earlier = Window.orderBy("file_name", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = entries.select("file_name", "path", "rows").withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    # Whether a file is broken is settled first: a row per element must not carry the whole array along.
    placed = entries.withColumn("broken", F.col("entries").isNull()).join(starts.select("path", "start"), "path").select(
        "file_name", "received_at", "start", "broken", F.posexplode_outer("entries").alias("index", "entry"))
    elements = placed.where("broken OR index IS NOT NULL")  # an empty array has no rows
    return elements.select(
        "file_name", F.when(F.col("broken"), 0).otherwise(F.col("index") + 1).cast("int").alias("position"),
        F.coalesce(F.schema_of_variant("entry").startswith("OBJECT"), F.lit(False)).alias("readable"),
        (F.col("start") + F.coalesce("index", F.lit(0)) + 1).alias("seq"), "received_at",
        _text("entry", "chargeId").alias("charge_id"), _text("entry", "clientId").alias("client_id"),
        F.lit(None).cast("string").alias("header_client_id"), _text("entry", "chargeType").alias("charge_type"),
        F.try_variant_get("entry", "$.totalAmount", MONEY.simpleString()).alias("total_amount"), _text("entry", "description").alias("description"),
        F.transform(F.try_variant_get("entry", "$.siblingVas", "array<variant>"), lambda account: F.struct(
            _text(account, "bankCode").alias("bank_code"), _text(account, "vaNumber").alias("va_number"))).alias("sibling_vas"))


def _text(entry: Column | str, field: str) -> Column:
    return F.try_variant_get(entry, f"$.{field}", "string")
