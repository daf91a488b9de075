"""Bulk loading of charges and their accounts from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow import schemas
from ledgerflow.operators import ingest, registry
from ledgerflow.session import cut_lineage
from ledgerflow.sinks.tables import write_and_read
from ledgerflow.sources.charge_files import read_charge_files


def import_charge_files(spark: SparkSession, path: str) -> DataFrame:
    """Register the charges of all files below ``path`` and return what became of every array element.

    A charge registers with its first valid element by file name and position. Publishes the registered charges,
    their accounts, the rejected elements with reasons, and the unreadable files and elements.
    """
    elements = cut_lineage(read_charge_files(spark, path))
    ingested = cut_lineage(ingest.ingest_charge_requests(elements.where("readable").select(*schemas.CHARGE_REQUESTS.names)))
    charges = ingest.registered_charges(ingested)
    write_and_read(spark, charges, "imported_charges")
    write_and_read(spark, registry.account_versions(charges), "imported_accounts")
    write_and_read(spark, ingest.rejected_requests(ingested), "rejected_imports")
    write_and_read(spark, elements.where("not readable").select("file_name", "position"), "unreadable_imports")
    status = (F.when(~F.col("readable"), "UNREADABLE").when(~F.col("valid"), "REJECTED")
              .when(F.col("registered"), "REGISTERED").otherwise("REPEATED"))
    return (elements.select("file_name", "position", "readable", "seq", "charge_id")
            .join(ingested.select("seq", "valid", "registered", "reasons"), "seq", "left")
            .select("file_name", "position", "charge_id", status.alias("status"),
                    F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")))
