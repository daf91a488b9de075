"""Dashboard listings and roll-ups over the reporting tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions.money import MONEY, rupiah, sum_money_or_zero

LOCAL_ZONE = "+07:00"


def charge_report(charges: DataFrame, client_id: str | None = None, status: str | None = None) -> DataFrame:
    """Charges with 'Rp 1,000,000.00' display amounts, optionally by client and status."""
    df = charges
    if client_id is not None:
        df = df.filter(F.col("client_id") == client_id)
    if status is not None:
        df = df.filter(F.col("status") == status)
    return df.select("id", "client_id", "charge_type", "status",
                     rupiah(F.col("total_amount")).alias("total_display"),
                     rupiah(F.col("paid_amount")).alias("paid_display"),
                     rupiah(F.col("remaining_amount")).alias("remaining_display"))


def payment_history(ledger: DataFrame, charge_id: str | None = None, bank_code: str | None = None,
                    bank_reference: str | None = None, references: DataFrame | None = None) -> DataFrame:
    """Ledger rows labelled SUCCESS or DOUBLE SETTLEMENT; filters by charge, key or a reference table."""
    df = ledger
    if charge_id is not None:
        df = df.filter(F.col("charge_id") == charge_id)
    if bank_code is not None:
        df = df.filter(F.col("bank_code") == bank_code)
    if bank_reference is not None:
        df = df.filter(F.col("bank_reference") == bank_reference)
    if references is not None:
        df = df.join(references.select("bank_reference").distinct(), "bank_reference", "left_semi")
    label = F.when(F.col("is_double_settlement"), F.lit("DOUBLE SETTLEMENT")).otherwise(F.lit("SUCCESS"))
    return df.select("id", "charge_id", "bank_code", "va_number", "bank_reference", "amount",
                     "payment_timestamp", label.alias("label"))


def account_directory(accounts: DataFrame, charge_ids: DataFrame | None = None,
                      keys: DataFrame | None = None) -> DataFrame:
    """Siblings of given charges, or owners of given exact (bank_code, va_number) pairs."""
    df = accounts
    if charge_ids is not None:
        df = df.join(charge_ids.select("charge_id").distinct(), "charge_id", "left_semi")
    if keys is not None:
        df = df.join(keys.select("bank_code", "va_number").distinct(), ["bank_code", "va_number"], "left_semi")
    return df


def account_owner_lookup(keys: DataFrame, accounts: DataFrame) -> DataFrame:
    """Owner charge and its sibling count for each distinct exact (bank_code, va_number) key."""
    siblings = accounts.groupBy("charge_id").agg(F.count(F.lit(1)).alias("siblings"))
    owners = accounts.select("bank_code", "va_number", "charge_id")
    return (keys.select("bank_code", "va_number").distinct()
            .join(owners, ["bank_code", "va_number"], "left")
            .join(siblings, "charge_id", "left")
            .select("bank_code", "va_number", "charge_id",
                    F.coalesce(F.col("siblings"), F.lit(0)).cast("long").alias("siblings")))


def outstanding_by_client(charges: DataFrame) -> DataFrame:
    """Per client: charge count, status mix and summed amounts."""
    return charges.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_if(F.col("status") == "ACTIVE").alias("active"),
        F.count_if(F.col("status") == "PARTIALLY_PAID").alias("partially_paid"),
        F.count_if(F.col("status") == "FULLY_PAID").alias("fully_paid"),
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.sum("paid_amount").cast(MONEY).alias("paid_amount"),
        F.sum("remaining_amount").cast(MONEY).alias("remaining_amount"))


def bank_day_collections(ledger: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per bank and local payment date: good payments and double settlements with sums."""
    local_date = F.to_date(F.from_utc_timestamp(F.col("payment_timestamp"), zone))
    good = ~F.col("is_double_settlement")
    return ledger.groupBy("bank_code", local_date.alias("local_date")).agg(
        F.count_if(good).alias("payments"),
        sum_money_or_zero(F.when(good, F.col("amount"))).alias("amount"),
        F.count_if(~good).alias("flagged"),
        sum_money_or_zero(F.when(~good, F.col("amount"))).alias("flagged_amount"))


def va_reuse_report(versions: DataFrame) -> DataFrame:
    """Exact account keys registered more than once, with first and current owner."""
    return (versions.filter(F.col("kind") == "exact")
            .groupBy("bank_code", "va_number")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min_by("charge_id", "valid_from_seq").alias("first_charge_id"),
                 F.max_by("charge_id", "valid_from_seq").alias("current_charge_id"))
            .filter(F.col("versions") >= 2))


def filter_references(df: DataFrame, references: Iterable[str]) -> DataFrame:
    return df.filter(F.col("bank_reference").isin(list(references)))


def gateway_overview(charges: DataFrame, decisions: DataFrame, published: DataFrame) -> DataFrame:
    """Per registered charge: its published balance, its accepted payments, and what has to be refunded.

    The balance is null for a charge that the reporting tables do not hold.
    """
    refund = F.col("outcome") == "REJECTED_CHARGE_CLOSED"
    counts = (decisions.where(refund | (F.col("outcome") == "ACCEPTED")).groupBy("charge_id")
              .agg(F.count_if(~refund).alias("payments"), F.count_if(refund).alias("refund_count"),
                   F.sum(F.when(refund, F.col("amount"))).alias("refund_amount")))
    balances = published.select(F.col("id").alias("charge_id"), "paid_amount", "remaining_amount", "status")
    zero = F.lit(0)
    return (charges.select("charge_id", "client_id", "charge_type", "total_amount")
            .join(balances, "charge_id", "left").join(counts, "charge_id", "left")
            .select("charge_id", "client_id", "charge_type", "total_amount", "paid_amount", "remaining_amount", "status",
                    F.coalesce("payments", zero).cast("long").alias("payments"),
                    F.coalesce("refund_count", zero).cast("long").alias("refund_count"),
                    F.coalesce("refund_amount", zero).cast("decimal(19,2)").alias("refund_amount")))
