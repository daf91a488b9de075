"""Money is decimal(19,2) end to end; never a double."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 2)
WIDE_MONEY = DecimalType(29, 2)
# Parse width for incoming amounts: wide enough to see a third decimal or an
# overflow before narrowing to MONEY.
PARSE_DECIMAL = DecimalType(38, 18)


def to_money(col: Column) -> Column:
    return col.cast(MONEY)


def exact_money(col: Column) -> Column:
    """The value as MONEY when it converts without rounding or overflow, else null."""
    as_money = col.try_cast(MONEY)
    return F.when(as_money.isNotNull() & (as_money == col), as_money)


def sum_money(col: Column) -> Column:
    """Sum narrowed back to MONEY (Spark widens decimal sums by ten digits)."""
    return F.sum(col).cast(MONEY)


def sum_money_or_zero(col: Column, wide: bool = False) -> Column:
    target = WIDE_MONEY if wide else MONEY
    return F.coalesce(F.sum(col), F.lit(0)).cast(target)


def rupiah(col: Column) -> Column:
    """Display text like 'Rp 1,000,000.00'; negatives read 'Rp -1,000.00'."""
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("Rp "), F.when(col < 0, F.lit("-")).otherwise(F.lit("")),
                 F.format_number(F.abs(col), 2)))
