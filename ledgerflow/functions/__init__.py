"""Column expressions shared by the operators."""

from ledgerflow.functions.text import is_blank, not_blank, is_json, is_json_object, is_uuid
from ledgerflow.functions.money import (
    MONEY, WIDE_MONEY, exact_money, to_money, rupiah, sum_money, sum_money_or_zero,
)
from ledgerflow.functions.ids import stable_uuid

__all__ = [
    "is_blank", "not_blank", "is_json", "is_json_object", "is_uuid",
    "MONEY", "WIDE_MONEY", "exact_money", "to_money", "rupiah", "sum_money", "sum_money_or_zero",
    "stable_uuid",
]
