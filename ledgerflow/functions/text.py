"""String predicates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode White_Space: the ASCII controls \t \n \v \f \r, space, U+0085 and the
# separator categories (no-break spaces, U+2000..U+200A, U+2028/9, U+3000, ...).
BLANK_PATTERN = r"^[\s\x{0B}\x{85}\p{Z}]*$"

# Canonical 8-4-4-4-12 hexadecimal UUID text, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_blank(col: Column) -> Column:
    """True when the value is null, empty or only Unicode white space."""
    return col.isNull() | col.rlike(BLANK_PATTERN)


def not_blank(col: Column) -> Column:
    return ~is_blank(col)


def is_uuid(col: Column) -> Column:
    """True for canonical UUID text; null input gives false."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value: nothing after it, and no second one."""
    inside_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    inside_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce((inside_array == 1) & inside_object.isNotNull(), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return is_json(text) & F.json_object_keys(text).isNotNull()
