"""Deterministic identifiers.

Spark retries tasks and replays micro-batches, so ids are derived from natural
keys instead of random UUIDs: the md5 of the key parts, formatted as UUID text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def stable_uuid(*parts: Column) -> Column:
    """UUID-shaped text from the md5 of the parts (nulls count as empty, '|' separates)."""
    h = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
