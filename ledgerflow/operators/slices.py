"""Slices of the seq axis: they bound how many commands of one key meet in a task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

# Target number of callbacks per seq slice of the per-charge running sum.
DEFAULT_ROWS_PER_SLICE = 2_000_000


def seq_bounds(callbacks: DataFrame) -> tuple[int | None, int | None, int]:
    """(min seq, max seq, count) in one small aggregate over the seq column."""
    row = callbacks.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("seq").alias("n")).first()
    return row["lo"], row["hi"], int(row["n"] or 0)


def slicing_from_bounds(lo: int | None, hi: int | None, n: int,
                        rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> tuple[int, int]:
    if not n or lo is None:
        return 0, 1
    slices = max(1, math.ceil(n / rows_per_slice))
    width = max(1, math.ceil((hi - lo + 1) / slices))
    return int(lo), int(width)


def seq_slicing(callbacks: DataFrame, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> tuple[int, int]:
    """(origin, width) of seq slices holding about ``rows_per_slice`` callbacks each.

    One small aggregate over the seq column; the width scales with the data so a
    slice stays bounded whatever the input size.
    """
    return slicing_from_bounds(*seq_bounds(callbacks), rows_per_slice=rows_per_slice)


def slice_of(seq_col: str, origin: int, width: int):
    return F.expr(f"({seq_col} - ({origin})) div {width}")
