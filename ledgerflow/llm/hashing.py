"""Word hashing shared by the text operators: 64-bit word hashes, shingles and rolling windows.

Every function works on the hashes of one text at a time and is vectorised with numpy, so that Spark
tasks can call it inside ``mapInArrow`` without holding more than one text's words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Odd multiplier of the rolling hash; odd numbers have an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word (SipHash of its bytes)."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    boxed = np.empty(len(words), dtype=object)
    boxed[:] = words
    return pd.util.hash_array(boxed, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive words; empty for shorter texts.

    The prefix sums of ``hash[i] * BASE**i`` give each window's sum by one subtraction; multiplying by
    ``BASE**-start`` makes equal word runs equal wherever they start. All arithmetic is modulo 2**64.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    powers = _powers(BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers, dtype=np.uint64, out=sums[1:])
    return mix((sums[length:] - sums[:count]) * _powers(pow(BASE, -1, _MODULUS), count))


def sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` of every run of ``width`` values, from runs of 1, 2, 4 and so on."""
    step = 1
    while 2 * step <= width:
        values, step = least(values[:-step], values[step:]), 2 * step
    return least(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count - 1)`` modulo 2**64, kept between texts."""
    table = _power_tables.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 4096), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _power_tables[base] = table
    return table[:count]


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run by itself."""
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
