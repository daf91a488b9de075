"""Comparison of the windows of one bucket; the windows are random numbers made up for these tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from ledgerflow.llm.repeated_spans import _later_holders, _packed


def test_a_bucket_is_compared_in_little_memory():
    """Blocks of documents that share every tenth window with the block before them."""
    rng = np.random.default_rng(5)
    windows = [np.unique(rng.integers(0, 2**64, 100_000, dtype=np.uint64)) for _ in range(10)]
    rows, expected = [], {}
    for block, hashes in enumerate(windows):
        shared = windows[block - 1][::10] if block else hashes[:0]
        hashes = np.union1d(hashes, shared)
        rows.append((0, False, _packed(hashes), np.zeros(len(hashes), np.uint16).tobytes(), np.array([block], np.int64).tobytes()))
        if block:
            expected[block] = set(shared.tolist())
    entries = pd.DataFrame(rows, columns=["bucket", "settled", "hashes", "holders", "ids"])
    tracemalloc.start()
    try:
        found = _later_holders(entries)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {doc_id: set(np.frombuffer(hashes, np.uint64).tolist()) for doc_id, hashes in zip(found["doc_id"], found["hashes"])} == expected
    assert peak < 32 * 1_000_000  # bytes per window
