"""Removal of repeated byte strings against brute force; all texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerflow.llm.repeated_bytes import repeated_starts, without_repeated_bytes


def _brute_force(texts: list[tuple[int, bytes]], window: int) -> list[tuple]:
    seen, found = set(), []
    for doc_id, text in sorted(texts):
        hit = [False] * len(text)
        for start in range(len(text) - window + 1):
            one = text[start:start + window]
            if one in seen:
                hit[start:start + window] = [True] * window
            seen.add(one)
        edges = [i for i in range(len(text) + 1) if (i > 0 and hit[i - 1]) != (i < len(text) and hit[i])]
        found.append((doc_id, len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, h in zip(text, hit) if not h)))
    return found


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [rng.choice(["a", "é", "漢", "xyz", "-"]) * rng.randint(1, 4) for _ in range(30)]
    passages = [" ".join(rng.choices(words, k=12)) for _ in range(4)]
    texts: list[str | None] = [None, "", "short", "-" * 300, "ab" * 150, "-" * 301]
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 15))) for _ in range(3)]
        texts.append(rng.choice(passages).join(parts) if rng.random() < 0.7 else rng.choice(texts))
    return texts


@pytest.mark.parametrize("group, block", [(5000, 1_000_000), (2, 150)])
def test_cut_texts_equal_brute_force(spark, group, block):
    """Also with groups dealt out by string and with texts hashed in several pieces."""
    rows = [(i * 5, text, i, i) for i, text in enumerate(_texts(group))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int, anchor int").repartition(3)
    found = [(r.doc_id, r.n_bytes, [tuple(span) for span in r.spans], bytes(r.kept)) for r in without_repeated_bytes(docs, 20, group=group, block=block).orderBy("doc_id").collect()]
    assert found == _brute_force([(i, (text or "").encode()) for i, text, *_ in rows], 20)


def test_repeated_rows_and_missing_ids(spark):
    text = "x".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (2, "other")], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in without_repeated_bytes(docs, 20).collect())
    assert kept == [(0, len(text), len(text)), (1, len(text), len(text)), (1, len(text), len(text)), (2, 5, 5), (2, len(text), 0)]
    assert without_repeated_bytes(docs.where("doc_id > 2")).count() == 0


@pytest.mark.parametrize("seed", range(8))
def test_repeated_starts_equal_brute_force(seed):
    rng, window = np.random.default_rng(seed), 10 + seed
    unit = rng.integers(0, 2 + seed, 40)
    data = np.concatenate([np.tile(unit[:rng.integers(1, 40)], 3) for _ in range(20)] + [[255]]).astype(np.uint8)
    whole = np.arange(len(data)) < len(data) - window
    seen, expected = set(), np.zeros(len(data), bool)
    for start in np.flatnonzero(whole):
        one = data[start:start + window].tobytes()
        expected[start] = one in seen
        seen.add(one)
    assert (repeated_starts(data, whole, window) == expected).all()
