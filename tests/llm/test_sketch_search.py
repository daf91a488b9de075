"""Search with sketches against scores of all documents; all texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re

import pytest

from ledgerflow.llm.sketch_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in TERM.findall(text or "")]


def _brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    texts = [(doc_id, _terms(text)) for doc_id, text in docs if doc_id is not None]
    texts = [(doc_id, text) for doc_id, text in texts if text]
    n, words = len(texts), sum(len(text) for _, text in texts)
    found = []
    for item_id, text in set(items):
        scores = []
        for doc_id, document in texts:
            m = 25 + 75 * len(document) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in other for _, other in texts) + 1)))
                        * (1_000_000_000 * document.count(term) // (1000 * document.count(term) + 8 * m)) for term in _terms(text))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("width, together", [(4096, 1000), (8, 7)])
def test_answers_equal_brute_force(spark, width, together):
    """Also with sketches so small that most terms share a coordinate, and with queries in several blocks."""
    rng = random.Random(width)
    words = [f"{a}{b}" for a in ("Wort", "é", "漢", "x1", "İ") for b in range(12)]
    some = lambda most: rng.choice([" ", "-", "\n", "_"]).join(min(rng.choices(words, k=2)) for _ in range(rng.randint(0, most)))
    docs = [(i, some(60)) for i in range(150)] + [(200, None), (201, ""), (None, some(9)), (202, "wort1"), (203, "WORT1")]
    items = [(f"q{i}", some(12)) for i in range(20)] + [("q1", None), ("none", "unheard"), ("empty", " .")]
    items += items[:1]
    found = best_documents(spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, number int").repartition(3),
                           spark.createDataFrame([(*row, 0) for row in items], "item_id string, text string, score int"), k=4, width=width, together=together)
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, items, 4)


def test_empty_tables_have_no_answers(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert best_documents(none, one).count() == 0
    assert best_documents(spark.createDataFrame([(1, "word")], "doc_id long, text string"), one.limit(0)).count() == 0
