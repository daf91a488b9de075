"""The prefix tree of conversations against brute force; all chats are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, first string"


def _chats(seed: int) -> list[tuple]:
    """Chats that branch off one another, some long, with repeated rows, missing numbers and empty turns."""
    rng = random.Random(seed)
    chats: list[list] = [[]]
    for _ in range(60):
        start = rng.choice(chats)
        chats.append(start[:rng.randint(0, len(start))] + [(rng.choice("ab"), rng.choice(["", "x", "two words"])) for _ in range(rng.randint(0, 9))])
    rows = [(c * 7000, turn, *said, 0, "") for c, chat in enumerate(chats) for turn, said in enumerate(chat)]
    return [*rows, *rows[::5], (None, 1, "a", "x", 0, ""), (1, None, None, None, 0, ""), (1, 0, "a", None, 0, "")]


def _brute_force(rows: list[tuple], ids: set[int]) -> set[tuple]:
    chats = {i: [] for i in ids}
    for conv, turn, role, text, *_ in sorted(set(rows), key=lambda row: (row[0] or 0, -1 if row[1] is None else row[1], row[2] or "", row[3] or "")):
        if conv is not None:
            chats.setdefault(conv, []).append((role or "", text or ""))
    nodes: dict[tuple, list] = {}
    for conv, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            nodes.setdefault(tuple(chat[:depth]), []).append(conv)
    found = set()
    for node, members in nodes.items():
        below = [other for other in nodes if other[:len(node)] == node]
        leaves = [one for one in below if not any(len(other) == len(one) + 1 and other[:-1] == one for other in nodes)]
        saved = sum((len(nodes[one]) - 1) * len(one[-1][1].split()) for one in below if one)
        ends = ",".join(str(conv) for conv in members if len(chats[conv]) == len(node))
        found.add((members[0], len(node), nodes[node[:-1]][0] if node else None, len(members), sum(len(one) == len(node) + 1 for one in below),
                   len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("height", [2, 8])
def test_nodes_equal_brute_force(spark, monkeypatch, height):
    rows = _chats(height)
    monkeypatch.setattr(queries.conversation_trie, "conversation_trie", lambda turns, ids: conversation_trie(turns, ids, height))
    found = queries.describe_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(5,), (None,), (5,), (7000,)], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _brute_force(rows, {5, 7000})


def test_no_conversations_make_no_tree(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
