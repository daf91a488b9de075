"""Benchmark passages inside documents, by Wu-Manber search for many strings at once.

A test item becomes the strings of its 13-word windows, written in a canonical form (lower case,
separators reduced to one space), and documents are searched in the same form:

* Strings are grouped by length class. In a class whose shortest string has m bytes, a table over 12-byte
  blocks says how far the search may shift after reading a block. A block that occurs in no string allows
  m - 11, so one probe every m - 11 bytes clears most of a text.
* Around a block that does occur, positions whose shift is zero select the bucket of strings whose first
  m bytes end in that block.
* A direct comparison of the bytes confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

#: Benchmark text that one search holds; a larger benchmark is searched in several passes.
PASS_BYTES = 16_000_000

_SEPARATORS = bytes(i for i in range(128) if not (48 <= i <= 57 or 65 <= i <= 90 or 97 <= i <= 122))
_FOLD = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_BLOCK = 12
_TABLE_BITS = 20


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find every occurrence of a run of ``window`` consecutive item words in whole documents.

    An item with fewer words is one run; an item without words is never found. Returns one row per input
    row: ``doc_id``, ``n_words``, ``spans`` (merged hit word intervals, end excluded) and ``items`` (ids of
    the items found, sorted as strings). Null and empty texts have no words; items that repeat an id are
    one item, items with a null id are searched under the name ``null``. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    tests = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("null")).alias("item"),
                         F.col(item_text_column).cast("binary").alias("text"))
    passes = _passes(tests)
    found = texts.select("*", F.lit(0).cast("long").alias("n_words"), *[F.array().cast(kind).alias(name) for name, kind in _HITS.items()])
    for part, parts in passes:
        rows = tests.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()
        searcher = docs.sparkSession.sparkContext.broadcast(StringSearch([(r.item, r.text) for r in rows], window))
        last = part == parts - 1
        found = found.mapInArrow(_search(searcher, last), found.schema)
        if not last:  # written, so that no task holds the search tables of two passes
            found = saved(found, "benchmark-pass")
    return found.drop("text")


_HITS = {"spans": "array<struct<start:int,end:int>>", "items": "array<string>"}


def _passes(tests: DataFrame) -> list[tuple[int, int]]:
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    return [(part, parts) for part in range(parts)]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _search(searcher, last: bool):
    """Add what one pass finds in each text to what the passes before it found; the last one gives no text back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for text, spans_before, items_before in zip(*map(batch.column, ("text", "spans", "items"))):
                words = words_of(text.as_py())
                hits = searcher.value.occurrences(words)
                counts.append(len(words))
                merged = merge_spans([(s["start"], s["end"]) for s in spans_before.as_py()] + [(start, end) for start, end, _ in hits])
                spans.append([{"start": start, "end": end} for start, end in merged])
                items.append(sorted({item for _, _, names in hits for item in names}.union(items_before.as_py())))
            texts = pa.nulls(len(batch), pa.binary()) if last else batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, pa.array(counts, pa.int64()), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "text", "n_words", "spans", "items"])
    return run


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class StringSearch:
    """All word windows of a set of test items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        strings: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                strings[b" " + b" ".join(words[start:start + window]) + b" "].add(item)
        by_class: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
        for string, names in strings.items():
            by_class[len(string).bit_length()][string] = names
        self.classes = [_LengthClass(members) for members in by_class.values()]

    def occurrences(self, words: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """``(first word, end word, items)`` of every occurrence."""
        text = b" " + b" ".join(words) + b" "
        eights = _eights(text)
        hits = [hit for group in self.classes for hit in group.occurrences(text, eights)]
        if not hits:
            return []
        spaces = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 32)
        at = np.searchsorted(spaces, [(start, end - 1) for start, end, _ in hits])
        return [(int(first), int(last), names) for (first, last), (_, _, names) in zip(at, hits)]


class _LengthClass:
    """Strings of similar length with their shift table and suffix buckets."""

    def __init__(self, strings: dict[bytes, set[str]]):
        self.shortest = min(map(len, strings))
        self.block = min(_BLOCK, self.shortest)
        self.shifts = np.full(1 << _TABLE_BITS, self.shortest - self.block + 1, dtype=np.int32)
        self.buckets: dict[bytes, list[tuple[bytes, set[str]]]] = defaultdict(list)
        for string, names in strings.items():
            head = string[:self.shortest]
            blocks = _block_codes(_eights(head), self.block, np.arange(len(head) - self.block + 1))
            np.minimum.at(self.shifts, blocks, np.arange(len(blocks) - 1, -1, -1, dtype=np.int32))
            self.buckets[head[-self.block:]].append((string, names))
        self.buckets = dict(self.buckets)

    def occurrences(self, text: bytes, eights: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        longest_shift = self.shortest - self.block + 1
        last = len(eights) - self.block
        probes = np.arange(longest_shift - 1, last + 1, longest_shift)
        if not len(probes):
            return
        shift = self.shifts[_block_codes(eights, self.block, probes)]
        near = probes[shift < longest_shift]
        if not len(near):
            return
        # An occurrence whose first bytes end shortly after a known block: look at the positions up to the next probe.
        ends = (near[:, None] + np.arange(longest_shift)).ravel()
        ends = ends[ends <= last]
        for end in ends[self.shifts[_block_codes(eights, self.block, ends)] == 0]:
            start = int(end) + self.block - self.shortest
            for string, names in self.buckets.get(text[end:end + self.block], ()):
                if text.startswith(string, start):
                    yield start, start + len(string), names


def _eights(text: bytes) -> np.ndarray:
    """The eight bytes that begin at each position of a text, as one number each; zeros follow its end."""
    return np.lib.stride_tricks.as_strided(np.frombuffer(text + bytes(8), dtype=np.uint64, count=1), (len(text),), (1,))


def _block_codes(eights: np.ndarray, size: int, at: np.ndarray) -> np.ndarray:
    """The shift-table place of the block of ``size`` bytes that begins at each given position."""
    key = eights[at]
    if size < 8:
        key = key & np.uint64(256**size - 1)
    elif size > 8:
        key = (key * np.uint64(0x100000001B3)) ^ eights[at + (size - 8)]
    return (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)
