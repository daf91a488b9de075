"""Removal of passages that earlier documents already hold, by Rabin-Karp window hashes.

Every run of ``window`` consecutive words of every document is hashed and counted over the whole
table. A run that also starts in a document with a smaller id is removed; overlapping runs merge into
maximal intervals.

A task hashes a block of documents, keeps one entry per distinct window (the smallest document of the
block that holds it) and sends only that entry to the window's bucket, so a passage that a third of all
documents share reaches its bucket once per block. The other documents of the block are settled at
once, because a smaller document is at hand. Neighbouring windows mostly share their smallest hash of a shorter run of words, which
picks the bucket, so a repeated passage comes back from few buckets. Entries travel as packed arrays of about eight bytes each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ledgerflow.llm.hashing import mix, sliding, window_hashes, word_hashes
from ledgerflow.llm.storage import small_batches, text_bytes

#: Windows hashed before a task sorts and sends them: bounds the memory of a task.
BLOCK = 1_000_000
#: Text bytes behind one bucket: about three million windows.
BUCKET_BYTES = 16_000_000
#: Windows of a bucket that are compared at a time: bounds the memory of a task.
COMPARED = 250_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def without_repeated_spans(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text",
                           carried: tuple[str, ...] = ()) -> DataFrame:
    """Cut every word that lies in a ``window``-word run which a document with a smaller id also holds.

    Words are runs of non-space characters, compared as they are. Returns one row per input row:
    ``doc_id``, ``n_words``, ``spans`` (removed word intervals ``start`` to ``end``, end excluded, in
    order) and ``text`` (the rest, spaced as before; unchanged where nothing is removed). Windows are
    judged on the input, so a passage stays in the first document that holds it even if a larger window
    removes it elsewhere. A null text stays null and has no words; texts shorter than the window lose
    nothing. Rows that repeat an id are one document and do not remove each other's words; a row with a
    null id removes nothing and loses nothing. The columns named in ``carried`` come back as the fields of a
    struct ``carried``; others are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"),
                        F.struct(F.lit(0).alias("_"), *[F.col(name) for name in carried]).alias("carried"))
    buckets = 16 + text_bytes(texts) // BUCKET_BYTES
    entries = texts.select("doc_id", "text").where("doc_id is not null").mapInArrow(_window_entries(window, buckets), _ENTRY)
    repeats = (entries.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_later_holders, "doc_id long, hashes binary")
               .groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes")))
    result = texts.join(repeats, "doc_id", "left").mapInArrow(_cutter(window), StructType([
        StructField("doc_id", LongType()), StructField("n_words", LongType()), StructField("spans", _SPANS), StructField("text", StringType()),
        texts.schema["carried"]]))
    return result.withColumn("carried", F.col("carried").dropFields("_")) if carried else result.drop("carried")


_SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
_ENTRY = "bucket int, settled boolean, hashes binary, holders binary, ids binary"


def _window_entries(window: int, buckets: int):
    """Per block of documents: each distinct window with its smallest holder, and the repeats inside the block."""
    def entries(block: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        block.sort(key=lambda item: item[0])
        ids = np.array([doc_id for doc_id, *_ in block], dtype=np.int64)
        holders = np.repeat(np.arange(len(block), dtype=np.uint32), [len(hashes) for _, hashes, _ in block])
        hashes, place = (np.concatenate([item[i] for item in block]) for i in (1, 2))
        order = np.argsort(hashes, kind="stable")
        hashes, holders = hashes[order], holders[order]
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        smallest = ids[holders[first]][np.cumsum(first) - 1]
        settled = ids[holders] > smallest
        if settled.any():
            yield int(ids[0] % buckets), True, hashes[settled].tobytes(), holders[settled].tobytes(), ids.tobytes()
        hashes, holders, place = hashes[first], holders[first], place[order][first]
        order = np.argsort(place, kind="stable")
        hashes, holders = hashes[order], holders[order]
        edges = np.searchsorted(place[order], np.arange(buckets))
        for bucket, (start, end) in enumerate(zip(edges, [*edges[1:], len(hashes)])):
            if start < end:
                used, local = np.unique(holders[start:end], return_inverse=True)
                small = local.astype(np.uint16 if len(used) <= 65536 else np.uint32)
                yield bucket, False, _packed(hashes[start:end]), small.tobytes(), ids[used].tobytes()

    short = max(1, window // 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = word_hashes((text.as_py() or b"").split())
                if len(words) >= window:
                    hashes, at = np.unique(window_hashes(words, window), return_index=True)
                    rarest = sliding(np.minimum, window_hashes(words, short), window - short + 1)
                    block.append((doc_id.as_py(), hashes, (mix(rarest[at]) % np.uint64(buckets)).astype(np.int32)))
                    size += len(hashes)
                if size >= BLOCK:
                    yield from _as_batches(entries(block))
                    block, size = [], 0
        if block:
            yield from _as_batches(entries(block))
    return run


def _as_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)],
                                         names=["bucket", "settled", "hashes", "holders", "ids"])


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, stored byte by byte: the high bytes are zeros, which shuffles compress."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _later(hashes: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The holders of a window that a smaller document holds too, with the window."""
    order = np.argsort(hashes, kind="stable")
    hashes, holders = hashes[order], holders[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    smallest = np.repeat(np.minimum.reduceat(holders, starts), np.diff(np.append(starts, len(hashes)))) if len(starts) else holders
    later = holders > smallest
    return holders[later], hashes[later]


def _later_holders(entries: pd.DataFrame) -> pd.DataFrame:
    """The windows of a bucket that each document has to give up, as packed hashes per document."""
    none = np.empty(0, np.int64), np.empty(0, np.uint64)
    found = [none] + [(np.frombuffer(row.ids, np.int64)[np.frombuffer(row.holders, np.uint32)], np.frombuffer(row.hashes, np.uint64))
                      for row in entries[entries["settled"]].itertuples()]
    parts = []
    for row in entries[~entries["settled"]].itertuples():
        ids = np.frombuffer(row.ids, np.int64)
        parts.append((_unpacked(row.hashes), np.frombuffer(row.holders, np.uint16 if len(ids) <= 65536 else np.uint32), ids))
    # Hashes are spread evenly, so equal ranges of them hold about as many windows each.
    ranges = 1 + sum(len(hashes) for hashes, *_ in parts) // COMPARED
    bounds = np.array([i * 2**64 // ranges for i in range(1, ranges)], dtype=np.uint64)
    edges = [[0, *np.searchsorted(hashes, bounds), len(hashes)] for hashes, *_ in parts]
    for i in range(ranges if parts else 0):
        found.append(_later(np.concatenate([hashes[edge[i]:edge[i + 1]] for (hashes, *_), edge in zip(parts, edges)]),
                            np.concatenate([ids[holders[edge[i]:edge[i + 1]]] for (_, holders, ids), edge in zip(parts, edges)])))
    del parts
    ids, hashes = (np.concatenate(part) for part in zip(*found))
    if not len(ids):
        return pd.DataFrame({"doc_id": ids, "hashes": []})
    order = np.argsort(ids, kind="stable")
    ids, hashes = ids[order], hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    return pd.DataFrame({"doc_id": ids[starts], "hashes": [part.tobytes() for part in np.split(hashes, starts[1:])]})


def _cutter(window: int):
    def cut(text: bytes, repeated: list[bytes]) -> tuple[int, list[dict], bytes]:
        words = text.split()
        if not repeated:
            return len(words), [], text
        hit = np.isin(window_hashes(word_hashes(words), window), np.concatenate([np.frombuffer(part, np.uint64) for part in repeated]))
        change = np.zeros(len(words) + 1, dtype=np.int64)
        change[:len(hit)] += hit
        change[window:window + len(hit)] -= hit
        covered = np.concatenate([[False], np.cumsum(change) > 0])
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        spans = [(int(start), int(end)) for start, end in zip(edges[::2], edges[1::2])]
        at = [(match.start(), match.end()) for match in _WORD.finditer(text)] + [(len(text), len(text))]
        pieces, kept_from = [], 0
        for start, end in spans:
            pieces.append(text[kept_from:at[start][0]])
            kept_from = at[end][0]
        return len(words), [{"start": start, "end": end} for start, end in spans], b"".join([*pieces, text[kept_from:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in small_batches(batches):
            rows = [(0, [], None) if text.as_py() is None else cut(text.as_py(), repeated.as_py())
                    for text, repeated in zip(batch.column("text"), batch.column("hashes"))]
            counts, spans, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, spans_type),
                 pa.array(texts, pa.binary()).cast(pa.string()), batch.column("carried")], names=["doc_id", "n_words", "spans", "text", "carried"])
    return run
