"""Removal of byte strings that occur earlier in the corpus, with suffix sorting of the parts in doubt.

Every ``window``-byte string is known by the smallest hash among its short substrings. Neighbouring strings
mostly share that anchor, so a text falls into segments of equal anchor, and equal strings always meet under
the same anchor. Spark counts anchors and segments: an anchor seen once holds no repeat, and of equal
segments all but the first are repeats throughout. What is left are different segments under one anchor.

These are sorted by suffixes, and the sorted suffixes' preceding bytes (their Burrows-Wheeler transform) give
the lengths of common prefixes in increasing order: where two neighbours part after ``n`` bytes, the same
neighbours with one more byte in front part after ``n + 1``. The search goes breadth first and stops at
``window`` bytes. Suffixes that have not parted by then start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import mix, sliding, window_hashes
from ledgerflow.llm.storage import discard, saved, small_batches

#: Bytes that a task hashes or sorts at once: bounds its memory, also for very long texts.
BLOCK = 1_000_000
#: Segments under one anchor that are sorted together. Larger groups are dealt out by the strings' own hashes.
GROUP = 5000
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
#: Between two segments; this byte never occurs in UTF-8.
_GAP = b"\xff"


def without_repeated_bytes(docs: DataFrame, window: int = 100, id_column: str = "doc_id", text_column: str = "text",
                           group: int = GROUP, block: int = BLOCK) -> DataFrame:
    """Cut every byte that lies in a ``window``-byte string which also starts earlier.

    Texts are taken as UTF-8, and strings never cross texts. Earlier means in a document with a smaller id, or
    further ahead in the same one; both may overlap. Strings are judged on the input, not on what is left.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (removed byte intervals ``start`` to
    ``end``, end excluded, in order, never touching) and ``kept`` (the remaining bytes, which may end within a
    character). A null text is empty. Rows equal in id and text are one document and lose the same bytes; other
    rows that repeat an id are different documents, in an order of their own. A row without an id removes
    nothing and loses nothing. Other columns are ignored. ``group`` segments at most are sorted for one anchor,
    and ``block`` bytes at once.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumn("version", F.hash("text"))
    segments = saved(texts.where("doc_id is not null").mapInArrow(_segmenter(window, block), _SEGMENT), "segments")
    again = segments.groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("loops").alias("loops")).where("n > 1 or loops")
    shared = saved(segments.join(again, "anchor", "left_semi"), "shared-segments")
    discard(segments)
    place = F.struct("doc_id", "version", "start")
    firsts = saved(shared.groupBy("anchor", "content", "windows").agg(F.min(place).alias("first"), F.bool_or("loops").alias("loops")), "first-segments")
    later = shared.join(firsts.drop("loops"), ["anchor", "content", "windows"]).where(place != F.col("first")).select(
        "doc_id", "version", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("loops").alias("loops")).where("n > 1 or loops").select(
        "anchor", F.when(F.col("n") > group, F.ceil(F.col("n") * window / group)).otherwise(1).cast("long").alias("parts"))
    wanted = (firsts.join(mixed, "anchor").groupBy("first.doc_id", "first.version")
              .agg(F.collect_list(F.struct("anchor", "parts", "first.start", "windows")).alias("wanted")))
    # A left join like the last one, so that Spark deals the texts out once for both.
    pieces = texts.join(wanted, ["doc_id", "version"], "left").mapInArrow(_segment_texts(window), "part long, doc_id long, version int, start int, text binary")
    found = pieces.repartition("part").sortWithinPartitions("part").mapInArrow(_repeats(window, block), "doc_id long, version int, start int, end int")
    spans = later.unionByName(found).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, ["doc_id", "version"], "left").mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")


_SEGMENT = "anchor long, content long, windows int, doc_id long, version int, start int, loops boolean"


def _segmenter(window: int, block: int):
    """Cut texts into runs of at most ``window`` neighbouring strings that share their anchor."""
    gram = max(1, window // 3)
    span = window - gram + 1

    def segments(pieces: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(text) for *_, text in pieces])
        data = _BYTES[np.frombuffer(b"".join(text for *_, text in pieces), np.uint8)]
        grams, strings = window_hashes(data, gram), window_hashes(data, window)
        anchor = sliding(np.minimum, grams, span)
        piece = np.repeat(np.arange(len(pieces)), sizes)[:len(strings)]
        ahead = np.cumsum(sizes)[piece] - np.arange(len(strings))
        cut = np.ones(len(strings) + 1, dtype=bool)
        cut[1:-1] = (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]) | (ahead[1:] == window - 1)
        starts = np.flatnonzero(cut)
        runs = np.diff(starts)
        parts = -(-runs // window)  # only texts that repeat themselves have longer runs
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts[:-1], parts) + nth * window
        runs = np.minimum(np.repeat(runs, parts) - nth * window, window)
        inside = ahead[starts] >= window
        starts, runs = starts[inside], runs[inside]
        owner = piece[starts]
        ids, versions, offsets = (np.array(values) for values in list(zip(*pieces))[:3])
        content = mix(strings[starts] ^ mix(strings[starts + runs - 1] + np.uint64(1)))
        looping = _looping(grams, anchor, span)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor[starts].view(np.int64)), pa.array(content.view(np.int64)), pa.array(runs.astype(np.int32)), pa.array(ids[owner]),
             pa.array(versions[owner].astype(np.int32)), pa.array((starts - (np.cumsum(sizes) - sizes - offsets)[owner]).astype(np.int32)),
             pa.array(np.isin(anchor[starts], looping) if len(looping) else np.zeros(len(starts), bool))],
            names=["anchor", "content", "windows", "doc_id", "version", "start", "loops"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for batch in small_batches(batches):
            for doc_id, version, text in zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist(), batch.column("text")):
                text = memoryview(text.as_buffer())
                for start in range(0, len(text) - window + 1, block):
                    pieces.append((doc_id, version, start, text[start:start + block + window - 1]))
                    size += len(pieces[-1][-1])
                    if size >= block:
                        yield segments(pieces)
                        pieces, size = [], 0
        if pieces:
            yield segments(pieces)
    return run


def _looping(grams: np.ndarray, anchor: np.ndarray, span: int) -> np.ndarray:
    """Anchors that occur again within reach, so that a segment may hold a string twice."""
    edge = np.zeros(span - 1, dtype=np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, anchor, edge]), span) == grams)
    near = (grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) <= span)
    return np.unique(grams[at[1:][near]])


def _segment_texts(window: int):
    """The bytes of the segments that have to be sorted, with the group in which each belongs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            rows = []
            batch = batch.filter(pc.is_valid(batch.column("wanted")))
            for doc_id, version, text, wanted in zip(*(batch.column(name) for name in ("doc_id", "version", "text", "wanted"))):
                doc_id, version, text = doc_id.as_py(), version.as_py(), text.as_py()
                for anchor, parts, start, windows in zip(*(wanted.values.field(name).to_pylist() for name in ("anchor", "parts", "start", "windows"))):
                    piece = text[start:start + windows + window - 1]
                    if parts == 1:
                        rows.append((anchor, doc_id, version, start, piece))
                    else:
                        own = window_hashes(_BYTES[np.frombuffer(piece, np.uint8)], window) % np.uint64(parts)
                        groups = mix(np.unique(own) ^ np.uint64(anchor % 2**64)).view(np.int64)
                        rows.extend((group, doc_id, version, start, piece) for group in groups.tolist())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                                             names=["part", "doc_id", "version", "start", "text"])
    return run


def _repeats(window: int, block: int):
    """Spans that repeat a string of an earlier segment, from whole groups sorted a block at a time."""
    def spans(segments: dict[tuple, bytes]) -> pa.RecordBatch:
        places = sorted(segments)
        sizes = np.array([len(segments[place]) + 1 for place in places])
        data = np.frombuffer(_GAP.join([*(segments[place] for place in places), b""]), np.uint8)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(places)), sizes)
        whole = ends[owner] - np.arange(len(data)) > window
        again = np.concatenate([[False], repeated_starts(data, whole, window), [False]])
        edges = np.flatnonzero(again[1:] != again[:-1])
        starts, stops = edges[::2], edges[1::2] + window - 1
        ids, versions, offsets = (np.array(values, dtype=np.int64) for values in zip(*places))
        owner = owner[starts]
        shift = (offsets - (ends - sizes))[owner]
        return pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(versions[owner].astype(np.int32)), pa.array((starts + shift).astype(np.int32)),
                                           pa.array((stops + shift).astype(np.int32))], names=["doc_id", "version", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, size, part = {}, 0, None
        for batch in batches:
            for here, *place, text in zip(*(batch.column(name).to_pylist() for name in ("part", "doc_id", "version", "start", "text"))):
                if here != part and size >= block:
                    yield spans(segments)
                    segments, size = {}, 0
                part = here
                segments[tuple(place)] = text
                size += len(text)
        if segments:
            yield spans(segments)
    return run


def repeated_starts(data: np.ndarray, whole: np.ndarray, window: int) -> np.ndarray:
    """Mark the positions, among those in ``whole``, whose next ``window`` bytes also start further ahead."""
    suffixes = _sorted_suffixes(data, window)
    parted = parted_neighbours(data[suffixes - 1], window)
    group, start = np.cumsum(parted)[whole[suffixes]], suffixes[whole[suffixes]]
    again = np.zeros(len(data), dtype=bool)
    if len(start):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        earliest = np.repeat(np.minimum.reduceat(start, first), np.diff(np.append(first, len(start))))
        again[start[start != earliest]] = True
    return again


def _sorted_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the (at least) ``length`` bytes from there on; the end continues at the start."""
    key, known = np.zeros(len(data), dtype=np.uint64), 8
    for step in range(known):
        key = (key << np.uint64(8)) | np.roll(data, -step)
    order, rank = np.empty(len(data), dtype=np.int64), np.empty(len(data), dtype=np.uint64)
    places = tied = np.arange(len(data))
    while len(tied):
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        order[places] = tied
        if known >= length:
            break
        first = np.concatenate([[True], key[1:] != key[:-1], [True]])
        rank[tied] = places[first[:-1]][np.cumsum(first[:-1]) - 1]
        # Only suffixes that still equal a neighbour are sorted again, by twice as many bytes.
        equal = ~(first[:-1] & first[1:])
        places, tied = places[equal], tied[equal]
        key, known = (rank[tied] << np.uint64(32)) | rank[(tied + known) % len(data)], 2 * known
    return order


def parted_neighbours(before: np.ndarray, length: int) -> np.ndarray:
    """For sorted suffixes with the bytes ``before`` them: where neighbours share fewer than ``length`` first bytes.

    Rank ``r`` is marked if suffix ``r`` differs from suffix ``r - 1`` within ``length`` bytes. Sorting the
    preceding bytes (and nothing else) gives the suffixes that start one byte earlier, in order. Two of them
    that are neighbours came from ranks ``low`` < ``high``; they part one byte later than the first two
    neighbours that part between these ranks.
    """
    high = np.argsort(before, kind="stable")
    low = np.concatenate([[-1], high[:-1]])
    parted = np.concatenate([[True], before[high[1:]] != before[high[:-1]]])
    fresh = np.flatnonzero(parted)
    next_to = np.full(len(before), -1)  # by rank: the neighbours that came from it and the rank below it
    close = np.flatnonzero(~parted & (high == low + 1))
    next_to[high[close]] = close
    waiting = np.flatnonzero(~parted & (high != low + 1))
    for _ in range(1, length):
        if not len(fresh):
            break
        found = next_to[fresh]
        found = found[found >= 0]
        if 20 * len(waiting) > len(before):  # many: count the fresh ranks up to every rank once
            marks = np.zeros(len(before) + 1, dtype=np.int32)
            marks[fresh + 1] = 1
            upto = np.cumsum(marks, dtype=np.int32)
            between = upto[high[waiting] + 1] > upto[low[waiting] + 1]
        else:
            between = np.searchsorted(fresh, high[waiting], "right") > np.searchsorted(fresh, low[waiting], "right")
        fresh = np.concatenate([found[~parted[found]], waiting[between]])
        waiting = waiting[~between]
        parted[fresh] = True
        fresh.sort()
    return parted


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in small_batches(batches):
        spans, kept = [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans")):
            merged, pieces, end = [], [], 0
            if found.is_valid:
                starts, ends = (np.asarray(found.values.field(name)) for name in ("start", "end"))
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                first = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
                merged = list(zip(starts[first].tolist(), ends[np.append(first[1:], len(ends)) - 1].tolist()))
            for start, stop in merged:
                pieces.append(text[end:start])
                end = stop
            spans.append([{"start": start, "end": stop} for start, stop in merged])
            kept.append(b"".join([*pieces, text[end:]]))
        sizes = [len(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                                         names=["doc_id", "n_bytes", "spans", "kept"])
