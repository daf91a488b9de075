"""Exact ranked search for a set of queries, with small sketches of documents as upper bounds.

A term adds its impact to a document's score, times the term's weight in the query. A document's impacts are
folded into a sketch: every term has one of ``WIDTH`` coordinates, and a coordinate keeps the largest impact
that falls on it. Looking up a query's terms in the sketch gives a score that the document cannot exceed. One
matrix product gives these bounds for a batch of documents and all queries. Documents are then scored exactly
from the highest bound down, until no bound reaches the worst answer kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import small_batches

#: Coordinates of a sketch.
WIDTH = 4096
#: Queries that are answered together: bounds what the driver holds and sends out.
TOGETHER = 1000
#: Distinct terms that a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Share by which bounds are raised to make up for rounding in single precision.
MARGIN = np.float32(1.001)
_PLAIN = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   query_column: str = "item_id", query_text_column: str = "text", width: int = WIDTH, together: int = TOGETHER) -> DataFrame:
    """The ``k`` best documents for every query: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.

    Scores are whole numbers. A term's weight is ``1000 * ln((2 N + 2) / (2 df + 1))``, rounded down, and its
    impact ``1e9 tf / (1000 tf + 8 m)`` grows with its occurrences and falls with the document's length; see
    ``impacts``. A term counts as often as the query repeats it. Only scores above 0 are answers, and of equal
    scores the smaller id comes first. Null and empty texts match nothing and do not count as documents.

    Equal query rows are answered once; different texts under one id are answered each. Rows without a
    document id are left out, and a repeated document row is a document of its own. Other columns are ignored. ``width`` is the number of
    coordinates of a sketch, and ``together`` the number of queries that are answered in one pass.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")).where("doc_id is not null and text is not null")
    asked = queries.select(F.col(query_column).alias("query"), F.col(query_text_column).alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-asked.count() // together))
    block = F.pmod(F.xxhash64("query", "text"), F.lit(blocks))
    answers = [_answers(texts, asked.where(block == number), k, width) for number in range(blocks)]
    best = Window.partitionBy("number", "query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, answers).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_column), "rank", "doc_id", "score"))


def _answers(texts: DataFrame, asked: DataFrame, k: int, width: int) -> DataFrame:
    """The best documents of every partition for one block of queries."""
    spark, rows = texts.sparkSession, asked.collect()
    wanted = [Counter(terms(row.text.encode())) for row in rows]
    vocabulary = {term: place for place, term in enumerate(dict.fromkeys(chain.from_iterable(wanted)))}
    known = spark.sparkContext.broadcast(vocabulary)
    counts = texts.mapInArrow(_counter(known), "place int, n long, words long").groupBy("place").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    found = {row.place: row for row in counts.collect()}  # one row per term of the queries
    total = found.pop(-1, None)
    documents, words = (total.n, total.words) if total else (0, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * (found[place].n if place in found else 0) + 1))) for place in range(len(vocabulary))]
    places = [np.array([vocabulary[term] for term in query], dtype=np.int64) for query in wanted]
    values = [np.array([times * weights[vocabulary[term]] for term, times in query.items()], dtype=np.int64) for query in wanted]
    search = spark.sparkContext.broadcast((places, values))
    names = spark.createDataFrame([(number, row.query) for number, row in enumerate(rows)], "number int, query " + asked.schema["query"].dataType.simpleString())
    return texts.mapInArrow(_searcher(known, search, documents, words, k, width), "number int, doc_id long, score long").join(F.broadcast(names), "number")


def _counter(known):
    """Documents per query term; place -1 counts all documents that have a term, and their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, words, vocabulary = Counter(), 0, 0, set(known.value)
        for batch in small_batches(batches):
            for text in batch.column("text"):
                found = terms(text.as_py())
                counts.update(vocabulary.intersection(found))
                documents, words = documents + bool(found), words + len(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *(known.value[term] for term in counts)], pa.int32()), pa.array([documents, *counts.values()], pa.int64()),
             pa.array([words] + [0] * len(counts), pa.int64())], names=["place", "n", "words"])
    return run


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What terms add to a score, by their occurrences and the number of words of their documents."""
    return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * lengths * documents // words))


class _Codes(dict):
    """Numbers for terms: those of the queries first, then any other as it comes; with the terms' coordinates."""

    def __init__(self, vocabulary: dict[bytes, int], width: int):
        super().__init__(vocabulary)
        self.width = width
        self.coordinates = [crc32(term) % width for term in vocabulary]

    def __missing__(self, term: bytes) -> int:
        self[term] = code = len(self)
        self.coordinates.append(crc32(term) % self.width)
        return code


def _searcher(known, search, documents: int, words: int, k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = search.value
        codes, size = _Codes(known.value, width), len(known.value)
        lookup = np.zeros((width, len(places)), dtype=np.float32)
        for query, (place, value) in enumerate(zip(places, values)):
            np.add.at(lookup[:, query], np.array(codes.coordinates, dtype=np.int64)[place], value)
        used = np.flatnonzero(lookup.any(axis=1))
        lookup = lookup[used]
        best = _Best(len(places), k)
        for batch in small_batches(batches):
            if len(codes) > size + REMEMBERED:
                codes = _Codes(known.value, width)
            texts = [terms(text.as_py()) for text in batch.column("text")]
            lengths = np.array([len(text) for text in texts], dtype=np.int64)
            code = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
            key, times = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(codes) + code, return_counts=True)
            document, code = np.divmod(key, len(codes))
            if not len(key) or not len(used):
                continue
            impact = impacts(times, lengths[document], documents, words)
            sketch = np.zeros((len(texts), width), dtype=np.float32)
            np.maximum.at(sketch, (document, np.array(codes.coordinates)[code]), impact.astype(np.float32))
            mine = code < size
            exact = _Scores(document[mine] * size + code[mine], impact[mine], size, places, values)
            best.add(sketch[:, used] @ lookup * MARGIN, np.asarray(batch.column("doc_id")), exact)
        yield pa.RecordBatch.from_arrays([pa.array(best.query.astype(np.int32)), pa.array(best.doc_id), pa.array(best.score)], names=["number", "doc_id", "score"])
    return run


class _Scores:
    """Exact scores of chosen documents of a batch, from its sorted ``document * size + term`` keys."""

    def __init__(self, keys: np.ndarray, impact: np.ndarray, size: int, places: list[np.ndarray], values: list[np.ndarray]):
        self.keys, self.impact, self.size = np.append(keys, -1), np.append(impact, 0), size
        self.places, self.values = places, values

    def of(self, documents: np.ndarray, queries: np.ndarray) -> np.ndarray:
        sizes = np.array([len(self.places[query]) for query in queries])
        wanted = np.repeat(documents, sizes) * self.size + np.concatenate([self.places[query] for query in queries])
        at = np.searchsorted(self.keys[:-1], wanted)
        added = np.where(self.keys[at] == wanted, self.impact[at], 0) * np.concatenate([self.values[query] for query in queries])
        return np.add.reduceat(added, np.cumsum(sizes) - sizes)


class _Best:
    """The best ``k`` documents so far for every query."""

    def __init__(self, queries: int, k: int):
        self.k, self.worst = k, np.ones(queries, dtype=np.int64)
        self.query = self.doc_id = self.score = np.empty(0, dtype=np.int64)

    def add(self, bounds: np.ndarray, ids: np.ndarray, exact: _Scores) -> None:
        """Score documents (rows of ``bounds``) from the highest bound down while a bound reaches the worst answer."""
        order = np.argsort(-bounds, axis=0)
        start, step = 0, self.k
        while start < len(order):
            document, query = order[start:start + step].ravel(), np.tile(np.arange(order.shape[1]), len(order[start:start + step]))
            reached = bounds[document, query] >= self.worst[query]
            if not reached.any():
                break
            document, query = document[reached], query[reached]
            self._keep(query, ids[document], exact.of(document, query))
            start, step = start + step, 2 * step

    def _keep(self, query: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.worst[query]
        query, doc_id, score = (np.concatenate(pair) for pair in ((self.query, query[good]), (self.doc_id, doc_id[good]), (self.score, score[good])))
        order = np.lexsort((doc_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[rank < self.k], query[rank < self.k]
        self.query, self.doc_id, self.score = query, doc_id[order], score[order]
        last = rank[rank < self.k] == self.k - 1
        self.worst[query[last]] = self.score[last]
