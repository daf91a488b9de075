"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Words are counted over all texts first. The most frequent ones are encoded once and compiled into a
lexicon that every task maps into memory; all other words are merged exactly when they come up. Ids are
packed as little-endian unsigned 32-bit integers, the layout that training jobs read.

The tokenizer file (JSON) must describe a byte-pair model over byte symbols with a word-end suffix,
lower-cased input and dropped white space.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import Counter
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.llm.lexicon import Lexicon
from ledgerflow.llm.storage import saved, small_batches

#: A word enters the lexicon if it is at least one in so many words of all texts, which also bounds their number.
RAREST = 500_000
#: Distinct pieces of text that a task counts before it sends them on.
COUNTED_PIECES = 200_000
#: Distinct pieces and words whose ids a task remembers before it starts afresh.
CACHE_WORDS = 500_000


def encode(docs: DataFrame, tokenizer: str, rarest: int = RAREST,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``n_tokens`` and ``ids`` (packed, 4 bytes each).

    ``tokenizer`` is the path of the tokenizer file on the machine that calls. A null or empty text has no
    tokens. Special tokens written out in a text get their own id, and none are added. One row comes back
    per input row, repeated ids included; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(_model_parts(json.load(file)))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    counts = texts.select("text").mapInArrow(_word_counter(model), "word string, n long")
    counts = saved(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= total / rarest)
    pairs = BytePairs(model.value)
    lexicon = spark.sparkContext.broadcast(Lexicon.compile({row.word.encode(): pairs.merged(row.word) for row in frequent.collect()}))
    return texts.mapInArrow(_encoder(model, lexicon), "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of packed ids: the tokens' own spellings, joined by one space.

    No ids, or null, give an empty text. A column that is already called ``decoded`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        names = encoded.sparkSession.sparkContext.broadcast(_spellings(json.load(file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [b" ".join(map(names.value.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column(ids_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("decoded", StringType())]))


def _model_parts(settings: dict) -> dict:
    model = settings["model"]
    merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ", 1)) for pair in model["merges"]]
    split = next(part["pattern"]["Regex"] for part in settings["pre_tokenizer"]["pretokenizers"] if part["type"] == "Split")
    return {"vocab": model["vocab"], "ranks": {pair: rank for rank, pair in enumerate(merges)}, "suffix": model["end_of_word_suffix"],
            "split": split, "special": {token["content"]: token["id"] for token in settings["added_tokens"]}}


def _spellings(settings: dict) -> list[bytes]:
    ids = settings["model"]["vocab"] | {token["content"]: token["id"] for token in settings["added_tokens"]}
    names = [b""] * (max(ids.values()) + 1)
    for name, place in ids.items():
        names[place] = name.encode()
    return names


def _byte_symbols() -> dict[int, str]:
    """Printable stand-ins for all bytes: visible Latin-1 characters stand for themselves, the rest follow from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class BytePairs(dict):
    """Packed ids by piece of text without spaces; a new piece is cut into words, which the lexicon has or which are merged."""

    def __init__(self, model: dict, lexicon: Lexicon | None = None):
        super().__init__()
        vocab, suffix = model["vocab"], model["suffix"]
        self.lexicon = lexicon
        #: By pair of ids: the merge's rank and the id of the joined symbol in one number.
        self.merges = {vocab[a] << _ID_BITS | vocab[b]: rank << _ID_BITS | vocab[a + b] for (a, b), rank in model["ranks"].items()}
        self.inner, self.last = ({byte: vocab[symbol + end] for byte, symbol in _byte_symbols().items() if symbol + end in vocab} for end in ("", suffix))
        self.find_words = regex.compile(model["split"]).findall
        self.special = {name: np.array([place], "<u4").tobytes() for name, place in model["special"].items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        words = self.find_words(piece)
        if words == [piece]:
            packed = self.lexicon and self.lexicon.get(piece.encode())
            if packed is None:
                packed = self.merged(piece)
        else:
            packed = b"".join([self[word] for word in words])
        self[piece] = packed
        return packed

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The text in the tokenizer's normal form, cut at spaces and line ends."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")  # a final sigma gets no form of its own
        return text.lower().replace("\n", " ").split(" ")

    def encode(self, text: str) -> bytes:
        parts = self.split_special(text) if self.split_special and "<" in text else [text]
        return b"".join(self.special[part] if i % 2 else b"".join(map(self.__getitem__, self.pieces(part))) for i, part in enumerate(parts))

    def merged(self, word: str) -> bytes:
        """Join neighbouring symbols, lowest merge rank first and leftmost among equals, until none is left to join."""
        *inner, last = word.encode()
        symbols = [*map(self.inner.__getitem__, inner), self.last[last]]
        joined = _joined_long(symbols, self.merges) if len(symbols) > LONG_WORD else _joined(symbols, self.merges)
        return pack(f"<{len(joined)}I", *joined)


#: Bits of a token id; ranks stand above them.
_ID_BITS = 24
_ID = (1 << _ID_BITS) - 1
#: Symbols of a word beyond which a queue finds the next merge faster than a search of all pairs.
LONG_WORD = 200
_NEVER = 1 << 62


def _joined(symbols: list[int], merges: dict[int, int]) -> list[int]:
    order = [merges.get(a << _ID_BITS | b, _NEVER) for a, b in zip(symbols, symbols[1:])]
    while order and (best := min(order)) < _NEVER:
        i = order.index(best)
        symbols[i:i + 2] = [best & _ID]
        del order[i]
        if i:
            order[i - 1] = merges.get(symbols[i - 1] << _ID_BITS | symbols[i], _NEVER)
        if i < len(order):
            order[i] = merges.get(symbols[i] << _ID_BITS | symbols[i + 1], _NEVER)
    return symbols


def _joined_long(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """The same merges from a queue, so that a word of a million letters takes seconds."""
    after, before, gone = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1)), -1
    pairs = [a << _ID_BITS | b for a, b in zip(symbols, symbols[1:])]
    waiting = [(merges[pair], i, pair) for i, pair in enumerate(pairs) if pair in merges]
    heapq.heapify(waiting)
    while waiting:
        best, left, pair = heapq.heappop(waiting)
        right = after[left]
        if symbols[left] == gone or right == len(symbols) or symbols[left] << _ID_BITS | symbols[right] != pair:
            continue
        symbols[left], symbols[right] = best & _ID, gone
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        for start, end in ((before[left], left), (left, after[left])):
            if start >= 0 and end < len(symbols) and (pair := symbols[start] << _ID_BITS | symbols[end]) in merges:
                heapq.heappush(waiting, (merges[pair], start, pair))
    return [symbol for symbol in symbols if symbol != gone]


def _word_counter(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = BytePairs(model.value), Counter()
        for batch in small_batches(batches):
            for text in batch.column("text"):
                counts.update(pairs.pieces(text.as_py() or ""))
                if len(counts) >= COUNTED_PIECES:
                    yield _counted(counts, pairs)
                    counts = Counter()
        yield _counted(counts, pairs)
    return run


def _counted(pieces: Counter, pairs: BytePairs) -> pa.RecordBatch:
    counts: Counter[str] = Counter()
    for piece, times in pieces.items():
        for word in pairs.find_words(piece):
            counts[word] += times
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _encoder(model, lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(model.value, Lexicon(lexicon.value))
        for batch in small_batches(batches):
            ids = [pairs.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(part) // 4 for part in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"])
    return run
