"""Document quality by attention over passages, learnt from labels of whole documents.

A document is a bag of passages. Each passage is encoded by its letter patterns and a few measures of its
shape. A gated attention layer decides how much each passage counts, and the weighted sum of the encoded
passages is scored. Labels exist for documents only; which passages make a document poor is learnt.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

#: Bytes of a passage; the last one of a text may be longer by half.
PASSAGE = 800
#: Hashed pairs of neighbouring characters in a passage's code.
PAIRS = 256
#: Bounds of the labelled documents to learn from: their number, and their passages in all (about 260 MB in the driver).
SAMPLE, SAMPLE_PASSAGES = 4000, 250_000
HIDDEN, GATE = 24, 12


def passage_codes(text: bytes | None) -> np.ndarray:
    """One row of numbers per passage of a whole text; an empty text is one empty passage."""
    text = text or b""
    count = max(1, round(len(text) / PASSAGE))
    edges = np.linspace(0, len(text), count + 1).astype(np.int64)
    codes = np.zeros((count, PAIRS + _SHAPES), dtype=np.float32)
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) > 1:
        place = np.minimum(np.arange(len(data) - 1) // (len(data) / count), count - 1).astype(np.int64)
        pairs = (data[:-1].astype(np.uint32) * np.uint32(40503) + data[1:] * np.uint32(2531)) % PAIRS
        counts = np.bincount(place * PAIRS + pairs, minlength=count * PAIRS).reshape(count, PAIRS)
        codes[:, :PAIRS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    for row, start, end in zip(codes, edges[:-1], edges[1:]):
        passage = text[start:end]
        if passage:
            words = passage.split()
            row[PAIRS:] = (len(zlib.compress(passage, 1)) / len(passage), len(set(words)) / max(1, len(words)),
                           min(2.0, len(passage) / max(1, len(words)) / 10), min(1.0, len(passage) / PASSAGE), 1.0)
    return codes


_SHAPES = 5


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the scorer."""

    weights: dict[str, np.ndarray]

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """A score from 0 to 1 per document."""
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return 1 / (1 + np.exp(-_forward(self.weights, np.concatenate(bags), starts)["score"]))


def _forward(w: dict, passages: np.ndarray, starts: np.ndarray) -> dict:
    """Scores of consecutive bags of passages, with what the gradients need."""
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
    code = np.tanh(passages @ w["encode"] + w["offset"])
    signal, gate = np.tanh(code @ w["signal"]), 1 / (1 + np.exp(-code @ w["gate"]))
    level = (signal * gate) @ w["attend"]
    level = np.exp(level - np.maximum.reduceat(level, starts)[owner])
    share = level / np.add.reduceat(level, starts)[owner]
    bag = np.add.reduceat(share[:, None] * code, starts)
    return {"owner": owner, "code": code, "signal": signal, "gate": gate, "share": share, "bag": bag, "score": bag @ w["judge"] + w["bias"]}


def _gradients(w: dict, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
    f = _forward(w, passages, starts)
    error = (1 / (1 + np.exp(-f["score"])) - labels) / len(labels)
    to_bag = (error[:, None] * w["judge"])[f["owner"]]
    worth = (to_bag * f["code"]).sum(axis=1)
    to_level = f["share"] * (worth - np.add.reduceat(f["share"] * worth, starts)[f["owner"]])
    to_signal = to_level[:, None] * w["attend"] * f["gate"] * (1 - f["signal"] ** 2)
    to_gate = to_level[:, None] * w["attend"] * f["signal"] * f["gate"] * (1 - f["gate"])
    to_code = (f["share"][:, None] * to_bag + to_signal @ w["signal"].T + to_gate @ w["gate"].T) * (1 - f["code"] ** 2)
    return {"encode": passages.T @ to_code, "offset": to_code.sum(axis=0), "signal": f["code"].T @ to_signal, "gate": f["code"].T @ to_gate,
            "attend": (f["signal"] * f["gate"]).T @ to_level, "judge": f["bag"].T @ error, "bias": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.003, seed: int = 7) -> QualityModel:
    """Learn the weights by Adam. Scores estimate the probability of label 1."""
    random = np.random.default_rng(seed)
    width = PAIRS + _SHAPES
    w = {"encode": random.normal(0, width ** -0.5, (width, HIDDEN)), "offset": np.zeros(HIDDEN), "signal": random.normal(0, 0.2, (HIDDEN, GATE)),
         "gate": random.normal(0, 0.2, (HIDDEN, GATE)), "attend": random.normal(0, 0.2, GATE), "judge": np.zeros(HIDDEN), "bias": np.zeros(())}
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for _ in range(epochs if len(labels) else 0):
        order = random.permutation(len(labels))
        for chosen in np.split(order, range(batch, len(order), batch)):
            part = [bags[i] for i in chosen]
            grads = _gradients(w, np.concatenate(part), np.cumsum([0, *map(len, part[:-1])]), labels[chosen])
            step += 1
            for k, grad in grads.items():
                grad = grad + 1e-5 * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad**2
                w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel({k: v.astype(np.float32) for k, v in w.items()})


def train_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE, passages: int = SAMPLE_PASSAGES,
                        id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit a model to at most ``sample`` labelled documents, chosen by a hash of their id, and to all their passages.

    In the order of that hash, no more documents are taken once those before hold ``passages`` passages.
    ``usable`` restricts the labels, for example to those outside a test fold. Rows without an id or a label
    are not used. Without any labelled document the model scores every text 0.5.
    """
    wanted = labels.where(F.lit(True) if usable is None else usable).where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    wanted = wanted.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).dropDuplicates(["doc_id"])
    chosen = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [passage_codes(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(codes, pa.binary())], names=["doc_id", "label", "codes"])

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    encoded = saved(texts.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(
        encode, "doc_id long, label int, codes binary"), "quality-sample")
    before = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "codes").rowsBetween(Window.unboundedPreceding, -1)
    row_bytes = np.dtype(np.float16).itemsize * (PAIRS + _SHAPES)
    rows = encoded.withColumn("before", F.coalesce(F.sum(F.octet_length("codes")).over(before), F.lit(0))).where(
        F.col("before") < passages * row_bytes).toPandas().sort_values(["doc_id", "codes"])
    bags = [np.frombuffer(codes, np.float16).reshape(-1, PAIRS + _SHAPES).astype(np.float32) for codes in rows["codes"]]
    return fit(bags, rows["label"].to_numpy(dtype=np.float64))


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, null and empty ones included.

    One row comes back per input row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(shared.value.scores([passage_codes(text.as_py())])[0]) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")
