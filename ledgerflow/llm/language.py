"""Language of texts, from the text and from what its publisher says, by Bayes' rule.

Four kinds of evidence are fused per text:

* the likelihood of its letter triples under each language's model;
* the declared language, weighed by how often declarations agree with texts;
* the host's habits, smoothed towards those of its address suffix, and those towards all texts. Both are
  grouped counts of what the texts alone suggest, so a host with one page says little and a large one much.

A uniform model over all letter triples stands for every language without a model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

LANGUAGES = ("en", "de", "fr", "es")
UNKNOWN = "und"
#: Hashed letter triples in a model.
TRIPLES = 8192
#: Triples of a text overlap and repeat; beyond this many, more of them add no certainty.
INDEPENDENT = 200
#: Texts' worth of belief that a host takes over from its suffix, and a suffix from all texts.
SMOOTHING = 20.0

_FOLD = bytes(32 if byte < 65 or 90 < byte < 97 or 122 < byte < 128 else byte + 32 if byte < 91 else byte for byte in range(256))


def triple_counts(text: bytes | None) -> np.ndarray:
    """Counts of hashed letter triples; ASCII signs and digits count as spaces, runs of spaces as one."""
    letters = b" ".join((text or b"").translate(_FOLD).split())
    codes = np.frombuffer(b" " + letters + b" ", dtype=np.uint8).astype(np.uint32)
    if len(letters) == 0:
        return np.zeros(TRIPLES, dtype=np.int64)
    triples = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    return np.bincount((triples * np.uint32(2654435761)) >> np.uint32(19), minlength=TRIPLES)


def language_model(texts: DataFrame, languages: tuple[str, ...] = LANGUAGES, text_column: str = "text", language_column: str = "lang") -> np.ndarray:
    """Log-likelihoods of letter triples, one column per language and a last one for unknown languages.

    Counts every text whose language column names one of ``languages``. A table of fixed size comes back,
    however many texts there are; a language without texts gets a uniform column.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {language: np.zeros(TRIPLES, dtype=np.int64) for language in languages}
        for batch in batches:
            for text, language in zip(batch.column("text"), batch.column("language")):
                totals[language.as_py()] += triple_counts(text.as_py())
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                                             names=["language", "triple", "n"])

    counts = texts.select(F.col(text_column).cast("binary").alias("text"), F.col(language_column).alias("language")).where(
        F.col("language").isin(*languages)).mapInArrow(run, "language string, triple int, n long").groupBy("language", "triple").agg(F.sum("n").alias("n"))
    model = np.full((TRIPLES, len(languages) + 1), 0.5)
    for row in counts.collect():
        model[row.triple, languages.index(row.language)] += row.n
    return np.log(model / model.sum(axis=0))


def identify_language(texts: DataFrame, model: np.ndarray, languages: tuple[str, ...] = LANGUAGES, id_column: str = "doc_id",
                      text_column: str = "text", declared: Column | None = None, host: Column | None = None, suffix: Column | None = None) -> DataFrame:
    """The most probable language per row: ``id``, ``language``, ``confidence`` and ``text_language``.

    ``declared``, ``host`` and ``suffix`` are columns of ``texts``; each may be missing or null, which is no
    evidence. Declarations such as ``en-GB`` count as ``en``. ``text_language`` is what the text alone
    suggests. A null or empty text, or one without letters, is ``und`` with confidence 0, since the other
    evidence describes its surroundings. One row comes back per input row.
    """
    names = [*languages, UNKNOWN]
    nothing = F.lit(None).cast("string")
    evidence = texts.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
        F.coalesce(F.regexp_extract(F.lower(nothing if declared is None else declared), "^[a-z]+", 0), F.lit("")).alias("declared"),
        F.coalesce(nothing if host is None else host, F.lit("")).alias("host"), F.coalesce(nothing if suffix is None else suffix, F.lit("")).alias("suffix"))
    scored = saved(evidence.mapInArrow(_scorer(evidence.sparkSession.sparkContext.broadcast(model), names),
                                       "id long, declared string, host string, suffix string, text_language string, scores array<double>"), "language-scores")
    known = scored.where("text_language is not null")
    overall = {row.text_language: row["count"] for row in known.groupBy("text_language").count().collect()}
    total = sum(overall.values()) + len(names)
    base = {name: (overall.get(name, 0) + 1) / total for name in names}
    by_suffix = _shares(known, "suffix", names, {name: F.lit(base[name]) for name in names})
    hosts = _counts(known, ["host", "suffix"], names).join(by_suffix, "suffix", "left")
    by_host = hosts.select("host", "suffix", *[
        ((F.col(f"n_{name}") + SMOOTHING * F.coalesce(f"suffix_{name}", F.lit(base[name]))) / (F.col("n") + SMOOTHING)).alias(f"host_{name}") for name in names])
    # How often a declaration comes with a text of each language.
    declared_as = _counts(known, ["declared"], names).select("declared", *[
        ((F.col(f"n_{name}") + 1.0) / F.lit(overall.get(name, 0) + len(names))).alias(f"declared_{name}") for name in names])
    joined = scored.join(by_host, ["host", "suffix"], "left").join(declared_as, "declared", "left").join(by_suffix, "suffix", "left")
    totals = F.array(*[
        F.struct((F.col("scores")[i] + F.log(F.coalesce(f"host_{name}", f"suffix_{name}", F.lit(base[name])))
                  + F.when(F.col("declared") != "", F.log(F.coalesce(f"declared_{name}", F.lit(1.0)))).otherwise(0.0)).alias("score"),
                 F.lit(name).alias("name")) for i, name in enumerate(names)])
    best = joined.select("id", "text_language", totals.alias("totals")).withColumn("best", F.array_max("totals"))
    share = 1 / F.aggregate("totals", F.lit(0.0), lambda total, one: total + F.exp(one["score"] - F.col("best.score")))
    has_text = F.col("text_language").isNotNull()
    return best.select("id", F.when(has_text, F.col("best.name")).otherwise(UNKNOWN).alias("language"),
                       F.when(has_text, share).otherwise(0.0).alias("confidence"), F.coalesce("text_language", F.lit(UNKNOWN)).alias("text_language"))


def _scorer(model, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, best = [], []
            for text in batch.column("text"):
                counts = triple_counts(text.as_py())
                size = counts.sum()
                score = counts @ model.value * (min(1.0, INDEPENDENT / size) if size else 0.0)
                scores.append(score)
                best.append(names[int(score.argmax())] if size else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.int64()), batch.column("declared"), batch.column("host"), batch.column("suffix"),
                 pa.array(best, pa.string()), pa.array(scores, pa.list_(pa.float64()))],
                names=["id", "declared", "host", "suffix", "text_language", "scores"])
    return run


def _counts(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), *[F.count_if(F.col("text_language") == name).alias(f"n_{name}") for name in names])


def _shares(rows: DataFrame, key: str, names: list[str], prior: dict[str, Column]) -> DataFrame:
    """Smoothed language shares per value of ``key``."""
    return _counts(rows, [key], names).select(key, *[((F.col(f"n_{name}") + SMOOTHING * prior[name]) / (F.col("n") + SMOOTHING)).alias(f"{key}_{name}") for name in names])
