"""Clean a table of documents and turn it into token ids, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import benchmark_passages, byte_pairs, language, near_copies, queries, repeated_spans
from ledgerflow.llm.storage import saved
from ledgerflow.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in the first column of ``rejected``; a null id equals a null id."""
    ids = saved(rejected.select(F.col(rejected.columns[0]).alias("rejected_id")).distinct(), "rejected")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["rejected_id"]), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language of the model; the declared language and the source count as evidence."""
    found = language.identify_language(docs, language.language_model(docs), declared=F.col("lang"), host=F.col("source"))
    return _without(docs, found.where(F.col("language") == language.UNKNOWN))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return _without(docs, near_copies.near_copy_groups(docs).where("not kept"))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and count the characters anew."""
    others = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    cut = repeated_spans.without_repeated_spans(docs, carried=others)
    fresh = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[fresh.get(name, F.col("carried").getField(name)).alias(name) for name in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = benchmark_passages.benchmark_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return _without(docs, found.withColumn("n_hit", queries.hit_words()).where(queries.is_contaminated()))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    return byte_pairs.decode(byte_pairs.encode(docs, queries.tokenizer_file()), queries.tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated spans", cut_repeated_spans),
    ("benchmark copies", drop_benchmark_copies),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
