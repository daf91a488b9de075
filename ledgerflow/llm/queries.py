"""The operators of this package applied to whole tables: functions of a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (article_text, benchmark_passages, byte_pairs, chats, conversation_trie, language, licences, near_copies, quality,
                            repeated_bytes, repeated_spans, sketch_search)
from ledgerflow.sources.tables import table_path

#: Share of hit words from which a document counts as contaminated: one in twenty.
CONTAMINATED = 20
#: Score from which a document is predicted to be good.
GOOD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of all documents, by a checksum of the id, whose labels are kept for tests."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model learnt outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.train_quality_model(docs, _table(spark, tables_dir, "labels"), usable=~held_out())
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return sketch_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_passages.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumn("n_hit", hit_words()).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED * F.col("n_hit") >= F.col("n_words"))


def render_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return chats.maximal_chats(_table(spark, tables_dir, "conversations"))


def describe_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared beginning of conversations, with a checksum of the conversations that end there."""
    nodes, ends = conversation_trie.conversation_trie(turns, conversations)
    return nodes.join(conversation_trie.end_checksums(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of the text they decode to."""
    encoded = byte_pairs.encode(_table(spark, tables_dir, "documents"), tokenizer_file())
    return byte_pairs.decode(encoded, tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return article_text.main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def identify_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page from its text, its declared language, its address suffix and its host."""
    pages = _table(spark, tables_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style|nav|footer)\b.*?</\1>|<[^>]*>|&[#a-z0-9]+;", " ")
    return language.identify_language(
        pages.select("page_id", text.alias("text"), host.alias("host"), F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z-]+)", 1).alias("declared")),
        language.language_model(_table(spark, tables_dir, "documents")), id_column="page_id", declared=F.col("declared"), host=F.col("host"),
        suffix=F.regexp_extract("host", r"[^.]*\.?[^.]+$", 0)).withColumnRenamed("id", "page_id")


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in earlier documents too, with a checksum of the rest."""
    cut = repeated_spans.without_repeated_spans(_table(spark, tables_dir, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat an earlier 100-byte string, with a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeated_bytes.without_repeated_bytes(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licences.licence_notices(_table(spark, tables_dir, "documents"))
