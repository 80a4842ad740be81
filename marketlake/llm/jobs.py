"""The named jobs over a folder of corpus tables. Each takes the session and the folder, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import chat, contamination, credentials, exact_copies, near_duplicates, packing, page_text, quality, repeated_lines, \
    repeated_passages, token_store
from marketlake.llm.tables import read_table

STORE_END, PACK_END = 1, 2  # ids that close a document


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, named by its smallest id, which is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")) \
        .select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training string, described by what can be read back from it."""
    return chat.conversation_digests(read_table(spark, folder, "conversations"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to binary shards and reads them back, with their places and checksums."""
    return token_store.read_store(token_store.write_store(read_table(spark, folder, "documents"), STORE_END))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    rows = contamination.judge_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    return rows.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' pieces with their places in training sequences of 4096 ids."""
    return packing.pack_documents(read_table(spark, folder, "documents"), end_id=PACK_END)


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: those of the fixed patterns counted and digested, and all spans."""
    rows = credentials.find_credentials(read_table(spark, folder, "documents"), ["doc_id"])
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = credentials.span_list(F.filter("spans", lambda s: s["kind"] != "format"))
    return rows.select("document.doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                       F.sha2(base, 256).alias("base_sha256"), credentials.span_list(F.col("spans")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the paragraphs of 20 words or more that stood before, and where they were."""
    return repeated_lines.remove_repeated_lines(read_table(spark, folder, "documents"), ["doc_id"], min_words=20) \
        .select("document.doc_id", F.col("kept_text").alias("text"), "removed")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, folder, "documents"), ["doc_id"]).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "poor", "host_rate")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every 400-byte string that occurs twice does to each document."""
    return repeated_passages.removal_digests(read_table(spark, folder, "documents"))


def copies_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays: the one with the largest id."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))
