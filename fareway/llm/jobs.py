"""Training-data jobs over a folder with the documents, pages and embeddings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import (
    byte_bpe,
    html_text,
    language,
    licences,
    lines,
    near_text,
    near_vectors,
    packing,
    quality,
    ranked_search,
    spans,
)
from fareway.llm import token_lengths as lengths


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents whose labels were not used.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = html_text.main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_text.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near duplicates and their group."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_group",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = byte_bpe.encode_and_decode(_table(spark, folder, "documents"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that an earlier one holds, as a digest."""
    left = lines.without_shared_lines(_table(spark, folder, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return left.select("rest.doc_id", "n_lines", "n_dropped", kept)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return quality.quality_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    left = spans.without_repeated_passages(_table(spark, folder, "documents"))
    return left.select("rest.doc_id", "n_sentences", "n_removed", "text")


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """For every document length, what a context limit of that length keeps and cuts."""
    return lengths.length_histogram(_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licences, with the places of the phrases that name the common ones."""
    found = licences.licence_notices(_table(spark, folder, "documents"))
    phrases = F.array(*map(F.lit, licences.PHRASES))
    named = F.filter("notices", lambda n: F.array_contains(phrases, n.phrase))
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return found.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        joined(F.col("named")).alias("base_labels"),
        joined(F.col("notices")).alias("labels"),
        F.col("freedom").alias("score"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item, to see where it leaked into the corpus."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
