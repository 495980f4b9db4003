"""The operators of this package applied to stored tables.

Every job is a function ``(spark, base)`` that reads ``<base>/<table>.parquet``
whole and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.llm import (decontamination, html_text, language_model, line_dedup, middle_infill, ngram_join, piece_tokens, quality_rules,
                            ranked_search, url_filter)
from splitscope.session import share_package

URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{base}/{table}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, with the exact share of each item."""
    return decontamination.find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(read(spark, base, "documents")).drop("text_hash")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages that earlier ones hold; those left empty stay as empty texts."""
    return line_dedup.drop_repeated_passages(read(spark, base, "documents"), keep_empty=True)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every stored page."""
    return html_text.extract_text(read(spark, base, "pages")).select("page_id", "url", "text", "n_chars")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return piece_tokens.encode_texts(docs, piece_model()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    return url_filter.judge_urls(read(spark, base, "pages").select("page_id", "url"), URL_RULES).drop("url")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word runs."""
    return ngram_join.link_similar_documents(read(spark, base, "documents"), size=4, percent=85)


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model and unigram scores of every document; one in seven, by id, is held out of training."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return language_model.score_documents(docs.withColumn("held_out", held_out), docs.where(~held_out))


def infilled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document reordered for fill-in-the-middle training, as digests of the output and of the text restored from it."""
    cut = middle_infill.fill_in_middle(read(spark, base, "documents"))
    restored = middle_infill.restore_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return ranked_search.search(read(spark, base, "documents"), read(spark, base, "benchmark"), 50)
