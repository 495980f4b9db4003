"""Clean a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before has kept. Its result is
written as Parquet to the shared work folder and read again, so a lost executor
never costs more than the stage at hand. The result before it is deleted then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitscope.llm import decontamination, jobs, line_dedup, ngram_join, piece_tokens, quality_rules
from splitscope.session import discard, share_package, work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and lines that a host repeats everywhere."""
    share_package(spark)
    return quality_rules.keep_good_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds."""
    share_package(spark)
    return line_dedup.drop_repeated_passages(docs).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    share_package(spark)
    return ngram_join.keep_one_of_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table."""
    return decontamination.drop_leaking_documents(docs, jobs.read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    share_package(spark)
    return piece_tokens.encode_texts(docs, jobs.piece_model())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table; returns the tokens of what is left."""
    docs, last = jobs.read(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            discard(spark, last)
        last = path
    return docs
