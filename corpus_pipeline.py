"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, redact and encode it.

Each stage takes (spark, docs, base) and works on all that the one before kept. All but the last return
the columns of `documents`; the last returns the piece ids of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhflow.llm import decontamination, jobs, personal_data, pieces, repetition, simhash
from kwhflow.session import run_folder, shared_root


def drop_repetitive(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return repetition.without_repetition(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    shared_root(spark)
    return simhash.keep_first(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return decontamination.without_contaminated(docs, jobs.table(spark, base, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return personal_data.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return pieces.encode_documents(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to `documents`; each result is stored, so a lost executor costs one stage at most."""
    folder, docs = run_folder(spark, "corpus"), jobs.table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
