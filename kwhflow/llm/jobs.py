"""Jobs over the stored `documents`, `benchmark` and `conversations` tables.

Each takes (spark, base), `base` being the folder that holds the tables as `<name>.parquet`. Tokenizer
files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow.llm import (chat, decontamination, languages, licenses, minhash, periods, personal_data, pieces,
                         repetition, secret_scan, simhash, spelling, token_files)
from kwhflow.session import run_folder, shared_root

SHINGLE_WORDS = 3
MAX_BITS = 3
END_ID = 2
SIMILAR_PERCENT = 85


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document, for dropping texts that repeat themselves."""
    return repetition.repetition_report(table(spark, base, "documents"))


def tokenised(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token ids, then list where each begins, from the files."""
    folder = run_folder(spark, "tokens")
    token_files.write_tokens(table(spark, base, "documents"), folder, tokenizer_file("word_bpe_49k.json").decode(), END_ID)
    return token_files.read_tokens(spark, folder)


def formatted(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Write conversations as chat examples, then digest what the stored examples hold."""
    folder = run_folder(spark, "chat")
    chat.format_conversations(conversations).write.parquet(folder)
    return chat.formatting_digest(spark.read.parquet(folder))


def leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contaminated(table(spark, base, "documents"), table(spark, base, "benchmark"))


def language(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    documents = table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify_languages(documents, languages.learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.encode_documents(table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.license_report(table(spark, base, "documents"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """The places of passwords, keys and tokens in every document."""
    documents = table(spark, base, "documents")
    return secret_scan.secret_report(documents, secret_scan.learn_secrets(documents))


def personal(spark: SparkSession, base: str) -> DataFrame:
    """The places of personal data in every document."""
    return personal_data.personal_data(table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    shared_root(spark)
    return simhash.near_duplicates(table(spark, base, "documents"), SHINGLE_WORDS, MAX_BITS)


def similar(spark: SparkSession, base: str) -> DataFrame:
    """Documents that share most of their word shingles, and the one of each group to keep."""
    shared_root(spark)
    found = minhash.similar_documents(table(spark, base, "documents"), SHINGLE_WORDS, SIMILAR_PERCENT)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeats(documents: DataFrame) -> DataFrame:
    """Back-to-back repetition in every document: the longest run, and digests of all runs and of the text without them."""
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))).alias("top")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = periods.periodic_runs(documents).select("doc_id", F.size("runs").cast("long").alias("n_runs"), top,
                                                    F.sha2(text, 256).alias("runs_sha256"),
                                                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("top.before")).alias("start"), "top.length", (-F.col("top.shorter")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.shorter")).alias("exponent_milli"), "runs_sha256",
        "collapsed_sha256")


def variants(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The vocabulary of all documents with the usual form of every spelling variant."""
    shared_root(spark)
    return spelling.spelling_variants(documents)
