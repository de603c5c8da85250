"""License scans by diagonal voting.

Every run of `GRAM_WORDS` words of the texts is joined by its hash with the places where a license notice
has it. Matches of one copied notice share the difference between both positions: they lie on one
diagonal. An inserted or missing word moves the rest to a neighbouring diagonal, so diagonals close to
each other are merged. A merged span counts if it holds most of its notice and is about as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kwhflow.llm.decontamination import shingle_hashes
from kwhflow.llm.frames import documents_of, map_batches
from kwhflow.llm.license_texts import NOTICES, PHRASES
from kwhflow.llm.words import plain_words

GRAM_WORDS = 4
NEAR_DIAGONALS = 3  # words that may be inserted or missing at one place
LEAST_COVERED = 0.7  # share of the notice's word runs that a span must hold
MOST_STRETCHED = 1.5  # length of a span relative to its notice

_PHRASES = {f" {phrase} ".encode(): (phrase, label) for phrase, label in PHRASES.items()}


def _gram_hashes(words: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return shingle_hashes(hashes, GRAM_WORDS).view(np.int64)


def grams(documents: DataFrame) -> DataFrame:
    """(doc_id, position, gram): the hash of every run of words of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                hashes = [_gram_hashes(plain_words(text)) for _, text in documents_of(batch)]
                lengths = np.array([len(h) for h in hashes])
                row = np.repeat(np.arange(len(lengths)), lengths)
                position = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(position), pa.array(np.concatenate(hashes))],
                    ["doc_id", "position", "gram"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, position long, gram long")


def notice_grams(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """(notice, label, n_grams, gram, place) of the notices; a small table of fixed size."""
    rows = []
    for number, (label, text) in enumerate((label, text) for label, texts in notices.items() for text in texts):
        hashes = _gram_hashes(plain_words(text.encode())).tolist()
        rows += [(number, label, len(hashes), gram, place) for place, gram in enumerate(hashes)]
    return spark.createDataFrame(rows, "notice int, label string, n_grams int, gram long, place int")


def notices_in(documents: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """(doc_id, label, first_word, n_words, coverage): the places where texts carry a notice."""
    hits = grams(documents).join(F.broadcast(notice_grams(documents.sparkSession, notices)), "gram")
    diagonal = (hits.groupBy("doc_id", "notice", "label", "n_grams", (F.col("position") - F.col("place")).alias("diagonal"))
                .agg(F.min("position").alias("low"), F.max("position").alias("high"),
                     F.collect_set("place").alias("places")))
    by_notice = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_notice) > NEAR_DIAGONALS
    merged = (diagonal.withColumn("span", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(by_notice))
              .groupBy("doc_id", "notice", "label", "n_grams", "span")
              .agg(F.min("low").alias("first_word"), F.max("high").alias("last"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes")))
    words = F.col("last") - F.col("first_word") + GRAM_WORDS
    return (merged.select("doc_id", "label", "first_word", words.alias("n_words"),
                          (F.col("votes") / F.col("n_grams")).alias("coverage"),
                          (words / (F.col("n_grams") + GRAM_WORDS - 1)).alias("stretch"))
            .where((F.col("coverage") >= LEAST_COVERED) & (F.col("stretch") <= MOST_STRETCHED)).drop("stretch"))


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(word, label) of every place where a naming phrase begins."""
    text, found = b" %s " % b" ".join(words), []
    for phrase, (_, label) in _PHRASES.items():
        word, last, at = 0, 0, text.find(phrase)
        while at >= 0:
            word += text.count(b" ", last, at)
            found.append((word, label))
            last, at = at, text.find(phrase, at + 1)
    return found


def license_report(documents: DataFrame) -> DataFrame:
    """One row per document: its words, the phrases that name a license, and all labels.

    `score` is 1 where a phrase names a license, else the share of the notice that was found. Null and
    empty texts have no words and no labels. Documents are told apart by doc_id; repeated rows come back
    repeated.
    """
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in documents_of(batch):
            words = plain_words(text)
            places = phrase_places(words)
            starts = [word for word, _ in places]
            yield (doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                   sorted({label for _, label in places}))

    named = map_batches(documents, rows, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                         "base array<string>")
    noticed = notices_in(documents).groupBy("doc_id").agg(
        F.collect_set("label").alias("noticed"), F.max("coverage").alias("coverage"))
    return named.join(noticed, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("noticed", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"))
