from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from kwhflow.llm.languages import LanguageFilter, grams, identify_languages, learn_languages
from tests.conftest import data_dir


def test_held_out_texts_are_recognised(spark):
    documents = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    languages = learn_languages(documents.where(~held_out))
    found = identify_languages(documents.where(held_out & (F.length("text") > 100)), languages)
    right = found.join(documents.select("doc_id", "lang"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.99 and 0 <= right[1] <= right[2] <= 1


def test_hits_equal_plain_sets_when_the_filter_is_sparse():
    texts = {"aa": b"the quick brown fox", "bb": "über größe straße".encode(), "cc": b"le renard brun et vif"}
    known = {lang: np.unique(np.concatenate(list(grams(t)))) for lang, t in texts.items()}
    languages = LanguageFilter.build(known)
    for lang, text in texts.items():
        assert languages.identify(text)[0] == lang


def test_more_languages_than_one_mask_word_holds(spark):
    # Texts in made-up languages, each with letters of its own.
    rows = [(i, " ".join(chr(0x4E00 + 20 * i + j) * 3 for j in range(20)), f"x{i:03}") for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(frame, learn_languages(frame)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in rows}


def test_odd_texts_and_empty_tables(spark):
    rows = [(1, "the cat and the dog", "en", 1), (2, None, "en", 1), (3, "12 34 !!", None, 1), (4, "", "de", 1),
            (5, "der hund und die katze", "de", 1), (6, "Ж", None, 1), (7, "der hund " * 200_000, None, 1), (1, "the cat", None, 1),
            (8, "½ 10² Ⅷ ①", None, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = identify_languages(frame, learn_languages(frame)).collect()
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert len(found) == len(rows)
    assert [by_id[i] for i in (1, 2, 3, 4, 5, 7, 8)] == ["en", "und", "und", "und", "de", "de", "und"]
    assert by_id[6] in ("de", "en")
    nothing = learn_languages(frame.limit(0))
    assert {r.lang_pred for r in identify_languages(frame, nothing).collect()} == {"und"}
