from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_each_stage_keeps_whole_rows_of_what_came_before(spark):
    base = data_dir("sf0.001")
    docs = before = corpus_pipeline.jobs.table(spark, base, "documents").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == before.columns
        assert 0.5 * before.count() < docs.count() <= before.count(), name
        assert docs.select("doc_id").subtract(before.select("doc_id")).count() == 0
        before = docs
    encoded = corpus_pipeline.run(spark, base)
    assert sorted(r.doc_id for r in encoded.collect()) == sorted(r.doc_id for r in docs.collect())


def test_empty_table(spark):
    base = data_dir("sf0.001")
    docs = corpus_pipeline.jobs.table(spark, base, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
    assert docs.count() == 0
