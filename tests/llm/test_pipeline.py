"""The whole pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from statwerk.session import save_shared


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = save_shared(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns and before * 0.6 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert len(tokens) == before and all(r.decodes_to_text for r in tokens)


def test_odd_and_no_documents(spark, small_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(None, None, None, None, None), (1, None, None, None, 0), (1, None, None, None, 0), (2, "a", "en", "s", 1)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            docs = save_shared(stage(spark, docs, small_dir), "test")
        assert docs.count() <= 3
