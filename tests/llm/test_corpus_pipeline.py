"""The stages in a row on a small table with odd rows."""

import os

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs.count()
    for _, stage in STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.schema["text"] == docs.schema["text"]
        assert 0.6 * left < after.count() <= left


def test_the_whole_run_decodes_to_what_was_kept(spark):
    rows = run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 100
    assert all(len(r.ids) == 4 * r.n_tokens and (r.n_tokens > 0) == bool(r.text) for r in rows)
