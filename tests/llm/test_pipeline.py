"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_runs_and_keeps_documents(spark):
    root = data_dir("sf0.001")
    given = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.run(spark, root)
    assert kept.columns == [*given.columns, "epochs"]
    rows = kept.select("doc_id", "text").collect()
    ids = [r.doc_id for r in rows]
    assert rows and len(ids) == len(set(ids)) and all(r.text for r in rows)
    assert kept.join(given, "doc_id", "left_anti").isEmpty()
