"""The corpus pipeline keeps clean documents and the columns of the table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, sf_dir)
        assert left.columns == docs.columns, name
        assert left.subtract(before).count() == 0, name
        assert left.count() > 0.5 * before.count(), name
    packed = corpus_pipeline.run(spark, sf_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in left.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
