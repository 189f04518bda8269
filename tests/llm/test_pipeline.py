"""The whole pipeline on small tables: what each stage keeps and that its decisions take effect."""

import os

import corpus_pipeline
from hedonic.llm.secrets import MASK


def test_stages_follow_each_other(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == first.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    ids = {r.doc_id for r in docs.collect()}
    assert len(ids) < first.count()
    assert not docs.where(docs.text.rlike('(?i)token = "[0-9a-f]{40}"')).count()
    assert first.where(first.text.rlike('(?i)token = "[0-9a-f]{40}"')).count() == 0 or docs.where(docs.text.contains(MASK)).count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
