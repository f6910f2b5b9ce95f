from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA, sentence


def test_stages_take_effect(spark, docs, scratch):
    item = sentence(70, 30)
    more = [(500, f"{sentence(71, 60)} {item}", "en", "web", 0, None, None, None)]
    docs.union(spark.createDataFrame(more, SCHEMA)).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "shard", "slot"]
    ids = {r.doc_id for r in found.collect()}
    # Too short or repetitive; a copy; contaminated.
    assert not ids & {4, 5, 6, 7, 8, 12, 1, 500}
    assert ids >= {0, *range(15, 40)}
