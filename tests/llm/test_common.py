from __future__ import annotations

from ledgerline.llm.common import sampled


def test_sample_holds_different_rows_and_is_stable(spark):
    rows = spark.createDataFrame([(i % 50, "x" if i % 2 else None) for i in range(1000)] + [(7, "often")] * 500, "n int, text string")
    found = sampled(rows, 20)
    assert len(set(found)) == len(found) == 20
    assert found == sampled(rows.repartition(5), 20)
    assert len(sampled(rows, 10_000)) == rows.distinct().count()
    assert sampled(rows.limit(0), 5) == []
