"""Text rules agree with their definitions on random Unicode strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import text

ALPHABET = st.characters(blacklist_categories=("Cs",))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
def test_utf16_length_and_blank(spark, words):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, s string")
    rows = df.select("i", text.utf16_length(F.col("s")).alias("n"), text.is_blank(F.col("s")).alias("blank")).collect()
    for r in rows:
        s = words[r["i"]]
        assert r["n"] == len(s.encode("utf-16-be")) // 2
        assert r["blank"] == all(ord(c) <= 0x20 for c in s)
