"""Quality rules for documents: counts of words and repeats, and n-gram perplexity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, read_table, written
from ledgerline.llm.ngram_model import train

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A language's band of log-perplexity reaches this many interquartile ranges
# below its lower and above its upper quartile. Repetitive but sound texts lie
# far below the middle, so the band is wider there.
BELOW, ABOVE = 12.0, 3.0


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero([counts[w] > 1 for w in windows])
    np.add.at(starts, at, 1)
    np.add.at(starts, at + WINDOW_WORDS, -1)
    return int((np.cumsum(starts) > 0).sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text.

    Words are runs of anything but ASCII white space. A repeated line has a
    word and equals an earlier line.
    """
    text = text or ""
    words = text.encode().split()
    chars = len(b"".join(words).decode())
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measure every row of ``docs`` and decide which documents are fit for training.

    Returns ``doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, log_perplexity, base_failed, kept``. A text fails the base
    rules with fewer than 20 words or with more than 30 % of its words in
    repeated windows. The others are kept if a character n-gram model of the
    whole corpus finds them neither too predictable nor too surprising for
    their language. Null texts have no words and fail; a null ``lang`` is a
    language of its own; repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    trained = train(docs)
    model = spark.sparkContext.broadcast(trained)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*measures(text), len(text or ""), *model.value.held_part(text or "")) for text in batch["text"]]
            yield pd.concat([batch[["doc_id", "lang"]], pd.DataFrame(rows, columns=[*counts, "length", "held", "others"], index=batch.index)], axis=1)

    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {ids}, lang string, {', '.join(f'{c} bigint' for c in counts)}, length bigint, held double, others array<bigint>"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    looked_up = written(docs.select("doc_id", "lang", "text").mapInPandas(run, schema).withColumn("row", F.monotonically_increasing_id()), "quality-held")
    others = looked_up.select("row", F.explode("others").alias("gram")).join(trained.rare, "gram").groupBy("row").agg(F.sum(F.log("p")).alias("rare"))
    # Sums differ in their last digits with the order of rows; equal texts must not.
    log_perplexity = F.round(-(F.col("held") + F.coalesce("rare", F.lit(0.0))) / F.greatest("length", F.lit(1)), 9)
    scored = looked_up.join(others, "row", "left").select("doc_id", "lang", *counts, log_perplexity.alias("log_perplexity"))
    measured = written(scored.withColumn("base_failed", failed), "quality")
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), 10_000)
    # A few documents say little about how far their language spreads.
    spread = (F.col("q")[1] - F.col("q")[0]) * (1 + 20 / F.col("n"))
    bands = measured.where("not base_failed").groupBy("lang").agg(quartiles.alias("q"), F.count("*").alias("n")).select(F.col("lang").alias("band_lang"), (F.col("q")[0] - BELOW * spread).alias("low"), (F.col("q")[1] + ABOVE * spread).alias("high"))
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    kept = ~F.col("base_failed") & F.col("log_perplexity").between(F.col("low"), F.col("high"))
    return judged.select(*measured.columns, F.coalesce(kept, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )
