"""Counting the tokens of documents without encoding each document."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import filterfalse, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, read_table, written

# A space with white space beside it; the tokenizer treats such runs as one.
WIDE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")
LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")
SPACED_WORD = re.compile(r" (?!\s)")

# A piece that makes up this share of all pieces, or more, is looked up in a
# broadcast table, which therefore holds at most 2 ** 21 pieces.
FREQUENT_SHARE = 2**-21

# Distinct pieces that one task holds before it passes them on.
HELD_PIECES = 200_000

# Rows of rare pieces that one task gathers before it passes them on.
HELD_ROWS = 100_000

TOKEN_LIMIT = 1024


def pieces(text: str) -> tuple[str, list[str]]:
    """A text's first pre-token piece, and the others without the space that each starts with.

    A byte-level BPE tokenizer never joins text across a single space between
    two words: the space starts the second word. Cut there, the pieces' token
    counts add up to those of the text.
    """
    first, *others = LONE_SPACE.split(text) if WIDE_SPACE.search(text) else text.split(" ")
    return first, others


def piece_frequencies(docs: DataFrame) -> DataFrame:
    """``(piece, frequency)`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts: Counter = Counter()
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            firsts.pop("", None)
            found = [*firsts, *(f" {word}" for word in held)], [*firsts.values(), *held.values()]
            firsts.clear()
            held.clear()
            return pa.record_batch([pa.array(found[0], pa.string()), pa.array(found[1], pa.int64())], ["piece", "frequency"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                first, others = pieces(text)
                firsts[first] += 1
                held.update(others)
                if len(firsts) + len(held) >= HELD_PIECES:
                    yield counted()
        yield counted()

    counts = docs.where(F.col("text").isNotNull()).select("text").mapInArrow(run, "piece string, frequency bigint")
    return counts.groupBy("piece").agg(F.sum("frequency").alias("frequency"))


def with_tokens(table: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``tokens``, the number of tokens of each row's ``piece``.

    The tokenizer's file is read here and sent to the tasks, so executors need
    no copy of it. Special strings inside a piece count as the tokenizer's
    default has them; none are added.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = table.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core already; threads of the tokenizer's own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                # Encoded as the words of one text, pieces share one result, which names each token's word.
                words = tokenizer.encode(part["piece"].to_pylist(), is_pretokenized=True, add_special_tokens=False).word_ids
                tokens = np.bincount(np.array(words, np.int64), minlength=part.num_rows)
                yield part.append_column("tokens", pa.array(tokens, pa.int64()))

    return table.mapInArrow(run, "piece string, frequency bigint, tokens bigint")


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Each distinct pre-token piece of the corpus is encoded once. Documents are
    reduced to piece frequencies: frequent pieces are summed on the spot from
    a table of bounded size, the others are joined to their counts and summed
    per document. No token ids are kept. A null or empty text has no bytes and
    no tokens; repeated rows, repeated or null ids each keep their own row;
    other columns are ignored; an empty table gives an empty table.
    """
    bound_batches(docs.sparkSession)
    table = written(with_tokens(piece_frequencies(docs), tokenizer_file), "pieces")
    total = table.agg(F.sum("frequency")).first()[0] or 0
    frequent = table.where(F.col("frequency") >= max(1.0, total * FREQUENT_SHARE)).select("piece", "tokens").toArrow()
    at_start: dict[str, int] = {}
    after_space: dict[str, int] = {}
    for part in frequent.to_batches():
        for piece, n in zip(part["piece"].to_pylist(), part["tokens"].to_pylist()):
            if SPACED_WORD.match(piece):
                after_space[piece[1:]] = n
            else:
                at_start[piece] = n
    known = docs.sparkSession.sparkContext.broadcast((at_start, after_space))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_start, after_space = known.value

        def more(rows: list, rare: list, times: list) -> pa.RecordBatch:
            none = pa.nulls(len(rows), kind), *[pa.array(repeat(0, len(rows)), pa.int64())] * 2
            return pa.record_batch([pa.array(rows, pa.int64()), *none, pa.array(rare, pa.string()), pa.array(times, pa.int64())], names)

        for batch in batches:
            kind = batch["doc_id"].type
            sums, own, own_times, rows, rare, times = [], [], [], [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                first, others = pieces(text or "")
                found = Counter(f" {word}" for word in filterfalse(after_space.__contains__, others))
                if first and first not in at_start:
                    found[first] += 1
                sums.append(at_start.get(first, 0) + sum(map(after_space.get, others, repeat(0))))
                # A document's own row carries one of its rare pieces. Without any it takes
                # its number, zero times, so that such rows do not all meet in one task.
                piece, n = found.popitem() if found else (str(row), 0)
                own.append(piece)
                own_times.append(n)
                rows += repeat(row, len(found))
                rare += found
                times += found.values()
                if len(rows) >= HELD_ROWS:
                    yield more(rows, rare, times)
                    rows, rare, times = [], [], []
            yield pa.record_batch([batch["row"], batch["doc_id"], batch["n_bytes"], pa.array(sums, pa.int64()), pa.array(own, pa.string()), pa.array(own_times, pa.int64())], names)
            if rows:
                yield more(rows, rare, times)

    ids = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    names = ["row", "doc_id", "n_bytes", "known", "piece", "times"]
    parts = numbered.mapInArrow(run, f"row bigint, doc_id {ids}, n_bytes bigint, known bigint, piece string, times bigint")
    joined = parts.join(table.select("piece", "tokens"), "piece", "left")
    tokens = F.sum(F.col("known") + F.col("times") * F.coalesce("tokens", F.lit(0)))
    return joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_bytes").alias("n_bytes"), tokens.alias("n_tokens")).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the tokenizer defaults to the byte-level BPE file in ``TOKENIZER_DIR``."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
