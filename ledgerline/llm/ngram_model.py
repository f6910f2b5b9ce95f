"""A character n-gram language model with modified Kneser-Ney smoothing.

Spark counts and smooths all n-grams. Every task looks up the frequent ones in
a few sorted arrays of hashes; the many rare ones stay in a table to join with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, written

ORDER = 5

# A character takes 12 bits of an n-gram's code. Latin, Greek, Cyrillic, Hebrew,
# Arabic and Indic letters have codes of their own; later scripts share them.
CHAR_BITS = 12

# N-grams with this share of all n-grams are held in memory, at most 2 ** 23 of
# each order. This decides only where an n-gram is looked up.
HELD_SHARE = 2**-23

BLOCK_CHARS = 1 << 20
HELD_CODES = 1 << 22


def codes(text: str) -> Iterator[np.ndarray]:
    """Codes of the n-grams that end at each character, in blocks; the text starts after spaces."""
    for start in range(0, len(text), BLOCK_CHARS):
        left = text[max(0, start - ORDER + 1) : start].rjust(ORDER - 1)
        block = np.frombuffer((left + text[start : start + BLOCK_CHARS]).encode("utf-32-le"), dtype=np.uint32)
        chars = block.astype(np.uint64) & np.uint64((1 << CHAR_BITS) - 1)
        code = chars[: len(chars) - ORDER + 1]
        for i in range(1, ORDER):
            code = (code << np.uint64(CHAR_BITS)) | chars[i : len(chars) - ORDER + 1 + i]
        yield code


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``(gram, n)`` for the n-grams of all texts."""
    bound_batches(docs.sparkSession)

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"gram": grams.view(np.int64), "n": n})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, sums = [], 0, None
        for batch in batches:
            for text in batch["text"]:
                for code in codes(text):
                    held.append(code)
                    size += len(code)
                    if size >= HELD_CODES:
                        sums = pd.concat([sums, counted(held)]).groupby("gram", as_index=False)["n"].sum()
                        held, size = [], 0
                        if len(sums) >= HELD_CODES:
                            yield sums
                            sums = None
        if held:
            yield counted(held)
        if sums is not None:
            yield sums

    return docs.where("text is not null").select("text").mapInPandas(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


class HashArray:
    """Numbers by n-gram code: hashes in order, with an index over their leading bits."""

    def __init__(self, grams: np.ndarray, values: np.ndarray) -> None:
        hashes = self._hash(grams.astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], 0.0)
        self.shift = np.uint64(64 - max(8, int(2 * len(grams)).bit_length()))
        self.starts = np.searchsorted(self.hashes, np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift).astype(np.int64)

    @staticmethod
    def _hash(grams: np.ndarray) -> np.ndarray:
        return (grams + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def get(self, grams: np.ndarray, default: float) -> tuple[np.ndarray, np.ndarray]:
        """Values of the codes, and which of them are held."""
        hashes = self._hash(grams)
        at = self.starts[hashes >> self.shift]
        found = self.hashes[at]
        late = np.flatnonzero(found < hashes)
        while len(late):
            at[late] += 1
            found[late] = self.hashes[at[late]]
            late = late[found[late] < hashes[late]]
        held = found == hashes
        return np.where(held, self.values[at], default), held


class NgramModel:
    """Probabilities of n-grams of every order, and the weights of shorter contexts."""

    def __init__(self, orders: list[tuple[pd.DataFrame, pd.DataFrame]], rare: DataFrame) -> None:
        """``orders``: from 1 on, the frequent n-grams (``gram, p``) and contexts (``gram, rest``).

        ``rare`` has ``gram, p`` of all other n-grams of the highest order.
        """
        self.grams = [HashArray(grams["gram"].to_numpy(np.uint64), grams["p"].to_numpy(float)) for grams, _ in orders]
        self.weights = [HashArray(contexts["gram"].to_numpy(np.uint64), contexts["rest"].to_numpy(float)) for _, contexts in orders]
        self.rare = rare

    def __getstate__(self) -> dict:
        """Tasks get the arrays only; tables are for Spark's driver."""
        return self.__dict__ | {"rare": None}

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last character after the ``order - 1`` before it."""
        if not order:
            return np.full(len(grams), 2.0**-CHAR_BITS)
        grams = grams & np.uint64((1 << CHAR_BITS * order) - 1)
        found, held = self.grams[order - 1].get(grams, 0.0)
        rest = np.flatnonzero(~held)
        if len(rest):
            weight, _ = self.weights[order - 1].get(grams[rest] >> np.uint64(CHAR_BITS), 1.0)
            found[rest] = weight * self.probability(grams[rest], order - 1)
        return found

    def log_perplexity(self, text: str) -> float:
        """Mean negative log-probability of a text's characters, by the frequent n-grams; 0 for an empty text."""
        return -sum(float(np.log(self.probability(code)).sum()) for code in codes(text)) / max(1, len(text))

    def held_part(self, text: str) -> tuple[float, np.ndarray]:
        """Summed log-probability of a text's n-grams that are held in memory, and the codes of the others."""
        total, others = 0.0, [np.empty(0, np.int64)]
        for code in codes(text):
            found, held = self.grams[-1].get(code, 1.0)
            total += float(np.log(found).sum())
            others.append(code[~held].view(np.int64))
        return total, np.concatenate(others)


def smoothed(table: DataFrame, lower: DataFrame | None, order: int) -> DataFrame:
    """``(gram, n, p, context, context_n, rest)`` for the n-grams ``(gram, n)`` of one order.

    ``p`` is the probability of the last character after the others, and
    ``rest`` what the context leaves to the probabilities of the next lower
    order.
    """
    n1, n2, n3, n4 = (max(1, x) for x in table.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first())
    share = n1 / (n1 + 2 * n2)
    discounts = np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0.1, [1.0, 2.0, 3.0]).tolist()
    discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    own = Window.partitionBy("context")
    parts = table.withColumn("context", F.shiftright("gram", CHAR_BITS)).withColumn("discount", F.least(discount, F.col("n")))
    parts = parts.withColumns({"context_n": F.sum("n").over(own), "taken": F.sum("discount").over(own)})
    parts = parts.withColumn("rest", F.greatest(F.col("taken") / F.col("context_n"), F.lit(1e-9)))
    if lower is None:
        parts = parts.withColumn("lower_p", F.lit(2.0**-CHAR_BITS))
    else:
        ends = lower.select(F.col("gram").alias("end"), F.col("p").alias("lower_p"))
        parts = parts.join(ends, F.col("gram").bitwiseAND((1 << CHAR_BITS * (order - 1)) - 1) == F.col("end"))
    p = (F.col("n") - F.col("discount")) / F.col("context_n") + F.col("rest") * F.col("lower_p")
    return parts.select("gram", "n", p.alias("p"), "context", "context_n", "rest")


def train(docs: DataFrame) -> NgramModel:
    """Count the n-grams of all texts and estimate a model from all of them.

    Orders below the highest use continuation counts: in how many different
    n-grams of the next order an n-gram ends.
    """
    tables = [written(ngram_counts(docs), "ngrams")]
    for order in range(ORDER - 1, 0, -1):
        ends = F.col("gram").bitwiseAND((1 << CHAR_BITS * order) - 1)
        tables.append(written(tables[-1].groupBy(ends.alias("gram")).agg(F.count("*").alias("n")), "ngrams"))
    orders, lower = [], None
    for order, table in enumerate(reversed(tables), 1):
        least = max(1.0, (table.agg(F.sum("n")).first()[0] or 0) * HELD_SHARE)
        lower = written(smoothed(table, lower, order), "ngram-model")
        contexts = lower.where(F.col("context_n") >= least).groupBy(F.col("context").alias("gram")).agg(F.first("rest").alias("rest"))
        orders.append((lower.where(F.col("n") >= least).select("gram", "p").toPandas(), contexts.toPandas()))
    return NgramModel(orders, lower.where(F.col("n") < least).select("gram", "p"))
