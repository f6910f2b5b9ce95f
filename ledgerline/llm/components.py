"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they can reach.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction,
    repeats and self-links do not matter, and links with a null end are
    ignored. Returns ``(node, root)`` for every node that is not the smallest
    of its component; no links give an empty table.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest node near it, until only stars remain. That takes a number
    of rounds logarithmic in the component size, and no component is ever
    gathered in one place.
    """
    pairs = _ordered(links.select("a", "b"))
    pairs = written(pairs, "links")
    seen = _state(pairs)
    while seen[0]:
        pairs = written(_small_star(_large_star(pairs)), "links")
        state = _state(pairs)
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("root"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct links with the smaller end in ``a``; self-links go."""
    return pairs.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of it and its neighbours."""
    both = pairs.union(pairs.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _ordered(both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("b").agg(F.min("a").alias("low"))
    hung = pairs.join(lowest, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return _ordered(hung.union(lowest.select("low", "b")))


def _state(pairs: DataFrame) -> tuple:
    """A count and an order-free digest that stop changing once only stars remain."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
