"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, written

MAX_REPEATS = 2.0

# A source's documents are permuted in this many blocks, as a power of two.
BLOCK_BITS = 10
ORDER_BITS = 63
BROADCAST_SOURCES = 100_000


def bisected(holds: Callable[[float], bool]) -> float:
    """The largest exponent from 0 to 1, to nine digits, for which a condition that falls away with it holds."""
    if holds(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def temperature_weights(tokens: list[int], max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None) -> tuple[float, list[float], list[float]]:
    """Exponent, weights and repeats for sources of these token counts.

    Weights are the token shares raised to the exponent and normalised: 1
    keeps the shares, 0 makes all sources equal. With ``min_entropy`` the
    exponent is the largest whose weights have that entropy, as a share of the
    largest possible. Otherwise it is the smallest with which no source is
    read more than ``max_repeats`` times. The budget is the smallest with
    which every source is read at least once, so no document is lost.
    """
    if not tokens:
        return 1.0, [], []
    total = sum(tokens)
    shares = [t / total for t in tokens]

    def weights(exponent: float) -> list[float]:
        powers = [s**exponent for s in shares]
        whole = sum(powers)
        return [p / whole for p in powers]

    def repeats(exponent: float) -> list[float]:
        rates = [w / s for w, s in zip(weights(exponent), shares)]
        least = min(rates)
        return [r / least for r in rates]

    if min_entropy is not None:
        most = math.log(len(tokens)) or 1.0
        exponent = bisected(lambda a: -sum(w * math.log(w) for w in weights(a) if w) / most >= min_entropy)
    else:
        exponent = 1 - bisected(lambda flat: max(repeats(1 - flat)) <= max_repeats)
    return exponent, weights(exponent), repeats(exponent)


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None) -> DataFrame:
    """Repeat documents so that their sources' tokens reach temperature weights.

    Tokens are counted as words between spaces, at least one for a document. Every source is
    read in whole passes and, for what its budget leaves, a part of one more:
    its documents lie in a fixed random permutation of blocks, and the last
    pass ends at the document where the budget does. Returns ``docs`` with
    ``epoch`` (from 1) and ``order_key``; sorting by ``order_key`` gives a
    mixture in which the blocks of all sources and epochs are shuffled. These
    replace columns of the same name. A null ``source`` is a source of its
    own; null texts count one token; repeated rows go together; an
    empty table stays empty. One number per source comes to the driver.
    """
    spark = docs.sparkSession
    tokens = F.coalesce(F.size(F.split("text", " ")), F.lit(1)).cast("bigint")
    order = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    placed = written(docs.select("source", tokens.alias("tokens"), order.alias("order")), "mixing-order")
    blocks = placed.groupBy("source", F.shiftright("order", ORDER_BITS - BLOCK_BITS).alias("block")).agg(F.sum("tokens").alias("tokens"))
    blocks = written(blocks, "mixing-blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()
    _, _, repeats = temperature_weights([r.tokens for r in totals], max_repeats, min_entropy)
    plan = [(r.source, int(n + 1e-9), int((n - int(n + 1e-9)) * r.tokens)) for r, n in zip(totals, repeats)]
    passes = spark.createDataFrame(plan, f"source {docs.schema['source'].dataType.simpleString()}, passes int, rest bigint").withColumnRenamed("source", "plan_source")
    if len(plan) <= BROADCAST_SOURCES:
        passes = F.broadcast(passes)
    same = F.col("source").eqNullSafe(F.col("plan_source"))

    # The block in which a source's last pass ends, and the document in it.
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    last = blocks.withColumn("before", before).join(passes, same).where("before <= rest and rest < before + tokens")
    last = last.select(F.col("source").alias("last_source"), F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = placed.join(last, F.col("source").eqNullSafe(F.col("last_source")) & (F.shiftright("order", ORDER_BITS - BLOCK_BITS) == F.col("last_block")))
    reached = F.sum("tokens").over(Window.partitionBy("source").orderBy("order"))
    ends = inside.withColumn("reached", reached).groupBy("source").agg(F.max("last_block").alias("block"), F.max(F.when(F.col("reached") <= F.col("rest"), F.col("order"))).alias("end"))
    # Without a document that fits, the pass ends before the block starts.
    ends = ends.select(F.col("source").alias("end_source"), F.coalesce("end", F.shiftleft("block", ORDER_BITS - BLOCK_BITS) - 1).alias("end"))
    limits = written(passes.join(ends, F.col("plan_source").eqNullSafe(F.col("end_source")), "left").select(F.col("plan_source").alias("__source"), F.col("passes").alias("__passes"), F.coalesce("end", F.lit(-1)).alias("__end")), "mixing-limits")
    if len(plan) <= BROADCAST_SOURCES:
        limits = F.broadcast(limits)

    kept = [c for c in docs.columns if c not in ("epoch", "order_key")]
    copies = F.col("__passes") + (F.col("__order") <= F.col("__end")).cast("int")
    mixed = docs.select(*kept, order.alias("__order")).join(limits, F.col("source").eqNullSafe(F.col("__source"))).withColumn("epoch", F.explode(F.sequence(F.lit(1), copies)))
    low = 32
    block_key = F.xxhash64("source", F.shiftright("__order", ORDER_BITS - BLOCK_BITS), "epoch")
    document_key = F.shiftrightunsigned(F.xxhash64("__order", "epoch"), 64 - low)
    return mixed.select(*kept, "epoch", F.shiftleft(F.shiftright(block_key, low), low).bitwiseOR(document_key).alias("order_key"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of all documents, with sources raised until one is read twice."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "epoch", "order_key")
