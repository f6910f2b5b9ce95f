"""Placing documents in shards of nearly equal bytes by sampled splitters."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.llm.common import read_table, written

RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 64

# A range over this many times its share of the bytes is subdivided.
OVERFULL = 2.0

Place = tuple[int, int]


def _place(at: Place) -> Column:
    return F.struct(F.lit(at[0]).cast("bigint").alias("key"), F.lit(at[1]).cast("bigint").alias("tie"))


def _range_of(splitters: list[Place], place: Column) -> Column:
    """Number of splitters at or below a place: 0 to ``len(splitters)``.

    Every 64th splitter finds the stretch, and the splitters in it the range.
    """
    if not splitters:
        return F.lit(0)
    step = 64
    every = F.array(*map(_place, splitters))
    coarse = F.size(F.filter(F.array(*map(_place, splitters[::step])), lambda s: s <= place))
    start = F.greatest(coarse - 1, F.lit(0)) * step
    return (start + F.size(F.filter(F.slice(every, start + 1, step), lambda s: s <= place))).cast("int")


def _sampled_splitters(rows: DataFrame, ranges: int) -> list[Place]:
    """Quantile boundaries of a sample in which a row's chance grows with its size."""
    unit = (F.pmod(F.xxhash64("place", F.lit("sample")), F.lit(1 << 53)) + 1) / float(1 << 53)
    drawn = rows.select("place", (-F.log(unit) / F.col("size")).alias("order")).orderBy("order").limit(ranges * SAMPLES_PER_RANGE)
    places = sorted((r.place.key, r.place.tie) for r in drawn.select("place").collect())
    return [places[len(places) * i // ranges] for i in range(1, ranges)] if places else []


def splitters(rows: DataFrame, shards: int) -> tuple[list[Place], list[tuple[int, int]]]:
    """Places that cut ``rows`` (``place``, ``size``) into ranges, and each range's shard and first slot.

    Sampled quantiles give several ranges per shard; ranges that turn out
    overfull are subdivided by a sample of their own. The ranges in which a
    shard ends are then cut at the exact row, so that shards differ by less
    than the size of one document. Only splitters and range totals, whose
    number the parameters fix, come to the driver.
    """
    ranges = shards * RANGES_PER_SHARD
    found = sorted(set(_sampled_splitters(rows, ranges)))
    while True:
        totals = _totals(rows, found)
        total = sum(size for size, _ in totals)
        full = [i for i, (size, _) in enumerate(totals) if size > OVERFULL * total / ranges]
        more = set(_sampled_splitters(rows.where(_range_of(found, F.col("place")).isin(full)), ranges)) - set(found) if full else set()
        if not more:
            break
        found = sorted({*found, *more})

    # A row belongs to the shard in which its middle byte lies.
    before = [0, *accumulate(size for size, _ in totals)]
    ends = [total * i / shards for i in range(1, shards)]
    halved = sorted({max(0, bisect_left(before, end) - 1) for end in ends})
    offset = F.element_at(F.array(*[F.lit(b).cast("bigint") for b in before]), F.col("range") + 1)
    ordered = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn("range", _range_of(found, F.col("place"))).where(F.col("range").isin(halved))
    middle = offset + F.sum("size").over(ordered) - F.col("size") / 2
    shard = F.floor(middle * shards / float(max(total, 1)))
    firsts = inside.withColumn("shard", shard).groupBy("range", "shard").agg(F.min("place").alias("first")).collect()

    found = sorted({*found, *((r["first"].key, r["first"].tie) for r in firsts)})
    homes, filled, reached = [], [0] * shards, 0
    for size, count in _totals(rows, found):
        # All rows of a range now share a shard, and the range's middle lies in it too.
        home = min(shards - 1, int((reached + size / 2) * shards / float(max(total, 1))))
        homes.append((home, filled[home]))
        filled[home] += count
        reached += size
    return found, homes


def _totals(rows: DataFrame, found: list[Place]) -> list[tuple[int, int]]:
    """Bytes and rows of every range."""
    sums = rows.groupBy(_range_of(found, F.col("place")).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    by = {r.range: (r.size, r.rows) for r in sums}
    return [by.get(i, (0, 0)) for i in range(len(found) + 1)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, order_by: str = "doc_id") -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``: contiguous ranges of ``order_by`` with nearly equal bytes.

    A row's size is the UTF-8 bytes of its text (null: none) plus 1. Shards are
    numbered from 0 and differ by less than the largest row; slots count from
    0 within a shard, without gaps. Numbers order by value, with nulls first;
    other types order by hash. Rows that share an ``order_by`` value are told
    apart by a hash of their text, so a frequent value spreads over as many
    ranges as it needs. The new columns replace columns of the same name; an
    empty table stays empty.
    """
    kind = docs.schema[order_by].dataType
    key = F.coalesce(F.col(order_by).cast("bigint"), F.lit(-(1 << 63))) if isinstance(kind, IntegralType) else F.xxhash64(order_by)
    place = F.struct(key.alias("key"), F.xxhash64(order_by, "text").alias("tie"))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")
    found, homes = splitters(written(docs.select(place.alias("place"), size.alias("size")), "places"), shards)
    home = F.element_at(F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(n).cast("bigint").alias("start")) for s, n in homes]), F.col("__range") + 1)
    ranged = docs.drop("size", "shard", "slot").withColumns({"size": size, "__place": place}).withColumn("__range", _range_of(found, F.col("__place")))
    rank = F.row_number().over(Window.partitionBy("__range").orderBy("__place"))
    placed = ranged.withColumns({"shard": home["shard"], "slot": home["start"] + rank - 1})
    return placed.drop("__place", "__range")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, eight shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents").withColumn("text_crc32", F.crc32("text"))
    return shard_by_bytes(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
