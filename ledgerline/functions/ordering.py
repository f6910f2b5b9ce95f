"""Exact row numbering and quantiles without funnelling a group into one task.

``row_number()`` over a window needs every row of a window partition in one
task. When a single owner or status holds a third of the ledger, that task
does a third of the work. The functions here range-partition the data by the
grouping and ordering columns instead, number rows inside each range
partition, and add the counts of earlier partitions from a small table of
per-partition counts. The result equals ``row_number()`` exactly, and every
task sees only its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut

_PID = "_range_pid"
_MID = "_range_mid"


def _as_sort(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each ``partition_by`` group, in ``order_by``.

    ``order_by`` must be a total order within a group (end it with a unique
    key) so that the numbering is deterministic.
    """
    groups = [F.col(c) for c in partition_by]
    order = _as_sort(order_by)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The ranged rows are stored once: the per-partition counts and the rows
    # must see the same partitions, and range bounds come from sampling that
    # Spark seeds per RDD, so two separate computations could disagree.
    ranged = cut(
        df.repartitionByRange(n, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    keys = [_PID, *partition_by]
    counts = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(offsets, on=keys, how="inner")
        .withColumn(name, F.col(_MID) - F.col("_first") + F.col("_offset") + F.lit(1))
        .drop(_PID, _MID, "_first", "_offset")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    partition_by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolated quantiles per group, computed from exact ranks.

    The p-quantile of n sorted values v0..v(n-1) is read at position
    p*(n-1), interpolating between its two neighbours. Output: the grouping
    columns and one double column ``q<index>`` per probability, plus ``n``.
    """
    ranked = row_numbers(df.select(*partition_by, value, *tie_break), [value, *tie_break], partition_by, "_rank")
    sizes = ranked.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for i, p in enumerate(probabilities):
        pos = (F.col("n") - F.lit(1)) * F.lit(float(p))
        lo = F.floor(pos)
        wanted.append(
            F.struct(
                F.lit(i).alias("q"),
                (lo + F.lit(1)).cast("bigint").alias("lo"),
                F.least(lo + F.lit(2), F.col("n")).cast("bigint").alias("hi"),
                (pos - lo).alias("frac"),
            )
        )
    needs = sizes.select(*partition_by, "n", F.explode(F.array(*wanted)).alias("w")).select(
        *partition_by, "n", "w.q", "w.lo", "w.hi", "w.frac"
    )
    points = needs.select(*partition_by, "q", F.explode(F.array(F.col("lo"), F.col("hi"))).alias("_rank")).distinct()
    picked = ranked.join(points, on=[*partition_by, "_rank"], how="inner").select(*partition_by, "q", "_rank", value)
    values = (
        needs.join(picked.withColumnRenamed("_rank", "lo").withColumnRenamed(value, "v_lo"), [*partition_by, "q", "lo"])
        .join(picked.withColumnRenamed("_rank", "hi").withColumnRenamed(value, "v_hi"), [*partition_by, "q", "hi"])
        .select(
            *partition_by,
            "n",
            "q",
            (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).cast("double").alias("v"),
        )
    )
    return values.groupBy(*partition_by, "n").agg(
        *[F.max(F.when(F.col("q") == i, F.col("v"))).alias(f"q{i}") for i in range(len(probabilities))]
    )
