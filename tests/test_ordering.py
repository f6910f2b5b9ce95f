"""Distributed row numbers and quantiles equal their single-window versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.ordering import exact_quantiles, row_numbers


def test_row_numbers_on_many_rows(spark):
    # Enough rows that range partitioning samples only part of them.
    df = spark.range(300_000).select(
        (F.col("id") % 7).alias("g"), ((F.col("id") * 7919) % 100_003).alias("v"), F.col("id").alias("k")
    )
    got = row_numbers(df, ["v", "k"], ["g"], "pos", num_partitions=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("v", "k")))
    assert got.select("g", "k", "pos").exceptAll(want.select("g", "k", "pos")).count() == 0
    assert got.count() == 300_000


def test_quantiles_match_percentile(spark):
    df = spark.range(50_000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 31) % 9973).alias("v"))
    got = {r["g"]: (r["n"], r["q0"], r["q1"]) for r in exact_quantiles(df, "v", [0.5, 0.95], ["g"]).collect()}
    want = {
        r["g"]: (r["n"], r["a"], r["b"])
        for r in df.groupBy("g").agg(F.count("*").alias("n"), F.percentile("v", 0.5).alias("a"), F.percentile("v", 0.95).alias("b")).collect()
    }
    assert got.keys() == want.keys()
    for g in got:
        assert got[g][0] == want[g][0]
        assert abs(got[g][1] - want[g][1]) < 1e-6 and abs(got[g][2] - want[g][2]) < 1e-6
