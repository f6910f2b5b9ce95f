"""Aggregate reports over the ledger and the send log.

Every report is a hash aggregate with a map-side partial step, so a hot owner
or status is pre-combined in each task before anything is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions.ordering import exact_quantiles
from ledgerline.operators.filters import due_predicate


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _status_is(status: str) -> Column:
    return F.col("status") == F.lit(status)


def _unpivot_statuses(df: DataFrame, ids: list[str], value_name: str) -> DataFrame:
    """Turn one column per status into one row per status."""
    pairs = ", ".join(f"'{s}', `{s}`" for s in settings.STATUSES)
    return df.selectExpr(*[f"`{c}`" for c in ids], f"stack({len(settings.STATUSES)}, {pairs}) as (status, {value_name})")


def status_counts(ledger: DataFrame) -> DataFrame:
    """The five status gauges across all owners, zeros included."""
    counted = ledger.agg(*[_count_if(_status_is(s)).alias(s) for s in settings.STATUSES])
    pairs = ", ".join(
        f"'{settings.GAUGE_TEMPLATE.format(status=s.lower())}', `{s}`" for s in settings.STATUSES
    )
    return counted.selectExpr(f"stack({len(settings.STATUSES)}, {pairs}) as (metric, count)").select(
        "metric", F.col("count").cast("bigint").alias("count")
    )


def status_counts_by_owner(ledger: DataFrame) -> DataFrame:
    """Per owner, the rows in each of the five statuses, zeros included."""
    counted = ledger.groupBy("owner").agg(*[_count_if(_status_is(s)).alias(s) for s in settings.STATUSES])
    return _unpivot_statuses(counted, ["owner"], "count").select("owner", "status", F.col("count").cast("bigint").alias("count"))


def _for_owner(ledger: DataFrame, owner: str | None) -> DataFrame:
    return ledger if owner is None else ledger.where(F.col("owner") == F.lit(owner))


def daily_status_summary(ledger: DataFrame, owner: str | None = None) -> DataFrame:
    """Per owner and UTC creation day, the rows now in each status."""
    return (
        _for_owner(ledger, owner)
        .groupBy("owner", F.to_date("created").alias("date"))
        .agg(*[_count_if(_status_is(s)).alias(s.lower()) for s in settings.STATUSES])
    )


def _outcome_counts() -> list[Column]:
    completed = _status_is(settings.COMPLETED)
    return [
        _count_if(~completed).alias("processing"),
        _count_if(completed & F.col("failure_type").isNull()).alias("completed"),
        _count_if(completed & F.col("failure_type").isNotNull()).alias("failed"),
    ]


def daily_outcome_summary(ledger: DataFrame, owner: str | None = None) -> DataFrame:
    """Per owner and UTC creation day: still processing, completed, failed.

    ``Completed`` means the owner was told, so ``failed`` counts completed
    rows that carry a failure type, and ``Failed`` rows still count as
    processing until their callback is accepted.
    """
    return (
        _for_owner(ledger, owner)
        .groupBy("owner", F.to_date("created").alias("date"))
        .agg(*_outcome_counts())
        .select("owner", "date", "processing", "completed", "failed")
    )


def _error_counts() -> list[Column]:
    completed = _status_is(settings.COMPLETED)
    return [
        _count_if(completed & (F.col("failure_type") == F.lit(settings.FAILURE_SDES))).alias("sdes"),
        _count_if(completed & (F.col("failure_type") == F.lit(settings.FAILURE_TIMEOUT))).alias("timeout"),
    ]


def error_summary(ledger: DataFrame, owner: str | None = None) -> DataFrame:
    """Completed rows that failed at the exchange or timed out, per owner.

    For one named owner the aggregate is ungrouped, so an owner without rows
    still gets a row of zeros.
    """
    if owner is None:
        return ledger.groupBy("owner").agg(*_error_counts())
    return ledger.where(F.col("owner") == F.lit(owner)).agg(F.lit(owner).alias("owner"), *_error_counts())


def owner_report(ledger: DataFrame) -> DataFrame:
    """Each owner's error counts and its daily outcome summaries, nested.

    One daily aggregate feeds both parts: errors are re-summed from the daily
    rows, so the ledger is scanned and shuffled once. An owner's summary list
    holds one entry per day with rows, bounded by the retention period.
    """
    completed = _status_is(settings.COMPLETED)
    daily = ledger.groupBy("owner", F.to_date("created").alias("date")).agg(
        *_outcome_counts(),
        _count_if(completed & (F.col("failure_type") == F.lit(settings.FAILURE_SDES))).alias("sdes"),
        _count_if(completed & (F.col("failure_type") == F.lit(settings.FAILURE_TIMEOUT))).alias("timeout"),
    )
    return daily.groupBy("owner").agg(
        F.struct(F.sum("sdes").cast("bigint").alias("sdes"), F.sum("timeout").cast("bigint").alias("timeout")).alias("errors"),
        F.sort_array(F.collect_list(F.struct("date", "processing", "completed", "failed"))).alias("summaries"),
    )


def distinct_owners(ledger: DataFrame) -> DataFrame:
    return ledger.select("owner").distinct()


def backlog_by_owner(ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per owner and sendable status: rows due, rows held by a lock, oldest due."""
    due = due_predicate(as_of)
    return (
        ledger.where(F.col("status").isin(*settings.SENDABLE_STATUSES))
        .groupBy("owner", "status")
        .agg(
            _count_if(due).alias("due"),
            _count_if(~due).alias("held"),
            F.min(F.when(due, F.col("last_updated"))).alias("oldest_due"),
        )
    )


def success_predicate() -> Column:
    """True exactly for the one success code of the outcome's channel."""
    cases = None
    for channel, code in settings.SUCCESS_CODES.items():
        cond = (F.col("channel") == F.lit(channel)) & (F.col("response_code") == F.lit(code))
        cases = cond if cases is None else (cases | cond)
    return F.coalesce(cases, F.lit(False))


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """The send log with rows logged twice counted once."""
    return outcomes.dropDuplicates()


def send_failure_summary(outcomes: DataFrame) -> DataFrame:
    """Attempts per channel, UTC day and response code, marking success."""
    return (
        distinct_outcomes(outcomes)
        .groupBy("channel", F.to_date("attempted_at").alias("date"), "response_code")
        .agg(F.count(F.lit(1)).alias("attempts"))
        .select("channel", "date", "response_code", success_predicate().alias("ok"), "attempts")
    )


def send_failures_by_owner(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per owner and channel: attempts, failed attempts and the latest failure."""
    failed = ~success_predicate()
    return (
        distinct_outcomes(outcomes)
        .join(ledger.select("correlation_id", "owner"), "correlation_id")
        .groupBy("owner", "channel")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_if(failed).alias("failed"),
            F.max(F.when(failed, F.col("attempted_at"))).alias("last_failure_at"),
        )
    )


def latency_samples(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """One sample per accepted callback: milliseconds from creation to acceptance.

    Only callbacks answered with exactly 200 are samples; rows logged twice
    count once. Failed submissions are sampled too: they were completed.
    """
    accepted = outcomes.where(
        (F.col("channel") == F.lit(settings.CHANNEL_CALLBACK)) & (F.col("response_code") == F.lit(200))
    ).dropDuplicates()
    return accepted.join(ledger.select("correlation_id", "owner", "created"), "correlation_id").select(
        "owner",
        "correlation_id",
        "attempted_at",
        (F.unix_millis("attempted_at") - F.unix_millis("created")).alias("latency_ms"),
    )


def completion_latency(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exact latency distribution: count, min, mean, p50, p95, p99, max.

    Quantiles come from exact ranks over a range-partitioned sort, so no task
    holds all samples. With no samples the count is 0 and the rest null.
    """
    samples = latency_samples(outcomes, ledger).select("latency_ms", "correlation_id")
    stats = samples.agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("latency_ms").alias("min_ms"),
        F.avg("latency_ms").alias("avg_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    quantiles = exact_quantiles(samples, "latency_ms", [0.5, 0.95, 0.99], tie_break=["correlation_id"])
    return (
        stats.join(quantiles, stats["samples"] == quantiles["n"], "left")
        .select(
            "samples",
            "min_ms",
            "avg_ms",
            F.col("q0").alias("p50_ms"),
            F.col("q1").alias("p95_ms"),
            F.col("q2").alias("p99_ms"),
            "max_ms",
        )
    )


def completion_latency_approx(outcomes: DataFrame, ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Latency distribution with approximate quantiles, one pass, bounded memory.

    ``percentile_approx`` keeps a fixed-size sketch per task; with the default
    accuracy each quantile's rank is within n/accuracy of the exact rank.
    """
    samples = latency_samples(outcomes, ledger)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return samples.agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("latency_ms").alias("min_ms"),
        F.avg("latency_ms").alias("avg_ms"),
        q.alias("q"),
        F.max("latency_ms").alias("max_ms"),
    ).select(
        "samples",
        "min_ms",
        "avg_ms",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p95_ms"),
        F.col("q")[2].alias("p99_ms"),
        "max_ms",
    )


def latency_by_owner(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per owner with samples: count, exact p50 and p95, and max."""
    samples = latency_samples(outcomes, ledger).select("owner", "latency_ms", "correlation_id")
    maxes = samples.groupBy("owner").agg(F.max("latency_ms").alias("max_ms"))
    quantiles = exact_quantiles(samples, "latency_ms", [0.5, 0.95], partition_by=["owner"], tie_break=["correlation_id"])
    return quantiles.join(maxes, "owner").select(
        "owner",
        F.col("n").alias("samples"),
        F.col("q0").alias("p50_ms"),
        F.col("q1").alias("p95_ms"),
        "max_ms",
    )
