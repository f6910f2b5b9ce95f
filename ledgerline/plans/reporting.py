"""Ledger and send-log reports as runnable jobs, with their SQL statements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline import settings
from ledgerline.operators import outages, reports
from ledgerline.plans.common import AS_OF_SQL, scanned_ledger, with_ledger
from ledgerline.sources.tables import read_table


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_counts(scanned_ledger(spark, tables_dir))


STATUS_COUNTS_SQL = with_ledger(
    """
SELECT 'submission-item.' || lower(s.status) || '.count' AS metric,
       (SELECT count(*) FROM l WHERE l.status = s.status) AS count
FROM (VALUES ('Submitted'), ('Forwarded'), ('Processed'), ('Failed'), ('Completed')) AS s(status)
"""
)


def status_counts_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_counts_by_owner(scanned_ledger(spark, tables_dir))


STATUS_COUNTS_BY_OWNER_SQL = with_ledger(
    """
SELECT o.owner, s.status, count(l.owner) AS count
FROM (SELECT DISTINCT owner FROM l) o
CROSS JOIN (VALUES ('Submitted'), ('Forwarded'), ('Processed'), ('Failed'), ('Completed')) AS s(status)
LEFT JOIN l ON l.owner = o.owner AND l.status = s.status
GROUP BY o.owner, s.status
"""
)


def daily_status_summary(spark: SparkSession, tables_dir: str, owner: str | None = None) -> DataFrame:
    return reports.daily_status_summary(scanned_ledger(spark, tables_dir), owner)


DAILY_STATUS_SUMMARY_SQL = with_ledger(
    """
SELECT owner, CAST(created AT TIME ZONE 'UTC' AS DATE) AS date,
       count(*) FILTER (WHERE status = 'Submitted') AS submitted,
       count(*) FILTER (WHERE status = 'Forwarded') AS forwarded,
       count(*) FILTER (WHERE status = 'Processed') AS processed,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'Completed') AS completed
FROM l GROUP BY 1, 2
"""
)


def daily_outcome_summary(spark: SparkSession, tables_dir: str, owner: str | None = None) -> DataFrame:
    return reports.daily_outcome_summary(scanned_ledger(spark, tables_dir), owner)


DAILY_OUTCOME_SUMMARY_SQL = with_ledger(
    """
SELECT owner, CAST(created AT TIME ZONE 'UTC' AS DATE) AS date,
       count(*) FILTER (WHERE status <> 'Completed') AS processing,
       count(*) FILTER (WHERE status = 'Completed' AND failure_type IS NULL) AS completed,
       count(*) FILTER (WHERE status = 'Completed' AND failure_type IS NOT NULL) AS failed
FROM l GROUP BY 1, 2
"""
)


def error_summary(spark: SparkSession, tables_dir: str, owner: str | None = None) -> DataFrame:
    return reports.error_summary(scanned_ledger(spark, tables_dir), owner)


ERROR_SUMMARY_SQL = with_ledger(
    """
SELECT owner,
       count(*) FILTER (WHERE status = 'Completed' AND failure_type = 'sdes') AS sdes,
       count(*) FILTER (WHERE status = 'Completed' AND failure_type = 'timeout') AS timeout
FROM l GROUP BY owner
"""
)


def owner_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.owner_report(scanned_ledger(spark, tables_dir))


OWNER_REPORT_SQL = with_ledger(
    """
, d AS (
  SELECT owner, CAST(created AT TIME ZONE 'UTC' AS DATE) AS date,
         count(*) FILTER (WHERE status <> 'Completed') AS processing,
         count(*) FILTER (WHERE status = 'Completed' AND failure_type IS NULL) AS completed,
         count(*) FILTER (WHERE status = 'Completed' AND failure_type IS NOT NULL) AS failed,
         count(*) FILTER (WHERE status = 'Completed' AND failure_type = 'sdes') AS sdes,
         count(*) FILTER (WHERE status = 'Completed' AND failure_type = 'timeout') AS timeout
  FROM l GROUP BY 1, 2
)
SELECT owner,
       {'sdes': CAST(sum(sdes) AS BIGINT), 'timeout': CAST(sum(timeout) AS BIGINT)} AS errors,
       list({'date': date, 'processing': processing, 'completed': completed, 'failed': failed} ORDER BY date) AS summaries
FROM d GROUP BY owner
"""
)


def distinct_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_owners(scanned_ledger(spark, tables_dir))


DISTINCT_OWNERS_SQL = with_ledger("SELECT DISTINCT owner FROM l")


def backlog_by_owner(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    return reports.backlog_by_owner(scanned_ledger(spark, tables_dir), as_of)


BACKLOG_BY_OWNER_SQL = with_ledger(
    f"""
SELECT owner, status,
       count(*) FILTER (WHERE locked_at IS NULL OR locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND) AS due,
       count(*) FILTER (WHERE NOT (locked_at IS NULL OR locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND)) AS held,
       min(last_updated) FILTER (WHERE locked_at IS NULL OR locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND) AS oldest_due
FROM l WHERE status IN ('Submitted', 'Processed', 'Failed')
GROUP BY owner, status
"""
)


def send_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.send_failure_summary(read_table(spark, tables_dir, "send_outcomes"))


SEND_FAILURE_SUMMARY_SQL = """
SELECT channel, CAST(attempted_at AT TIME ZONE 'UTC' AS DATE) AS date, response_code,
       coalesce((channel = 'file_ready' AND response_code = 204) OR (channel = 'callback' AND response_code = 200), false) AS ok,
       count(*) AS attempts
FROM (SELECT DISTINCT * FROM send_outcomes)
GROUP BY 1, 2, 3, 4
"""


def send_failures_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.send_failures_by_owner(read_table(spark, tables_dir, "send_outcomes"), scanned_ledger(spark, tables_dir))


SEND_FAILURES_BY_OWNER_SQL = with_ledger(
    """
, o AS (
  SELECT DISTINCT * FROM send_outcomes
), j AS (
  SELECT l.owner, o.*,
         NOT coalesce((o.channel = 'file_ready' AND o.response_code = 204) OR (o.channel = 'callback' AND o.response_code = 200), false) AS bad
  FROM o JOIN l USING (correlation_id)
)
SELECT owner, channel, count(*) AS attempts, count(*) FILTER (WHERE bad) AS failed,
       max(attempted_at) FILTER (WHERE bad) AS last_failure_at
FROM j GROUP BY owner, channel
"""
)


def completion_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completion_latency(read_table(spark, tables_dir, "send_outcomes"), scanned_ledger(spark, tables_dir))


_SAMPLES_SQL = """
, s AS (
  SELECT l.owner, epoch_ms(o.attempted_at) - epoch_ms(l.created) AS latency_ms
  FROM (SELECT DISTINCT * FROM send_outcomes WHERE channel = 'callback' AND response_code = 200) o
  JOIN l USING (correlation_id)
)
"""

COMPLETION_LATENCY_SQL = with_ledger(
    _SAMPLES_SQL
    + """
SELECT count(*) AS samples, min(latency_ms) AS min_ms, avg(latency_ms) AS avg_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms, max(latency_ms) AS max_ms
FROM s
"""
)


def completion_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completion_latency_approx(read_table(spark, tables_dir, "send_outcomes"), scanned_ledger(spark, tables_dir))


def latency_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_by_owner(read_table(spark, tables_dir, "send_outcomes"), scanned_ledger(spark, tables_dir))


LATENCY_BY_OWNER_SQL = with_ledger(
    _SAMPLES_SQL
    + """
SELECT owner, count(*) AS samples, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM s GROUP BY owner
"""
)


def delivery_outages(spark: SparkSession, tables_dir: str, max_failures: int = 10) -> DataFrame:
    """When the exchange or an owner's callback endpoint was down, and what that held up."""
    attempts = outages.send_attempts(read_table(spark, tables_dir, "send_outcomes"), read_table(spark, tables_dir, "ledger"))
    return outages.delivery_outages(attempts, max_failures)


# Failures between the same two successes of a destination are one run.
DELIVERY_OUTAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM send_outcomes),
a AS (
  SELECT 'exchange' AS destination, attempted_at AS t, correlation_id, coalesce(response_code = 204, false) AS ok
  FROM d WHERE channel = 'file_ready'
  UNION ALL
  SELECT u.callback_url, attempted_at, correlation_id, coalesce(response_code = 200, false)
  FROM d JOIN (SELECT DISTINCT correlation_id, callback_url FROM ledger) u USING (correlation_id) WHERE channel = 'callback'
),
f AS (
  SELECT *, (SELECT max(s.t) FROM a s WHERE s.ok AND s.destination = a.destination AND s.t < a.t) AS before,
         (SELECT min(s.t) FROM a s WHERE s.ok AND s.destination = a.destination AND s.t > a.t) AS after
  FROM a WHERE NOT ok AND NOT EXISTS (SELECT 1 FROM a s WHERE s.ok AND s.destination = a.destination AND s.t = a.t)
)
SELECT destination, min(t) AS started, max(t) AS ended, count(*) AS failures,
       count(DISTINCT correlation_id) AS submissions, min(after) AS recovered_at
FROM f GROUP BY destination, before HAVING count(*) >= 10
"""
