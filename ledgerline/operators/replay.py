"""The lifecycle of submissions, replayed from what happened to them.

A submission starts from a row of its own: new from intake, or as an earlier
run or the stored ledger left it. Answers to sends, notifications and retries
move it on, and the end of a lock, the 24-hour timeout and the 30-day expiry
fall due in between. Rows are partitioned by correlation id in one shuffle,
sorted by time, and folded in one pass over each partition that holds a
single submission's state at a time, however many events it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.session import to_micros, ts

# A submission's state. Events up to ``since`` are in it from the start, and
# ``seen`` is the time of the last thing that it took in.
STATE = (
    "correlation_id string, owner string, id string, since timestamp, created timestamp, status string, failure_type string, failure_reason string, "
    "last_updated timestamp, locked_at timestamp, seen timestamp, step int, waiting array<struct<status:string,reason:string>>"
)
CHANGE = f"{STATE}, at timestamp, from_status string, cause string"
STATE_COLUMNS = [field.split()[0] for field in STATE.split(", ")]

_MOMENT = pa.timestamp("us", "UTC")
_ARROW = pa.schema(
    [
        ("correlation_id", pa.string()),
        ("owner", pa.string()),
        ("id", pa.string()),
        ("since", _MOMENT),
        ("created", _MOMENT),
        ("status", pa.string()),
        ("failure_type", pa.string()),
        ("failure_reason", pa.string()),
        ("last_updated", _MOMENT),
        ("locked_at", _MOMENT),
        ("seen", _MOMENT),
        ("step", pa.int32()),
        ("waiting", pa.list_(pa.struct([("status", pa.string()), ("reason", pa.string())]))),
        ("at", _MOMENT),
        ("from_status", pa.string()),
        ("cause", pa.string()),
    ]
)

# Rows that the fold holds as Python objects at a time.
HELD_ROWS = 1000

START = "start"
NOTIFICATION = "notification"
RETRY = "retry"
TIMEOUT = "timeout"
INTAKE = "intake"
EXPIRED = "expired"

# The statuses in which an answer on a channel counts.
ANSWERED = {
    settings.CHANNEL_FILE_READY: (settings.SUBMITTED,),
    settings.CHANNEL_CALLBACK: (settings.PROCESSED, settings.FAILED),
}


def new_submissions(accepted: DataFrame) -> DataFrame:
    """Starting rows of ``correlation_id, owner, id, received_at``; their first change is the intake."""
    return _starting(accepted, F.col("received_at") - F.expr("interval 1 microsecond"), F.col("received_at"))


def stored_submissions(ledger: DataFrame, *kept: str) -> DataFrame:
    """Starting rows of stored ledger rows, which already reflect everything up to their last update; columns ``kept`` stay."""
    return _starting(ledger, F.col("last_updated"), F.col("created"), *kept)


def _starting(rows: DataFrame, since: Column, created: Column, *kept: str) -> DataFrame:
    own = {"since": since, "created": created, "seen": since, "step": F.lit(0)}
    kinds = dict(field.split() for field in STATE.split(", "))
    held = {c: F.col(c) if c in rows.columns else F.lit(None) for c in STATE_COLUMNS}
    return rows.select(*[(held | own)[c].cast(kinds[c]).alias(c) for c in STATE_COLUMNS], *kept)


def send_events(sends: DataFrame) -> DataFrame:
    """Answers to sends, from ``correlation_id, at, seq, kind, response_code``; ``kind`` is the channel."""
    accepted = lambda channel: (F.col("kind") == channel) & (F.col("response_code") == settings.SUCCESS_CODES[channel])
    status = F.when(accepted(settings.CHANNEL_FILE_READY), settings.FORWARDED).when(accepted(settings.CHANNEL_CALLBACK), settings.COMPLETED)
    return _events(sends.where(F.col("kind").isin(*ANSWERED)), F.col("kind"), status)


def notification_events(notifications: DataFrame) -> DataFrame:
    """Valid notifications that report an outcome; the informational ones never change a submission."""
    outcomes = notifications.where(~F.col("notification").isin(*settings.INFORMATIONAL_KINDS)).withColumn("at", F.col("received_at"))
    processed = F.col("notification") == settings.FILE_PROCESSED
    return _events(outcomes, F.lit(NOTIFICATION), F.when(processed, settings.PROCESSED).otherwise(settings.FAILED), F.col("failure_reason"))


def retry_events(retries: DataFrame, submissions: DataFrame) -> DataFrame:
    """Retries, which name their submission by owner and id."""
    named = retries.join(submissions.select("owner", "id", "correlation_id"), ["owner", "id"]).withColumn("at", F.col("received_at"))
    return _events(named, F.lit(RETRY), F.lit(settings.SUBMITTED))


def _events(rows: DataFrame, kind: Column, status: Column, reason: Column | None = None) -> DataFrame:
    reason = F.lit(None) if reason is None else reason
    events = rows.select("correlation_id", "at", F.col("seq").cast("bigint").alias("seq"), kind.alias("kind"), status.alias("status"), reason.cast("string").alias("failure_reason"))
    return events.where("correlation_id is not null")


class Submission:
    """One submission's state, moved on by its events in order of time."""

    def __init__(self, row: dict) -> None:
        self.key = row["correlation_id"]
        self.changes: list[dict] = []
        # Events without a starting row name no submission.
        self.state = {c: row[c] for c in STATE_COLUMNS} if row["kind"] == START else None
        if self.state:
            self.state["waiting"] = self.state["waiting"] or []
            if self.state["status"] is None:
                self.move(self.state["created"], settings.SUBMITTED, INTAKE)

    def move(self, at: datetime, status: str | None, cause: str, **failure: str | None) -> None:
        """Reach a status; only an actual change counts as a step."""
        old = self.state["status"]
        self.state.update(status=status, last_updated=at, seen=at, **failure)
        if old != status:
            self.state["step"] += 1
            self.changes.append({**self.state, "waiting": None, "at": at, "from_status": old, "cause": cause})

    def notify(self, at: datetime, status: str, reason: str | None) -> None:
        kind = settings.FAILURE_SDES if status == settings.FAILED else None
        self.move(at, status, NOTIFICATION, failure_type=kind, failure_reason=reason)

    def release(self, at: datetime) -> None:
        """Apply the notifications that waited for a lock to end."""
        waiting, self.state["waiting"] = self.state["waiting"], []
        for held in waiting:
            self.notify(at, held["status"], held["reason"])

    def pass_time(self, now: datetime) -> None:
        """Do what falls due up to ``now``. From its expiry on, nothing happens to a submission."""
        state = self.state
        expiry = state["created"] + settings.RETENTION
        if state["waiting"] and (due := state["locked_at"] + settings.LOCK_TTL) <= now and due < expiry:
            self.release(due)
        if state["status"] == settings.FORWARDED and (due := state["last_updated"] + settings.ITEM_TIMEOUT) <= now and due < expiry:
            self.move(due, settings.FAILED, TIMEOUT, failure_type=settings.FAILURE_TIMEOUT, failure_reason=settings.TIMEOUT_REASON)
        if expiry <= now:
            self.move(expiry, None, EXPIRED)

    def apply(self, event: dict) -> None:
        state, at, kind, status = self.state, event["at"], event["kind"], event["status"]
        if state is None or state["status"] is None or kind == START or at <= state["since"]:
            return
        self.pass_time(at)
        if state["status"] is None:
            return
        state["seen"] = at
        if kind == RETRY:
            self.move(at, status, kind, failure_type=None, failure_reason=None)
        elif kind == NOTIFICATION:
            if state["locked_at"] is None or state["locked_at"] + settings.LOCK_TTL <= at:
                self.notify(at, status, event["failure_reason"])
            else:
                # Of equal outcomes in a row only the last one's reason remains.
                if state["waiting"] and state["waiting"][-1]["status"] == status:
                    state["waiting"].pop()
                state["waiting"].append({"status": status, "reason": event["failure_reason"]})
        elif state["status"] in ANSWERED[kind]:
            state["locked_at"] = at if status is None else None
            if status is not None:
                self.move(at, status, kind)
                self.release(at)

    def emit(self) -> list[dict]:
        """The changes since the last call."""
        done, self.changes = self.changes, []
        return done

    def close(self, clock: datetime) -> list[dict]:
        """All changes up to ``clock``, then the state reached, as a row without a cause."""
        if self.state is None:
            return []
        if self.state["status"] is not None:
            self.pass_time(clock)
        return [*self.emit(), {**self.state, "at": clock, "from_status": None, "cause": None}]


def replay(submissions: DataFrame, events: DataFrame, clock: datetime) -> DataFrame:
    """Move ``submissions`` on by ``events`` and by the time that passes until ``clock``.

    Returns every status change, and for each submission one row without a
    ``cause`` that holds the state reached; its ``status`` is null once the
    submission has expired. Events later than ``clock`` do not count, nor do
    those that name no submission.
    """
    return fold_submissions(submissions, events, clock, Submission, CHANGE, _ARROW)


def plain_values(column: pa.Array) -> list:
    """A column's values; times are UTC and carry no zone, as Arrow converts zoned ones very slowly."""
    if column.null_count == len(column):
        return [None] * len(column)
    # NumPy has no null for whole numbers and would make them fractions.
    if pa.types.is_nested(column.type) or (column.null_count and pa.types.is_integer(column.type)):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def event_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """A batch's rows, of which only a few are held as Python objects at a time."""
    for start in range(0, batch.num_rows, HELD_ROWS):
        for values in zip(*map(plain_values, batch.slice(start, HELD_ROWS).columns)):
            yield dict(zip(batch.schema.names, values))


def fold_submissions(submissions: DataFrame, events: DataFrame, clock: datetime, machine: type[Submission], schema: str, arrow: pa.Schema) -> DataFrame:
    """Feed every submission's events up to ``clock`` to a ``machine`` of its own and return what these emit."""

    end = datetime(1970, 1, 1) + timedelta(microseconds=to_micros(clock))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for row in event_rows(batch):
                if current is None or row["correlation_id"] != current.key:
                    done += current.close(end) if current else []
                    current = machine(row)
                else:
                    current.apply(row)
                    done += current.emit()
                if len(done) >= HELD_ROWS:
                    yield pa.RecordBatch.from_pylist(done, schema=arrow)
                    done = []
        if current:
            done += current.close(end)
        yield pa.RecordBatch.from_pylist(done, schema=arrow)

    rows = submissions.withColumn("kind", F.lit(START)).unionByName(events.where(F.col("at") <= ts(clock)), allowMissingColumns=True)
    # Starting rows have no time of their own and so come first.
    ordered = rows.repartition("correlation_id").sortWithinPartitions("correlation_id", F.col("at").asc_nulls_first(), "seq", "kind")
    return ordered.mapInArrow(fold, schema)


def history(changes: DataFrame) -> DataFrame:
    """Status changes from intake on, without the expiry."""
    moved = changes.where(F.col("cause").isNotNull() & F.col("status").isNotNull())
    return moved.select("correlation_id", "step", "at", "from_status", F.col("status").alias("to_status"), "cause")


def states(changes: DataFrame) -> DataFrame:
    """The state of every submission that has not expired."""
    return changes.where(F.col("cause").isNull() & F.col("status").isNotNull()).select(*STATE_COLUMNS)
