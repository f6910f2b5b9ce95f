"""Working off notifications in runs at every full minute, holding back those that meet a lock."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators.replay import NOTIFICATION, START, Submission, fold_submissions

MINUTE = timedelta(minutes=1)

WORKED = "seq bigint, correlation_id string, notification string, filename string, failure_reason string, received_at timestamp, held bigint, settled_at timestamp, status string"

_MOMENT = pa.timestamp("us", "UTC")
_ARROW = pa.schema(
    [
        ("seq", pa.int64()),
        ("correlation_id", pa.string()),
        ("notification", pa.string()),
        ("filename", pa.string()),
        ("failure_reason", pa.string()),
        ("received_at", _MOMENT),
        ("held", pa.int64()),
        ("settled_at", _MOMENT),
        ("status", pa.string()),
    ]
)


def run_events(notifications: DataFrame) -> DataFrame:
    """Valid notifications of all kinds, as events."""
    return notifications.select("seq", "correlation_id", "notification", "filename", "failure_reason", F.col("received_at").alias("at"), F.lit(NOTIFICATION).alias("kind"))


def next_minute(at: datetime) -> datetime:
    """The first full minute at or after ``at``."""
    full = at.replace(second=0, microsecond=0)
    return full if full == at else full + MINUTE


class MinuteRuns(Submission):
    """A submission whose notifications wait for the next run; emits them instead of status changes."""

    def __init__(self, row: dict) -> None:
        super().__init__(row)
        self.pending: list[dict] = []
        self.settled: list[dict] = []
        self.run: datetime | None = None

    def work_off(self, end: datetime) -> None:
        """Do the runs before ``end``; what falls due by the time of a run comes first."""
        while self.pending and self.run < end:
            self.pass_time(self.run)
            if self.state["status"] is None:
                self.pending = []
                return
            locked = self.state["locked_at"] is not None and self.state["locked_at"] + settings.LOCK_TTL > self.run
            for event in self.pending:
                if locked:
                    event["held"] += 1
                else:
                    self.settle(event)
            if not locked:
                self.pending = []
            self.run += MINUTE

    def settle(self, event: dict) -> None:
        kind = event["notification"]
        if kind not in settings.INFORMATIONAL_KINDS:
            self.notify(self.run, settings.PROCESSED if kind == settings.FILE_PROCESSED else settings.FAILED, event["failure_reason"])
        self.settled.append({**event, "settled_at": self.run, "status": self.state["status"]})

    def apply(self, event: dict) -> None:
        if self.state is None or self.state["status"] is None or event["kind"] == START or event["at"] <= self.state["since"]:
            return
        self.work_off(event["at"])
        if event["kind"] != NOTIFICATION:
            super().apply(event)
        elif self.state["status"] is not None:
            if not self.pending:
                self.run = next_minute(event["at"])
            kept = {c: event[c] for c in ("seq", "correlation_id", "notification", "filename", "failure_reason")}
            self.pending.append({**kept, "received_at": event["at"], "held": 0, "settled_at": None, "status": None})

    def emit(self) -> list[dict]:
        self.changes = []
        done, self.settled = self.settled, []
        return done

    def close(self, clock: datetime) -> list[dict]:
        """The notifications settled by ``clock``, then those still held back, without a time."""
        if self.state is not None and self.state["status"] is not None:
            self.work_off(clock + timedelta(microseconds=1))
        return [*self.emit(), *self.pending]


def settle_in_runs(submissions: DataFrame, events: DataFrame, clock: datetime) -> DataFrame:
    """Every notification with the run that settled it, how many runs held it back, and the status it left.

    ``settled_at`` is null for those still waiting at ``clock``. Notifications
    that name no submission, or an expired one, are left out.
    """
    return fold_submissions(submissions, events, clock, MinuteRuns, WORKED, _ARROW)
