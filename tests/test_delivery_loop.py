"""A submission is sent, processed and reported to its owner by one running stream."""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline import schemas
from ledgerline.streaming import lifecycle
from tests.test_streaming import wait_for


def test_submissions_get_from_submitted_to_completed(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    stored = [(key.upper(), "svc", f"http://svc.mdtp/{key}", "Submitted", (f"p/{key}.zip", 3, "AAAA", now), None, None, key, now, now, None) for key in ("c1", "c2")]
    for name in ("ledger", "activity_log"):
        spark.createDataFrame(stored if name == "ledger" else [], schemas.TABLES[name]).coalesce(1).write.parquet(f"{tables}/{name}.parquet")
    log = spark.createDataFrame([], schemas.ACTIVITY_LOG).toArrow().schema

    def exchange_and_owners(message: pd.DataFrame) -> pd.DataFrame:
        """A made-up exchange that reports on each file at once, and owners who accept every callback."""
        if message["channel"].iloc[0] == "callback":
            return pd.DataFrame({"response_code": [200], "error": [None]})
        key = message["correlation_id"].iloc[0]
        kind = "FileProcessed" if key == "c1" else "FileProcessingFailure"
        body = f'{{"notification":"{kind}","filename":"f","correlationID":"{key}"}}'
        time.sleep(0.01)
        row = {"seq": 1, "received_at": datetime.now(timezone.utc), "kind": "notification", "body": body}
        pq.write_table(pa.Table.from_pylist([row], schema=log), f"{tables}/activity_log.parquet/{uuid.uuid4().hex}.parquet")
        return pd.DataFrame({"response_code": [204], "error": [None]})

    query = lifecycle.start_lifecycle_stream(spark, lifecycle.activity_rows(spark, tables), out, every="1 second", send=exchange_and_owners)
    wait_for(lambda: query.lastProgress and lifecycle.current_states(spark, out).where("status = 'Completed'").count() == 2, query, 240)
    steps = {key: [c.to_status for c in lifecycle.changes_written(spark, out).where(f"correlation_id = '{key}'").orderBy("step").collect()] for key in ("c1", "c2")}
    assert steps == {"c1": ["Forwarded", "Processed", "Completed"], "c2": ["Forwarded", "Failed", "Completed"]}
    sent = spark.read.parquet(f"{out}/outcomes").groupBy("correlation_id", "channel").count().collect()
    assert sorted(map(tuple, sent)) == [("c1", "callback", 1), ("c1", "file_ready", 1), ("c2", "callback", 1), ("c2", "file_ready", 1)]
