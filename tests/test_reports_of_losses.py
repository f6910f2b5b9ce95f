"""Timeout tuning and lost documents against plain counts over rows made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from ledgerline.plans import intake, replay

END = datetime(2024, 2, 29, 12, tzinfo=timezone.utc)


def test_timeouts_match_a_plain_count(spark):
    draw = random.Random(5)
    steps = [
        (f"c{draw.randrange(30)}", END - timedelta(minutes=30 * draw.randint(0, 600)), seq, draw.choice([None, "FileProcessed", "FileProcessingFailure"]))
        for seq in range(300)
    ]
    forwardings = []
    for key, at, seq, outcome in steps:
        if outcome is None and at <= END - timedelta(hours=72):
            after = min((s for s in steps if s[0] == key and (s[1], s[2]) > (at, seq)), key=lambda s: (s[1], s[2]), default=None)
            forwardings.append((after[1] - at, after[3]) if after and after[3] else (None, None))
    want = []
    for hours in range(1, 73):
        late = [(gap, outcome) for gap, outcome in forwardings if gap is None or gap >= timedelta(hours=hours)]
        want.append((hours, len(forwardings), len(late), sum(outcome == "FileProcessed" for _, outcome in late)))
    rows = spark.createDataFrame(steps, "correlation_id string, received_at timestamp, seq bigint, outcome string")
    assert sorted(map(tuple, replay.timeouts_by_hours(rows, END).collect())) == want
    assert [tuple(r)[1:] for r in replay.timeouts_by_hours(rows.limit(0), END).collect()] == [(0, 0, 0)] * 72


def test_lost_documents_match_a_plain_search(spark):
    draw = random.Random(6)
    start = datetime(2024, 1, 30)
    rows = [
        (f"r{i}", draw.choice("pq"), draw.random() < 0.12, start + timedelta(hours=draw.randint(0, 9)), draw.choice(["x", "X", None]), draw.choice(["f", "g", None]), draw.choice([None, "", "A", "B"]), draw.sample(["form", "owner"], draw.randint(0, 2)))
        for i in range(60)
    ]
    accepted = [r for r in rows if r[2]]
    lost: dict[tuple, list] = {}
    for r in rows:
        made_up = any(a[4:6] == r[4:6] and (a[3] >= r[3] or (a[1] == r[1] and a[6] and a[6] == r[6])) for a in accepted)
        if not r[2] and not made_up:
            lost.setdefault(r[4:6], []).append(r)
    want = {key: (len(rs), min(r[3] for r in rs), max(r[3] for r in rs), sorted({r[1] for r in rs}), sorted({k for r in rs for k in r[7]})) for key, rs in lost.items()}
    kinds = "request_id string, owner string, accepted boolean, received_at timestamp, customer_id string, form_id string, submission_reference string, keys array<string>"
    got = {(r.customer_id, r.form_id): tuple(r)[2:] for r in intake.still_lost(spark.createDataFrame(rows, kinds)).collect()}
    assert got == want and len(got) > 3
