"""Gap-based sessions checked against a plain sequential pass over sorted rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetpulse.operators.sessions import session_summaries

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)
GAP = 3600


def brute_sessions(rows):
    """Sessions by walking each key's rows in time order."""
    by_key = {}
    for key, ts, value in rows:
        if ts is not None:
            by_key.setdefault(key, []).append((ts, value))
    out = set()
    for key, items in by_key.items():
        items.sort()
        start = prev = None
        events = total = 0
        for ts, value in items:
            if prev is not None and (ts - prev).total_seconds() > GAP:
                out.add((key, start, prev, events, total))
                start, events, total = None, 0, 0
            if start is None:
                start = ts
            prev = ts
            events += 1
            total += value or 0
        out.add((key, start, prev, events, total))
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    result = session_summaries(df, "k", "ts", GAP, {"total": F.coalesce(F.col("v"), F.lit(0))})
    return {(r["k"], r["session_start"], r["session_end"], r["events"], r["total"])
            for r in result.collect()}


def test_gap_edges(spark):
    sec = dt.timedelta(seconds=1)
    micro = dt.timedelta(microseconds=1)
    hour = dt.timedelta(hours=1)
    rows = [
        ("a", BASE, 1),
        ("a", BASE + hour, 1),                # exactly one gap later: same session
        ("a", BASE + 2 * hour + micro, 1),    # one microsecond past the gap: new session
        ("a", BASE + 2 * hour + micro, 1),    # repeated timestamp
        ("a", None, 5),                       # no time: ignored
        ("b", BASE + hour - micro, 2),        # last microsecond of a chunk
        ("b", BASE + hour, 3),                # first microsecond of the next chunk
        ("b", BASE + 3 * hour, None),
        (None, BASE, 4),                      # a null key is its own key
        (None, BASE + 30 * sec, 4),
    ]
    got = run(spark, rows)
    assert got == brute_sessions(rows)
    assert ("a", BASE, BASE + hour, 2, 2) in got
    assert ("a", BASE + 2 * hour + micro, BASE + 2 * hour + micro, 2, 2) in got
    assert ("b", BASE + hour - micro, BASE + hour, 2, 5) in got


def test_random_rows_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        offset = dt.timedelta(seconds=rng.choice([rng.randrange(200_000), rng.randrange(0, 200_000, 3600)]))
        rows.append((key, BASE + offset, rng.randrange(-2, 5)))
    rows += rows[:50]
    assert run(spark, rows) == brute_sessions(rows)
