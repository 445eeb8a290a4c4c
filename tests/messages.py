"""Building small change-message logs for tests."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.schemas import MESSAGE_SCHEMA

DAY1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def envelope(table, op, ts, data=None, database="app", **extra):
    env = {"database": database, "table": table, "type": op, "ts": ts}
    if data is not None:
        env["data"] = data
    env.update(extra)
    return env


def message(offset, value, partition=0, topic="binlog", arrival=None):
    """One message row; value is a dict (JSON-encoded), text, or None."""
    if isinstance(value, dict):
        raw = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        raw = value.encode("utf-8")
    else:
        raw = None
    arrival = arrival or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return (None, raw, topic, partition, offset, arrival, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def epoch(day: int, hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    t = DAY1 + dt.timedelta(days=day - 1, hours=h, minutes=m, seconds=s)
    return int(t.timestamp())


def fmt(ts: int, days_back: int = 0) -> str:
    t = dt.datetime.fromtimestamp(ts, dt.timezone.utc) - dt.timedelta(days=days_back)
    return t.strftime("%Y-%m-%d %H:%M:%S")
