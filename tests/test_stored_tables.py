"""Stored indicators and metrics: spans are replaced alone, and running a job again changes nothing."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from messages import envelope, fmt, frame, message
from tidemark.operators import changes, history

UTC = dt.timezone.utc


def rows(df):
    return Counter(map(tuple, df.collect()))


START = 1704103205


def user_change(offset, seconds, op, channel, user=1):
    """A made-up change of the user table."""
    at = START + seconds
    return message(offset, envelope("cl_user", op, at, {"id": user, "regist_time": fmt(START), "channel_id": channel, "source": 1, "gmt_modified": fmt(at)}))


def test_history_joins_equal_neighbours_across_hours(spark):
    log = [(0, "insert", 1), (10, "update", 1), (4000, "update", 1), (9000, "update", 2), (9000, "update", None), (90000, "delete", None),
           (90010, "delete", None), (200000, "insert", None), (200001, "bootstrap-insert", None)]
    found = history.user_history(changes.user_rows(frame(spark, [user_change(k, *c) for k, c in enumerate(log)])))
    got = [(r.channelId, r.start - START, r.stop and r.stop - START) for r in found.select("channelId", F.unix_seconds("validFrom").alias("start"), F.unix_seconds("validTo").alias("stop")).orderBy("validFrom").collect()]
    assert got == [(1, 0, 9000), (None, 9000, 90000), (None, 200000, None)]


def test_audit_sees_only_changes_before_the_bootstrap_row(spark):
    log = [(0, "bootstrap-insert", 1), (5, "insert", 1), (5, "bootstrap-insert", 1), (7000, "bootstrap-insert", 2), (8000, "delete", 1), (8001, "bootstrap-insert", 1), (9000, "insert", 1)]
    found = history.bootstrap_audit(changes.user_rows(frame(spark, [user_change(k, *c) for k, c in enumerate(log)])))
    got = {r.offset: (r.status, r.differing) for r in found.collect()}
    assert got == {0: ("missing", []), 2: ("equal", []), 3: ("different", ["channelId", "modifiedTime"]), 5: ("missing", [])}
