"""A hand-built change log covering each validity rule, batch and stream.

All records are made up for the test. Channels: 1 and 3 are 'ads', 2 is 'organic'.
"""

import datetime as dt
import os

import pytest

from messages import epoch, fmt, frame, message
from tidemark.operators import changes, cohorts, metrics
from tidemark.sources.channels import channel_dimension

U, A, S, O = "cl_user", "cl_new_user_auth", "cl_app_session", "cl_order"

# (offset, micro-batch, day, time, table, type, user, channel or (item, state), stale row time)
LOG = [
    (0, 0, 1, "10:00:05", U, "insert", 1, 1, False),
    (1, 0, 1, "10:00:05", U, "insert", 2, 1, False),
    (2, 0, 1, "10:00:10", S, "insert", 3, None, False),
    (3, 0, 1, "10:00:20", U, "INSERT", 3, 2, False),
    (4, 0, 1, "10:00:25", A, "insert", 3, ("ID_INFO", "20"), False),
    (5, 0, 1, "10:00:28", S, "insert", 4, None, False),
    (6, 1, 1, "10:00:40", A, "update", 1, ("ID_INFO", "30"), False),
    (7, 1, 1, "10:00:45", A, "update", 1, ("ID_INFO", "30"), False),
    (8, 1, 1, "10:00:50", A, "delete", 2, ("EMAIL", "30"), False),
    (9, 1, 1, "10:00:55", S, "insert", 9, None, False),
    (10, 2, 1, "10:01:05", U, "insert", 4, 3, False),
    (11, 2, 1, "10:01:10", U, "insert", 5, 99, False),
    (12, 2, 1, "10:01:15", U, "update", 6, 1, False),
    (13, 2, 1, "10:01:20", U, "insert", 7, 1, True),
    (14, 2, 1, "10:01:25", O, "insert", 1, None, False),
    (15, 3, 1, "15:00:00", S, "bootstrap-insert", 2, None, False),
    (16, 4, 2, "09:00:00", A, "insert", 1, ("EMAIL", "30"), False),
    (17, 4, 2, "09:00:10", U, "insert", 8, 1, False),
]

# A second registration of user 2, on channel 2, arriving with batch 3: it must change nothing.
REPEAT = (18, 3, 1, "15:00:00", U, "insert", 2, 2, False)


def _record(offset, day, time, table, op, user, detail, stale):
    ts = epoch(day, time)
    row_time = fmt(ts, 1 if stale else 0)
    if table == U:
        data = {"id": user, "regist_time": row_time, "channel_id": detail, "source": 1, "gmt_modified": fmt(ts)}
    elif table == A:
        item, state = detail
        data = {"id": 1000 + offset, "user_id": user, "auth_item_code": item, "state": state,
                "gmt_create": row_time, "gmt_modified": fmt(ts)}
    elif table == S:
        data = {"user_id": user, "last_access_time": row_time, "status": 1}
    else:
        data = {"id": 5000 + offset, "user_id": user, "remark": "x"}
    env = {"database": "app", "table": table, "type": op, "ts": ts, "data": data}
    arrival = dt.datetime.fromtimestamp(ts, dt.timezone.utc)
    return message(offset, env, arrival=arrival)


def golden(spark, log=LOG):
    return frame(spark, [_record(o, d, t, tb, op, u, det, st) for o, _, d, t, tb, op, u, det, st in log])


def channels(spark):
    dim = spark.createDataFrame([(1, "ads", ""), (2, "organic", ""), (3, "ads", "")], "id long, typename string, description string")
    return channel_dimension(dim)


def minute_rows(df):
    return sorted((r.ts.strftime("%d %H:%M"), r.channelType, r.eventType, r.quantity) for r in df.collect())


EXPECTED_A1 = sorted([
    ("01 10:00", "ads", "APP_SESSION", 1),
    ("01 10:00", "ads", "ID_INFO", 1),
    ("01 10:00", "ads", "NEW_USER_REGISTER", 2),
    ("01 10:00", "organic", "APP_SESSION", 1),
    ("01 10:00", "organic", "NEW_USER_REGISTER", 1),
    ("01 10:01", "ads", "APP_SESSION", 1),
    ("01 10:01", "ads", "NEW_USER_REGISTER", 1),
    ("02 09:00", "ads", "NEW_USER_REGISTER", 1),
])

EXPECTED_A2 = sorted([("01", "ads", 3), ("01", "organic", 1), ("02", "ads", 1)])


def _a1(spark, msgs):
    ind = cohorts.user_indicators_from_events(changes.change_events(msgs))
    return minute_rows(metrics.minute_indicators(metrics.enrich_channel(ind, channels(spark))))


def _a2(spark, msgs):
    regs = cohorts.dedup_registrations_from_events(changes.change_events(msgs))
    rows = metrics.total_registrations(regs, channels(spark)).collect()
    return sorted((r.ts.strftime("%d"), r.channelType, r.quantity) for r in rows)


def test_valid_events_and_indicators(spark):
    msgs = golden(spark)
    assert changes.user_events(msgs).count() == 13
    ind = cohorts.user_indicators_from_events(changes.change_events(msgs))
    assert ind.count() == 10
    unbounded = cohorts.user_indicators_unbounded_from_events(changes.change_events(msgs))
    extra = {(r.userId, r.eventType) for r in unbounded.collect()} - {(r.userId, r.eventType) for r in ind.collect()}
    assert extra == {(1, "EMAIL")}


def test_minute_indicators(spark):
    assert _a1(spark, golden(spark)) == EXPECTED_A1


def test_daily_totals_restart_each_day(spark):
    assert _a2(spark, golden(spark)) == EXPECTED_A2


def test_repeat_registration_changes_nothing(spark):
    msgs = golden(spark, LOG + [REPEAT])
    assert _a1(spark, msgs) == EXPECTED_A1
    assert _a2(spark, msgs) == EXPECTED_A2


def test_user_four_is_stamped_with_its_later_registration(spark):
    ind = cohorts.user_indicators_from_events(changes.change_events(golden(spark)))
    rows = {(r.userId, r.eventType): r for r in ind.collect()}
    assert rows[(4, "APP_SESSION")].ts == rows[(4, "NEW_USER_REGISTER")].ts
    assert rows[(4, "APP_SESSION")].channelId == 3
