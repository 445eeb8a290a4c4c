"""Dirty messages are quarantined with a reason and never stop the job.

Every record here is made up for the test, including the deliberately broken ones.
"""

import json

from messages import envelope, epoch, fmt, frame, message
from tidemark.operators import changes

TS = epoch(1, "10:00:00")
USER = {"id": 7, "regist_time": fmt(TS), "channel_id": 1, "source": 1, "gmt_modified": fmt(TS)}

CASES = [
    # (offset, value, expected reason or None, accepted as user_rows row?)
    (0, None, "bad envelope"),
    (1, '{"table": "cl_user", "type": "insert", "ts": 17', "bad envelope"),
    (2, "[1, 2, 3]", "bad envelope"),
    (3, envelope("cl_user", "insert", None, USER) | {"ts": None}, "bad envelope"),
    (4, {"database": "app", "type": "insert", "ts": TS, "data": USER}, "bad envelope"),
    (5, {"database": "app", "table": "cl_user", "ts": TS, "data": USER}, "bad envelope"),
    (6, envelope("cl_user", "insert", 9223372036854775807, USER), "bad envelope"),
    (7, envelope("cl_user", "insert", TS), "bad payload"),
    (8, envelope("cl_user", "insert", TS, {"regist_time": fmt(TS)}), "bad payload"),
    (9, envelope("cl_new_user_auth", "insert", TS, {"id": 1, "user_id": 7, "state": "30", "gmt_create": fmt(TS)}), "bad payload"),
    (10, envelope("cl_user", "insert", TS, USER | {"regist_time": "0000-00-00 00:00:00"}), "bad time"),
    (11, envelope("CL_USER", "insert", TS, USER), None),
    (12, envelope("cl_user", "insert", TS, USER | {"id": "7"}), None),
    (13, envelope("cl_user", "insert", TS, USER, xid=1, old={"nick": "a"}), None),
    (14, envelope("cl_order", "insert", TS, {"remark": "no user id"}), None),
    (15, envelope("cl_user", "table-alter", TS, sql="ALTER TABLE cl_user ADD c int"), None),
    (16, envelope("cl_user", "insert", TS, "not an object"), "bad payload"),
    (60, envelope("cl_user", "insert", TS, json.dumps(USER)), "bad payload"),
    (61, envelope("cl_user", "insert", TS, USER | {"data": "{"}), None),
    (17, envelope("cl_user", "insert", TS, USER | {"id": -7}), "bad payload"),
    (18, envelope("cl_user", "insert", TS, USER | {"regist_time": fmt(TS) + ".125"}), None),
]


def test_reasons(spark):
    msgs = frame(spark, [message(o, v) for o, v, _ in CASES])
    got = {r.offset: r.reason for r in changes.reject_bad_records(msgs).collect()}
    want = {o: reason for o, _, reason in CASES if reason}
    assert got == want


def test_accepted_records_are_typed(spark):
    msgs = frame(spark, [message(o, v) for o, v, _ in CASES])
    rows = {r.offset: r for r in changes.user_rows(msgs).collect()}
    assert set(rows) == {11, 12, 13, 18, 61}
    assert all(r.id == 7 for r in rows.values())
    assert rows[18].registerTime.microsecond == 125000


def test_state_number_counts_as_verified(spark):
    data = {"id": 1, "user_id": 7, "auth_item_code": "EMAIL", "state": 30, "gmt_create": fmt(TS)}
    msgs = frame(spark, [message(0, envelope("cl_new_user_auth", "update", TS, data))])
    rows = changes.valid_auths(msgs).collect()
    assert len(rows) == 1 and rows[0].state == "30"


def test_copies_count_once(spark):
    value = envelope("cl_user", "insert", TS, USER)
    msgs = frame(spark, [message(3, value), message(3, value), message(4, value)])
    assert changes.user_events(msgs).count() == 2
    assert changes.cdc_envelopes(msgs).count() == 2


def test_ts_must_be_a_json_integer(spark):
    base = envelope("cl_user", "insert", TS, USER)
    rows = [message(0, base | {"ts": str(TS)}), message(1, base | {"ts": TS + 0.5}), message(2, base | {"ts": -1})]
    got = {r.offset: r.reason for r in changes.reject_bad_records(frame(spark, rows)).collect()}
    assert got == {0: "bad envelope", 1: "bad envelope", 2: "bad envelope"}


def test_string_members_keep_their_quotes(spark):
    texts = [json.dumps(USER), "[1]", "5", 'a "b"', 5, [1, "x"], {"data": "{}"}, {}]
    log = frame(spark, [message(k, envelope("cl_order", "insert", TS, t)) for k, t in enumerate(texts)])
    got = {r.offset: json.loads(r.data) for r in changes.cdc_envelopes(log).collect()}
    assert got == dict(enumerate(texts))
