"""Queries without reference SQL, checked by round trips, brute force and their stated laws."""

import os
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duck
from tidemark.operators import versioned as V
from tidemark.plans import changelog, versioned
from tidemark.schemas import AUTH_VALUE_COLUMNS
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_cells_round_trip_to_rows(spark, tables):
    log = read_table(spark, tables, "auth_versions")
    back = versioned.cells_to_rows(spark, tables)
    cols = [c for c in back.columns]
    nonempty = log.where(F.greatest(*[F.col(c).isNotNull() for c in AUTH_VALUE_COLUMNS if c != "verified_at"]))
    want = nonempty.select(*cols).distinct()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def _encode(column, v):
    """Reference encoding of one value, written directly from the byte layout."""
    fmt = {"channel_id": ">q", "attempts": ">i", "level": ">b", "branch": ">h", "ratio": ">f", "score": ">d"}
    if column in ("state", "detail"):
        return v.encode("utf-8")
    if column == "token":
        return bytes(v)
    if column == "is_primary":
        return b"\xff" if v else b"\x00"
    if column in ("ratio", "score") and v != v:
        return bytes.fromhex("7fc00000" if column == "ratio" else "7ff8000000000000")
    return struct.pack(fmt[column], v)


def test_export_matches_python_encoding(spark, tables):
    log = read_table(spark, tables, "auth_versions").collect()
    got = {(bytes(r.row_key), r.qualifier, r.version): bytes(r.value) for r in versioned.export_binary_table(spark, tables).collect()}
    best = {}
    for r in log:
        key = struct.pack(">q", r.user_id) + r.item_code.encode("utf-8")
        for c in ("state", "channel_id", "attempts", "level", "branch", "ratio", "score", "is_primary", "detail", "token"):
            if r[c] is None:
                continue
            k = (key, c, r.version)
            if k not in best or r.write_seq > best[k][0]:
                best[k] = (r.write_seq, _encode(c, r[c]))
    assert got == {k: v for k, (_, v) in best.items()}


def test_import_and_latest_cells(spark, tables):
    raw = read_table(spark, tables, "indicator_cells").toPandas()
    seen, rows = set(), Counter()
    for _, r in raw.iterrows():
        key, val = bytes(r.row_key), bytes(r.value)
        ident = (key, r.family, r.qualifier, r.version)
        if r.family != "f" or r.qualifier != "userId" or len(key) < 16 or len(val) not in (0, 8) or ident in seen:
            continue
        seen.add(ident)
        ts, ch = struct.unpack(">qq", key[:16])
        user = struct.unpack(">q", val)[0] if len(val) == 8 else None
        rows[(ts, ch, key[16:].decode("utf-8"), user, int(r.version))] += 1
    got = Counter(tuple(r) for r in versioned.import_binary_table(spark, tables).collect())
    assert got == rows
    newest = {}
    for (ts, ch, ev, user, ver) in rows:
        k = (ts, ch, ev)
        if k not in newest or ver > newest[k][1]:
            newest[k] = (user, ver)
    latest = {(r.ts, r.channelId, r.eventType): (r.userId, r.version) for r in versioned.latest_from_cells(spark, tables).collect()}
    assert latest == newest


def test_write_key_ranges_are_contiguous(spark, tables, scratch):
    out = versioned.write_key_ranges(spark, tables, n=5, path=os.path.join(scratch, "ranges"))
    assert out.count() == read_table(spark, tables, "auth_versions").count()
    per_key = out.groupBy("user_id", "item_code").agg(F.countDistinct("rangeId").alias("n"), F.first("rangeId").alias("r"))
    assert per_key.where("n > 1").count() == 0
    ordered = sorted((r.user_id, r.item_code.encode("utf-8"), r.r) for r in per_key.collect())
    assert all(a[2] <= b[2] for a, b in zip(ordered, ordered[1:]))


def test_approx_registrants_within_ten_percent(spark, tables):
    exact = duck(tables).sql(
        "WITH " + __import__("tidemark.plans.changelog_sql", fromlist=["BASE"]).BASE.strip() + """
        SELECT CAST(e.ts AS DATE) AS day, c.channelType, count(DISTINCT e.userId) AS n
        FROM events e JOIN channels c USING (channelId) WHERE e.eventType = 'NEW_USER_REGISTER' GROUP BY ALL
        """).fetchall()
    got = {(r.day, r.channelType): r.estimate for r in changelog.approx_daily_registrants(spark, tables).collect()}
    want = {(d, c): n for d, c, n in exact}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.1 * want[k] for k in want)


def test_model_rows_law(spark, tables):
    from tidemark.operators.changes import parse_user_models, user_rows
    from tidemark.sources.messages import read_messages

    rows = user_rows(read_messages(spark, tables))
    as_json = rows.select("partition", "offset", F.to_json(F.struct(
        "id", F.date_format("registerTime", "yyyy-MM-dd HH:mm:ss").alias("registerTime"), "channelId", "source",
        F.date_format("modifiedTime", "yyyy-MM-dd HH:mm:ss").alias("modifiedTime")), {"ignoreNullFields": "false"}).alias("json"))
    back = parse_user_models(as_json)
    cols = ["partition", "offset", "id", "channelId", "source"]
    assert back.select(*cols).exceptAll(rows.select(*cols)).count() == 0
    b = back.select("partition", "offset", F.unix_seconds("registerTime").alias("s1"))
    a = rows.select("partition", "offset", F.unix_seconds("registerTime").alias("s2"))
    assert b.join(a, ["partition", "offset"]).where(~F.col("s1").eqNullSafe(F.col("s2"))).count() == 0


def test_key_lists_semantics(spark, tables):
    latest = V.latest_snapshot(read_table(spark, tables, "auth_versions"))
    lists = read_table(spark, tables, "key_lists").toPandas()
    snap = {(r.user_id, r.item_code) for r in latest.select("user_id", "item_code").collect()}

    def named(name):
        entries = lists[lists.list_name == name]
        out = set()
        for _, e in entries.iterrows():
            out |= {k for k in snap if k[0] == e.user_id and (e.item_code is None or k[1] == e.item_code)}
        return out

    look = {(r.user_id, r.item_code) for r in versioned.key_lookup(spark, tables).collect()}
    assert look == named("watchlist")
    diff_keys = {(r.user_id, r.item_code) for r in versioned.key_set_difference(spark, tables).collect()}
    assert diff_keys == named("watchlist") - named("optout")


def test_milestones_never_exceed_registrations(spark, tables):
    m = changelog.minute_indicators(spark, tables)
    reg = m.where(F.col("eventType") == "NEW_USER_REGISTER").select("ts", "channelType", F.col("quantity").alias("r"))
    joined = m.join(reg, [m.ts == reg.ts, m.channelType.eqNullSafe(reg.channelType)], "left")
    assert joined.where(F.col("r").isNull() | (F.col("quantity") > F.col("r"))).count() == 0
    assert m.where(F.col("quantity") < 1).count() == 0


def test_each_cohort_has_one_registration_row(spark, tables):
    ind = changelog.user_indicators(spark, tables)
    per = ind.groupBy("userId", "ts").agg(F.sum((F.col("eventType") == "NEW_USER_REGISTER").cast("int")).alias("n"))
    assert per.where(F.col("n") != 1).count() == 0


def test_daily_rollup_keeps_the_total(spark, tables):
    minute = changelog.minute_indicators(spark, tables).agg(F.sum("quantity")).first()[0]
    daily = changelog.daily_milestones(spark, tables).agg(F.sum("quantity")).first()[0]
    assert minute == daily


def test_mirror_upsert_equals_rebuild(spark, small, scratch):
    from tidemark.operators import changes as CH
    from tidemark.operators import mirrors as M
    from tidemark.sources.messages import read_messages

    rows = CH.user_rows_from(CH.parse_changes(read_messages(spark, small)))
    cols = ("registerTime", "channelId", "source", "modifiedTime")
    # Users with an even id are deleted at the end, and the later half of the log is loaded first.
    gone = rows.where("id % 2 = 0").withColumns({"operation": F.lit("delete"), "ts": F.col("ts") + F.expr("INTERVAL 100 DAYS")})
    rows = rows.unionByName(gone)
    cut = rows.agg(F.percentile_approx("ts", 0.5)).first()[0]
    late, early = rows.where(F.col("ts") >= F.lit(cut)), rows.where(F.col("ts") < F.lit(cut))
    table = os.path.join(scratch, "mirror")
    M.write_mirror(M.deciding_changes(late, "id", cols), table)
    merged = M.visible_rows(M.merge_into(spark.read.parquet(table), early, "id", cols), "id", cols)
    full = M.mirror(rows, "id", cols)
    assert full.where("id % 2 = 0").isEmpty() and not full.isEmpty()
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_store_minute_rollup_brute_force(spark, tables):
    import datetime as dt

    raw = read_table(spark, tables, "indicator_cells").collect()
    newest = {}
    for r in raw:
        key, val = bytes(r.row_key), bytes(r.value)
        if r.family != "f" or r.qualifier != "userId" or len(key) < 16 or len(val) not in (0, 8):
            continue
        ts, ch = struct.unpack(">qq", key[:16])
        k = (ts, ch, key[16:].decode("utf-8"))
        newest[k] = max(newest.get(k, r.version), r.version)
    dim = read_table(spark, tables, "channel_dim").where("id IS NOT NULL").collect()
    want = Counter()
    for (ts, ch, ev) in newest:
        minute = dt.datetime.fromtimestamp(ts - ts % 60, dt.timezone.utc).replace(tzinfo=None)
        for d in dim:
            if d.id == ch:
                want[(minute, d.typename, ev)] += 1
    got = {(r.ts, r.channelType, r.eventType): r.quantity for r in versioned.store_minute_rollup_job(spark, tables).collect()}
    assert got == dict(want)


def test_cohort_retention_laws(spark, tables):
    rows = changelog.cohort_retention(spark, tables).collect()
    groups = {}
    for r in rows:
        assert 0 <= r.returned <= r.registrants and 0.0 <= r.rate <= 1.0
        groups.setdefault((r.day, r.channelType), set()).add(r.dayOffset)
    assert groups and all(offsets == set(range(1, 8)) for offsets in groups.values())
