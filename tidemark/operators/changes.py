"""From raw change messages to validated, typed rows and user events.

Each message value is parsed once into an envelope (text members, ``ts`` as a JSON integer and
the row payload kept as JSON text), and the payload of the three tracked tables is parsed once
into a union of their members, all as text so quoted and bare numbers both survive. Conversions use ``try_cast`` and ``try_make_timestamp`` so that dirty
records become nulls that the validity rules reject, never task failures.

``parse_changes`` keeps every message (copies included) and carries a ``reason`` column; the
public operators below pick from it. Operators that return one row per message dedup on
the message identity after projecting to narrow columns, so the shuffle moves little data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import epoch_seconds_valid, parse_utc_time, utc_date
from tidemark.schemas import (
    APP_SESSION,
    AUTH_TABLE,
    BAD_ENVELOPE,
    BAD_PAYLOAD,
    BAD_TIME,
    DELETE,
    ENVELOPE_SCHEMA,
    INSERT,
    PAYLOAD_SCHEMA,
    REGISTRATION,
    ROW_OPERATIONS,
    SESSION_TABLE,
    TRACKED_TABLES,
    UPDATE,
    USER_TABLE,
    VERIFIED_STATE,
)
from tidemark.sources.messages import MESSAGE_ID

ENVELOPE_COLUMNS = ("partition", "offset", "database", "table", "operation", "ts", "data")

_DIGITS = r"^[0-9]+$"


def _id_value(text: Column) -> Column:
    """A payload id written as a JSON number or as quoted digits, as bigint; else null."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_once(json_text: Column, schema) -> Column:
    """Parse JSON text into the schema's fields as columns, exactly once per row.

    The struct is unpacked by a one-element ``inline`` generator. Catalyst does not push
    predicates or collapse projections through a generator, so later filters and projections
    that use many fields read the parsed columns instead of re-running ``from_json`` for each
    reference.
    """
    return F.inline(F.array(F.from_json(json_text, schema)))


def _member_text(value_text: Column) -> Column:
    """``data`` as the JSON text of that member: the parser drops the quotes of a JSON string, this restores them.

    Only a message with a quoted member of that name is looked at again.
    """
    suspect = value_text.rlike(r'"data"\s*:\s*"')
    as_written = F.get_json_object(value_text, "$").contains(F.concat(F.lit('"data":'), F.col("data")))
    quoted = F.to_json(F.array("data"))
    return F.when(suspect & ~as_written, F.substring(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(F.col("data"))


def parse_changes(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every message into envelope and payload columns plus a quarantine reason.

    Output columns: the message identity, ``msg_time`` (message timestamp), ``value_text``,
    envelope members (``database``, ``table_raw``, ``table`` and ``operation`` in lower case,
    ``ts``, ``data``), typed payload members and ``reason`` (null for readable messages).
    Copies of a message stay; callers that count messages dedup on the message identity. ``keep`` names
    message columns to carry along.
    """
    value_text = F.col("value").cast("string")
    env = messages.select(
        *MESSAGE_ID,
        *keep,
        F.col("timestamp").alias("msg_time"),
        value_text.alias("value_text"),
        parse_once(value_text, ENVELOPE_SCHEMA),
    )
    envelope_ok = (
        F.col("table").isNotNull() & F.col("type").isNotNull() & epoch_seconds_valid(F.col("ts"))
    )
    df = env.select(
        *MESSAGE_ID,
        *keep,
        "msg_time",
        "value_text",
        "database",
        F.col("table").alias("table_raw"),
        F.lower(F.col("table")).alias("table"),
        F.lower(F.col("type")).alias("operation"),
        F.when(envelope_ok, F.timestamp_seconds(F.col("ts"))).alias("ts"),
        _member_text(F.col("value_text")).alias("data"),
        F.coalesce(envelope_ok, F.lit(False)).alias("envelope_ok"),
    )
    tracked = (
        F.col("envelope_ok") & F.col("table").isin(*TRACKED_TABLES) & F.col("operation").isin(*ROW_OPERATIONS)
    )
    payload_text = F.when(tracked & F.col("data").startswith("{"), F.col("data"))
    df = df.select("*", tracked.alias("tracked"), parse_once(payload_text, PAYLOAD_SCHEMA))

    is_user = F.col("table") == USER_TABLE
    is_auth = F.col("table") == AUTH_TABLE
    user_id_text = F.when(is_user, F.col("id")).otherwise(F.col("user_id"))
    row_time_text = (
        F.when(is_user, F.col("regist_time"))
        .when(is_auth, F.col("gmt_create"))
        .otherwise(F.col("last_access_time"))
    )
    data_is_object = F.col("data").isNotNull() & F.col("data").startswith("{")
    typed_columns = [
        *MESSAGE_ID,
        *keep,
        "msg_time",
        "value_text",
        "database",
        "table_raw",
        "table",
        "operation",
        "ts",
        "data",
        "envelope_ok",
        "tracked",
        data_is_object.alias("data_is_object"),
        _id_value(F.col("id")).alias("id"),
        _id_value(user_id_text).alias("userId"),
        _id_value(F.col("channel_id")).alias("channelId"),
        F.col("source").try_cast("int").alias("source"),
        F.col("status").try_cast("int").alias("status"),
        F.col("auth_item_code").alias("authItemCode"),
        F.col("state").alias("state"),
        parse_utc_time(row_time_text).alias("rowTime"),
        parse_utc_time(F.col("gmt_modified")).alias("modifiedTime"),
    ]
    # The same one-row generator keeps the typed values computed once per message when the
    # filters below reference them several times.
    typed = df.select(F.inline(F.array(F.struct(*typed_columns))))
    payload_ok = (
        F.col("data_is_object")
        & F.col("userId").isNotNull()
        & ((F.col("table") != F.lit(AUTH_TABLE)) | F.col("authItemCode").isNotNull())
    )
    reason = (
        F.when(~F.col("envelope_ok"), F.lit(BAD_ENVELOPE))
        .when(F.col("tracked") & ~F.coalesce(payload_ok, F.lit(False)), F.lit(BAD_PAYLOAD))
        .when(F.col("tracked") & F.col("rowTime").isNull(), F.lit(BAD_TIME))
    )
    return typed.withColumn("reason", reason).drop("envelope_ok", "data_is_object")


def _dedup(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(list(MESSAGE_ID))


# ---------------------------------------------------------------------------------------------
# Envelope level


def _envelopes(messages: DataFrame, keep_table_case: bool) -> DataFrame:
    parsed = parse_changes(messages).where(F.col("ts").isNotNull())
    table = F.col("table_raw") if keep_table_case else F.col("table")
    narrow = parsed.select(*MESSAGE_ID, "database", table.alias("table"), "operation", "ts", "data")
    return _dedup(narrow).select(*ENVELOPE_COLUMNS)


def cdc_envelopes(messages: DataFrame) -> DataFrame:
    """Readable envelopes, one per message: table and operation in lower case, ts a timestamp.

    ``data`` is the JSON text of the row payload (null when absent or JSON null). Unreadable
    messages are left out here; ``reject_bad_records`` lists them.
    """
    return _envelopes(messages, keep_table_case=False)


def filter_table(messages: DataFrame, name: str = USER_TABLE) -> DataFrame:
    """Envelopes of one table, matched exactly as written (case and blanks included)."""
    return _envelopes(messages, keep_table_case=True).where(F.col("table") == F.lit(name))


def change_kinds(messages: DataFrame) -> DataFrame:
    """Classify each envelope as insert, update, delete or other, and flag insert-or-update.

    Insert-or-update means "not a delete", so bootstrap inserts and schema changes count.
    """
    env = cdc_envelopes(messages)
    op = F.col("operation")
    kind = F.when(op.isin(INSERT, UPDATE, DELETE), op).otherwise(F.lit("other"))
    return env.select("partition", "offset", "operation", kind.alias("kind"), (op != F.lit(DELETE)).alias("upsert"))


def reject_bad_records(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read, one per message identity, with the first failing reason.

    Reasons in order: ``bad envelope`` (null, not a JSON object, no table/type/ts, ts not whole
    epoch seconds in range), ``bad payload`` (a tracked table and row operation whose payload is
    not an object, lacks a numeric user id, or, for verifications, lacks an item code) and
    ``bad time`` (its row time is missing or not a date-time). Other tables are never rejected.
    """
    parsed = parse_changes(messages).where(F.col("reason").isNotNull())
    narrow = parsed.select(*MESSAGE_ID, "reason", F.col("value_text").alias("value"))
    return _dedup(narrow).select("partition", "offset", "reason", "value")


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per UTC hour of arrival and reason, for alerting on upstream changes."""
    from tidemark.functions.times import hour_start

    parsed = parse_changes(messages).where(F.col("reason").isNotNull())
    narrow = _dedup(parsed.select(*MESSAGE_ID, "msg_time", "reason"))
    return narrow.groupBy(hour_start(F.col("msg_time")).alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


# ---------------------------------------------------------------------------------------------
# Typed rows of the three tracked tables


def _typed(parsed: DataFrame, table: str) -> DataFrame:
    return parsed.where(F.col("tracked") & F.col("reason").isNull() & (F.col("table") == F.lit(table)))


def user_rows_from(parsed: DataFrame) -> DataFrame:
    """User-table rows of already parsed changes, copies kept."""
    return _typed(parsed, USER_TABLE).select(
        *MESSAGE_ID,
        "operation",
        "ts",
        "id",
        F.col("rowTime").alias("registerTime"),
        "channelId",
        "source",
        "modifiedTime",
    )


def auth_rows_from(parsed: DataFrame) -> DataFrame:
    """Verification-table rows of already parsed changes, copies kept."""
    return _typed(parsed, AUTH_TABLE).select(
        *MESSAGE_ID,
        "operation",
        "ts",
        "id",
        "userId",
        "authItemCode",
        "state",
        F.col("rowTime").alias("createTime"),
        "modifiedTime",
    )


def session_rows_from(parsed: DataFrame) -> DataFrame:
    """App-session rows of already parsed changes, copies kept."""
    return _typed(parsed, SESSION_TABLE).select(
        *MESSAGE_ID, "operation", "ts", "userId", F.col("rowTime").alias("lastAccessTime"), "status"
    )


def _one_per_message(rows: DataFrame) -> DataFrame:
    return _dedup(rows).drop("topic")


def user_rows(messages: DataFrame) -> DataFrame:
    """Typed user records, one per message: id, registerTime, channelId, source, modifiedTime."""
    return _one_per_message(user_rows_from(parse_changes(messages)))


def auth_rows(messages: DataFrame) -> DataFrame:
    """Typed verification records, one per message; state as text so 30 and '30' agree."""
    return _one_per_message(auth_rows_from(parse_changes(messages)))


def session_rows(messages: DataFrame) -> DataFrame:
    """Typed app-session records, one per message: userId, lastAccessTime, status."""
    return _one_per_message(session_rows_from(parse_changes(messages)))


# ---------------------------------------------------------------------------------------------
# Validity rules. The row time must fall on the UTC day of the change.


def same_day(row_time: str, ts: str = "ts") -> Column:
    """True when a row time has the same UTC date as the change time."""
    return utc_date(F.col(row_time)) == utc_date(F.col(ts))


def registration_rule() -> Column:
    """A user-table insert registered on the day of the change."""
    return (F.col("operation") == F.lit(INSERT)) & same_day("registerTime")


def verification_rule() -> Column:
    """A verification that is not a delete, is in the verified state and was created that day."""
    return (F.col("operation") != F.lit(DELETE)) & (F.col("state") == F.lit(VERIFIED_STATE)) & same_day("createTime")


def session_rule() -> Column:
    """An app session that is not a delete and was last accessed on the day of the change."""
    return (F.col("operation") != F.lit(DELETE)) & same_day("lastAccessTime")


def valid_registrations(messages: DataFrame) -> DataFrame:
    """User-table inserts whose registration time is on the day of the change."""
    return user_rows(messages).where(registration_rule())


def valid_auths(messages: DataFrame) -> DataFrame:
    """Verified verification changes, not deletes, created on the day of the change."""
    return auth_rows(messages).where(verification_rule())


def valid_sessions(messages: DataFrame) -> DataFrame:
    """App-session changes, not deletes, last accessed on the day of the change."""
    return session_rows(messages).where(session_rule())


def _event_rule() -> Column:
    """Validity of a parsed change as a user event, over ``parse_changes`` columns."""
    same = utc_date(F.col("rowTime")) == utc_date(F.col("ts"))
    table = F.col("table")
    op = F.col("operation")
    return (
        F.col("tracked")
        & F.col("reason").isNull()
        & same
        & (
            ((table == F.lit(USER_TABLE)) & (op == F.lit(INSERT)))
            | ((table == F.lit(AUTH_TABLE)) & (op != F.lit(DELETE)) & (F.col("state") == F.lit(VERIFIED_STATE)))
            | ((table == F.lit(SESSION_TABLE)) & (op != F.lit(DELETE)))
        )
    )


def valid_changes(messages: DataFrame) -> DataFrame:
    """Envelopes that are valid registrations, verifications or sessions; others drop out."""
    parsed = parse_changes(messages).where(_event_rule())
    narrow = parsed.select(*MESSAGE_ID, "database", "table", "operation", "ts", "data")
    return _dedup(narrow).select(*ENVELOPE_COLUMNS)


def column_audit(messages: DataFrame) -> DataFrame:
    """Each column value that an update of any table replaced, as text: the old and the new value.

    Output: partition, offset, database, table, ts, rowId (the message key's only ``pk.`` member, else null),
    column, oldValue and newValue. Updates without an object of old values give no row.
    """
    updates = parse_changes(messages, ("key",)).where(F.col("ts").isNotNull() & (F.col("operation") == F.lit(UPDATE)))
    updates = _dedup(updates.select(*MESSAGE_ID, "database", "table", "ts", "key", "value_text"))
    members = "data map<string, string>, old map<string, string>"
    read = updates.select("*", parse_once(F.col("value_text"), members)).where(F.col("data").isNotNull())
    named = F.map_filter(F.from_json(F.col("key").cast("string"), "map<string, string>"), lambda k, _: k.startswith("pk."))
    row_id = F.when(F.size(named) == 1, F.get(F.map_values(named), F.lit(0)))
    changed = read.select("*", row_id.alias("rowId"), F.explode("old").alias("column", "oldValue"))
    return changed.select(
        "partition", "offset", "database", "table", "ts", "rowId", "column", "oldValue",
        F.try_element_at("data", F.col("column")).alias("newValue"),
    )


# ---------------------------------------------------------------------------------------------
# User events


def _event_columns() -> list[Column]:
    table = F.col("table")
    event_type = (
        F.when(table == F.lit(USER_TABLE), F.lit(REGISTRATION))
        .when(table == F.lit(AUTH_TABLE), F.col("authItemCode"))
        .otherwise(F.lit(APP_SESSION))
    )
    channel = F.when(table == F.lit(USER_TABLE), F.col("channelId")).otherwise(F.lit(0).cast("bigint"))
    return [F.col("userId"), F.col("ts"), F.col("rowTime"), channel.alias("channelId"), event_type.alias("eventType")]


def events_from(parsed: DataFrame) -> DataFrame:
    """User events of parsed changes, copies kept, with message identity and arrival time.

    Registrations give NEW_USER_REGISTER with their channel; verified verifications give their
    item code exactly as written with channel 0; sessions give APP_SESSION with channel 0.
    """
    return parsed.where(_event_rule()).select(*MESSAGE_ID, "msg_time", *_event_columns())


def events_and_rejects(parsed: DataFrame) -> DataFrame:
    """User events and unreadable messages of parsed changes in one pass, copies kept.

    Rows with a ``reason`` are rejects and carry the message ``value``; the others are events.
    """
    value = F.when(F.col("reason").isNotNull(), F.col("value_text")).alias("value")
    return parsed.where(_event_rule() | F.col("reason").isNotNull()).select(
        *MESSAGE_ID, "msg_time", *_event_columns(), "reason", value
    )


def change_events(messages: DataFrame) -> DataFrame:
    """User events of a message log, copies kept (downstream aggregates absorb them)."""
    return events_from(parse_changes(messages))


def user_events(messages: DataFrame) -> DataFrame:
    """One typed event per valid message: partition, offset, userId, ts, rowTime, channelId, eventType."""
    return _dedup(change_events(messages)).select(
        "partition", "offset", "userId", "ts", "rowTime", "channelId", "eventType"
    )


# ---------------------------------------------------------------------------------------------
# Records already in the application's camelCase user shape

USER_MODEL_FIELDS = ("id", "registerTime", "channelId", "source", "modifiedTime")


def parse_user_models(df: DataFrame, column: str = "json") -> DataFrame:
    """Type a JSON text column holding user records in camelCase form.

    Members are read as text (numbers or quoted digits both work), times as
    'yyyy-MM-dd HH:mm:ss' UTC; missing members give null and unknown members are ignored.
    The other columns of ``df`` are kept in front.
    """
    schema = "id string, registerTime string, channelId string, source string, modifiedTime string"
    parsed = F.from_json(F.col(column), schema)
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, parsed.alias("_m")).select(
        *keep,
        _id_value(F.col("_m.id")).alias("id"),
        parse_utc_time(F.col("_m.registerTime")).alias("registerTime"),
        _id_value(F.col("_m.channelId")).alias("channelId"),
        F.col("_m.source").try_cast("int").alias("source"),
        parse_utc_time(F.col("_m.modifiedTime")).alias("modifiedTime"),
    )
