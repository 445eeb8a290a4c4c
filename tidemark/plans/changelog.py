"""Queries over the change-message log and the channel dimension."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import hour_start, minute_start
from tidemark.operators import changes, cohorts, history, metrics, mirrors, state_size
from tidemark.sources.channels import read_channels
from tidemark.sources.messages import decode_messages as _decode
from tidemark.sources.messages import dedup_messages as _dedup
from tidemark.sources.messages import read_messages
from tidemark.sources.tables import new_run_dir, read_if_exists, stage
from tidemark.schemas import REGISTRATION

# ---------------------------------------------------------------------------------------------
# Messages and envelopes


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with key and value as UTF-8 text."""
    return _decode(read_messages(spark, tables_dir))


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message identity."""
    return _dedup(read_messages(spark, tables_dir))


def cdc_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable change envelopes, one per message."""
    return changes.cdc_envelopes(read_messages(spark, tables_dir))


def filter_table(spark: SparkSession, tables_dir: str, name: str = "cl_user") -> DataFrame:
    """Envelopes of one table, matched exactly."""
    return changes.filter_table(read_messages(spark, tables_dir), name)


def change_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each envelope classified as insert, update, delete or other."""
    return changes.change_kinds(read_messages(spark, tables_dir))


def reject_bad_records(
    spark: SparkSession, tables_dir: str, quarantine: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write unreadable messages with their reasons to a quarantine table and return it."""
    path = quarantine or os.path.join(new_run_dir(spark, "reject_bad_records"), "quarantine")
    changes.reject_bad_records(read_messages(spark, tables_dir)).write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user-table changes."""
    return changes.user_rows(read_messages(spark, tables_dir))


def auth_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed verification-table changes."""
    return changes.auth_rows(read_messages(spark, tables_dir))


def session_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed app-session changes."""
    return changes.session_rows(read_messages(spark, tables_dir))


def valid_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day user-table inserts."""
    return changes.valid_registrations(read_messages(spark, tables_dir))


def valid_auths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day verified verifications."""
    return changes.valid_auths(read_messages(spark, tables_dir))


def valid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day app sessions."""
    return changes.valid_sessions(read_messages(spark, tables_dir))


def valid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes that become user events."""
    return changes.valid_changes(read_messages(spark, tables_dir))


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed user-event stream, one event per valid message."""
    return changes.user_events(read_messages(spark, tables_dir))


def channel_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel dimension as (channelId, channelType)."""
    return read_channels(spark, tables_dir)


def change_volume_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per minute of change time, table and operation."""
    return metrics.change_volume_per_minute(changes.parse_changes(read_messages(spark, tables_dir)))


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay per hour of change time."""
    return metrics.ingest_lag_report(changes.parse_changes(read_messages(spark, tables_dir)))


# ---------------------------------------------------------------------------------------------
# Cohorts


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_events(read_messages(spark, tables_dir))


def cohort_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of users who registered on the event's day."""
    return cohorts.cohort_events_from_events(_events(spark, tables_dir))


def first_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First event per (user, day, event type) of registered cohorts."""
    return cohorts.first_occurrences_from_events(_events(spark, tables_dir))


def user_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestones per cohort, stamped with the day's first registration."""
    return cohorts.user_indicators_from_events(_events(spark, tables_dir))


def attribute_to_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First occurrences restamped with their registration's time and channel."""
    return user_indicators(spark, tables_dir)


def user_indicators_unbounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestones of registered users over the whole log."""
    return cohorts.user_indicators_unbounded_from_events(_events(spark, tables_dir))


def cohort_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cohort state: registration, event types seen, expiry instant."""
    return cohorts.cohort_expiry_from_indicators(user_indicators(spark, tables_dir))


def registrations_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration events, one per message."""
    return cohorts.registrations_today_from_events(_events(spark, tables_dir))


def dedup_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First registration per user and day."""
    return cohorts.dedup_registrations_from_events(_events(spark, tables_dir))


def conflicting_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users registering more than once on a day."""
    return cohorts.conflicting_registrations_from_events(_events(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Metrics


def enrich_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators with their channel type."""
    return metrics.enrich_channel(user_indicators(spark, tables_dir), read_channels(spark, tables_dir))


def minute_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestone counts per registration minute, channel type and milestone."""
    return metrics.minute_indicators(enrich_channel(spark, tables_dir))


def total_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct new registrants per day and channel type."""
    return metrics.total_registrations(dedup_registrations(spark, tables_dir), read_channels(spark, tables_dir))


def busiest_registration_minute_end(events: DataFrame) -> datetime:
    """End of the minute with the most registrations, as an aware UTC datetime.

    One small aggregate row reaches the driver; the instant travels as epoch seconds so the
    session time zone plays no part.
    """
    row = (
        events.where(F.col("eventType") == F.lit(REGISTRATION))
        .groupBy(minute_start(F.col("ts")).alias("m"))
        .count()
        .orderBy(F.desc("count"), "m")
        .select((F.unix_seconds(F.col("m")) + 60).alias("end"))
        .first()
    )
    seconds = 0 if row is None else row["end"]
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def daily_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute metrics rolled up to days."""
    return metrics.daily_milestones(minute_indicators(spark, tables_dir))


def cohort_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new users reaching each milestone, per channel type."""
    return metrics.cohort_conversion(daily_milestones(spark, tables_dir))


def milestone_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from registration to each milestone."""
    return metrics.milestone_delay_stats(cohorts.milestone_timing_from_events(_events(spark, tables_dir)))


def late_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestones that arrived after their registration minute closed."""
    return metrics.late_milestones(cohorts.milestone_timing_from_events(_events(spark, tables_dir)))


def approx_daily_registrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct registrants per day and channel type."""
    registrations = _events(spark, tables_dir).where(F.col("eventType") == F.lit(REGISTRATION))
    return metrics.approx_daily_registrants(registrations, read_channels(spark, tables_dir))


def unmatched_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators lost by the channel join, per channel id."""
    return metrics.unmatched_channels(user_indicators(spark, tables_dir), read_channels(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Share of each registration-day cohort with an app session on each of the next days."""
    events = stage(_events(spark, tables_dir), "cohort_retention")
    firsts = cohorts.dedup_registrations_from_events(events)
    return metrics.cohort_retention(firsts, events, read_channels(spark, tables_dir), days)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per hour of arrival and reason."""
    return changes.quarantine_summary(read_messages(spark, tables_dir))


def verification_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verifications started and passed per day and kind, and the mean time to pass."""
    return metrics.verification_outcomes(changes.auth_rows_from(_parsed(spark, tables_dir)))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who opened the app per day and channel type, and those of them who registered that day."""
    return metrics.daily_active_users(_events(spark, tables_dir), read_channels(spark, tables_dir))


def milestone_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which milestone follows which on the registration day, for how many users and how soon."""
    return metrics.milestone_paths(first_occurrences(spark, tables_dir))


def registration_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly registrations per channel type beside those of the same hour in the week before."""
    minutes = minute_indicators(spark, tables_dir).where(F.col("eventType") == F.lit(REGISTRATION))
    hourly = minutes.groupBy(hour_start("ts").alias("hour"), "channelType").agg(F.sum("quantity").alias("registrations"))
    return metrics.registration_watch(stage(hourly, "registration_watch"))


def stream_state_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of per-user state that the indicator stream holds after each hourly micro-batch, by day."""
    events = _events(spark, tables_dir).select("userId", "ts", "msg_time", "eventType")
    return state_size.stream_state_size(stage(events, "stream_state_size"), read_messages(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# History of the user table


def user_history_job(
    spark: SparkSession, tables_dir: str, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the history of the user table, one row per user and interval of equal values; return it."""
    rows = stage(changes.user_rows_from(_parsed(spark, tables_dir)), "user_rows")
    out = path or os.path.join(new_run_dir(spark, "user_history_job"), "history")
    history.user_history(rows).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def bootstrap_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap rows of the user table compared with what the log had said about the user."""
    return history.bootstrap_audit(stage(user_rows(spark, tables_dir), "user_rows"))


# ---------------------------------------------------------------------------------------------
# Source-table mirrors


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.parse_changes(read_messages(spark, tables_dir))


def _mirror_table(spark: SparkSession, job: str, rows: DataFrame, key: str, columns: tuple[str, ...],
                  table: str | None) -> DataFrame:
    """Upsert the log's changes into the mirror table at ``table`` (new if absent) and return it."""
    path = table or os.path.join(new_run_dir(spark, job), "mirror")
    current = read_if_exists(spark, path)
    if current is not None:
        merged = mirrors.merge_into(current, rows, key, columns)
        staged = f"{path}.next-{uuid.uuid4().hex}"
        merged.write.parquet(staged)
        merged = spark.read.parquet(staged)
        mirrors.write_mirror(merged, path)
    else:
        mirrors.write_mirror(mirrors.deciding_changes(rows, key, columns), path)
    return mirrors.visible_rows(spark.read.parquet(path), key, columns)


def cdc_user_mirror(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current content of the user table, upserted into a mirror table."""
    rows = changes.user_rows_from(_parsed(spark, tables_dir))
    return _mirror_table(spark, "cdc_user_mirror", rows, "id",
                         ("registerTime", "channelId", "source", "modifiedTime"), table)


def cdc_auth_mirror(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current content of the verification table, upserted into a mirror table."""
    rows = changes.auth_rows_from(_parsed(spark, tables_dir))
    return _mirror_table(spark, "cdc_auth_mirror", rows, "id",
                         ("userId", "authItemCode", "state", "createTime", "modifiedTime"), table)


def cdc_session_mirror(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Current content of the app-session table, upserted into a mirror table."""
    rows = changes.session_rows_from(_parsed(spark, tables_dir))
    return _mirror_table(spark, "cdc_session_mirror", rows, "userId", ("lastAccessTime", "status"), table)


def user_profile_job(
    spark: SparkSession, tables_dir: str, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write one current row per user with registration, channel types, verified items and last app access."""
    parsed = stage(_parsed(spark, tables_dir).drop("value_text", "data"), "user_profile_job")
    profiles = mirrors.user_profiles(
        mirrors.cdc_user_mirror(changes.user_rows_from(parsed)),
        mirrors.cdc_auth_mirror(changes.auth_rows_from(parsed)),
        mirrors.cdc_session_mirror(changes.session_rows_from(parsed)),
        read_channels(spark, tables_dir),
    )
    out = path or os.path.join(new_run_dir(spark, "user_profile_job"), "profiles")
    profiles.write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def column_audit_job(
    spark: SparkSession, tables_dir: str, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write an audit trail of all column values that updates replaced, with old and new value."""
    out = path or os.path.join(new_run_dir(spark, "column_audit_job"), "audit")
    changes.column_audit(read_messages(spark, tables_dir)).write.mode(mode).parquet(out)
    return spark.read.parquet(out)
