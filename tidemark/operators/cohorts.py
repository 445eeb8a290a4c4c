"""Cohorts of new users: which milestones each user reaches on the day of registration.

A user's cohort is the (userId, UTC day) of a registration. Within a cohort the first
registration is the NEW_USER_REGISTER event with the least (ts, partition, offset), and every
event type seen that day (before or after the registration) is a milestone stamped with that
registration's time and channel.

All grouping is expressed as aggregates, not windows over raw events, so Spark combines rows
map-side before any shuffle: a load-test account that writes a tenth of all rows, or a message
delivered many times, collapses to one row per (user, day, event type) per task. Only the
reduced rows are shuffled a second time to meet their registration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import date_start, utc_date
from tidemark.schemas import REGISTRATION
from tidemark.sources.messages import MESSAGE_ID

# Log order of events: change time, then message partition and offset.
ORDER_FIELDS = ("ts", "partition", "offset")


def _first(*carried: str) -> Column:
    """The least (ts, partition, offset) row of a group, carrying the given columns."""
    return F.min(F.struct(*ORDER_FIELDS, *carried))


def with_day(events: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of the change time."""
    return events.withColumn("day", utc_date(F.col("ts")))


def first_per_type(events: DataFrame, keys: tuple[str, ...] = ("userId", "day"), carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per (keys, eventType) holding the first event's order fields and carried columns."""
    return events.groupBy(*keys, "eventType").agg(_first(*carried).alias("first"))


def attach_registration(per_type: DataFrame, keys: tuple[str, ...] = ("userId", "day")) -> DataFrame:
    """Join each (keys, eventType) row to its group's first registration; drop groups without one.

    The registration is found with a window over the per-type rows of a group, which hold at
    most one row per event type, so each window partition is small whatever the raw volume.
    """
    reg = F.min(F.when(F.col("eventType") == F.lit(REGISTRATION), F.col("first"))).over(Window.partitionBy(*keys))
    return per_type.withColumn("reg", reg).where(F.col("reg").isNotNull())


def _per_type_from_events(events: DataFrame, keys: tuple[str, ...], carried: tuple[str, ...]) -> DataFrame:
    return first_per_type(events, keys, ("channelId", *carried))


def user_indicators_from_events(events: DataFrame) -> DataFrame:
    """Milestones per cohort from events (copies allowed): userId, ts, channelId, eventType."""
    per_type = _per_type_from_events(with_day(events), ("userId", "day"), ())
    return attach_registration(per_type).select(
        "userId", F.col("reg.ts").alias("ts"), F.col("reg.channelId").alias("channelId"), "eventType"
    )


def user_indicators_unbounded_from_events(events: DataFrame) -> DataFrame:
    """Milestones of registered users over the whole log, stamped with the first registration ever."""
    per_type = _per_type_from_events(events, ("userId",), ())
    return attach_registration(per_type, ("userId",)).select(
        "userId", F.col("reg.ts").alias("ts"), F.col("reg.channelId").alias("channelId"), "eventType"
    )


def cohort_events_from_events(events: DataFrame) -> DataFrame:
    """Events (one per message) of users who registered on the event's UTC day."""
    dated = with_day(events)
    cohorts = dated.where(F.col("eventType") == F.lit(REGISTRATION)).select("userId", "day").distinct()
    kept = dated.join(cohorts, ["userId", "day"], "left_semi")
    return kept.dropDuplicates(list(MESSAGE_ID)).select(
        "partition", "offset", "userId", "ts", "rowTime", "channelId", "eventType"
    )


def first_occurrences_from_events(events: DataFrame) -> DataFrame:
    """The first event of each (user, day, event type) in log order, for registered cohorts."""
    per_type = first_per_type(with_day(events), ("userId", "day"), ("rowTime", "channelId"))
    return attach_registration(per_type).select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "userId",
        F.col("first.ts").alias("ts"),
        F.col("first.rowTime").alias("rowTime"),
        F.col("first.channelId").alias("channelId"),
        "eventType",
    )


def milestone_timing_from_events(events: DataFrame) -> DataFrame:
    """Per (user, day, event type) of a registered cohort: the first event and the registration.

    Columns: userId, day, eventType, first (ts, partition, offset, channelId, msg_time) and reg
    (the same fields for the day's first registration).
    """
    per_type = first_per_type(with_day(events), ("userId", "day"), ("channelId", "msg_time"))
    return attach_registration(per_type)


def cohort_expiry_from_indicators(indicators: DataFrame) -> DataFrame:
    """The state a stream keeps per cohort: registration facts, event types seen and expiry.

    ``seen`` is bounded by the event-type vocabulary, not by the number of events.
    """
    return (
        with_day(indicators)
        .groupBy("userId", "day")
        .agg(
            F.first("ts").alias("ts"),
            F.first("channelId").alias("channelId"),
            F.array_sort(F.collect_set("eventType")).alias("seen"),
        )
        .withColumn("expiresAt", date_start(F.date_add(F.col("day"), 1)))
        .select("userId", "day", "ts", "channelId", "seen", "expiresAt")
    )


def registrations_today_from_events(events: DataFrame) -> DataFrame:
    """Registration events, one per message: partition, offset, userId, ts, channelId."""
    regs = events.where(F.col("eventType") == F.lit(REGISTRATION))
    return regs.dropDuplicates(list(MESSAGE_ID)).select("partition", "offset", "userId", "ts", "channelId")


def dedup_registrations_from_events(events: DataFrame) -> DataFrame:
    """The first registration of each (user, UTC day): userId, ts, channelId, partition, offset."""
    regs = with_day(events.where(F.col("eventType") == F.lit(REGISTRATION)))
    first = regs.groupBy("userId", "day").agg(_first("channelId").alias("r"))
    return first.select(
        "userId",
        F.col("r.ts").alias("ts"),
        F.col("r.channelId").alias("channelId"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
    )


def conflicting_registrations_from_events(events: DataFrame) -> DataFrame:
    """Users registering more than once on a day, with the first channel and all channels seen.

    Messages are first made unique by identity (a narrow shuffle of registration rows only);
    the channel set is bounded by the channel vocabulary.
    """
    regs = with_day(registrations_today_from_events(events))
    grouped = regs.groupBy("userId", "day").agg(
        F.count(F.lit(1)).alias("registrations"),
        _first("channelId").alias("r"),
        F.array_sort(F.collect_set("channelId")).alias("channels"),
    )
    return grouped.where(F.col("registrations") >= 2).select(
        "userId", "day", "registrations", F.col("r.channelId").alias("firstChannelId"), "channels"
    )
