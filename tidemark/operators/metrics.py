"""Cohort metrics: channel enrichment, minute and daily counts, funnels and data-quality reports.

Joins to the channel dimension are inner equi-joins: an indicator with no matching channel is
dropped and a repeated channel id counts once per matching dimension row. The dimension is
broadcast only after its size is checked (``bounded_broadcast``).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import (
    SECONDS_PER_DAY,
    day_start,
    hour_start,
    minute_start,
    seconds_between,
    utc_date,
)
from tidemark.schemas import APP_SESSION, DELETE, REGISTRATION, TOTAL_REGISTRATIONS, VERIFIED_STATE
from tidemark.sources.channels import bounded_broadcast
from tidemark.sources.messages import MESSAGE_ID


def enrich_channel(indicators: DataFrame, channels: DataFrame) -> DataFrame:
    """Add channelType to each row by an inner join on channelId."""
    return indicators.join(bounded_broadcast(channels), "channelId", "inner").select(
        *indicators.columns, "channelType"
    )


def minute_indicators(enriched: DataFrame) -> DataFrame:
    """Indicators per (registration minute, channelType, eventType); empty groups give no row."""
    return (
        enriched.groupBy(minute_start(F.col("ts")).alias("ts"), "channelType", "eventType")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )


def minute_window(as_of: datetime) -> tuple[datetime, datetime]:
    """The whole UTC minute before ``as_of``: [m - 1 minute, m) with m = as_of truncated."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    m = as_of.astimezone(timezone.utc).replace(second=0, microsecond=0)
    return m - timedelta(minutes=1), m


def in_span(col: str, start: datetime | None, end: datetime | None) -> Column:
    """start <= column < end for aware datetimes, where None limits nothing."""
    later = F.lit(True) if start is None else F.col(col) >= F.lit(start)
    return later if end is None else later & (F.col(col) < F.lit(end))


def in_days(col: str, start: datetime | None, end: datetime | None) -> Column:
    """True for the UTC dates that [start, end) touches, to read only their partitions."""
    later = F.lit(True) if start is None else F.col(col) >= F.lit(start.astimezone(timezone.utc).date())
    return later if end is None else later & (F.col(col) <= F.lit(end.astimezone(timezone.utc).date()))


def publish_minute(indicators: DataFrame, channels: DataFrame, as_of: datetime) -> DataFrame:
    """Minute metrics of the whole minute before ``as_of``.

    The minute is applied as a plain range filter on ``ts`` before the join and the count, so on
    a stored indicator table it prunes files and row groups.
    """
    start, end = minute_window(as_of)
    return minute_indicators(enrich_channel(indicators.where(in_span("ts", start, end)), channels))


def total_registrations(first_registrations: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct first registrations per (UTC day, channelType), labelled as the daily total."""
    joined = enrich_channel(first_registrations.select("userId", "ts", "channelId"), channels)
    return joined.groupBy(day_start(F.col("ts")).alias("ts"), "channelType").agg(
        F.lit(TOTAL_REGISTRATIONS).alias("eventType"), F.count(F.lit(1)).alias("quantity")
    )


def daily_milestones(minute_metrics: DataFrame) -> DataFrame:
    """Minute metrics rolled up to (UTC day, channelType, eventType)."""
    return minute_metrics.groupBy(utc_date(F.col("ts")).alias("day"), "channelType", "eventType").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )


def cohort_conversion(daily: DataFrame) -> DataFrame:
    """Share of each day's new users per channel type who reached each milestone.

    The registrant count comes from a window over one (day, channelType) group, which holds one
    row per event type.
    """
    group = Window.partitionBy("day", "channelType")
    registrants = F.max(F.when(F.col("eventType") == F.lit(REGISTRATION), F.col("quantity"))).over(group)
    return (
        daily.withColumn("registrants", registrants)
        .where((F.col("eventType") != F.lit(REGISTRATION)) & (F.col("registrants") > 0))
        .select(
            "day",
            "channelType",
            "eventType",
            F.col("quantity").alias("reached"),
            "registrants",
            (F.col("quantity") / F.col("registrants")).cast("double").alias("rate"),
        )
    )


def milestone_delay_stats(timing: DataFrame) -> DataFrame:
    """Seconds from registration to each milestone's first event: count, mean, max and min."""
    delay = seconds_between(F.col("first.ts"), F.col("reg.ts"))
    return (
        timing.where(F.col("eventType") != F.lit(REGISTRATION))
        .withColumn("delay", delay)
        .groupBy("eventType")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg("delay").alias("meanDelay"),
            F.max("delay").alias("maxDelay"),
            F.min("delay").alias("minDelay"),
        )
    )


def late_milestones(timing: DataFrame) -> DataFrame:
    """Per registration minute and milestone: indicators, and those that arrived after the minute closed.

    An indicator is late when its first message arrived at or after the end of its
    registration minute, i.e. after a one-shot publish of that minute would have run.
    """
    m = minute_start(F.col("reg.ts"))
    late = F.col("first.msg_time") >= m + F.expr("INTERVAL 1 MINUTE")
    return timing.groupBy(m.alias("ts"), "eventType").agg(
        F.count(F.lit(1)).alias("total"), F.sum(late.cast("bigint")).alias("late")
    )


def approx_daily_registrants(registrations: DataFrame, channels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registrants per (UTC day, channelType).

    The sketch is merged map-side, so the estimate scales to logs whose exact distinct count
    would need a full shuffle of user ids.
    """
    joined = enrich_channel(registrations.select("userId", "ts", "channelId"), channels)
    return joined.groupBy(utc_date(F.col("ts")).alias("day"), "channelType").agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("estimate")
    )


def unmatched_channels(indicators: DataFrame, channels: DataFrame) -> DataFrame:
    """Indicators lost by the channel join, per channelId (null is one group)."""
    keys = bounded_broadcast(channels.select("channelId").distinct())
    lost = indicators.join(keys, "channelId", "left_anti")
    return lost.groupBy("channelId").agg(
        F.count(F.lit(1)).alias("indicators"), F.count_distinct("userId").alias("users")
    )


def verification_outcomes(auth_rows: DataFrame) -> DataFrame:
    """Verifications started per UTC day and kind, how many of them succeeded, and how long that took.

    A verification is followed by its id through all its changes, on whatever day. Its first change in log order tells
    when and of which kind it was started. Output: day, authItemCode, started, verified and meanSeconds from the start
    to the first success (null without one). Copies of messages change nothing.
    """
    first = F.min(F.struct("ts", "partition", "offset", "createTime", "authItemCode"))
    success = (F.col("operation") != F.lit(DELETE)) & (F.col("state") == F.lit(VERIFIED_STATE))
    followed = auth_rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        first.alias("first"), F.min(F.when(success, F.col("ts"))).alias("verifiedAt")
    )
    return followed.groupBy(utc_date("first.createTime").alias("day"), F.col("first.authItemCode").alias("authItemCode")).agg(
        F.count(F.lit(1)).alias("started"),
        F.count("verifiedAt").alias("verified"),
        F.avg(seconds_between("verifiedAt", "first.createTime")).alias("meanSeconds"),
    )


def change_volume_per_minute(parsed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Messages per (UTC minute of change time, table, operation), and how many arrived late.

    Expects ``parse_changes`` output; copies of a message are counted once.
    """
    env = parsed.where(F.col("ts").isNotNull()).select(*MESSAGE_ID, "ts", "table", "operation", "msg_time")
    env = env.dropDuplicates(list(MESSAGE_ID))
    late = seconds_between(F.col("msg_time"), F.col("ts")) > F.lit(float(late_after_seconds))
    return env.groupBy(minute_start(F.col("ts")).alias("minute"), "table", "operation").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(late.cast("bigint")).alias("lateMessages")
    )


def ingest_lag_report(parsed: DataFrame) -> DataFrame:
    """Per UTC hour of change time: messages, and max and mean seconds from change to arrival."""
    env = parsed.where(F.col("ts").isNotNull()).select(*MESSAGE_ID, "ts", "msg_time")
    env = env.dropDuplicates(list(MESSAGE_ID)).withColumn("delay", seconds_between(F.col("msg_time"), F.col("ts")))
    return env.groupBy(hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("delay").alias("maxDelay"), F.avg("delay").alias("meanDelay")
    )


def cohort_retention(first_registrations: DataFrame, events: DataFrame, channels: DataFrame, days: int = 7) -> DataFrame:
    """Share of each registration-day cohort seen again in the app on each of the next ``days`` days.

    Each first registration is expanded to its ``days`` target dates and equi-joined to the
    distinct (user, session date) pairs, so no user's registrations and sessions are paired
    all-against-all. Output: day, channelType, dayOffset, registrants, returned, rate.
    """
    regs = enrich_channel(first_registrations.select("userId", "ts", "channelId"), channels).select(
        "userId", utc_date(F.col("ts")).alias("day"), "channelType"
    )
    sizes = regs.groupBy("day", "channelType").agg(F.count(F.lit(1)).alias("registrants"))
    sessions = (
        events.where(F.col("eventType") == F.lit("APP_SESSION"))
        .select("userId", utc_date(F.col("ts")).alias("seenDay"))
        .distinct()
    )
    targets = regs.select(
        "userId", "day", "channelType", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("dayOffset")
    ).withColumn("seenDay", F.date_add(F.col("day"), F.col("dayOffset")))
    back = targets.join(sessions, ["userId", "seenDay"], "inner").groupBy("day", "channelType", "dayOffset").agg(
        F.count(F.lit(1)).alias("returned")
    )
    grid = sizes.select("day", "channelType", "registrants", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("dayOffset"))
    joined = grid.join(
        back,
        (grid["day"] == back["day"]) & grid["channelType"].eqNullSafe(back["channelType"]) & (grid["dayOffset"] == back["dayOffset"]),
        "left",
    )
    return joined.select(
        grid["day"],
        grid["channelType"],
        grid["dayOffset"],
        "registrants",
        F.coalesce(F.col("returned"), F.lit(0)).cast("bigint").alias("returned"),
        (F.coalesce(F.col("returned"), F.lit(0)) / F.col("registrants")).cast("double").alias("rate"),
    )


def daily_active_users(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Users with an app session per UTC day and channel type, and those of them who registered that day.

    A user belongs to the channel of the first registration in the whole log. The type is null if there is none, or if
    the dimension doesn't know it; a channel stored with two types counts its users under each.
    """
    is_registration = F.col("eventType") == F.lit(REGISTRATION)
    days = events.groupBy("userId", utc_date("ts").alias("day")).agg(
        F.max(F.col("eventType") == F.lit(APP_SESSION)).alias("active"),
        F.max(is_registration).alias("isNew"),
        F.min(F.when(is_registration, F.struct("ts", "partition", "offset", "channelId"))).alias("first"),
    )
    first = F.min("first").over(Window.partitionBy("userId"))  # one row per day of a user
    active = days.withColumn("channelId", first["channelId"]).where("active")
    types = channels.where(F.col("channelType").isNotNull()).distinct()
    return active.join(bounded_broadcast(types), "channelId", "left").groupBy("day", "channelType").agg(
        F.count(F.lit(1)).alias("activeUsers"), F.sum(F.col("isNew").cast("bigint")).alias("newUsers")
    )


def milestone_paths(first_occurrences: DataFrame) -> DataFrame:
    """Which milestone follows which on the day of registration, for how many users and how soon.

    ``nextEventType`` and ``meanSeconds`` are null where a user's day ends. A user has one row per event type and day,
    so the windows stay small.
    """
    day = Window.partitionBy("userId", utc_date("ts")).orderBy("ts", "partition", "offset")
    following = F.lead(F.struct("eventType", "ts")).over(day)
    steps = first_occurrences.withColumn("next", following)
    return steps.groupBy("eventType", F.col("next.eventType").alias("nextEventType")).agg(
        F.count(F.lit(1)).alias("users"), F.avg(seconds_between("next.ts", "ts")).alias("meanSeconds")
    )


def registration_watch(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Each hour's registrations per channel type beside their mean in the same hour of the ``days`` days before.

    ``hourly`` has hour, channelType and registrations (above 0). A type that falls silent keeps rows with 0
    registrations as long as one of its comparison hours had some. Hours before the first one aren't compared with.
    """
    first, last = hourly.agg(F.min(F.unix_seconds("hour")), F.max(F.unix_seconds("hour"))).first()
    later = hourly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days))))
    second = F.unix_seconds("hour") + F.col("later") * SECONDS_PER_DAY
    sums = later.where(second <= F.lit(last)).groupBy(F.timestamp_seconds(second).alias("hour"), "channelType").agg(
        F.sum(F.when(F.col("later") == 0, F.col("registrations")).otherwise(0)).alias("registrations"),
        F.sum(F.when(F.col("later") > 0, F.col("registrations")).otherwise(0)).alias("before"),
    )
    compared = F.least(F.lit(days), F.floor((F.unix_seconds("hour") - F.lit(first)) / SECONDS_PER_DAY))
    usual = F.when(compared > 0, F.col("before") / compared)
    return sums.select("hour", "channelType", "registrations", usual.alias("usual"))
