"""How much per-user state the indicator stream holds, computed from the log it would read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import hour_start, utc_date
from tidemark.schemas import REGISTRATION


def stream_state_size(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of per-user state after each hourly micro-batch, by day: batchHour, day, stateRows, registered.

    A row of state stands for a user and a UTC day with an event. It stays until the watermark, one day
    behind the newest event of all earlier micro-batches, reaches the end of that day. Events of a
    day that has ended add nothing. ``events`` are user events with their message time, copies allowed;
    every hour in which ``messages`` has a message is a micro-batch.

    Users are counted by the hour they first appear in, so the windows only see hours and days.
    """
    dated = events.select("userId", "ts", utc_date("ts").alias("day"), hour_start("msg_time").alias("batchHour"), "eventType")
    registration = F.min(F.when(F.col("eventType") == F.lit(REGISTRATION), F.col("batchHour")))
    users = dated.groupBy("userId", "day").agg(F.min("batchHour").alias("seen"), registration.alias("registered"))
    first = F.explode(F.array(
        F.struct(F.col("seen").alias("batchHour"), F.lit(1).alias("users"), F.lit(0).alias("registrants")),
        F.struct(F.col("registered").alias("batchHour"), F.lit(0).alias("users"), F.lit(1).alias("registrants")),
    )).alias("e")
    entries = users.select("day", first).where("e.batchHour IS NOT NULL").groupBy("day", "e.batchHour")
    entries = entries.agg(F.sum("e.users").alias("users"), F.sum("e.registrants").alias("registrants"))

    newest = dated.groupBy("batchHour").agg(F.max("ts").alias("newest"), F.collect_set("day").alias("days"))
    batches = messages.select(hour_start("timestamp").alias("batchHour")).distinct().join(newest, "batchHour", "left")
    by_hour = Window.orderBy("batchHour")
    watermark = F.max("newest").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)) - F.expr("INTERVAL 24 HOURS")
    last_day = utc_date(F.max("newest").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
    batches = batches.select("batchHour", "days", watermark.alias("watermark"), last_day.alias("last_day"))
    open_days = F.when(F.col("watermark").isNull(), F.col("days")).otherwise(F.sequence(utc_date("watermark"), F.col("last_day")))
    grid = batches.select("batchHour", F.explode(open_days).alias("day")).join(entries, ["day", "batchHour"], "left")

    so_far = Window.partitionBy("day").orderBy("batchHour")
    counts = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(n) for c, n in (("users", "stateRows"), ("registrants", "registered"))]
    return grid.select("batchHour", "day", *counts).where("stateRows > 0")
