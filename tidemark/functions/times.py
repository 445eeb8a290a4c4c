"""UTC time expressions that do not depend on the session time zone.

Change times are UTC instants. Spark's ``to_date`` and ``date_trunc`` follow the session time
zone, so buckets here are computed from epoch seconds, and payload times are assembled with
``try_make_timestamp(..., 'UTC')``. Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# First second of the year 1 UTC in epoch seconds; earlier instants are no Spark timestamps.
MIN_EPOCH_SECONDS = -62135596800

# Largest envelope time accepted: 9999-12-31 23:59:59 UTC in epoch seconds.
MAX_EPOCH_SECONDS = 253402300799

# Payload times: 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to six digits.
ROW_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: Column | str) -> Column:
    """Parse a payload time as UTC; null when it does not match or names no real instant.

    One anchored pattern check fixes the layout, so the fields are cut by position.
    """
    text = _col(text)
    return F.when(
        text.rlike(ROW_TIME_PATTERN),
        F.try_make_timestamp(
            F.substring(text, 1, 4).try_cast("int"),
            F.substring(text, 6, 2).try_cast("int"),
            F.substring(text, 9, 2).try_cast("int"),
            F.substring(text, 12, 2).try_cast("int"),
            F.substring(text, 15, 2).try_cast("int"),
            F.substring(text, 18, 9).try_cast("decimal(8,6)"),
            F.lit("UTC"),
        ),
    )


def epoch_seconds_valid(seconds: Column | str) -> Column:
    """True when a whole number of epoch seconds is within 0 and Spark's last timestamp second."""
    seconds = _col(seconds)
    return seconds.isNotNull() & seconds.between(0, MAX_EPOCH_SECONDS)


def _floor_to(ts: Column | str, seconds: int) -> Column:
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def minute_start(ts: Column | str) -> Column:
    """The UTC minute an instant falls in, as a timestamp."""
    return _floor_to(ts, SECONDS_PER_MINUTE)


def hour_start(ts: Column | str) -> Column:
    """The UTC hour an instant falls in, as a timestamp."""
    return _floor_to(ts, SECONDS_PER_HOUR)


def day_start(ts: Column | str) -> Column:
    """Midnight UTC starting the day of an instant, as a timestamp."""
    return _floor_to(ts, SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    s = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def date_start(day: Column | str) -> Column:
    """Midnight UTC starting a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference of two instants in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def format_utc(ts: Column | str) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' UTC text, whatever the session time zone; null stays null.

    A fraction of a second is added as six digits, if there is one.
    """
    ts = _col(ts)
    s = F.unix_seconds(ts)
    day = F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))
    second_of_day = F.pmod(s, F.lit(SECONDS_PER_DAY))
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros > 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(text, fraction))
