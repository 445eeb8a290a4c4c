"""Results are the same whatever the session time zone, since all buckets are UTC."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.times import format_utc, parse_utc_time
from tidemark.plans import changelog


def _epochs(df):
    cols = [F.unix_seconds(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture
def shanghai(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flagship_and_daily_totals(spark, small, shanghai):
    in_shanghai = _epochs(changelog.minute_indicators(shanghai, small)), _epochs(changelog.total_registrations(shanghai, small))
    shanghai.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = _epochs(changelog.minute_indicators(spark, small)), _epochs(changelog.total_registrations(spark, small))
    assert in_shanghai == in_utc


def test_utc_text_round_trip(shanghai):
    df = shanghai.createDataFrame([("2025-04-07 23:59:58",), ("2024-02-29 00:00:00",), (None,)], "t string")
    back = df.select(format_utc(parse_utc_time("t")).alias("u"), "t").collect()
    assert all(r.u == r.t for r in back)
