"""A small hand-built version log: newest value per column, exact versions, ranges, history."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import versioned as V

KEYS, VALUES = ("key",), ("x", "y")
ROWS = [
    ("a", 100, 1, "p"),
    ("a", 200, 2, None),
    ("a", 300, None, "q"),
    ("b", 100, 5, "r"),
    ("b", 200, 5, "r"),
    ("c", 100, 7, "s"),
    ("c", 200, -7, ""),
    ("d", 100, 9, None),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(k, v, i, x, y) for i, (k, v, x, y) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "key string, version long, write_seq long, x int, y string")


def rows(df):
    return sorted((tuple(r) for r in df.select("key", "x", "y").collect()), key=repr)


def test_latest(log):
    got = rows(V.resolve_latest(log, KEYS, VALUES))
    assert got == sorted([("a", 2, "q"), ("b", 5, "r"), ("c", -7, None), ("d", 9, None)], key=repr)


def test_exact_version(log):
    got = rows(V.resolve_latest(log.where(F.col("version") == 200), KEYS, VALUES))
    assert got == sorted([("a", 2, None), ("b", 5, "r"), ("c", -7, None)], key=repr)


def test_version_range(log):
    cut = (F.col("version") >= 0) & (F.col("version") < 300)
    got = rows(V.resolve_latest(log.where(cut), KEYS, VALUES))
    assert got == sorted([("a", 2, "p"), ("b", 5, "r"), ("c", -7, None), ("d", 9, None)], key=repr)


def test_history(log):
    got = rows(V.version_history(log, KEYS, VALUES))
    want = [("a", 1, "p"), ("a", 2, None), ("a", None, "q"), ("b", 5, "r"), ("c", 7, "s"), ("c", -7, ""), ("d", 9, None)]
    assert got == sorted(want, key=repr)


def test_newest_version_per_cell_then_history(log):
    kept = V.last_versions(log, 1, KEYS, VALUES).drop("version")
    got = rows(kept.distinct())
    want = [("a", 2, None), ("a", None, "q"), ("b", 5, "r"), ("c", -7, ""), ("d", 9, None)]
    assert got == sorted(want, key=repr)


def test_value_filter_sees_only_current_values(log):
    latest = V.resolve_latest(log, KEYS, VALUES)
    assert V.value_filter(latest, F.col("x") == 1).count() == 0


def test_upsert_is_idempotent_and_order_free(spark, log):
    batch = spark.createDataFrame(
        [("a", 150, 100, 9, None), ("b", 300, 101, 6, None), ("e", 50, 102, 1, "z")], log.schema
    )
    once = rows(V.resolve_latest(log.unionByName(batch), KEYS, VALUES))
    twice = rows(V.resolve_latest(log.unionByName(batch).unionByName(batch), KEYS, VALUES))
    reordered = rows(V.resolve_latest(batch.unionByName(log), KEYS, VALUES))
    assert once == twice == reordered
    assert ("a", 2, "q") in once  # an older version does not override a newer write
    assert ("b", 6, "r") in once  # a null leaves the older value in place
    assert ("e", 1, "z") in once


def test_range_needs_both_bounds(log):
    with pytest.raises(ValueError):
        V.read_version_range(log, 0, None)
