"""Key ranges: merging them, reading only those that matter, and erasing keys in place."""

import os
import random
import re

import pytest

from tidemark.operators import versioned as V
from tidemark.plans import versioned
from tidemark.sources.tables import read_table


def test_merged_ranges_hold_the_same_ids():
    random.seed(4)
    for _ in range(400):
        ranges = [(random.choice([None, *range(9)]), random.choice([None, *range(9)])) for _ in range(random.randrange(5))]
        merged = V.merge_ranges(ranges)
        for x in range(-1, 10):
            inside = [(lo is None or lo <= x) and (hi is None or x < hi) for lo, hi in ranges]
            assert any(inside) == (sum((lo is None or lo <= x) and (hi is None or x < hi) for lo, hi in merged) == 1)
        assert all(a[1] < b[0] for a, b in zip(merged, merged[1:]))


def test_no_range_gives_no_rows_and_an_open_one_gives_all(spark, small):
    assert versioned.multi_range_scan(spark, small, []).isEmpty()
    assert versioned.multi_range_scan(spark, small, [(5, 5), (None, None)]).count() == versioned.latest_snapshot(spark, small).count()


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.fixture
def stored(spark, odd, scratch):
    path = os.path.join(scratch, "table")
    versioned.write_key_ranges(spark, odd, n=12, path=path)
    return path


def entries(spark, rows):
    return spark.createDataFrame(rows, "e_user_id long, e_item_code string")


def test_erasing_rewrites_only_ranges_that_can_hold_a_key(spark, odd, stored):
    log = read_table(spark, odd, "auth_versions")
    one = log.where("user_id <> 900001").orderBy("user_id").first()
    gone = entries(spark, [(one.user_id, one.item_code), (one.user_id, one.item_code), (-5, None)])
    before = files(stored)
    V.erase_keys(stored, gone)
    after = files(stored)
    rewritten = {os.path.dirname(f) for f in before.keys() - after.keys()}
    assert rewritten == {os.path.join(stored, f"rangeId={k}") for k in V.ranges_of(stored, gone)} and len(rewritten) == 1
    left = spark.read.parquet(stored).drop("rangeId")
    want = log.where((log.user_id != one.user_id) | (log.item_code != one.item_code))
    assert left.count() == want.count() and want.select(left.columns).exceptAll(left).isEmpty()
    V.erase_keys(stored, entries(spark, []))
    assert files(stored) == after


def test_a_range_whose_keys_all_go_becomes_empty(spark, stored):
    users = spark.read.parquet(stored).where("rangeId = 2").selectExpr("user_id", "cast(null as string)").distinct()
    V.erase_keys(stored, users.toDF("e_user_id", "e_item_code"))
    assert spark.read.parquet(stored).where("rangeId = 2").isEmpty()
    assert not spark.read.parquet(stored).where("rangeId = 7").isEmpty()


def test_lookup_reads_only_ranges_that_can_hold_a_key(spark, odd, stored):
    found = versioned.key_lookup(spark, odd, ranged=stored)
    plain = versioned.key_lookup(spark, odd)
    assert found.count() == plain.count() and found.drop("ratio", "score").exceptAll(plain.drop("ratio", "score")).isEmpty()
    some = entries(spark, [(900001, "PHONE_OPERATOR")])
    wanted = V.ranges_of(stored, some)
    assert len(wanted) < 12
    plan = V.read_key_ranges(stored, some)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pruned = re.search(r"PartitionFilters: \[(.*)\]", plan)[1]
    assert "rangeId" in pruned and set(re.findall(r"(?<![#\w])[0-9]+", pruned)) == {str(k) for k in wanted}
