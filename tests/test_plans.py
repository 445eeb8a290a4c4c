"""Physical plans keep the properties the jobs rely on at scale."""

from tidemark.operators import versioned as V
from tidemark.plans import changelog
from tidemark.sources.tables import read_table


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_flagship_parses_once_without_python(spark, small):
    p = plan(changelog.minute_indicators(spark, small))
    assert p.count("from_json") == 2  # envelope once, payload once
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in p
    assert "BroadcastHashJoin" in p  # the checked-size channel dimension is broadcast


def test_cohort_grouping_combines_map_side(spark, small):
    p = plan(changelog.user_indicators(spark, small))
    assert "partial_min" in p  # first events per (user, day, type) reduced before the shuffle


def test_key_predicates_reach_the_scan(spark, small):
    log = read_table(spark, small, "auth_versions")
    p = plan(V.key_range_scan(log, 100, 200, "BANK"))
    pushed = p[p.index("PushedFilters"):].split("]")[0]
    for predicate in ("GreaterThanOrEqual(user_id,100)", "LessThan(user_id,200)", "StringStartsWith(item_code,BANK)"):
        assert predicate in pushed


def test_version_cut_reaches_the_scan(spark, small):
    log = read_table(spark, small, "auth_versions")
    assert "LessThanOrEqual(version,5)" in plan(V.as_of_snapshot(log, 5))


def test_top_versions_are_limited_before_the_shuffle(spark, small):
    p = plan(V.last_versions(read_table(spark, small, "auth_versions"), 2))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_snapshot_diff_is_one_aggregation(spark, small):
    p = plan(V.snapshot_diff(read_table(spark, small, "auth_versions"), 1, 2))
    assert p.count("Exchange hashpartitioning") == 1


def test_key_list_joins_are_equi_joins(spark, small):
    from tidemark.plans import versioned

    for df in (versioned.key_lookup(spark, small), versioned.key_set_difference(spark, small)):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
