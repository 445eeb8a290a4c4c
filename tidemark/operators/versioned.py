"""Keyed, versioned tables stored as a write log.

A table is a log of writes: key columns, a ``version`` (epoch milliseconds), a ``write_seq``
(later writes are larger) and value columns, where null means "not written in this write".
Reads resolve the log per key; each value column takes its value from the newest write, by
(version, write_seq), in which it is not null. After that pick an empty string or empty binary
reads as null.

Resolution is one ``groupBy(key)`` with a ``max_by`` per column whose ordering is masked to
null where the column is null, so Spark's partial aggregation shrinks a hot key map-side before
the shuffle. Version filters (exact version, ranges, as-of) are plain comparisons applied to
the log first, so they reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import AUTH_KEY, AUTH_VALUE_COLUMNS, VERSION, WRITE_SEQ
from tidemark.sources.tables import replace_partitions

BOUNDS = "_bounds"


def _newest(c: str, ordering: Column) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering))


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Empty strings and empty binaries of the given columns become null."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = {}
    for c in columns:
        if isinstance(types[c], T.StringType):
            out[c] = F.when(F.col(c) != F.lit(""), F.col(c))
        elif isinstance(types[c], T.BinaryType):
            out[c] = F.when(F.octet_length(F.col(c)) > 0, F.col(c))
    return df.withColumns(out) if out else df


def resolve_latest(
    log: DataFrame,
    keys: Sequence[str] = AUTH_KEY,
    values: Sequence[str] = AUTH_VALUE_COLUMNS,
) -> DataFrame:
    """One row per key with the newest written value of each column; empties read as null."""
    order = F.struct(VERSION, WRITE_SEQ)
    resolved = log.groupBy(*keys).agg(*[_newest(c, order).alias(c) for c in values])
    return blank_to_null(resolved, values).select(*keys, *values)


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Current content of a versioned table."""
    return resolve_latest(log)


def keyed_upsert(table_log: DataFrame, writes: DataFrame) -> DataFrame:
    """Current content after applying keyed writes to a table.

    A null in a write leaves the older value, and a write with an older version than an existing
    one does not override it. Applying a batch twice, or batches in any order, gives the same
    result, because resolution only depends on the set of writes.
    """
    columns = table_log.columns
    return resolve_latest(table_log.unionByName(writes.select(*columns)))


def read_at_version(log: DataFrame, version: int) -> DataFrame:
    """Content as written at exactly one version (not an as-of read)."""
    return resolve_latest(log.where(F.col(VERSION) == F.lit(version)))


def read_version_range(log: DataFrame, min_version: int | None, max_version: int | None) -> DataFrame:
    """Content resolved over writes with min_version <= version < max_version; both required."""
    if min_version is None or max_version is None:
        raise ValueError("a version range needs both a minimum and a maximum")
    cut = (F.col(VERSION) >= F.lit(min_version)) & (F.col(VERSION) < F.lit(max_version))
    return resolve_latest(log.where(cut))


def as_of_snapshot(log: DataFrame, t: int) -> DataFrame:
    """Content as of version ``t``: newest value per column among writes at or before it."""
    return resolve_latest(log.where(F.col(VERSION) <= F.lit(t)))


def per_version(log: DataFrame, keys: Sequence[str] = AUTH_KEY, values: Sequence[str] = AUTH_VALUE_COLUMNS) -> DataFrame:
    """One row per (key, version): each column from the greatest write_seq at that version where it is set."""
    return log.groupBy(*keys, VERSION).agg(*[_newest(c, F.col(WRITE_SEQ)).alias(c) for c in values])


def version_history(
    log: DataFrame, keys: Sequence[str] = AUTH_KEY, values: Sequence[str] = AUTH_VALUE_COLUMNS
) -> DataFrame:
    """All past states: one row per key and version, no fill from other versions, equal rows merged."""
    return per_version(log, keys, values).drop(VERSION).distinct().select(*keys, *values)


def last_versions(
    log: DataFrame, n: int = 1, keys: Sequence[str] = AUTH_KEY, values: Sequence[str] = AUTH_VALUE_COLUMNS
) -> DataFrame:
    """Keep each cell's ``n`` newest versions; one row per (key, version) that keeps a cell.

    Cells are ranked with ``row_number() <= n``, which Spark plans as a partial group limit
    before the shuffle, so a key with millions of versions sends at most ``n`` per task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    per = per_version(log, keys, values)
    names = F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in values])
    cells = per.select(*keys, VERSION, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("qualifier"))
    rank = F.row_number().over(Window.partitionBy(*keys, "qualifier").orderBy(F.desc(VERSION)))
    kept = (
        cells.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .groupBy(*keys, VERSION)
        .agg(F.collect_set("qualifier").alias("kept"))
    )
    return per.join(kept, [*keys, VERSION], "inner").select(
        *keys,
        VERSION,
        *[F.when(F.array_contains(F.col("kept"), F.lit(c)), F.col(c)).alias(c) for c in values],
    )


def list_entries(key_lists: DataFrame, name: str) -> DataFrame:
    """Distinct entries (e_user_id, e_item_code) of one key list; a null item code names every key of the user."""
    return (
        key_lists.where(F.col("list_name") == F.lit(name))
        .select(F.col("user_id").alias("e_user_id"), F.col("item_code").alias("e_item_code"))
        .distinct()
    )


def named_writes(log: DataFrame, entries: DataFrame, how: str = "left_semi") -> DataFrame:
    """Writes of the keys that entries name, or with ``left_anti`` those of all other keys.

    Naming a key commutes with resolving it, so lookups filter the log before they aggregate it.
    """
    named = (log["user_id"] == entries["e_user_id"]) & (
        entries["e_item_code"].isNull() | (log["item_code"] == entries["e_item_code"])
    )
    return log.join(entries, named, how)


def key_range_filter(lo: int | None = None, hi: int | None = None, prefix: str | None = None) -> Column:
    """lo <= user_id < hi (either bound optional) and item_code starting with prefix, case-sensitive."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("user_id") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("user_id") < F.lit(hi))
    if prefix is not None:
        cond = cond & F.col("item_code").startswith(F.lit(prefix))
    return cond


def key_range_scan(log: DataFrame, lo: int | None = None, hi: int | None = None, prefix: str | None = None) -> DataFrame:
    """Current rows of keys in a user-id range, optionally with an item-code prefix.

    Key predicates commute with per-key resolution, so they are applied to the log and reach the
    Parquet scan as pushed filters.
    """
    return resolve_latest(log.where(key_range_filter(lo, hi, prefix)))


def merge_ranges(ranges: Sequence[tuple[int | None, int | None]]) -> list[tuple[int | None, int | None]]:
    """The same ids as disjoint, ascending ranges (low inclusive, high exclusive, None unbounded)."""
    merged: list[tuple[int | None, int | None]] = []
    filled = [(lo, hi) for lo, hi in ranges if lo is None or hi is None or lo < hi]
    for lo, hi in sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0)):
        if merged and (merged[-1][1] is None or lo is None or lo <= merged[-1][1]):
            last = merged.pop()
            merged.append((last[0], None if hi is None or last[1] is None else max(hi, last[1])))
        else:
            merged.append((lo, hi))
    return merged


def multi_range_scan(log: DataFrame, ranges: Sequence[tuple[int | None, int | None]]) -> DataFrame:
    """Current rows of keys whose user id lies in at least one range.

    The merged ranges form one predicate on the log, which reaches the Parquet scan as a pushed filter.
    """
    within = F.lit(False)
    for lo, hi in merge_ranges(ranges):
        within = within | key_range_filter(lo, hi)
    return resolve_latest(log.where(within))


def default_value_predicate() -> Column:
    """state = '30' AND (channel_id IN (1, 3, 5) OR detail ends with 'café') AND NOT item_code starts with 'BANK'."""
    return (
        (F.col("state") == F.lit("30"))
        & (F.col("channel_id").isin(1, 3, 5) | F.col("detail").endswith(F.lit("café")))
        & ~F.col("item_code").startswith(F.lit("BANK"))
    )


def value_filter(latest: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Current rows whose resolved values satisfy a predicate; null comparisons drop the row.

    The predicate runs after resolution so an older value never matches.
    """
    pred = default_value_predicate() if predicate is None else predicate
    return latest.where(F.coalesce(pred, F.lit(False)))


def snapshot_diff(log: DataFrame, t1: int, t2: int) -> DataFrame:
    """Keys whose resolved values differ between versions t1 and t2, with the changed columns.

    Both snapshots come from one aggregation over writes at or before t2. Null equals null, NaN
    equals NaN and -0.0 equals 0.0 (Spark's null-safe equality); text and binary compare exactly.
    """
    if t1 >= t2:
        raise ValueError("t1 must be before t2")
    order = F.struct(VERSION, WRITE_SEQ)
    early = F.col(VERSION) <= F.lit(t1)
    aggs = []
    for c in AUTH_VALUE_COLUMNS:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull() & early, order)).alias(f"{c}__1"))
        aggs.append(_newest(c, order).alias(f"{c}__2"))
    both = log.where(F.col(VERSION) <= F.lit(t2)).groupBy(*AUTH_KEY).agg(*aggs)
    both = blank_to_null(both, [f"{c}__{i}" for c in AUTH_VALUE_COLUMNS for i in (1, 2)])
    changed = F.filter(
        F.array(*[F.when(~F.col(f"{c}__1").eqNullSafe(F.col(f"{c}__2")), F.lit(c)) for c in AUTH_VALUE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return both.select(*AUTH_KEY, changed.alias("changed")).where(F.size("changed") > 0)


def key_ranges(log: DataFrame, n: int = 5, keys: Sequence[str] = AUTH_KEY) -> DataFrame:
    """Every row plus ``rangeId``: n contiguous key ranges, ascending with the key.

    ``repartitionByRange`` samples the keys to place the split points. Each range is dealt to several
    neighbouring partitions, so the number of tasks doesn't depend on n. All rows of a key share a range.
    """
    if n < 4:
        raise ValueError("use at least 4 key ranges")
    parts = max(1, int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n)
    return log.repartitionByRange(n * parts, *keys).withColumn("rangeId", (F.spark_partition_id() / parts).cast("int"))


def write_key_ranges(log: DataFrame, path: str, n: int = 5, mode: str = "errorifexists", keys: Sequence[str] = AUTH_KEY) -> None:
    """Write a keyed table as sorted outputs per key range (folder ``rangeId=i``), with the bounds of each range."""
    ranged = key_ranges(log, n, keys).sortWithinPartitions("rangeId", *keys)
    ranged.write.mode(mode).partitionBy("rangeId").parquet(path)
    key = F.struct(*keys)
    stored = log.sparkSession.read.parquet(path)
    bounds = stored.groupBy("rangeId").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    # Folders with a leading underscore are no part of the table.
    bounds.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, BOUNDS))


def ranges_of(path: str, entries: DataFrame) -> list[int]:
    """Key ranges of a stored table that can hold a key that the entries name, by the ranges' bounds."""
    bounds = entries.sparkSession.read.parquet(os.path.join(path, BOUNDS))
    user, item = F.col("e_user_id"), F.col("e_item_code")
    key = F.struct(user.alias("user_id"), item.alias("item_code"))
    held = user.between(F.col("low.user_id"), F.col("high.user_id")) & (item.isNull() | key.between(F.col("low"), F.col("high")))
    # One row of bounds per range, and each entry lies in one range or in a few that share a user.
    found = entries.join(F.broadcast(bounds), held).select("rangeId").distinct()
    return sorted(r.rangeId for r in found.collect())


def read_key_ranges(path: str, entries: DataFrame) -> DataFrame:
    """The writes of a stored table's key ranges that can hold a named key; other ranges aren't read."""
    stored = entries.sparkSession.read.parquet(path)
    return stored.where(F.col("rangeId").isin(ranges_of(path, entries)))


def erase_keys(path: str, entries: DataFrame) -> None:
    """Remove every version of the named keys from a table stored in key ranges.

    Ranges that can hold a named key are written anew, all others stay as they are stored. A second run
    changes nothing. The bounds stay too, as the keys that are left lie within them.
    """
    held = read_key_ranges(path, entries)
    replace_partitions(named_writes(held, entries, "left_anti"), path, "rangeId", held, AUTH_KEY)
