"""Queries over the versioned verification table, its upserts, key lists and binary cells.

Where a query takes a version or key parameter and none is given, a default is derived from
the table itself with a one-row aggregate (midpoints of the version or user-id span), so the
query always runs over the whole table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import hash_columns as _hash_columns
from tidemark.operators import cells as C
from tidemark.operators import versioned as V
from tidemark.sources.channels import read_channels
from tidemark.sources.tables import new_run_dir, read_table
from tidemark.sources.version_log import read_log, rewrite_log, stamp_loads, start_log, write_load

# The load-test account and all users before it, two overlapping ranges and the newest users.
DEFAULT_RANGES = ((None, 900002), (100000010, 100000040), (100000030, 100000050), (110000000, None))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "auth_versions")


def version_span(log: DataFrame) -> tuple[int, int]:
    """Smallest and greatest version of a log."""
    row = log.agg(F.min("version").alias("lo"), F.max("version").alias("hi")).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def default_points(log: DataFrame) -> tuple[int, int, int]:
    """Versions at one quarter, half and three quarters of the log's version span."""
    lo, hi = version_span(log)
    span = hi - lo
    return lo + span // 4, lo + span // 2, lo + (3 * span) // 4


def busiest_version(log: DataFrame) -> int:
    """The version written most often (the smallest on ties)."""
    row = log.groupBy("version").count().orderBy(F.desc("count"), "version").first()
    return int(row["version"]) if row else 0


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest value per column for every key."""
    return V.latest_snapshot(_log(spark, tables_dir))


def keyed_upsert(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Store the table and every upsert batch in a write log, then resolve it.

    Each upsert batch is its own load, so delivering a batch again replaces it in the log.
    """
    path = log_path or os.path.join(new_run_dir(spark, "keyed_upsert"), "log")
    start_log(_log(spark, tables_dir), path)
    upserts = read_table(spark, tables_dir, "auth_upserts")
    write_load(upserts, path, "batch_id")
    return V.latest_snapshot(read_log(spark, path))


def stamped_upsert(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Save the upsert batches with versions of the log's own, so what is saved last wins; resolve it."""
    path = log_path or os.path.join(new_run_dir(spark, "stamped_upsert"), "log")
    start_log(_log(spark, tables_dir), path)
    stamp_loads(read_table(spark, tables_dir, "auth_upserts"), path)
    return V.latest_snapshot(read_log(spark, path))


def read_at_version(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Content written at exactly one version (default: the most written version)."""
    log = _log(spark, tables_dir)
    return V.read_at_version(log, busiest_version(log) if version is None else version)


def read_version_range(
    spark: SparkSession, tables_dir: str, min_version: int | None = None, max_version: int | None = None
) -> DataFrame:
    """Content over a half-open version range (default: the middle half of the version span)."""
    log = _log(spark, tables_dir)
    if min_version is None and max_version is None:
        min_version, _, max_version = default_points(log)
    return V.read_version_range(log, min_version, max_version)


def as_of_snapshot(spark: SparkSession, tables_dir: str, t: int | None = None) -> DataFrame:
    """Content as of a version (default: the middle of the version span)."""
    log = _log(spark, tables_dir)
    return V.as_of_snapshot(log, default_points(log)[1] if t is None else t)


def snapshot_diff(spark: SparkSession, tables_dir: str, t1: int | None = None, t2: int | None = None) -> DataFrame:
    """Keys and columns that changed between two versions (default: quarter and three quarters of the span)."""
    log = _log(spark, tables_dir)
    if t1 is None or t2 is None:
        q1, _, q3 = default_points(log)
        t1, t2 = (q1 if t1 is None else t1), (q3 if t2 is None else t2)
    return V.snapshot_diff(log, t1, t2)


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past state of every key."""
    return V.version_history(_log(spark, tables_dir))


def last_versions(
    spark: SparkSession, tables_dir: str, n: int = 1, rewrite_to: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The newest n versions of every cell; with ``rewrite_to``, also store them as a retained log."""
    kept = V.last_versions(_log(spark, tables_dir), n)
    if rewrite_to is None:
        return kept
    rewrite_log(kept, rewrite_to, mode=mode)
    return read_log(spark, rewrite_to)


def key_lookup(
    spark: SparkSession, tables_dir: str, list_name: str = "watchlist", ranged: str | None = None
) -> DataFrame:
    """Current rows of the keys on a key list.

    With ``ranged``, a table that ``write_key_ranges`` stored, only the key ranges that can hold a
    listed key are read.
    """
    entries = V.list_entries(read_table(spark, tables_dir, "key_lists"), list_name)
    log = _log(spark, tables_dir) if ranged is None else V.read_key_ranges(ranged, entries)
    return V.latest_snapshot(V.named_writes(log, entries))


def key_set_difference(
    spark: SparkSession, tables_dir: str, include: str = "watchlist", exclude: str = "optout"
) -> DataFrame:
    """Current rows of keys on one list and not on another."""
    lists = read_table(spark, tables_dir, "key_lists")
    named = V.named_writes(_log(spark, tables_dir), V.list_entries(lists, include))
    return V.latest_snapshot(V.named_writes(named, V.list_entries(lists, exclude), "left_anti"))


def key_range_scan(
    spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None, prefix: str | None = None
) -> DataFrame:
    """Current rows in a user-id range with an optional item-code prefix.

    The low bound is inclusive, the high one exclusive; an absent bound or prefix limits nothing.
    """
    return V.key_range_scan(_log(spark, tables_dir), lo, hi, prefix)


def multi_range_scan(
    spark: SparkSession, tables_dir: str, ranges: Sequence[tuple[int | None, int | None]] = DEFAULT_RANGES
) -> DataFrame:
    """Current rows whose user ids lie in any of several ranges, in one read.

    Low bounds are inclusive, high ones exclusive, and None limits nothing. Ranges may overlap.
    """
    return V.multi_range_scan(_log(spark, tables_dir), ranges)


def value_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows matching the default value predicate."""
    return V.value_filter(latest_snapshot(spark, tables_dir))


def hash_columns(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("item_code", "detail")) -> DataFrame:
    """The table with chosen text columns replaced by their MD5 digests."""
    return _hash_columns(_log(spark, tables_dir), columns)


def write_key_ranges(spark: SparkSession, tables_dir: str, n: int = 5, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the table in n sorted key ranges and return what was written, with rangeId."""
    out = path or os.path.join(new_run_dir(spark, "write_key_ranges"), "table")
    V.write_key_ranges(_log(spark, tables_dir), out, n, mode)
    return spark.read.parquet(out)


def erase_keys_job(
    spark: SparkSession, tables_dir: str, list_name: str = "optout", path: str | None = None, n: int = 16
) -> DataFrame:
    """Erase all versions of the keys on a list from a table stored in key ranges; return what is left.

    ``path`` is a table that ``write_key_ranges`` stored. Without it, the verification table is stored in a fresh
    folder in ``n`` ranges first. Only ranges that can hold a listed key are rewritten.
    """
    if path is None:
        path = os.path.join(new_run_dir(spark, "erase_keys_job"), "table")
        V.write_key_ranges(_log(spark, tables_dir), path, n)
    V.erase_keys(path, V.list_entries(read_table(spark, tables_dir, "key_lists"), list_name))
    return spark.read.parquet(path).drop("rangeId")


# ---------------------------------------------------------------------------------------------
# Binary cells


def rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One encoded cell per written column of each write."""
    return C.rows_to_cells(_log(spark, tables_dir))


def export_binary_table(
    spark: SparkSession, tables_dir: str, rejects: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The table as binary keyed cells; writes with a null key part are set aside in ``rejects``."""
    log = _log(spark, tables_dir)
    path = rejects or os.path.join(new_run_dir(spark, "export_binary_table"), "rejects")
    C.export_rejects(log).write.mode(mode).parquet(path)
    return C.export_binary_table(log)


def cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the table pivoted back to typed rows, one per write."""
    log = _log(spark, tables_dir)
    types = dict(C.encodable_columns(log))
    return C.cells_to_rows(C.rows_to_cells(log), types)


def import_binary_table(
    spark: SparkSession, tables_dir: str, rejects: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Typed rows of the indicator store's cell dump; cells that do not fit are set aside with a reason."""
    cells = read_table(spark, tables_dir, "indicator_cells")
    path = rejects or os.path.join(new_run_dir(spark, "import_binary_table"), "rejects")
    C.import_rejects(cells).write.mode(mode).parquet(path)
    return C.import_binary_table(cells)


def latest_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest user per stored indicator key."""
    return C.latest_from_cells(C.import_binary_table(read_table(spark, tables_dir, "indicator_cells")))


def store_minute_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute metrics from the older indicator store's newest cells."""
    return C.store_minute_rollup(latest_from_cells(spark, tables_dir), read_channels(spark, tables_dir))
