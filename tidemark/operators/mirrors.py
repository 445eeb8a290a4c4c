"""Mirrors of source tables rebuilt from their change logs.

For each primary key, the change with the greatest (ts, partition, offset) decides: a delete
removes the key, anything else gives the row as that change wrote it (payloads carry whole
rows). ``max_by`` aggregates combine map-side, so a key rewritten every few seconds is reduced
per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import DELETE, VERIFIED_STATE


PLACE = ("ts", "partition", "offset")


def deciding_changes(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The last change of every key, deletes included: ``key``, ``columns``, operation, ts, partition, offset.

    This is what a mirror table stores. Deletes and places in the log are kept so that changes
    loaded later, but made earlier, neither bring a deleted row back nor replace a newer one.
    """
    carried = [c for c in columns if c != key]
    last = F.max_by(F.struct(*carried, "operation", *PLACE), F.struct(*PLACE)).alias("last")
    return rows.groupBy(key).agg(last).select(key, "last.*")


def visible_rows(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows that exist after ``deciding_changes``: ``key``, ``columns`` and ``ts`` of the change."""
    carried = [c for c in columns if c != key]
    return changes.where(F.col("operation") != F.lit(DELETE)).select(key, *carried, "ts")


def mirror(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Current content of a table from its typed change rows.

    ``rows`` needs ``key``, ``operation``, ``ts``, ``partition``, ``offset`` and ``columns``.
    Output: ``key``, ``columns`` and ``ts`` of the deciding change.
    """
    return visible_rows(deciding_changes(rows, key, columns), key, columns)


def merge_into(current: DataFrame, rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """New content of a mirror table holding ``current`` after more change rows, loaded in any order."""
    return deciding_changes(current.unionByName(rows.select(*current.columns)), key, columns)


def write_mirror(df: DataFrame, path: str) -> None:
    """Write a mirror's content as the table's new current version.

    Replacing the table is the upsert itself, so this overwrites ``path``; ``df`` must not be
    read from ``path`` (merge into a staged copy first, as ``merge_into`` callers do).
    """
    df.write.mode("overwrite").parquet(path)


def cdc_user_mirror(user_rows: DataFrame) -> DataFrame:
    """Current users: id, registerTime, channelId, source, modifiedTime, ts."""
    return mirror(user_rows, "id", ("registerTime", "channelId", "source", "modifiedTime"))


def cdc_auth_mirror(auth_rows: DataFrame) -> DataFrame:
    """Current verifications: id, userId, authItemCode, state, createTime, modifiedTime, ts."""
    return mirror(auth_rows, "id", ("userId", "authItemCode", "state", "createTime", "modifiedTime"))


def cdc_session_mirror(session_rows: DataFrame) -> DataFrame:
    """Current app sessions, one per user: userId, lastAccessTime, status, ts."""
    return mirror(session_rows, "userId", ("lastAccessTime", "status"))


def user_profiles(users: DataFrame, auths: DataFrame, sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per current user: registration, channel types, verified items and last app access.

    Takes the three mirrors and the channel dimension. Both lists are sorted by code point and empty if
    nothing belongs in them; each is bounded by the number of types or item codes.
    """
    def listed(column: str) -> Column:
        return F.array_sort(F.collect_set(column))

    none = F.array().cast("array<string>")
    types = channels.groupBy("channelId").agg(listed("channelType").alias("channelTypes"))
    items = auths.where(F.col("state") == F.lit(VERIFIED_STATE)).groupBy("userId").agg(listed("authItemCode").alias("verifiedItems"))
    access = sessions.select("userId", F.col("lastAccessTime").alias("lastAccess"))
    joined = users.withColumnRenamed("id", "userId").join(types, "channelId", "left").join(items, "userId", "left").join(access, "userId", "left")
    lists = [F.coalesce(c, none).alias(c) for c in ("channelTypes", "verifiedItems")]
    return joined.select("userId", "registerTime", "channelId", *lists, "lastAccess")
