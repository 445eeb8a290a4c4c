"""What a log says about earlier and later times: validity intervals and checks against snapshots.

Both need, for each change, the nearest other change of the same row. A single window per key would
give all changes of a busy key to one task. So windows cover one hour of a key, and what
an hour leaves open is filled from the key's other hours, of which there are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import hour_start
from tidemark.schemas import BOOTSTRAP_INSERT, DELETE

PLACE = ("ts", "partition", "offset")


def with_nearest(
    rows: DataFrame, key: str, value: str, name: str, order: Sequence[str] = PLACE, later: bool = False
) -> DataFrame:
    """Add column ``name``: ``value`` of the key's last row before each row that has one (or first after it).

    ``order`` starts with ``ts`` and tells the rows of a key apart; null if there is no such row.
    """
    sort = F.desc if later else F.asc
    before = (Window.unboundedPreceding, -1)
    timed = rows.withColumn("_hour", hour_start("ts"))
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = timed.groupBy(key, "_hour").agg((F.min_by if later else F.max_by)(F.col(value), place).alias("_end"))
    other_hours = Window.partitionBy(key).orderBy(sort("_hour")).rowsBetween(*before)
    carried = ends.select(key, "_hour", F.last("_end", ignorenulls=True).over(other_hours).alias("_carried"))
    same_hour = Window.partitionBy(key, "_hour").orderBy(*[sort(c) for c in order]).rowsBetween(*before)
    near = F.coalesce(F.last("_near", ignorenulls=True).over(same_hour), "_carried").alias(name)
    joined = timed.withColumn("_near", F.col(value)).join(carried, [key, "_hour"])
    return joined.select(*rows.columns, near)


def user_history(user_rows: DataFrame) -> DataFrame:
    """Which registration time, channel and source each user had, from when to when.

    Output: id, registerTime, channelId, source, validFrom, validTo (null while it holds). Neighbouring
    changes that leave the three values equal form one interval. A delete ends it, and so does
    any change to other values. Of changes in the same second the last in log order counts.
    """
    held = ("registerTime", "channelId", "source")
    exists = F.col("operation") != F.lit(DELETE)
    state = F.struct(exists.alias("exists"), *[F.when(exists, F.col(c)).alias(c) for c in held])
    changes = user_rows.groupBy("id", "ts").agg(F.max_by(state, F.struct("partition", "offset")).alias("state"))
    turns = with_nearest(changes, "id", "state", "before", ("ts",)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = with_nearest(turns.withColumn("start", F.col("ts")), "id", "start", "validTo", ("ts",), later=True)
    return spans.where("state.exists").select("id", *[f"state.{c}" for c in held], F.col("ts").alias("validFrom"), "validTo")


def bootstrap_audit(user_rows: DataFrame) -> DataFrame:
    """Compare each bootstrap row with the last logged change of its user before it.

    Output: partition, offset and id of the bootstrap row, ``status`` and ``differing``, the columns that
    disagree. ``missing`` means that the log has no such user at that point; ``different`` and ``equal``
    compare the values, where null equals null.
    """
    compared = ("registerTime", "channelId", "source", "modifiedTime")
    bootstrap = F.col("operation") == F.lit(BOOTSTRAP_INSERT)
    change = F.when(~bootstrap, F.struct("operation", *compared))
    found = with_nearest(user_rows.withColumn("change", change), "id", "change", "last").where(bootstrap)
    missing = F.col("last").isNull() | (F.col("last.operation") == F.lit(DELETE))
    disagree = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in compared]))
    differing = F.when(missing, F.array().cast("array<string>")).otherwise(disagree)
    status = F.when(missing, "missing").when(F.size(differing) > 0, "different").otherwise("equal")
    return found.select("partition", "offset", "id", status.alias("status"), differing.alias("differing"))
