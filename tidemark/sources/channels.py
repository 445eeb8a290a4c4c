"""The channel dimension: channel id to channel type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Largest dimension broadcast to every executor; above this the join shuffles both sides.
BROADCAST_ROW_LIMIT = 1_000_000


def channel_dimension(channel_dim: DataFrame) -> DataFrame:
    """(channelId, channelType) for joins.

    Every row with an id is kept as it is: repeated ids stay repeated because a join counts each
    matching dimension row, and the type keeps its case, blanks and nulls.
    """
    return channel_dim.where(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("channelId"), F.col("typename").alias("channelType")
    )


def read_channels(spark: SparkSession, tables_dir: str, table: str = "channel_dim") -> DataFrame:
    """Read and shape the channel dimension of a table folder."""
    return channel_dimension(read_table(spark, tables_dir, table))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its row count.

    The check reads at most ``max_rows + 1`` rows. A larger dimension is returned unmarked and
    the join falls back to a shuffle (or to AQE's runtime choice).
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
