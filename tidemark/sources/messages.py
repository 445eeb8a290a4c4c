"""The change-message log: batch reads, stream reads and message-level cleanup.

In production the log is a Kafka topic (``readStream.format('kafka')``); for replay and backfill
it is a folder of Parquet files with the same seven columns. Both give the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import MESSAGE_SCHEMA
from tidemark.sources.tables import read_table

MESSAGE_ID = ("topic", "partition", "offset")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame over at least ``min_partitions`` tasks if it has fewer.

    JSON parsing is the costly step and runs per scan task; a log stored as a few large row
    groups would otherwise be parsed by a few cores. A log of many files already has enough
    splits and is left alone, so at cluster scale this adds no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(target)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_messages(spark: SparkSession, tables_dir: str, table: str = "change_messages") -> DataFrame:
    """Read the message log table of a table folder as a batch DataFrame, spread over the cores."""
    df = read_table(spark, tables_dir, table).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA])
    return spread(df)


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the change topic as a stream.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers`` and ``subscribe``) this is a
    Kafka subscription; offsets are tracked by the query checkpoint, and ``minPartitions``
    splits topic partitions over all cores. Otherwise ``path`` is a folder of Parquet files
    with the message schema, read in file order, optionally up to a number or a size of files per trigger;
    ``file_glob`` picks files inside the folder, and each micro-batch is spread over the cores.
    """
    if kafka_options is not None:
        cores = str(spark.sparkContext.defaultParallelism)
        reader = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .option("minPartitions", cores)
        )
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA])
    if path is None:
        raise ValueError("give a message folder or Kafka options")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return spread(reader.parquet(path))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded from UTF-8 bytes to text; metadata unchanged."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset).

    Copies landed again after a consumer restart share their identity and are identical, so
    any one is kept. The dedup is an aggregate, so copies combine map-side before the shuffle.
    """
    return messages.dropDuplicates(list(MESSAGE_ID))
