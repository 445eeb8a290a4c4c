"""Locating the Parquet tables a job reads, and the shared folder it writes to."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). Jobs
    never fall back to a machine-local folder: on a cluster every executor must see it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "tidemark", job, uuid.uuid4().hex)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder that all executors share, and read it back.

    It cuts the lineage: what reads it more than once, or after a lost executor, costs a reread.
    """
    path = os.path.join(new_run_dir(df.sparkSession, job), "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, column: str, held: DataFrame, order: Sequence[str] = ()) -> None:
    """Replace whole partitions of the table at ``path`` by ``rows``, which may be read from that table.

    ``held`` names in ``column`` the partitions to replace; one that gets no row becomes empty. All other
    partitions stay as they are stored, unless ``rows`` has rows for them. Running it again after a
    failure gives the same table. Files are sorted by ``order``.
    """
    staged = stage(rows, "replaced-partitions")
    emptied = held.select(column).distinct().join(staged.select(column).distinct(), column, "left_anti").collect()
    (
        staged.sortWithinPartitions(column, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    for row in emptied:
        staged.drop(column).limit(0).write.mode("overwrite").parquet(os.path.join(path, f"{column}={row[0]}"))


def write_in_order(df: DataFrame, path: str, column: str) -> None:
    """Store ``df`` as one file per value of ``column``, a whole number, with file times in increasing order.

    A file stream with one file per trigger then replays each value as a micro-batch of its own. A value's rows
    should be few enough for one micro-batch. All files are written by one job and get their times afterwards,
    so the file system must keep times that are set, as HDFS and local ones do.
    """
    spark = df.sparkSession
    df.repartition(column).write.partitionBy(column).parquet(path)
    files = spark.read.schema(df.schema).parquet(path).select(column, "_metadata.file_path").distinct().orderBy(column).collect()
    java, conf, now = spark.sparkContext._jvm.java, spark.sparkContext._jsc.hadoopConfiguration(), int(time.time() * 1000)
    for k, row in enumerate(files):
        file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(java.net.URI(row.file_path))
        file.getFileSystem(conf).setTimes(file, now + k, -1)
