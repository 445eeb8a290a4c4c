"""Writers keyed by load or batch id replace their own earlier output on replay."""

import os

from pyspark.sql import functions as F
from tidemark.sources.tables import write_in_order


def test_rows_written_in_order_are_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(40).selectExpr("id % 8 AS batch", "id").mapInArrow(count, "batch long, id long")
    write_in_order(rows, os.path.join(scratch, "files"), "batch")
    assert read.value == 40
    files = spark.read.parquet(os.path.join(scratch, "files")).groupBy(F.col("_metadata.file_modification_time").alias("time"), "_metadata.file_path")
    found = files.agg(F.min("batch"), F.max("batch"), F.count("*")).orderBy("time").collect()
    assert [tuple(r)[2:] for r in found] == [(k, k, 5) for k in range(8)]
