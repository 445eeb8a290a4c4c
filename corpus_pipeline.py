"""Clean a document table for language-model training, stage by stage.

``run(spark, tables_dir)`` takes the table ``documents`` through ``STAGES``. Every stage is written
as Parquet to the folder in ``spark.checkpoint.dir`` and read again, so a lost executor costs a
reread. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import stage
from tidemark.llm.decontamination import remove_passages
from tidemark.llm.line_duplicates import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.toxicity import score, train, training_labels
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the model trained on the labelled ones finds toxic; texts stay as they are."""
    model = train(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score(docs, model).where("predicted = 0").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds; documents that keep no visible text go."""
    left = drop_repeated_lines(docs).where("n_removed = 0 OR text RLIKE '\\\\S'")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    gone = stage(near_duplicates(docs).where("NOT kept").select("doc_id"), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    clean = remove_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 2048 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed training sequences from the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
