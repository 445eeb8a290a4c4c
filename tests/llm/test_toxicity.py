"""Memory that training for toxic documents takes in the driver."""

import tracemalloc

from pyspark.sql import functions as F

from tidemark.llm.toxicity import train


def test_training_takes_little_memory(spark):
    """600 made-up documents of 400 words; "blorp" stands for an insult."""
    word = F.concat(F.lit("w"), F.pmod(F.xxhash64("doc_id", "k"), F.lit(5000)))
    insult = (F.col("doc_id") % 2 == 1) & (F.col("k") % 40 == 0)
    words = spark.range(600).withColumnRenamed("id", "doc_id").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(400))))
    texts = words.groupBy("doc_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("k", F.when(insult, "blorp").otherwise(word).alias("w")))), lambda x: x.w), " ").alias("text"))
    docs = texts.localCheckpoint()
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    tracemalloc.start()
    try:
        model = train(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.features) and (model.weights[:-1] > 0).all()
    assert peak < 400 * 600 * 400, f"{peak / 600 / 400:.0f} bytes a word"
