"""Connected components of a large graph by label spreading and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import stage


def component_ids(edges: DataFrame) -> DataFrame:
    """Columns id and component_id (the smallest id reachable) for every end of ``edges`` (a, b).

    Every turn takes the smallest label among an id's neighbours, then the label's own label, so
    the number of turns grows with the logarithm of a component's width. Only sums per id are
    shuffled by id, so an id with very many edges loads no single task.
    """
    both = stage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).select(both.a.alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        own = labels.select("id", "label", F.col("label").alias("old"))
        spread = stage(own.union(near).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old")), "labels")
        jump = spread.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = stage(spread.join(jump, "label").select("id", F.least("label", "next").alias("label"), "old"), "labels")
        if labels.where("label <> old").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
        labels = labels.select("id", "label")
