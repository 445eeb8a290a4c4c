"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import TaskCache, fold, mix, slices
from tidemark.sources.tables import read_table

BUCKETS = 1 << 16
ORDERS = (2, 3)
FOLDS, HELD_OUT = 4, 2
_LETTERS = TaskCache()


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashed n-grams of all texts, where each text's begin, and each text's number of letters.

    Everything but letters counts as a blank; n-grams of blanks alone, or across texts, are left out.
    """
    if not _LETTERS:
        _LETTERS["table"] = np.array([chr(c).isalpha() for c in range(0x110000)])
    parts = [" " + (t or "").lower() + " " for t in texts.to_pylist()]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    letter = _LETTERS["table"][codes]
    total = np.concatenate([[0], np.cumsum(letter)])
    codes = np.where(letter, codes, 32).astype(np.uint64)
    ids, starts = [], []
    for n in ORDERS:
        key = np.full(len(codes) - n + 1, n, np.uint64)
        for k in range(n):
            key = key * np.uint64(0x110000) + codes[k : k + len(key)]
        keep = total[n:] > total[: len(key)]
        keep[np.unique(np.concatenate([first[1:-1] - k for k in range(1, n)]))] = False
        ids.append((mix(key[keep]) % np.uint64(BUCKETS)).astype(np.int32))
        starts.append(np.concatenate([[0], np.cumsum(keep)])[np.minimum(first, len(key))])
    return ids, starts, total[first[1:]] - total[first[:-1]]


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their (buckets, languages) matrix of smoothed log probabilities.

    Tasks count n-grams per language; Spark sums the counts. Rows without text or language teach
    nothing. The result holds ``BUCKETS`` numbers per language, however large the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches):
            ids, starts, _ = _grams(part.column("text"))
            langs = np.array(part.column("lang").to_pylist(), object)
            for name in dict.fromkeys(langs):
                into = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                for grams, first in zip(ids, starts, strict=True):
                    mask = np.repeat(langs == name, np.diff(first))
                    into += np.bincount(grams[mask], minlength=BUCKETS)
        for name, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(seen), pa.string()), "bucket": pa.array(seen, pa.int64()), "n": counts[seen]}
            )

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts.lang.unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    np.add.at(table, (counts.bucket.to_numpy(np.int64), np.searchsorted(langs, counts.lang.to_numpy(str)) if langs else []), counts.n.to_numpy(float))
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior with equal priors) to every row.

    A null text, a text without letters, and any text under an empty model get ``und`` and 0.
    Equal scores go to the first language in alphabetical order.
    """
    langs, sent = model[0], docs.sparkSession.sparkContext.broadcast(model[1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.ascontiguousarray(sent.value.T)
        for part in slices(batches, text):
            ids, starts, letters = _grams(part.column(text))
            sums = np.zeros((part.num_rows, len(langs)))
            for k in range(len(langs)):
                for grams, first in zip(ids, starts, strict=True):
                    running = np.concatenate([[0.0], np.cumsum(table[k][grams], dtype=np.float64)])
                    sums[:, k] += running[first[1:]] - running[first[:-1]]
            known = (letters > 0) & bool(langs)
            best, sure = np.full(part.num_rows, "und", object), np.zeros(part.num_rows)
            if langs:
                top = sums.argmax(axis=1)
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                best[known] = np.array(langs, object)[top[known]]
                sure[known] = (1 / odds.sum(axis=1))[known]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best, pa.string()), pa.array(sure)], [*part.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema), "lang_pred string", "score double"])
    return kept.mapInArrow(score, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").withColumn("fold", fold("doc_id", FOLDS))
    model = train(docs.where(F.col("fold") != HELD_OUT))
    rows = docs.select("doc_id", (F.col("fold") == HELD_OUT).alias("held_out"), "text")
    return predict(rows, model).drop("text")
