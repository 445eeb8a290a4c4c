"""Bigram language model by deleted interpolation, with counts of the whole corpus.

Documents are dealt into chunks and n-grams into shards, both by hash and as many as the corpus
needs. Every chunk sends each shard its distinct n-grams as one packed array; the shard adds up
the counts and answers each chunk; the chunk then scores its documents. So the count tables are
joined in blocks, and no task ever holds the model as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import BASE, Words, fold, mix, slices, stage
from tidemark.sources.tables import read_table

CHUNK_BYTES = 128 << 10  # of the smallest corpora; a chunk of 512 MB holds 8 MB
FREQUENCIES = 16  # context-frequency buckets, by powers of two
PART_BYTES = 1 << 20  # of text hashed at once, which takes many times as much
GRID = 10  # histogram cells per power of ten
FOLDS, HELD_OUT = 10, 0
END = np.uint64(0x9E6C63D0876A9A35)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every text's words and end, of their bigrams, the word before each, and where texts begin."""
    words = Words(texts)
    first = words.first + np.arange(len(words.first))
    unigrams = np.full(first[-1], END, np.uint64)
    inside = np.ones(len(unigrams), bool)
    inside[first[1:] - 1] = False
    unigrams[inside] = words.hashes()
    before = np.concatenate([[END], unigrams[:-1]]) if len(unigrams) else unigrams
    return unigrams, mix(before * np.uint64(BASE) + unigrams), before, first


def _sliced_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_tokens`` of a whole chunk, made from a few MB of text at a time: hashing takes many times a text's size."""
    parts = [_tokens(p.column("text")) for p in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), size=PART_BYTES)] or [_tokens(texts)]
    begin = np.cumsum([0, *(len(p[0]) for p in parts)])
    first = np.concatenate([[0], *(p[3][1:] + b for p, b in zip(parts, begin[:-1], strict=True))])
    return *(np.concatenate([p[k] for p in parts]) for k in range(3)), first


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well if values are small."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def blocks(size: int) -> tuple[int, int]:
    """How many chunks and shards a corpus of ``size`` bytes is dealt into.

    Every chunk sends an array to every shard. Both numbers therefore grow with the root of the size, so
    the arrays grow no faster than the corpus.
    """
    chunks = int((size / CHUNK_BYTES) ** 0.5) + 1
    return chunks, chunks // 2 + 1


def _gather_counts(docs: DataFrame, shards: int) -> DataFrame:
    """Counts of the training rows for the n-grams of every chunk: (chunk, n, shard, counts, types, total).

    ``counts`` follow the sorted n-grams of the chunk in that shard. A row without chunk sums up the shard.
    """
    edges = np.arange(1, shards, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // shards)

    def send(texts: pa.Table) -> pa.Table:
        unigrams, bigrams, _, first = _sliced_tokens(_column(texts, "text"))
        learn = np.repeat(_column(texts, "learn").to_numpy(zero_copy_only=False), np.diff(first))
        chunk, out = texts.column("chunk")[0].as_py(), []
        for n, grams in ((1, unigrams), (2, bigrams)):
            keys, at = np.unique(grams, return_inverse=True)
            counts = np.bincount(at, learn, minlength=len(keys)).astype(np.uint32)
            cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
            for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if a < b:
                    out.append((chunk, n, shard, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b])))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), sent_types, strict=True)], sent_names)

    def add(group: pa.Table) -> pa.Table:
        rows = group.to_pydict()
        keys = [np.cumsum(_values(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(at, np.concatenate([_values(c, np.uint32) for c in rows["counts"]]), minlength=len(known)).astype(np.int64)
        places = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
        n, shard = rows["n"][0], rows["shard"][0]
        out = [(None, n, shard, None, int((counts > 0).sum()), int(counts.sum()))]
        out += [(chunk, n, shard, _planes(counts[place]), None, None) for chunk, place in zip(rows["chunk"], places, strict=True)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), back_types, strict=True)], back_names)

    sent_types, sent_names = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()], ["chunk", "n", "shard", "keys", "counts"]
    back_types, back_names = [*sent_types[:4], pa.int64(), pa.int64()], ["chunk", "n", "shard", "counts", "types", "total"]
    rows = docs.select("chunk", "learn", "text").groupBy("chunk").applyInArrow(send, "chunk bigint, n int, shard int, keys binary, counts binary")
    return rows.groupBy("n", "shard").applyInArrow(add, "chunk bigint, n int, shard int, counts binary, types bigint, total bigint")


def _chunk_counts(texts: pa.Array, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """Per token of a chunk: its count, its bigram's and its context's; and where texts begin."""
    unigrams, bigrams, before, first = _sliced_tokens(texts)
    found = []
    rows = sorted(zip(answers.column("n").to_pylist(), answers.column("shard").to_pylist(), answers.column("counts").to_pylist(), strict=True))
    for n, grams in ((1, unigrams), (2, bigrams)):
        known, at = np.unique(grams, return_inverse=True)
        counts = np.concatenate([_values(c, np.int64) for m, _, c in rows if m == n])
        found.append(counts[at])
        if n == 1:
            context = counts[np.searchsorted(known, before)]
    return found[0], found[1], context, first


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(float))[1], FREQUENCIES - 1)


def _learn_weights(cells: list, types: int) -> np.ndarray:
    """Mixture weights (bigram, unigram, uniform) per context frequency, by expectation-maximisation."""
    weights = np.tile([0.4, 0.5, 0.1], (FREQUENCIES, 1))
    weights[0] = [0, 0.9, 0.1]
    if not cells:
        return weights
    bucket, two, one, n = (np.array([c[k] for c in cells], float) for k in range(4))
    ratio = np.stack([np.where(two > -900, 10 ** (two / GRID), 0), np.where(one > -900, 10 ** (one / GRID), 0), np.ones(len(n))], axis=1)
    bucket = bucket.astype(int)
    for _ in range(60):
        share = weights[bucket] * ratio
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], minlength=FREQUENCIES) for k in range(3)], axis=1) + [0.001, 0.01, 0.01]
        sums[0, 0] = 0
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under an add-0.1 unigram model.

    ``docs`` has doc_id, text and learn (whether the row's text is counted). A text's tokens are its
    words, A-Z lower-cased, and an end; a null text is its end alone. Columns: doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score, score.

    Mixture weights are learned on all counted texts, with each token's own occurrence deleted from
    all counts, so that it counts as held out.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks, shards = blocks(size)
    rows = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    answers = stage(_gather_counts(rows, shards), "n-gram-counts")
    totals = answers.where("chunk IS NULL AND n = 1").agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    types, total = map(int, totals)
    answers = answers.where("chunk IS NOT NULL").select("chunk", "n", "shard", "counts")

    def survey(texts: pa.Table, counts: pa.Table) -> pa.Table:
        part = texts.combine_chunks()
        own, pair, context, first = _chunk_counts(_column(part, "text"), counts)
        learn = np.repeat(_column(part, "learn").to_numpy(zero_copy_only=False), np.diff(first))
        own, pair, context = (c[learn].astype(float) - 1 for c in (own, pair, context))
        with np.errstate(divide="ignore", invalid="ignore"):
            two = np.where((pair > 0) & (context > 0), np.round(GRID * np.log10(pair / context * (types + 1))), -999)
            one = np.where(own > 0, np.round(GRID * np.log10(own / max(1, total - 1) * (types + 1))), -999)
        # One number per cell sorts much faster than three; both logarithms lie between -1000 and 1000.
        cells, n = np.unique(((_bucket(context) * 2000 + two + 1000) * 2000 + one + 1000).astype(np.int64), return_counts=True)
        columns = [cells // 4_000_000, cells // 2000 % 2000 - 1000, cells % 2000 - 1000, n]
        return pa.Table.from_arrays([*map(pa.array, columns)], ["bucket", "two", "one", "n"])

    def paired(rows: DataFrame, counts: DataFrame):
        return rows.groupBy("chunk").cogroup(counts.groupBy("chunk"))

    cells = paired(rows.select("chunk", "learn", "text"), answers).applyInArrow(survey, "bucket bigint, two bigint, one bigint, n bigint")
    weights = _learn_weights(cells.groupBy("bucket", "two", "one").agg(F.sum("n")).collect(), types)

    def measure(texts: pa.Table, counts: pa.Table) -> pa.Table:
        part = texts.combine_chunks()
        own, pair, context, first = _chunk_counts(_column(part, "text"), counts)
        base = np.log10((own + 0.1) / (total + 0.1 * (types + 1)))
        mixed = weights[_bucket(context)]
        chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * own / max(1, total) + mixed[:, 2] / (types + 1)
        sums = [np.add.reduceat(v, first[:-1]) for v in ((own > 0).astype(np.int64), base, np.log10(chance))]
        n = len(first) - 1
        columns = [_column(part, "doc_id"), pa.array(np.diff(first)), pa.array(sums[0]), pa.array(np.full(n, total)), pa.array(sums[1]), pa.array(sums[2])]
        return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return paired(rows.select("chunk", "doc_id", "text"), answers).applyInArrow(measure, schema)


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from those outside the held-out tenth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", FOLDS) != HELD_OUT).alias("learn"))
    out = score_documents(docs).withColumn("held_out", fold("doc_id", FOLDS) == HELD_OUT)
    return out.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
