"""Benchmark passages in training texts, found with an FM-index per shard of the corpus.

A shard is a few MB of documents. Its words become numbers: words of the benchmark keep their
own, all others (which no searched phrase holds) only separate runs. Each run is a string of the
index. Phrases are searched backwards through wavelet ranks, all at once, and occurrences are
located by walking back to sampled suffix positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Words, slices
from tidemark.sources.tables import read_table

WINDOW = 10
SAMPLE_EVERY = 8
BLOCK_BYTES = 32 << 20


class FMIndex:
    """FM-index over strings of numbers up to ``largest``, laid end to end with a 0 after each."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        n = len(symbols)
        order = _sort_suffixes(symbols)
        before = np.roll(symbols, 1)[order]
        self.bits = max(1, largest.bit_length())
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=(1 << self.bits) + 1))])
        # Walks stop at the start of a string at the latest, so they never cross a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.positions = sampled, np.where(sampled, order, 0)
        self.levels, self.zeros, self.last = [], [], before
        for bit in range(self.bits - 1, -1, -1):
            ones = (before >> bit) & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            self.zeros.append(n - int(ones.sum()))
            before = np.concatenate([before[ones == 0], before[ones == 1]])
        self.size = n

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the first ``at`` suffixes, through the wavelet levels."""
        low, high = np.zeros_like(at), at
        for k, (ones, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            one = (symbol >> (self.bits - 1 - k)) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases of one length (one per row), by backward search."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        live = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            s = symbol[live]
            low[live] = self.starts[s] + self.rank(s, low[live])
            high[live] = self.starts[s] + self.rank(s, high[live])
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes."""
        rows, steps, out = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        while len(live):
            done = self.sampled[rows[live]]
            out[live[done]] = self.positions[rows[live[done]]] + steps[live[done]]
            live = live[~done]
            s = self.last[rows[live]]
            rows[live] = self.starts[s] + self.rank(s, rows[live])
            steps[live] += 1
        return out


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; separators differ by position, so ties end with the string."""
    n, step = len(symbols), 1
    ends = np.flatnonzero(symbols == 0)
    rank = symbols + len(ends)
    rank[ends] = np.arange(len(ends))
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        step *= 2
        if step >= n or fresh[-1] == n - 1:
            return order


def _phrases(items: list[tuple[object, str]], window: int) -> dict:
    """Known word hashes, and per phrase length the phrases (as word numbers) with their items."""
    words = Words(pa.array([text for _, text in items], pa.string()), blank=False)
    known, ids = np.unique(words.hashes(), return_inverse=True)
    by_size: dict[int, list] = {}
    for k, (item, _) in enumerate(items):
        own = ids[words.first[k] : words.first[k + 1]] + 1
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if size else 0):
            by_size.setdefault(size, []).append((own[start : start + size], item))
    return {
        "known": known,
        "phrases": [(np.stack([p for p, _ in rows]), np.array([i for _, i in rows], object)) for _, rows in sorted(by_size.items())],
    }


def _hits(part: pa.RecordBatch, model: dict) -> tuple[Words, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words of the batch, and for every phrase occurrence its first word, size and item (one array per size)."""
    words, known = Words(part.column("text"), blank=False), model["known"]
    none = np.zeros(0, np.int64)
    if not len(words.starts) or not model["phrases"]:
        return words, none, none, np.zeros(0, object)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    symbols = np.where(known[at] == hashes, at + 1, 0)
    # A run of benchmark words ends at any other word and with its document; runs too short for a phrase go.
    cut = (symbols == 0).astype(np.int8)
    starts = np.unique(np.concatenate([[0], np.flatnonzero(cut) + 1, np.flatnonzero(cut), words.first[:-1]]))
    starts = starts[starts < len(symbols)]
    sizes = np.diff(np.append(starts, len(symbols)))
    keep = (symbols[starts] > 0) & (sizes >= model["phrases"][0][0].shape[1])
    starts, sizes = starts[keep], sizes[keep]
    if not len(starts):
        return words, none, none, np.zeros(0, object)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    place = np.arange(first[-1]) - np.repeat(first[:-1] - starts, sizes + 1)
    text = np.where(np.arange(first[-1]) == np.repeat(first[1:] - 1, sizes + 1), 0, symbols[np.minimum(place, len(symbols) - 1)])
    index = FMIndex(text, len(known))
    found, lengths, items = [], [], []
    for phrases, owners in model["phrases"]:
        low, high = index.search(phrases)
        count = np.maximum(high - low, 0)
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        found.append(place[index.locate(rows)])
        lengths.append(np.full(len(rows), phrases.shape[1]))
        items.append(np.repeat(owners, count))
    return words, np.concatenate(found), np.concatenate(lengths), np.concatenate(items)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to every row with a ``text``.

    ``spans`` are merged runs of words (first, end) inside an occurrence of ``window`` consecutive
    words of a benchmark item, with their code-point offsets; a shorter item must occur whole.
    ``items`` are the ids of the items with an occurrence. Words are runs of digits, letters and
    non-ASCII characters without regard to A-Z case. A null or empty text has no words; a null or
    empty item matches nothing. The benchmark is searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    added = f"n_words bigint, spans array<struct<first: bigint, end: bigint, from: bigint, to: bigint>>, items array<{item_type}>"
    rows = docs.drop("n_words", "spans", "items")
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema), added])
    sent = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        sent.append(spark.sparkContext.broadcast(_phrases(list(zip(own.item_id, own.text, strict=True)), window)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "end", "from", "to")]))
        for part in slices(batches):
            parts = [_hits(part, block.value) for block in sent]
            words = parts[0][0]
            begin, length, item = (np.concatenate([p[k] for p in parts]) for k in (1, 2, 3))
            row = np.searchsorted(words.first, begin, side="right") - 1
            cover = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + length, -1)
            inside = np.cumsum(cover[:-1]) > 0
            edge = np.diff(inside.astype(np.int8), prepend=0)
            edge[words.first[:-1][words.counts > 0]] = inside[words.first[:-1][words.counts > 0]]
            first = np.flatnonzero(edge == 1)
            stop = np.flatnonzero(inside & ~np.append(inside[1:] & (edge[1:] != 1), False)) + 1
            points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            owner = np.searchsorted(words.first, first, side="right") - 1
            base = points[words.offsets[owner]]
            spans: list[list] = [[] for _ in range(part.num_rows)]
            values = zip(first - words.first[owner], stop - words.first[owner], points[words.starts[first]] - base, points[words.ends[stop - 1]] - base, strict=True)
            for k, value in zip(owner.tolist(), values, strict=True):
                spans[k].append(dict(zip(("first", "end", "from", "to"), map(int, value), strict=True)))
            named: list[set] = [set() for _ in range(part.num_rows)]
            for k, name in set(zip(row.tolist(), item.tolist(), strict=True)):
                named[k].add(name)
            columns = [pa.array(words.counts, pa.int64()), pa.array(spans, span_type), pa.array([list(n) for n in named])]
            columns[2] = columns[2].cast(pa.list_(item_arrow))
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, "n_words", "spans", "items"])

    from pyspark.sql.pandas.types import to_arrow_type

    item_arrow = to_arrow_type(benchmark.schema["item_id"].dataType)
    return rows.mapInArrow(search, schema)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of the texts; texts without any stay as they are."""
    found = find_passages(docs, benchmark, window)
    kept = F.expr(
        "aggregate(spans, struct('' as out, cast(0 as bigint) as at), "
        "(a, s) -> struct(concat(a.out, substring(text, cast(a.at + 1 as int), cast(s.from - a.at as int))) as out, s.to as at), "
        "a -> concat(a.out, substring(text, cast(a.at + 1 as int))))"
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, kept).otherwise(F.col("text"))).select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, words inside benchmark passages, and a digest of the items found, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    hits = F.expr("aggregate(spans, cast(0 as bigint), (n, s) -> n + s.end - s.first)")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )
