"""Whole-batch text handling for Arrow tasks: words, hashes and folds without a Python loop per word."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import new_run_dir

# Executors receive these helpers inside the pickled task, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ALNUM = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder that all executors share, and read it back.

    It cuts the lineage: a lost executor later costs a reread, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, parts: int) -> Column:
    """crc32 of the column's decimal text, modulo ``parts``: a split that never depends on layout."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds ``size`` bytes of text (or a single longer one)."""
    for batch in batches:
        sizes = np.cumsum(np.diff(byte_view(batch.column(column))[1]) + 64)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + size)))
            yield batch.slice(start, stop - start)
            start = stop


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all strings end to end, and the offset of each (null counts as empty)."""
    strings = strings.cast(pa.large_string()).fill_null("")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """All words of a column of strings, with A-Z lower-cased.

    ``blank=True`` splits at ASCII white space; otherwise a word is a run of digits, letters
    and non-ASCII characters. ``first[i]:first[i + 1]`` are the words of string i.
    """

    def __init__(self, strings: pa.Array, blank: bool = True) -> None:
        data, offsets = byte_view(strings)
        self.data, self.offsets = _LOWER[data], offsets
        inside = ~_SPACES[self.data] if blank else _ALNUM[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of byte spans, from one running sum over all bytes."""
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class TaskCache(dict):
    """Values a task computes once; they stay behind when the code is sent to executors."""

    def __reduce__(self):
        return TaskCache, ()


_POWERS = TaskCache()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = n + (n >> 4)
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring words (``len(hashes) - n + 1`` runs)."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : k + len(total)]
    return mix(total + np.uint64(n))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each string's ``n``-word shingles, and where each string's begin.

    A string of fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    position = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], sizes)
    runs = join_hashes(hashes, n)
    out = np.zeros(first[-1], np.uint64)
    full = np.repeat(counts >= n, sizes)
    out[full] = runs[position[full]]
    for short in range(1, n):
        rows = np.flatnonzero(counts == short)
        if len(rows):
            out[first[rows]] = join_hashes(hashes, short)[words.first[rows]]
    return out, first
