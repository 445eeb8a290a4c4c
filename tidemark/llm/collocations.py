"""Phrase collocations: fixed phrases of two or three words whose parts mostly occur together.

Only the longest windows are counted: every word leads one window of itself and its next words,
padded where its piece of text ends. ROLLUP over the window's columns then sums them into the counts
of all shorter phrases, so no separate pass or row is spent on each phrase length.

Most phrases occur once or twice. A phrase that occurs often enough has only parts that do, so the
frequent phrases of each length are found by hash first, and a window is padded from its first rare
phrase on. They travel as a bit table of fixed size. A rare phrase that shares a bit with a frequent
one is counted in vain, and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import BASE, byte_view, mix, slices, span_hashes, stage
from tidemark.sources.tables import read_table

WORDS = 3
TABLE_BITS = 27  # the bit table takes 16 MB, whatever the corpus
PART_BYTES = 1 << 20  # of text handled at once; its words and their hashes take some 50 times as much
UNKNOWN = "und"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_BLANKS = np.isin(np.arange(256), [ord(" "), ord("\t")])


class Pieces:
    """Lower-cased words of a batch (lang, text), and how many words of its piece each one leads."""

    def __init__(self, part: pa.RecordBatch) -> None:
        data, offsets = byte_view(part.column("text"))
        data = _LOWER[data]
        ends = _ENDS[data]
        inside = ~(ends | _BLANKS[data])
        opens, closes = inside.copy(), inside.copy()
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        opens[1:] &= ~inside[:-1]
        opens[cuts] = inside[cuts]
        closes[:-1] &= ~inside[1:]
        closes[cuts - 1] = inside[cuts - 1]
        starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.row = np.searchsorted(offsets, starts, "right") - 1
        piece = np.searchsorted(np.flatnonzero(ends), starts) + self.row * (len(data) + 1)
        last = np.searchsorted(piece, piece, "right")
        self.lead = np.minimum(last - np.arange(len(starts)), WORDS)
        bounds = np.concatenate([[0], np.cumsum(stops - starts)])
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[inside])]
        self.words = pa.LargeStringArray.from_buffers(len(starts), buffers[1], buffers[2])
        self.lang = part.column("lang").cast(pa.string()).fill_null(UNKNOWN)
        names = byte_view(self.lang)
        self.tongue = span_hashes(names[0], names[1][:-1], names[1][1:])[self.row]
        # Not a plain sum, which the word "de" in a text marked "en" would share with the word "en" in one marked "de".
        self.hashes = mix(span_hashes(data, starts, stops) * np.uint64(BASE) + self.tongue)

    def phrases(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words that begin with each word; 0 where its piece ends before."""
        joined, n = self.hashes.copy(), len(self.hashes)
        for k in range(1, size):
            joined[: n - k] = mix(joined[: n - k] * np.uint64(BASE) + self.hashes[k:])
        return np.where(self.lead >= size, joined, np.uint64(0))


def _often(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - TABLE_BITS)
    return (hashes != 0) & ((table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)) > 0)


def frequent_phrases(docs: DataFrame, least: int, sizes: tuple[int, ...], known: Broadcast | None = None) -> np.ndarray:
    """Bit table of the phrases of the given sizes that occur ``least`` times or more, added to a known table.

    With a known table, only phrases are counted whose first and last words but one are in it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=PART_BYTES):
            pieces, found = Pieces(part), []
            for size in sizes:
                hashes = pieces.phrases(size)
                fit = hashes != 0
                if known is not None:
                    parts = _often(pieces.phrases(size - 1), known.value)
                    fit[:-1] &= parts[:-1] & parts[1:]
                found.append(hashes[fit])
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["phrase", "n"])

    frequent = docs.mapInArrow(count, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = f"shiftrightunsigned(phrase, {64 - TABLE_BITS})"
    words = frequent.groupBy(F.expr(f"shiftright({bit}, 6)").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({bit} & 63 as int))")).alias("bits"))
    rows = words.toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64) if known is None else known.value.copy()
    table[rows.column("word").to_numpy()] |= rows.column("bits").to_numpy().view(np.uint64)
    return table


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences f of all phrases of up to three words: lang, w1, w2, w3, f.

    Missing words are null; the row without words has the language's number of words. Phrases that
    occur fewer than ``least`` times may be missing.
    """
    docs = docs.select("lang", "text")
    send = docs.sparkSession.sparkContext.broadcast
    pairs = send(frequent_phrases(docs, least, (1, 2)))
    table = send(frequent_phrases(docs, least, (3,), pairs))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=PART_BYTES):
            pieces = Pieces(part)
            length = np.zeros(len(pieces.words), np.int64)
            keys = np.zeros(len(length), np.uint64)
            for size in range(1, WORDS + 1):
                hashes = pieces.phrases(size)
                longer = (length == size - 1) & _often(hashes, table.value)
                length, keys = length + longer, np.where(longer, hashes, keys)
            keys = np.where(length > 0, keys, pieces.tongue)
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = [pieces.lang.take(pa.array(pieces.row[first]))]
            for k in range(WORDS):
                columns.append(pieces.words.take(pa.array(first + k, mask=length[first] <= k)).fill_null("").cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], ["lang", "w1", "w2", "w3", "n"])

    counted = docs.mapInArrow(windows, "lang string, w1 string, w2 string, w3 string, n bigint")
    counted = stage(counted.groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n")), "windows")
    sums = counted.rollup("lang", "w1", "w2", "w3").agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # A padded column of a full window repeats the shorter phrase that ROLLUP sums anyway.
    padded = "(left_out = 0 AND w3 = '') OR (left_out = 1 AND w2 = '') OR (left_out = 3 AND w1 = '')"
    return sums.where(f"left_out < 15 AND NOT ({padded})").drop("left_out")


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and into words at
    blanks and tabs. A phrase of 2 or 3 words occurs ``a`` >= ``least`` times. Cut into two parts that
    occur ``l`` and ``r`` times, it scores floor(1000000 a a / (l r)); its weakest cut counts, the first one
    of equals. Phrases inside a longer one that has at least ``inside`` % of their occurrences go.
    Ties are ranked by ``a``, then by phrase in byte order. A null language counts as ``und``, a null or
    empty text has no words, and repeated rows count each time. Other columns are ignored.
    """
    phrase = F.concat_ws(" ", "w1", "w2", "w3")
    counts = stage(count_phrases(docs, least).where((F.col("f") >= least) | F.col("w1").isNull()), "phrases")
    totals = counts.where("w1 IS NULL").select("lang", F.col("f").alias("n"))
    known = counts.where("w1 IS NOT NULL").select("lang", phrase.alias("part"), "f")

    longer = counts.where("w3 IS NOT NULL")
    parts = F.explode(F.array(F.concat_ws(" ", "w1", "w2"), F.concat_ws(" ", "w2", "w3"))).alias("phrase")
    covers = longer.select("lang", parts, "f").groupBy("lang", "phrase").agg(F.max("f").alias("longest"))

    pair = F.struct(F.lit(1).alias("k"), F.col("w1").alias("first"), F.concat_ws(" ", "w2", "w3").alias("rest"))
    late = F.when(F.col("w3").isNotNull(), F.struct(F.lit(2).alias("k"), F.concat_ws(" ", "w1", "w2").alias("first"), F.col("w3").alias("rest")))
    cuts = counts.where("w2 IS NOT NULL").select("lang", phrase.alias("phrase"), F.col("f").alias("a"), F.explode(F.array_compact(F.array(pair, late))).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut.*")
    cuts = cuts.join(known.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    exact = "(cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    free = scored.join(covers, ["lang", "phrase"], "left").where(f"longest IS NULL OR 100 * longest < {inside} * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
