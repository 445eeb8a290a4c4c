"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Words, mix, shingles, slices, stage
from tidemark.llm.components import component_ids
from tidemark.sources.tables import read_table

BANDS, ROWS = 25, 5
BITS = 4  # bits kept of each minimum; 16 of them fill one signature word
HUB_TURNS = 2
SURE = 5  # a true pair is missed if its estimate lies this many standard deviations low


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row (doc_id, text): size and fingerprint of its set of shingles, band keys, packed low bits."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_used = BANDS * ROWS
        salts = mix(np.arange(1, hashes_used + 1, dtype=np.uint64))
        lanes = -(-hashes_used * BITS // 64)
        for part in slices(batches):
            all_hashes, first = shingles(Words(part.column("text")), words)
            sets = [np.unique(all_hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            minima = np.zeros((part.num_rows, hashes_used), np.uint64)
            prints = np.zeros((part.num_rows, 2), np.uint64)
            if len(full):
                values = np.concatenate([sets[k] for k in full])
                begin = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                for k, salt in enumerate(salts):
                    minima[full, k] = np.minimum.reduceat((values ^ salt) * (salt | np.uint64(1)), begin)
                for k in (0, 1):
                    prints[full, k] = np.add.reduceat(mix(values + salts[k]), begin)
            minima = mix(minima)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(31) + minima[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
            low = np.zeros((part.num_rows, lanes * 64 // BITS), np.uint64)
            low[:, :hashes_used] = minima & np.uint64((1 << BITS) - 1)
            shifts = np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)
            packed = (low.reshape(part.num_rows, lanes, -1) << shifts).sum(axis=2, dtype=np.uint64)
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * m.shape[1], pa.int32()), pa.array(m.ravel().view(np.int64)))
                for m in (bands, packed)
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *(pa.array(prints[:, k].astype(np.int64)) for k in (0, 1)), *lists],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands", "bits"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>, bits array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity estimated from packed low bits, less the matches that chance gives."""
    lanes = -(-BANDS * ROWS * BITS // 64)
    unit = sum(1 << (BITS * k) for k in range(64 // BITS))
    unit = unit - (1 << 64) if unit >= 1 << 63 else unit
    differing = []
    for k in range(lanes):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        any_bit = reduce(lambda p, q: p.bitwiseOR(q), [F.shiftrightunsigned(x, s) for s in range(1, BITS)], x)
        differing.append(F.bit_count(any_bit.bitwiseAND(F.lit(unit))))
    same = 1 - reduce(lambda p, q: p + q, differing) / F.lit(float(BANDS * ROWS))
    chance = 2.0**-BITS
    return (same - chance) / (1 - chance)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row (doc_id, text): the sorted 64-bit hashes of its distinct shingles, as bytes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, first = shingles(Words(part.column("text")), words)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(gather, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles binary")


def _confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole shingle sets have at least ``percent`` % of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keep = []
            for left, right in zip(part.column("set_a"), part.column("set_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    sets = stage(shingle_sets(docs.select("doc_id", "text").join(ids, "doc_id"), words), "candidate-sets")
    with_a = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    both = with_a.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id linked to it), kept.

    Documents are linked if their sets of ``words``-word shingles have ``percent`` % of their union
    in common. Null and empty texts have no shingles and link with nothing. ``doc_id`` must be unique.

    Equal sets are joined by fingerprint first. In each band's bucket every document is compared
    with one hub of another component, a different one in each of up to ``HUB_TURNS`` turns, so large
    groups merge without giving all their pairs. Documents of a bucket that are still in different
    components after that are compared with each other, so no link is lost.
    """
    signed = stage(signatures(docs, words), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    copies = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = stage(copies.where("copies > 1").drop("copies"), "copies")
    classed = stage(signed.join(copies, same, "left").withColumn("class_id", F.coalesce("first_id", "doc_id")).drop("first_id"), "classes")

    single = classed.where("n_shingles > 0 AND doc_id = class_id")
    rows = single.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = stage(rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "buckets")
    members = stage(rows.join(shared, ["band", "key"]), "members")
    limit = 0.01 * percent
    least = limit - SURE * (limit * (1 - limit) / (BANDS * ROWS)) ** 0.5
    bits = single.select("doc_id", "bits", "n_shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (bits.select(*(F.col(c).alias(f"{c}_{s}") for c in bits.columns)) for s in "ab")
        near = pairs.distinct().join(a, F.col("a") == a.doc_id_a).join(b, F.col("b") == b.doc_id_b)
        fits = (F.least("n_shingles_a", "n_shingles_b") * 100 >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        near = stage(near.where(fits & (estimated_similarity("bits_a", "bits_b") >= least)).select("a", "b"), "pairs")
        return stage(_confirm(near, docs, words, percent), "links")

    def in_groups(links: DataFrame | None) -> DataFrame:
        if links is None:
            return members.withColumn("g", F.col("doc_id"))
        groups = component_ids(links)
        known = members.join(groups, members.doc_id == groups.id, "left")
        return stage(known.select(*members.columns, F.coalesce("component_id", "doc_id").alias("g")), "grouped")

    alike = f"g <> h AND 100 * least(n_shingles, size) >= {percent} * greatest(n_shingles, size)"
    pair = (F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
    links, grouped = None, in_groups(None)
    for turn in range(HUB_TURNS):
        chosen = F.min_by(F.struct("doc_id", "g", "n_shingles"), F.xxhash64("doc_id", F.lit(turn))).alias("hub")
        hubs = stage(grouped.groupBy("band", "key").agg(chosen), "hubs")
        hubs = hubs.select("band", "key", F.col("hub.doc_id").alias("other"), F.col("hub.g").alias("h"), F.col("hub.n_shingles").alias("size"))
        found = linked(grouped.join(hubs, ["band", "key"]).where(alike).select(*pair))
        links = found if links is None else links.union(found)
        if found.isEmpty():
            break
        grouped = in_groups(links)
    mixed = grouped.groupBy("band", "key").agg(F.min("g").alias("low"), F.max("g").alias("high"), F.mode("g").alias("main")).where("low <> high")
    left = stage(grouped.join(stage(mixed, "mixed-buckets"), ["band", "key"]).select(*grouped.columns, "main"), "unresolved")
    apart = left.where("g <> main").select("band", "key", F.col("doc_id").alias("other"), F.col("g").alias("h"), F.col("n_shingles").alias("size"))
    if not left.isEmpty():
        links = links.union(linked(left.join(apart, ["band", "key"]).where(alike).select(*pair)))
    final = component_ids(links).withColumnRenamed("id", "class_id")
    return classed.join(final, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "class_id")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on 4-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
