"""Near-duplicate embeddings by cross-polytope hashing, verified by exact cosine.

A vector is turned by random signs and fast Hadamard transforms; its hash is the axis it then lies
closest to. A table's key joins two such hashes, and a vector also enters the buckets of its
second-best axes. Equal vectors are compared once, for all of them. Buckets are compared in blocks
of bounded size, in double precision. A bucket yields link counts and a spanning forest, never its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import mix, stage
from tidemark.llm.components import component_ids
from tidemark.sources.tables import read_table

TABLES, HASHES, PROBES = 8, 2, 3
BLOCK = 2048
SEED = 20_240_601


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform."""
    for flip in signs:
        x = x * flip
        width = 1
        while width < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            width *= 2
    return x


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """Bucket keys of unit vectors: ``PROBES`` for each of ``TABLES`` tables."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    random, keys = np.random.default_rng(SEED), []
    for table in range(TABLES):
        best, second = [], []
        for _ in range(HASHES):
            turned = _rotate(padded, random.choice([-1.0, 1.0], (3, size)))
            height = np.abs(turned)
            order = np.argpartition(-height, 1, axis=1)[:, :2]
            tall = np.take_along_axis(height, order, axis=1)
            order = np.where((tall[:, :1] >= tall[:, 1:]), order, order[:, ::-1])
            axis = order + size * (np.take_along_axis(turned, order, axis=1) < 0)
            best.append(axis[:, 0])
            second.append(axis[:, 1])
        probes = [best] + [[second[k] if k == h else best[k] for k in range(HASHES)] for h in range(HASHES)]
        for axes in probes[:PROBES]:
            code = np.full(len(unit), table + TABLES * unit.shape[1], np.uint64)
            for axis in axes:
                code = code * np.uint64(2 * size) + axis.astype(np.uint64)
            keys.append(mix(code))
    return np.stack(keys, axis=1)


def _bucketed(vectors: DataFrame) -> DataFrame:
    """(vec_id, keys, unit) for every usable vector: its buckets and its direction."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                rows = part.column("embedding").to_pylist()
                for width in {len(r) for r in rows if r}:
                    ids = [k for k, r in enumerate(rows) if r and len(r) == width and None not in r]
                    x = np.array([rows[k] for k in ids], np.float64).reshape(-1, width)
                    with np.errstate(invalid="ignore", over="ignore"):
                        scale = np.abs(x).max(axis=1, initial=0)
                        good = np.isfinite(x).all(axis=1) & (scale > 0)
                    x = x[good] / scale[good, None]
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    if not len(x):
                        continue
                    keys = bucket_keys(x)
                    own = part.column("vec_id").take(pa.array(np.array(ids)[good]))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel().view(np.int64)))
                    yield pa.RecordBatch.from_arrays([own, lists, pa.array([row.tobytes() for row in x], pa.binary())], ["vec_id", "keys", "unit"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(place, f"vec_id {kind}, keys array<bigint>, unit binary")


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest key that each pair of rows has in common."""
    out = np.full(len(a), np.uint64(0xFFFFFFFFFFFFFFFF))
    for k in range(a.shape[1]):
        shared = (b == a[:, k : k + 1]).any(axis=1)
        out = np.where(shared, np.minimum(out, a[:, k]), out)
    return out


def _links(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, keys: np.ndarray, unit: np.ndarray, key: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Link counts of a block's vectors and, for each, the smallest id it reaches inside the block.

    A vector counts for all its ``copies``. A link that several buckets show is counted in the one with the smallest key. Blocks of two
    sides compare only across them.
    """
    counts, label = np.zeros(len(ids), np.int64), ids.copy()
    left, right = [], []
    for start in range(0, len(ids), 256):
        near = unit[start : start + 256] @ unit.T >= cosine
        if side.any():
            near &= side[start : start + 256, None] != side[None]
        a, b = np.nonzero(near)
        a += start
        a, b = a[a != b], b[a != b]
        left.append(a)
        right.append(b)
        for at in range(0, len(a), 1 << 16):
            p, q = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            here = _first_shared(keys[p], keys[q]) == np.uint64(key)
            counts += np.bincount(p[here], copies[q[here]], minlength=len(ids)).astype(np.int64)
    a, b = np.concatenate(left), np.concatenate(right)
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, before[b])
        if (label == before).all():
            break
    return counts, label


def linked_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row (vec_id, embedding).

    Vectors are linked if their cosine is at least ``cosine``. Null, empty and zero vectors, and
    those with null or non-finite components, link with nothing; vectors of different length are
    not compared. ``vec_id`` must be unique.
    """
    placed = stage(_bucketed(vectors), "vectors")
    prints = placed.select("vec_id", F.xxhash64("unit").alias("h1"), F.xxhash64(F.lit(1), "unit").alias("h2"))
    classes = stage(prints.groupBy("h1", "h2").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")
    single = stage(placed.join(classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id"), "distinct-vectors")

    # Buckets are chosen on ids and keys alone; only then does a vector travel to each of its own.
    keyed = single.select("vec_id", F.explode("keys").alias("key"))
    sizes = stage(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    place = F.struct("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    places = keyed.join(sizes, "key").groupBy("vec_id").agg(F.collect_list(place).alias("places"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    # A large bucket is dealt into parts; every two of them meet in a block.
    blocks = (
        single.join(places, "vec_id").select("vec_id", "copies", "keys", "unit", F.inline("places")).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("key", "low", "high", (F.col("own") != F.col("low")).alias("side"), "vec_id", "copies", "keys", "unit")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            marks = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
            cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield from solve(table.slice(0, last), cuts[:-1] if len(cuts) else cuts)
            rest = table.slice(last)
        if rest is not None:
            yield from solve(rest, np.zeros(0, np.int64))

    def solve(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        ids, copies, key, side = (table.column(c).to_numpy() for c in ("vec_id", "copies", "key", "side"))
        keys = table.column("keys").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        unit = table.column("unit").to_pylist()
        out = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True):
            if b - a > 1:
                x = np.frombuffer(b"".join(unit[a:b])).reshape(b - a, -1)
                counts, label = _links(ids[a:b], copies[a:b], side[a:b], keys[a:b], x, int(key[a]) & 0xFFFFFFFFFFFFFFFF, cosine)
                found = (counts > 0) | (label != ids[a:b])
                out.append((ids[a:b][found], counts[found], label[found]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["vec_id", "n", "least"])

    ordered = blocks.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    found = stage(ordered.mapInArrow(compare, "vec_id bigint, n bigint, least bigint"), "vector-links")
    counts = found.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("n").alias("n"))
    groups = component_ids(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("id", "class_id")
    linked = classes.join(counts, "class_id", "left").join(groups, "class_id", "left").where("copies > 1 OR n > 0")
    links = (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked = stage(linked.select("h1", "h2", links, F.coalesce("component_id", "class_id").alias("component_id")), "linked-classes")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(prints.join(linked, ["h1", "h2"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
