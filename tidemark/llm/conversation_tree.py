"""Prefix tree of conversations: which openings they share, and how many bytes sharing them saves.

Every turn becomes a token of fixed width, and a conversation the string of its tokens. Equal
conversations are counted together, and the distinct ones are sorted into ranges. Each task cuts its
range into runs of limited size and builds a ternary search tree of each run. Only the nodes on a
run's first and last path can lie in other runs as well; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import stage
from tidemark.sources.tables import read_table

WIDTH = 20  # bytes of a token: MD5 of role and text, then the text's UTF-8 length
RUN_TURNS = 1 << 16
ID_BLOCK = 4096
NOTHING = hashlib.sha256().hexdigest()
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
NODE_SCHEMA = (
    "key binary, parent binary, edge boolean, below_edge boolean, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, first binary, last binary"
)
_TYPES = {"binary": pa.binary(), "boolean": pa.bool_(), "bigint": pa.int64(), "string": pa.string()}
_FIELDS = pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in NODE_SCHEMA.split(", "))])


def turn_tokens(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 1) and token of every turn (conv_id, turn, role, text).

    Turns are ordered by ``turn``, a null one first, and equal ones by role and text. A null role or text
    counts as empty. Repeated rows are turns of their own.
    """
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    content = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    token = F.unhex(F.concat(content, F.lpad(F.hex(F.octet_length("text").cast("bigint")), 8, "0")))
    return turns.select("conv_id", place.alias("position"), token.alias("token"))


def _string_of(places: Column) -> Column:
    """The tokens of an array of structs end to end, in the order of the structs."""
    return F.unhex(F.array_join(F.transform(F.array_sort(places), lambda p: F.hex(p.token)), ""))


def sequences(turns: DataFrame) -> DataFrame:
    """conv_id and its string of tokens; a conversation takes 20 bytes a turn, whatever the texts."""
    return turns.groupBy("conv_id").agg(_string_of(F.collect_list(F.struct("position", "token"))).alias("sequence"))


def grafted_sequences(turns: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """``sequences`` after the first h turns of each conversation gave way to those of its family's head.

    Conversation c belongs to the head c - c % ``family``, and h is crc32 of c's decimal text modulo ``most`` + 1.
    A head that has fewer turns gives them all, one that doesn't exist gives none.
    """
    grafted = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)
    own = turns.select("conv_id", F.lit(1).alias("part"), "position", "token", (F.col("position") > grafted).alias("stays"))
    heads = turns.where((F.col("position") <= most) & (F.col("conv_id") % family == 0)).withColumnRenamed("conv_id", "head")
    near = heads.withColumn("step", F.explode(F.sequence(F.lit(1 - family), F.lit(family - 1))))
    near = near.withColumn("conv_id", F.try_add("head", F.col("step").cast("bigint"))).where(F.col("conv_id") - F.col("conv_id") % family == F.col("head"))
    given = near.select("conv_id", F.lit(0).alias("part"), "position", "token", (F.col("position") <= grafted).alias("stays"))
    turn = F.when(F.col("stays"), F.struct("part", "position", "token"))
    both = own.union(given).groupBy("conv_id").agg(F.max("part").alias("exists"), _string_of(F.collect_list(turn)).alias("sequence"))
    return both.where("exists = 1").drop("exists")


class SearchTree:
    """Ternary search tree of coded turns; node 0 is the root, and every node comes after its parent."""

    def __init__(self) -> None:
        self.code, self.parent = [-1], [-1]
        self.low, self.equal, self.high = [0], [0], [0]

    def _add(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.parent, parent), (self.low, 0), (self.equal, 0), (self.high, 0)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> int:
        """The node at which the path of ``codes`` ends, with all nodes on the way."""
        node = 0
        for code in codes:
            branch, at = self.equal, node
            while branch[at] and self.code[branch[at]] != code:
                at = branch[at]
                branch = self.low if code < self.code[at] else self.high
            if not branch[at]:
                branch[at] = self._add(code, node)
            node = branch[at]
        return node

    def path(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self.parent[node]


def _tokens(sequence: bytes) -> list[bytes]:
    return [sequence[k : k + WIDTH] for k in range(0, len(sequence), WIDTH)]


def _size(token: bytes) -> int:
    return int.from_bytes(token[16:], "big")


def run_nodes(run: list[tuple[bytes, int, int, str]]) -> list[dict]:
    """Nodes of a run of distinct, sorted sequences, each with its members, smallest member and digest."""
    split = [_tokens(sequence) for sequence, *_ in run]
    names = sorted({token for tokens in split for token in tokens})
    codes = {name: code for code, name in enumerate(names)}
    tree, ends, spans = SearchTree(), [0] * len(run), [(0, len(run))]
    while spans:  # the median first, so that the search trees stay balanced
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            ends[middle] = tree.insert([codes[token] for token in split[middle]])
            spans += [(low, middle), (middle + 1, high)]
    nodes = [
        {"key": b"", "parent": None, "edge": False, "depth": 0, "conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NOTHING}
        for _ in tree.code
    ]
    for (_, members, smallest, digest), end in zip(run, ends, strict=True):
        nodes[end] |= {"n_convs": members, "conv_id": smallest, "ends_sha256": digest}
    for end in (ends[0], ends[-1]):
        for node in tree.path(end):
            nodes[node]["edge"] = True
    for at in range(1, len(nodes)):
        node, above = nodes[at], nodes[tree.parent[at]]
        node |= {"depth": above["depth"] + 1, "parent": above["key"], "below_edge": above["edge"]}
        node["key"] = hashlib.md5(above["key"] + names[tree.code[at]]).digest()
    for at in range(len(nodes) - 1, -1, -1):
        node = nodes[at]
        node["n_leaves"] = node["n_leaves"] or 1
        if at:
            above = nodes[tree.parent[at]]
            node["saved_tokens"] += (node["n_convs"] - 1) * _size(names[tree.code[at]])
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
            above["n_children"] += 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                above[total] += node[total]
    for at in range(1, len(nodes)):
        nodes[at]["parent_conv_id"] = nodes[tree.parent[at]]["conv_id"]
    return nodes


def counted_twice(last: bytes, first: bytes) -> list[dict]:
    """What to take off the sums of nodes that lie in two neighbouring runs, from the sequences at their border."""
    shared = []
    for a, b in zip(_tokens(last), _tokens(first), strict=False):
        if a != b:
            break
        shared.append(a)
    keys = [b""]
    for token in shared:
        keys.append(hashlib.md5(keys[-1] + token).digest())
    continued = len(shared) * WIDTH == len(last)  # its last node looked like a leaf
    out, saved = [], 0
    for depth in range(len(shared), -1, -1):
        saved += _size(shared[depth - 1]) if depth else 0
        out.append({"key": keys[depth], "edge": True, "depth": depth, "n_convs": 0, "n_children": -int(depth < len(shared)), "n_leaves": -int(continued), "saved_tokens": saved})
    return out


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted rows (sequence, block, members, smallest, ids), and the first and last sequence of the task."""
    run, turns, first, before = [], 0, None, None

    def finish() -> pa.RecordBatch:
        nodes = run_nodes([(sequence, members, smallest, digest.hexdigest()) for sequence, members, smallest, digest in run])
        return pa.RecordBatch.from_pylist(nodes + ([] if before is None else counted_twice(before, run[0][0])), _FIELDS)

    for batch in batches:
        for sequence, members, smallest, ids in zip(*(batch.column(c).to_pylist() for c in ("sequence", "members", "smallest", "ids")), strict=True):
            if run and run[-1][0] == sequence:
                run[-1][1] += members
                run[-1][3].update(b"," + ids.encode())
                continue
            if turns >= RUN_TURNS:
                yield finish()
                before, run, turns = run[-1][0], [], 0
            first = sequence if first is None else first
            run.append([sequence, members, smallest, hashlib.sha256(ids.encode())])
            turns += 1 + len(sequence) // WIDTH
    if run:
        yield finish()
        yield pa.RecordBatch.from_pylist([{"first": first, "last": run[-1][0]}], _FIELDS)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(counted_twice(row["before"], row["first"]), _FIELDS)


def prefix_tree(members: DataFrame) -> DataFrame:
    """All distinct openings of the conversations (conv_id, sequence), one row each.

    ``conv_id`` is the smallest conversation that starts so (``n_convs`` in all), ``depth`` the number of
    turns, ``parent_conv_id`` the ``conv_id`` of the opening one turn shorter, ``n_children`` the number of
    those one turn longer. ``n_leaves`` counts the openings below (or this one) that nothing continues.
    ``saved_tokens`` sums, over this opening and all below, the bytes of the last text times the members
    but one. ``ends_sha256`` digests the ids of the members that end here. ``conv_id`` must be an integer
    and unique. Without conversations there is no row.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = members.withColumn("block", F.floor(F.col("conv_id") / ID_BLOCK)).groupBy("sequence", "block")
    blocks = blocks.agg(F.count("*").alias("members"), F.min("conv_id").alias("smallest"), ids.alias("ids"))
    ranged = blocks.repartitionByRange("sequence").sortWithinPartitions("sequence", "block")
    found = stage(ranged.mapInArrow(_grow, NODE_SCHEMA), "conversation-nodes")

    # One row for each task's range, so this window stays small whatever the table.
    before = F.lag("last").over(Window.orderBy("first"))
    borders = found.where("first IS NOT NULL").select("first", before.alias("before")).where("before IS NOT NULL")
    edges = found.where("edge").union(borders.mapInArrow(_borders, NODE_SCHEMA)).groupBy("key").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))).alias("ends_sha256"),
    )
    edges = stage(edges.fillna(NOTHING, ["ends_sha256"]), "conversation-edges")
    above = edges.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = found.where("NOT edge")
    hanging = inner.where("below_edge").select([c for c in edges.columns if c != "key"]).union(edges.drop("key"))
    return inner.where("NOT below_edge").select(*COLUMNS).union(hanging.join(above, "parent", "left").select(*COLUMNS))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix tree of all conversations, whose openings are first replaced by their family's."""
    return prefix_tree(grafted_sequences(turn_tokens(read_table(spark, tables_dir, "conversations"))))
