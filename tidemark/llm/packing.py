"""Packing token sequences: vector bin packing with the dot-product heuristic.

Examples go into sequences under three limits at once: tokens, segments and loss-bearing tokens.
Each sequence takes the waiting example whose demands point most in the direction of the room it
has left. Every task packs its own rows, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import slices
from tidemark.sources.tables import read_table

LENGTH, SEGMENTS = 2048, 256
END_OF_DOCUMENT = 1
CACHED_PIECES = 400_000
_BLANKS = re.compile(r" \s|\s $| $")
_WORD_START = re.compile(r" (?=\S)")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of a byte-level BPE file, equal to those of the ``tokenizers`` library, several times faster.

    A blank before a visible character always starts a new piece, so texts are cut there and the
    ids of pieces seen before are reused.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(visible)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in piece): rank for piece, rank in spec["model"]["vocab"].items() if piece not in self.special}
        self.fast = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(path)
        self.pieces = _Pieces(self.fast)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids, without added special tokens."""
        if any(mark in text for mark in self.special):
            return array("I", self.exact.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = _WORD_START.split(text) if _BLANKS.search(text) else text.split(" ")
        return array("I", self.fast.encode_ordinary(first)).tobytes() + b"".join(map(self.pieces.__getitem__, rest))


class _Pieces(dict):
    """Ids of a blank and the piece after it."""

    def __init__(self, encoding) -> None:
        self.encoding = encoding

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + piece)).tobytes()
        if len(self) < CACHED_PIECES and len(piece) < 64:
            self[piece] = ids
        return ids


class Packer:
    """Fills one sequence at a time from the examples waiting.

    An example is (tokens, loss-bearing tokens). With ``cut``, an example that doesn't fit is cut
    to fill the sequence, and what is left at the end goes into sequences whose lengths are powers
    of two, which need no padding. Loss-bearing tokens are an example's last ones. Without ``cut``, an example beyond a limit by itself is an error.
    """

    def __init__(self, tokens: int, segments: int, loss: int, cut: bool) -> None:
        self.limits, self.cut = np.array([tokens, segments, loss], float), cut
        self.needs, self.keys, self.starts = np.zeros((0, 3)), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.sequence = 0

    def add(self, keys: np.ndarray, tokens: np.ndarray, loss: np.ndarray) -> None:
        needs = np.stack([tokens, np.ones(len(tokens)), loss], axis=1).astype(float)
        if not self.cut and (needs > self.limits).any():
            raise ValueError("an example exceeds a limit of the sequence")
        self.needs = np.concatenate([self.needs, needs])
        self.keys = np.concatenate([self.keys, keys])
        self.starts = np.concatenate([self.starts, np.zeros(len(keys), np.int64)])

    def fill(self, last: bool) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces (key, start, length, sequence, offset); all that wait if ``last``, else whole sequences."""
        size = int(self.limits[0])
        if self.cut and self.limits[2] >= size:  # a long document fills whole sequences by itself
            for k in np.flatnonzero(self.needs[:, 0] >= size):
                whole = int(self.needs[k, 0]) // size
                for _ in range(whole):
                    yield int(self.keys[k]), int(self.starts[k]), size, self.sequence, 0
                    self.starts[k] += size
                    self.sequence += 1
                self.needs[k, 0] -= whole * size
                self.needs[k, 2] = min(self.needs[k, 2], self.needs[k, 0])
        alive = self.needs[:, 0] > 0
        waiting = self.needs[:, 0].sum()
        while alive.any() and (last or waiting >= 4 * self.limits[0]):
            limits = self.limits.copy()
            if self.cut and waiting < limits[0]:
                limits[0] = 1 << (int(waiting).bit_length() - 1)
            room, offset = limits.copy(), 0
            while (room >= 1).all() and alive.any():
                fits = np.flatnonzero(alive & (self.needs[:, 0] <= room[0]) & (self.needs[:, 2] <= room[2]))
                if len(fits):
                    k = fits[np.argmax(self.needs[fits] @ (room / self.limits**2))]
                    length = int(self.needs[k, 0])
                    alive[k] = False
                elif self.cut:
                    k = int(np.argmax(alive))
                    length = int(min(room[0], self.needs[k, 0] - self.needs[k, 2] + room[2]))
                else:
                    break
                loss = max(0, length - (self.needs[k, 0] - self.needs[k, 2]))
                yield int(self.keys[k]), int(self.starts[k]), length, self.sequence, offset
                room -= (length, 1, loss)
                self.needs[k] -= (length, 0, loss)
                self.starts[k] += length
                offset, waiting = offset + length, waiting - length
            self.sequence += 1
        self.needs, self.keys, self.starts = self.needs[alive], self.keys[alive], self.starts[alive]


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, segments: int = SEGMENTS, loss: int | None = None, loss_column: str | None = None) -> DataFrame:
    """One row per piece of a document (doc_id, text) with its place in a training sequence.

    A document is its ids and the end id. Columns: doc_id, start (ids of the document before the
    piece), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset. Every id
    bears loss, or as many of a document's last ids as ``loss_column`` says (null: all), so that a
    prompt before them can be masked. A null or empty text is the end id alone. Sequences hold at most ``length`` ids,
    ``segments`` pieces and ``loss`` loss-bearing ids; they are full but for a few short ones, of
    power-of-two lengths, per task, and where pieces run out first.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        packer = Packer(length, segments, loss or length, cut=True)
        base = TaskContext.get().partitionId() << 32
        held: dict[int, tuple[object, bytes]] = {}
        count, end = 0, array("I", [END_OF_DOCUMENT]).tobytes()

        def rows(last: bool) -> pa.RecordBatch:
            out = []
            for key, start, size, sequence, offset in packer.fill(last):
                doc, ids = held[key]
                out.append((doc, start, size, ids[4 * start : 4 * (start + size)], len(ids) // 4, base + sequence, offset))
            waiting = set(packer.keys.tolist())
            for key in [k for k in held if k not in waiting]:
                del held[key]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types, strict=True)], names)

        types, names = None, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for part in slices(batches):
            types = [part.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            keys = np.arange(count, count + part.num_rows)
            for key, doc, text in zip(keys.tolist(), part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                held[key] = (doc, tokenizer.encode(text or "") + end)
            sizes = np.array([len(held[k][1]) // 4 for k in keys.tolist()])
            bearing = sizes if loss_column is None else np.array([s if n is None else min(max(n, 0), s) for n, s in zip(part.column("loss").to_pylist(), sizes.tolist(), strict=True)])
            packer.add(keys, sizes, bearing)
            count += part.num_rows
            yield rows(last=False)
        if types:
            yield rows(last=True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    columns = ["doc_id", "text"] if loss_column is None else ["doc_id", "text", F.col(loss_column).cast("long").alias("loss")]
    return docs.select(*columns).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
