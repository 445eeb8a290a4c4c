"""Secrets in texts: fixed patterns, extended by a battery of randomness tests.

The fixed patterns find assigned credentials, access keys and long hexadecimal runs. Any other long
token is tested for randomness in its inferred encoding: chi-squared uniformity over the alphabet,
number of runs, serial correlation. Ordinary text fails these tests, short ordinary text often
doesn't. How often is measured on the corpus itself: all of every text, apart from what is tested or found by a
pattern, is made into reference tokens of each encoding and length class, and a token counts as a
secret only where such reference tokens would make up at most a small share of the finds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import byte_view, slices, stage
from tidemark.sources.tables import read_table

KINDS = ("assign", "access", "hex")
RANDOM = "random"
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")

LOWER_HEX, UPPER_HEX = "0123456789abcdef", "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Encodings in the order in which they are inferred; the URL-safe signs of base64 share the codes of + and /.
ENCODINGS = (LOWER_HEX, UPPER_HEX, BASE32, BASE64)
# Reference lengths; a token belongs to the class of the greatest one that it reaches.
LENGTHS = (20, 28, 40, 56, 80, 112, 160)
BINS = 256
BLOCK_CODES = 1 << 16  # characters of reference tokens tested at once
WHOLE = 1 << 32  # weight of a text's reference tokens of one class; whole numbers add up the same in any order
MOST = 25.0  # departure that random tokens hardly ever exceed, whatever their length
FALSE_SHARE = 0.01  # of the tokens taken for secrets, at most this share may be ordinary text


def _code_tables() -> np.ndarray:
    """For each encoding, the code of every ASCII character; -1 for characters outside its alphabet."""
    tables = np.full((len(ENCODINGS), 128), -1, np.int64)
    for table, alphabet in zip(tables, ENCODINGS, strict=True):
        table[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
    tables[-1][[ord("-"), ord("_")]] = 62, 63
    return tables


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets of the fixed patterns as (kind, start, end) in code points, by start, then kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def departure(codes: np.ndarray, size: int) -> np.ndarray:
    """How far each row of codes (0 to ``size`` - 1) departs from random ones, as a sum of squared scores.

    The scores are those of the chi-squared test (too uneven only), the runs test on the upper and
    lower half of the alphabet and the serial correlation of neighbours. Random rows give about 3
    at every length; what ordinary text gives grows with its length.
    """
    rows, length = codes.shape
    counts = np.bincount((np.arange(rows)[:, None] * size + codes).ravel(), minlength=rows * size).reshape(rows, size)
    ratio = ((counts - length / size) ** 2).sum(axis=1) * size / length / (size - 1)
    spread = 2 / (9 * (size - 1))
    uneven = np.maximum(0, (np.cbrt(ratio) - 1 + spread) / np.sqrt(spread))
    upper = codes >= size // 2
    changes = (upper[:, 1:] != upper[:, :-1]).sum(axis=1)
    runs = (2 * changes - (length - 1)) / np.sqrt(length - 1)
    centred = codes - codes.mean(axis=1, keepdims=True)
    power = np.maximum((centred**2).sum(axis=1), 1e-9)
    serial = (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / power * np.sqrt(length)
    return uneven**2 + runs**2 + serial**2


def _stratum(encoding: int, length: int) -> int:
    return encoding * len(LENGTHS) + int(np.searchsorted(LENGTHS, length, "right")) - 1


def _cell(stratum: int | np.ndarray, score: np.ndarray) -> np.ndarray:
    """Stratum and binned score in one number; bins grow with the score, so that small ones stay apart."""
    return stratum * BINS + np.minimum(BINS - 1, (8 * np.sqrt(score)).astype(np.int64))


def _candidates(text: str, taken: list[tuple[str, int, int]], tables: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, cell, hash of the value) of every long token that overlaps no fixed pattern."""
    at = 0
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][2] <= start:
            at += 1
        if match[0].isdigit() or at < len(taken) and taken[at][1] < end:
            continue
        value = match[0].encode()
        codes = tables[:, np.frombuffer(value, np.uint8)]
        encoding = int(np.argmax((codes >= 0).all(axis=1)))
        score = departure(codes[encoding][None], len(ENCODINGS[encoding]))
        yield start, end, int(_cell(_stratum(encoding, len(value)), score)[0]), zlib.crc32(value)


def _ordinary(text: str, taken: list[tuple[int, int]]) -> str:
    """The text without the given (start, end) spans."""
    parts, at = [], 0
    for start, end in sorted(taken):
        parts.append(text[at:start])
        at = max(at, end)
    return "".join([*parts, text[at:]])


def reference_weights(texts: list[str], tables: np.ndarray) -> np.ndarray:
    """Share of every text's reference tokens in each cell, summed over all ``texts``, in parts of ``WHOLE``.

    All characters of an alphabet in a text are strung together, as in a file name or a heading turned
    into an identifier, and cut into tokens of each length; the last one ends with the text. A text
    that has too few gives none. Every other text has the same weight, so that a huge one doesn't decide alone.
    """
    total = np.zeros(len(ENCODINGS) * len(LENGTHS) * BINS, np.int64)
    data, offsets = byte_view(pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.large_string()))
    for encoding, alphabet in enumerate(ENCODINGS):
        codes = np.append(tables[encoding], np.full(128, -1))[data]
        fits = codes >= 0
        first = np.concatenate([[0], np.cumsum(fits)])[offsets]
        codes, sizes = codes[fits], np.diff(first)
        for length in LENGTHS:
            tokens = np.where(sizes >= length, -(-sizes // length), 0)
            order = np.arange(tokens.sum()) - np.repeat(np.cumsum(tokens) - tokens, tokens)
            starts = np.minimum(np.repeat(first[:-1], tokens) + order * length, np.repeat(first[1:], tokens) - length)
            weights, step = np.repeat(WHOLE // np.maximum(tokens, 1), tokens), BLOCK_CODES // length
            for k in range(0, len(starts), step):
                scores = departure(codes[starts[k : k + step, None] + np.arange(length)], len(alphabet))
                np.add.at(total, _cell(_stratum(encoding, length), scores), weights[k : k + step])
    return total


def scan(docs: DataFrame) -> DataFrame:
    """Per row (doc_id, text): spans of the fixed patterns, tested tokens and weights of reference tokens by cell.

    The weights are those of many rows together; the first of these rows has them, the others have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _code_tables()
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            base = [base_spans(t) for t in texts]
            tokens = [list(_candidates(t, sorted(b, key=lambda s: s[2]), tables)) for t, b in zip(texts, base, strict=True)]
            weights = reference_weights([_ordinary(t, [s[1:] for s in b] + [k[:2] for k in found]) for t, b, found in zip(texts, base, tokens, strict=True)], tables)
            cells = [{"cell": int(k), "n": int(weights[k])} for k in np.flatnonzero(weights)]
            columns = [
                part.column("doc_id"),
                pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in b] for b in base], base_type),
                pa.array([[dict(zip(("start", "end", "cell", "value"), t, strict=True)) for t in found] for found in tokens], token_type),
                pa.array([cells] + [None] * (len(texts) - 1), cell_type),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "tokens", "reference"])

    place = [("start", pa.int64()), ("end", pa.int64())]
    base_type = pa.list_(pa.struct([("kind", pa.string()), *place]))
    token_type = pa.list_(pa.struct([*place, ("cell", pa.int32()), ("value", pa.int64())]))
    cell_type = pa.list_(pa.struct([("cell", pa.int32()), ("n", pa.int64())]))
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base array<struct<kind: string, start: bigint, end: bigint>>, "
        "tokens array<struct<start: bigint, end: bigint, cell: int, value: bigint>>, reference array<struct<cell: int, n: bigint>>"
    )
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def random_cells(found: DataFrame, false_share: float = FALSE_SHARE) -> list[int]:
    """Cells whose tokens are taken for secrets, from all distinct tokens and references.

    In each encoding and length class, tokens up to a departure are taken as long as the references
    foretell at most ``false_share`` ordinary ones among them, and up to ``MOST`` in any case. There are at most ``BINS`` cells a class.
    """
    tokens = found.select(F.explode("tokens").alias("t")).groupBy("t.cell", "t.value").agg(F.lit(1).alias("one"))
    counted = tokens.groupBy("cell").agg(F.count("*").alias("tokens"), F.lit(0.0).alias("references"))
    reference = found.selectExpr("inline(reference)").groupBy("cell").agg(F.lit(0).cast("bigint").alias("tokens"), (F.sum("n") / WHOLE).alias("references"))
    cells = counted.union(reference).groupBy("cell").agg(F.sum("tokens").alias("tokens"), F.sum("references").alias("references"))
    cells = cells.withColumn("stratum", F.floor(F.col("cell") / BINS))
    whole, upward = Window.partitionBy("stratum"), Window.partitionBy("stratum").orderBy("cell")
    ordinary = (F.sum("references").over(upward) + 1) / (F.sum("references").over(whole) + 1) * F.sum("tokens").over(whole)
    judged = cells.withColumn("good", (ordinary <= false_share * F.sum("tokens").over(upward)) & (F.col("cell") % BINS <= int(_cell(0, np.float64(MOST)))))
    last = F.max(F.when(F.col("good"), F.col("cell"))).over(whole)
    return [r.cell for r in judged.where("tokens > 0").withColumn("last", last).where("cell <= last").select("cell").collect()]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``base`` spans of the fixed patterns and ``more`` spans of random tokens.

    A null or empty text has no spans. Spans are (kind, start, end) in code points, sorted by start.
    Other columns of ``docs`` are ignored; rows that share a doc_id are judged one by one.
    """
    found = stage(scan(docs), "secrets")
    taken = F.array(*[F.lit(c) for c in random_cells(found)]).cast("array<int>")
    random = F.filter("tokens", lambda t: F.array_contains(taken, t.cell))
    more = F.transform(random, lambda t: F.struct(F.lit(RANDOM).alias("kind"), t.start.alias("start"), t.end.alias("end")))
    return found.select("doc_id", "base", more.alias("more"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the fixed patterns' spans, and all spans as text, for every document."""
    order = F.create_map(*[F.lit(x) for k in enumerate((*KINDS, RANDOM)) for x in reversed(k)])

    def joined(spans: F.Column) -> F.Column:
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), order[s.kind].alias("k"), s.end.alias("end"), s.kind.alias("kind"))))
        return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    rows = find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    return rows.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.concat("base", "more")).alias("spans"))
