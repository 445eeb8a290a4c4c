"""Repeated lines across documents, exact or nearly so, with DataFrame functions only.

Lines are near copies if few words differ, the more the longer they are (``WORD_EDITS``), or a
single character. Two lines within e edits share one of e + 1 segments, shifted by no more than
the edits around it. Segments are indexed by line length and segment number; lines probe the index
with the pieces that could be such a segment. Candidates are verified by a bit-parallel edit
distance over the band of diagonals that the edits can reach.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import stage
from tidemark.sources.tables import read_table

# Lines of at least so many words are near copies if so many words differ.
WORD_EDITS = ((40, 3), (20, 2), (5, 1))
MIN_CHARS, MIN_NEAR_CHARS = 20, 40
# Scripts written without blanks count every character as a word.
_WORD_END = r" |(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# These scripts all lie in this range; other lines are split at blanks alone, which is much faster.
_MAY_LACK_BLANKS = r"[\x{E00}-\x{10FFFF}]"


def _words(line: str) -> Column:
    return F.when(F.col(line).rlike(_MAY_LACK_BLANKS), F.split(line, _WORD_END)).otherwise(F.split(line, " "))


def within_edits(a: str, b: str, edits: int) -> Column:
    """Whether arrays ``a`` and ``b`` are at most ``edits`` edits apart (their sizes are).

    Row d has a bit for each diagonal that d edits reach after the items of ``b`` read so far.
    A match keeps a diagonal. An edit moves it to the next row: on the same diagonal (another
    item), on the one below (one too many in ``b``) or above (one missing in ``b``).
    """
    full = (1 << (2 * edits + 1)) - 1

    def read(rows: Column, at: Column) -> Column:
        same = F.lit(0)
        for k in range(2 * edits + 1):
            same = same + F.when(F.get(a, at.i + (k - edits)) == at.c, 1 << k).otherwise(0)
        out = []
        for d in range(edits + 1):
            row = rows[f"r{d}"].bitwiseAND(same)
            if d:
                before = rows[f"r{d - 1}"]
                row = row.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(out[-1], 1))
            out.append(row.bitwiseAND(F.lit(full)))
        return F.struct(*(row.alias(f"r{d}") for d, row in enumerate(out)))

    start = F.struct(*(F.lit(sum(1 << k for k in range(edits, edits + d + 1)) & full).alias(f"r{d}") for d in range(edits + 1)))
    letters = F.transform(b, lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    goal = F.call_function("shiftleft", F.lit(1), F.size(a) - F.size(b) + edits)
    return F.aggregate(letters, start, read, lambda rows: rows[f"r{edits}"].bitwiseAND(goal) != 0)


def _pieces(edits: int, less: int) -> list[dict[str, int]]:
    """Pieces of a line that may equal a segment of a line ``less`` items shorter, within ``edits`` edits.

    A piece is segment ``k`` of ``edits + 1``, moved by ``shift`` items. Unmoved pieces for its own size are the
    line's segments. Of two lines of one size, one holds a segment of the other unmoved or moved forward.
    """
    out = []
    for k in range(edits + 1):
        low, high = max(-k, less - (edits - k)), min(k, less + (edits - k))
        out += [{"edits": edits, "less": less, "k": k, "shift": shift} for shift in range(low if less else 0, high + 1)]
    return out


def _word_pieces() -> Column:
    """For each number of words, up to that from which nothing changes, the pieces that a line is cut into."""
    most = max(edits for _, edits in WORD_EDITS)
    table = []
    for size in range(max(words for words, _ in WORD_EDITS) + most + 1):
        allowed = [max((edits for words, edits in WORD_EDITS if size - less >= words), default=0) for less in range(most + 1)]
        table.append([piece for less, edits in enumerate(allowed) if edits and less <= edits for piece in _pieces(edits, less)])
    return F.from_json(F.lit(json.dumps(table)), "array<array<struct<edits: int, less: int, k: int, shift: int>>>")


def _by_words(size: Column, value: Callable[[int], Column], otherwise: Column) -> Column:
    """``value`` of the word edits that a line of ``size`` words may have."""
    for words, edits in sorted(WORD_EDITS):
        otherwise = F.when(size >= words, value(edits)).otherwise(otherwise)
    return otherwise


def _keyed(lines: DataFrame) -> DataFrame:
    """Columns key, own and h1: every piece of every line; ``own`` marks the line's segments."""

    def keys(pieces: Column, size: Column, cut: Callable[[Column, Column], Column]) -> Column:
        def key(piece: Column) -> Column:
            indexed = size - piece.less
            base = F.call_function("div", indexed, piece.edits + 1).cast("int")
            length = F.when(piece.k < piece.edits, base).otherwise(indexed - base * piece.k)
            value = F.xxhash64(indexed, piece.k, cut(base * piece.k + piece["shift"] + 1, length))
            return F.struct(value.alias("key"), ((piece.less == 0) & (piece["shift"] == 0)).alias("own"))

        return F.transform(pieces, key)

    hashed = lines.select("h1", "line", "n_chars", F.transform(_words("line"), lambda word: F.xxhash64(word)).alias("words"))
    size, table = F.size("words"), _word_pieces()
    by_words = keys(F.get(table, F.least(size, F.size(table) - 1)), size, lambda start, length: F.slice("words", start, length))
    # From two word edits on, those include any edit of one character, a blank too.
    few = size <= min(words for words, edits in WORD_EDITS if edits > 1)
    one = F.from_json(F.lit(json.dumps(_pieces(1, 0) + _pieces(1, 1))), "array<struct<edits: int, less: int, k: int, shift: int>>")
    by_characters = F.when(few, keys(one, F.col("n_chars"), lambda start, length: F.substr("line", start, length)))
    both = F.concat(by_words, F.coalesce(by_characters, F.array().cast("array<struct<key: bigint, own: boolean>>")))
    return hashed.select("h1", F.inline(both))


def _near_copies() -> Column:
    """Whether ``line_a`` and ``line_b``, with their words, are near copies."""
    a, b = F.size("words_a"), F.size("words_b")

    def near(edits: int) -> Column:
        return F.when(F.abs(a - b) <= edits, within_edits("words_a", "words_b", edits)).otherwise(False)

    one_character = F.when(F.abs(F.length("line_a") - F.length("line_b")) <= 1, F.levenshtein("line_a", "line_b", 1) >= 0).otherwise(False)
    return _by_words(F.least(a, b), near, F.lit(False)) | one_character


def _confirmed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every ``b`` once that is a near copy of an ``a``, of pairs of places of lines."""
    a, b = (texts.select(F.col("first").alias(s), F.col("line").alias(f"line_{s}"), F.col("words").alias(f"words_{s}")) for s in "ab")
    both = pairs.select("a", "b").distinct().join(a, "a").join(b, "b")
    # Every edit changes one word of a line at most, or two if it is a blank.
    most = F.greatest(_by_words(F.least(F.size("words_a"), F.size("words_b")), F.lit, F.lit(0)), F.lit(2))
    likely = both.where(F.size(F.array_except("words_a", "words_b")) <= most)
    return stage(likely.where(_near_copies()).select("b").distinct(), "near-lines")


def _later_near_copies(lines: DataFrame) -> DataFrame:
    """Hashes (h1, h2) of lines whose first copy follows a near copy.

    Only pieces that different lines share are kept with their lines; all others end as one row of a sum.
    """
    keyed = _keyed(lines)
    shared = keyed.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high"), F.max("own").alias("own"))
    shared = stage(shared.where("own AND low < high").select("key"), "shared-pieces")
    members = stage(keyed.join(shared, "key").distinct(), "members")
    wanted = stage(members.select("h1").distinct(), "wanted-lines")
    firsts = lines.join(wanted, "h1").groupBy("h1", "h2", "line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    texts = stage(firsts.withColumn("words", _words("line")), "line-texts")

    placed = stage(members.join(texts.select("h1", "first"), "h1").select("key", "own", "first"), "placed")
    index, probe = placed.where("own").select("key", F.col("first").alias("a")), placed.select("key", F.col("first").alias("b"))
    # Most near copies are found beside the first line of a key; only the others meet every line of their keys,
    # so a large group of near copies isn't compared pair by pair.
    easy = _confirmed(texts, index.groupBy("key").agg(F.min("a").alias("a")).join(probe, "key").where("a < b"))
    others = [side.join(easy.select(F.col("b").alias(name)), name, "left_anti") for side, name in ((index, "a"), (probe, "b"))]
    pairs = index.join(others[1], "key").where("a < b").select("a", "b").union(others[0].join(probe, "key").where("b < a").select("b", "a"))
    later = easy.union(_confirmed(texts, pairs)).select(F.col("b").alias("first"))
    return texts.join(later, "first", "left_semi").select("h1", "h2")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_near_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """Positions (doc_id, line_no) of lines that repeat an earlier line.

    Lines are ordered by doc_id, then position; ``doc_id`` must be unique. A line of at least ``min_chars``
    characters goes if an equal line comes before it; of at least ``min_near_chars``, also if its first copy
    follows a near copy. Null texts have no lines.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("n_chars", F.length("line")).where(F.col("n_chars") >= min_chars)
    lines = lines.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})
    near = _later_near_copies(lines.where(F.col("n_chars") >= min_near_chars)).withColumn("near", F.lit(True))
    copies = lines.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"))
    copies = stage(copies.where("copies > 1").drop("copies"), "copies")
    marked = stage(copies.join(near, ["h1", "h2"], "full"), "repeated")
    here = F.struct("doc_id", "line_no")
    return lines.select("doc_id", "line_no", "h1", "h2").join(marked, ["h1", "h2"]).where(F.col("near") | (here != F.col("first"))).select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_near_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``n_removed``, the number of lines cut.

    The first copy of every line stays, as do short lines; null and empty texts stay as they are.
    """
    gone = repeated_lines(docs, min_chars, min_near_chars).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    joined = docs.drop("n_removed", "gone").join(gone, "doc_id", "left")
    return joined.withColumns({"text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest), "n_removed": F.coalesce(F.size("gone"), F.lit(0)).cast("long")}).drop("gone")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that earlier documents or lines hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
