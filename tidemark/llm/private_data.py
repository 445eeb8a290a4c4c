"""Personal data in texts: fixed patterns, extended by bootstrapped contextual extraction.

The fixed patterns find well-formed e-mail and IP addresses, card and phone numbers. Those are
seeds: the word before and the shape of each seed form a lexical pattern, as does either alone.
Spark scores the graph of patterns and instances in turns, and patterns that mostly lead to known
instances mark identifiers that the fixed patterns miss, in other shapes too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import slices, stage
from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
# Tokens that may be an identifier: they hold a digit or an at sign, spelled out or not.
# Each is looked through once, from its start, so that texts without blanks stay linear.
_CANDIDATE = re.compile(r"(?<!\S)(?:[^\s0-9@\[(]++|(?!\[at\]|\(at\))[\[(])*+(?:[0-9@]|\[at\]|\(at\))\S*+")
# Identifiers with blanks inside: numbers in groups, and addresses with the at sign spelled out.
_GROUPS = re.compile(r"(?<![0-9])\(?[0-9]+\)?(?:[\x20./-]{1,2}\(?[0-9]+\)?)+")
_SPELLED = re.compile(r"(?<![\w.%+-])[\w.%+-]++\x20?[\[(]at[\])]\x20?[\w-]+(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]+)*")
MIN_SUPPORT, MIN_CONFIDENCE, TURNS = 5, 0.9, 3


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, at sign and dotted domain, found from each at sign outwards.

    Only the run of local characters before an at sign can start a match, so long texts stay linear.
    """
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed personal data as (kind, start, end) in code points, by kind, then start."""
    spans = [("email", *span) for span in _emails(text)]
    numbers = _DIGITS.search(text)
    if not numbers:
        return spans
    for match in _IP.finditer(text, numbers.start()):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text, numbers.start()):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def _shape(token: str) -> str:
    """The token's runs of letters, digits and other signs with their lengths, such as n3-1n4."""
    kinds = "".join("a" if c.isalpha() else "n" if c.isdigit() else c for c in token)
    return re.sub(r"(.)\1*", lambda run: f"{run[1]}{len(run[0])}", kinds)


def _occurrences(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str, str, str, str]]:
    """(start, end, kind or '', value, shape, context) of every seed and every other candidate token."""
    found = [(start, end, kind) for kind, start, end in spans]

    def add(matches: Iterator[re.Match]) -> None:
        taken, at = sorted((start, end) for start, end, _ in found), 0
        for match in matches:
            start, end = match.start(), match.start() + len(match[0].rstrip(".,;:!?"))
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if end - start >= 6 and not (at < len(taken) and taken[at][0] < end):
                found.append((start, end, ""))

    if "at]" in text or "at)" in text:
        add(_SPELLED.finditer(text))
    add(match for match in _GROUPS.finditer(text) if " " in match[0] and 7 <= sum(c.isdigit() for c in match[0]) <= 19)
    add(_CANDIDATE.finditer(text))
    for start, end, kind in found:
        before = text[max(0, start - 40) : start].lower().split()
        context = re.sub("[0-9]", "0", " ".join(before[-1:]))
        yield start, end, kind, text[start : min(end, start + 200)], _shape(text[start : min(end, start + 64)]), context


def scan(docs: DataFrame) -> DataFrame:
    """Per row (doc_id, text): the fixed patterns' spans and every candidate occurrence with its context."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "kind", "value", "shape", "context")
        for part in slices(batches):
            base, near = [], []
            for text in part.column("text").to_pylist():
                spans = base_spans(text or "")
                base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
                near.append([dict(zip(names, o, strict=True)) for o in _occurrences(text or "", spans)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(base, base_type), pa.array(near, near_type)], ["doc_id", "base", "near"])

    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    base_type = pa.list_(pa.struct(span))
    near_type = pa.list_(pa.struct([*span[1:], span[0], ("value", pa.string()), ("shape", pa.string()), ("context", pa.string())]))
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base array<struct<kind: string, start: bigint, end: bigint>>, "
        "near array<struct<start: bigint, end: bigint, kind: string, value: string, shape: string, context: string>>"
    )
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def _uses(found: DataFrame) -> DataFrame:
    """Every occurrence once for each pattern it supports: the word before it or any ('') as context,
    and its exact shape, its shape without lengths or any ('')."""
    each = found.select("doc_id", F.explode("near").alias("o")).select("doc_id", "o.*")
    each = each.withColumn("context", F.explode(F.array_distinct(F.array("context", F.lit("")))))
    shapes = F.array("shape", F.regexp_replace("shape", "[0-9]+", ""), F.lit(""))
    return each.withColumn("shape", F.explode(F.array_distinct(shapes))).where("context <> '' OR shape <> ''")


def learn_patterns(found: DataFrame, turns: int = TURNS) -> DataFrame:
    """Patterns (context, shape, target, confidence) that reliably lead to one kind of identifier.

    A pattern's confidence is the mean belief in its distinct instances; an unseen instance is
    believed as far as the most confident pattern that leads to it. Seeds are believed fully.
    Each turn carries belief from instances to patterns and back. A context for any shape counts
    seeds alone, as its other instances may be anything.
    """
    links = stage(_uses(found).groupBy("context", "shape", "value").agg(F.max("kind").alias("kind")), "pattern-links")
    sizes = stage(links.groupBy("context", "shape").agg(F.count("*").alias("support")).where(F.col("support") >= MIN_SUPPORT), "pattern-sizes")
    seeds = links.where("kind <> ''").select("value", F.col("kind").alias("target"), F.lit(1.0).alias("belief")).distinct()
    beliefs, patterns = seeds, None
    for _ in range(turns):
        belief = F.when(F.col("shape") != "", F.col("belief")).otherwise(F.floor("belief"))
        sums = links.join(beliefs, "value").groupBy("context", "shape", "target").agg(F.sum(belief).alias("sum"))
        patterns = stage(sums.join(sizes, ["context", "shape"]).select("context", "shape", "target", (F.col("sum") / F.col("support")).alias("confidence")), "patterns")
        learned = links.where("kind = ''").join(patterns, ["context", "shape"]).groupBy("value", "target").agg(F.max("confidence").alias("belief"))
        beliefs = seeds.union(learned.join(seeds, ["value", "target"], "left_anti"))
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``base`` spans of the fixed patterns and ``more`` spans of learned ones.

    A null text counts as empty and has no spans. Spans are (kind, start, end) in code points.
    """
    found = stage(scan(docs), "private-data")
    uses = _uses(found).where("kind = ''")
    best = F.max_by("target", F.struct("confidence", "target")).alias("kind")
    more = uses.join(learn_patterns(found), ["context", "shape"]).groupBy("doc_id", "start", "end").agg(best)
    more = more.groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    return found.select("doc_id", "base").join(more, "doc_id", "left")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the fixed patterns' spans, and all spans as text, for every document."""
    order = F.create_map(*[F.lit(x) for k in enumerate(KINDS) for x in reversed(k)])

    def joined(spans: str) -> F.Column:
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(order[s.kind].alias("k"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
        return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    rows = find_private_data(read_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    every = rows.withColumn("every", F.concat("base", F.coalesce("more", F.expr("array()"))))
    return every.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("every").alias("spans"))
