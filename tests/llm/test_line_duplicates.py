"""Repeated lines against a plain comparison of all pairs of lines."""

import random

from tidemark.llm.line_duplicates import WORD_EDITS, drop_repeated_lines, repeated_lines

from .conftest import prose


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def alike(a, b):
    words_a, words_b = a.split(" "), b.split(" ")
    allowed = max((edits for words, edits in WORD_EDITS if min(len(words_a), len(words_b)) >= words), default=0)
    return distance(words_a, words_b) <= allowed or (abs(len(a) - len(b)) <= 1 and distance(a, b) <= 1)


def changed(line, edits):
    """``line`` with words replaced, left out or added, or with one blank lost."""
    words = line.split(" ")
    for _ in range(edits):
        at = random.randrange(len(words))
        words[at : at + random.randint(0, 1)] = random.choice([[], ["added"]])
    return " ".join(words) if edits else line.replace(" ", "", 1)


def test_same_lines_as_comparing_all_pairs(spark):
    bases = [prose(k, size) for k, size in enumerate((7, 12, 19, 20, 21, 30, 39, 40, 42, 60))]
    random.seed(5)
    lines = bases + [changed(line, edits) for line in bases for edits in (0, 1, 1, 2, 3, 4)] + bases[:2]
    lines = [line for line in lines if len(line) >= 40]
    gone = {k for k, line in enumerate(lines) if line in lines[:k] or any(alike(line, other) for other in lines[: lines.index(line)])}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {row.doc_id for row in repeated_lines(docs).collect()} == gone
    assert 20 < len(gone) < len(lines) - len(bases) // 2


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
