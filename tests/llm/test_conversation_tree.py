"""The prefix tree against a plain one, with runs so short that most nodes lie in several."""

import hashlib
import random
import zlib

import pytest

from tidemark.llm import conversation_tree as tree


def plain(conversations, grafted):
    """Every opening and its figures, from nested loops over all conversations."""
    turns = {}
    for c, turn, role, text in conversations:
        turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(rows)] for c, rows in turns.items()}
    if grafted:
        cuts = {c: zlib.crc32(str(c).encode()) % 9 for c in told}
        told = {c: told.get(c - c % 5, [])[: cuts[c]] + own[cuts[c] :] for c, own in told.items()}
    nodes = {tuple(own[:d]) for own in told.values() for d in range(len(own) + 1)}
    members = {n: [c for c, own in told.items() if tuple(own[: len(n)]) == n] for n in nodes}
    rows = []
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        ends = sorted(c for c in members[n] if len(told[c]) == len(n))
        rows.append((
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), sum(len(m) == len(n) + 1 for m in below),
            sum(not any(len(o) > len(m) and o[: len(m)] == m for o in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("run_turns", [1, 9, tree.RUN_TURNS])
def test_tree_matches_a_plain_one(spark, monkeypatch, run_turns):
    monkeypatch.setattr(tree, "RUN_TURNS", run_turns)
    monkeypatch.setattr(tree, "ID_BLOCK", 7)
    random.seed(run_turns)
    says = [("user", "é"), ("user", "hello"), (None, "hello"), ("bot", None), ("bot", ""), ("", "x" * 300)]
    rows = []
    for c in range(90):  # made-up chats: few different turns, so that many openings are shared
        for turn in range(random.choice([1, 2, 3, 5, 12])):
            rows.append((c * 2, random.choice([turn, turn, None]), *random.choices(says, range(6, 0, -1))[0]))
    rows += [(c, 0, "user", "same") for c in range(1000, 1040)] + [(2001, t, "bot", "long") for t in range(150)] + rows[:5]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    turns = tree.turn_tokens(frame.repartition(4))
    for grafted, members in ((True, tree.grafted_sequences(turns)), (False, tree.sequences(turns))):
        found = tree.prefix_tree(members)
        assert found.columns == list(tree.COLUMNS)
        assert sorted(map(tuple, found.collect()), key=str) == plain(rows, grafted)
    assert tree.prefix_tree(tree.sequences(turns.limit(0))).isEmpty()
