"""Secrets: the fixed patterns against plain expressions, and the randomness tests on made-up tokens."""

import base64
import hashlib
import random
import re

import numpy as np

from llm.conftest import prose
from tidemark.llm.secrets import BINS, ENCODINGS, LENGTHS, WHOLE, _code_tables, base_spans, departure, find_secrets, reference_weights

PLAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def test_fixed_patterns_match_plain_expressions():
    random.seed(2)
    pieces = ["token", "API_KEY", "apikey", "Secret", "password", " ", "  ", ":", "=", '"', "'", "AKIA", "a1b2c3d4", "0123456789abcdef", "ZX81", "é", "\n", "-", "."]
    for _ in range(3000):
        text = "".join(random.choices(pieces, k=25))
        plain = [(kind, *m.span()) for kind, (expression, fits) in PLAIN.items() for m in re.finditer(expression, text) if fits(m)]
        assert base_spans(text) == sorted(plain, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_random_codes_depart_little_and_patterns_much():
    numbers = np.random.default_rng(3)
    for size in (16, 32, 64):
        near = departure(numbers.integers(0, size, (2000, 80)), size)
        assert 2 < near.mean() < 5
        assert departure(np.tile(np.arange(8), (1, 10)), size)[0] > 40
        assert departure(np.zeros((1, 80), np.int64), size)[0] > 40


def made_up_token(k: int) -> str:
    """A random token without a keyword before it; made up for the test."""
    return base64.b64encode(hashlib.sha384(str(k).encode()).digest()).decode()[:60]


def test_random_tokens_are_found_and_long_words_are_not(spark):
    texts, planted = [], {}
    for k in range(600):
        text = prose(k, 120)
        if k % 6 == 0:
            text = f"see {made_up_token(k)} and {text}"
            planted[k] = (4, 64)
        elif k % 6 == 1:
            text += " /" + "-".join(prose(k, 9).split()) + "/index_of_the_long_winter_market"
        texts.append((k, text, "x"))
    texts += [(600, None, "x"), (601, "", "x"), (602, "token = 'abcdefgh'", "x"), (603, "a" * 1_000_000, "x"), (604, "é" * 40, "x"), (605, "9" * 1_000_000, "x")]
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame(texts, "doc_id int, text string, base string")).collect()}
    caught = {k for k, r in found.items() if [(s.start, s.end) for s in r.more] == [planted.get(k)]}
    assert len(found) == len(texts) and len(caught) >= 0.9 * len(planted)
    assert sum(len(r.more) for k, r in found.items() if k not in planted) <= 2
    assert [tuple(s) for s in found[602].base] == [("assign", 0, 17)] and not found[600].base and not found[601].more
    assert find_secrets(spark.createDataFrame([], "doc_id int, text string")).isEmpty()


def test_reference_tokens_come_from_all_of_a_text():
    texts = [prose(k, size) for k, size in enumerate((0, 3, 40, 900))] + ["é" * 50]
    found = reference_weights(texts, _code_tables()).reshape(len(ENCODINGS), len(LENGTHS), BINS)
    for encoding, alphabet in enumerate(ENCODINGS):
        for k, length in enumerate(LENGTHS):
            strung = [[alphabet.index(c) for c in text if c in alphabet] for text in texts]
            expected = [0] * BINS
            for s in strung:
                tokens = [s[min(at, len(s) - length) :][:length] for at in range(0, len(s), length)] if len(s) >= length else []
                for token in tokens:
                    expected[min(BINS - 1, int(8 * np.sqrt(departure(np.array([token]), len(alphabet))[0])))] += WHOLE // len(tokens)
            assert found[encoding, k].tolist() == expected
