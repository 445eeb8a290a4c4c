"""Fixed patterns of personal data against plain expressions, and very long texts. All values are made up."""

import random
import re
import time

import pytest

from tidemark.llm.private_data import KINDS, _occurrences, base_spans


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match[0])


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def test_fixed_patterns_match_plain_expressions():
    random.seed(8)
    pieces = ["a", "b.c", "@", "x@y.de", ".", "-", " ", "+", "(", ")", "1", "25", "255", "4111111111111111", "10.0.0.1", "+49 30 123456", "é", "_", "\n"]
    for _ in range(6000):
        text = "".join(random.choices(pieces, k=20))
        plain = [(kind, *m.span()) for kind in KINDS for m in re.finditer(PLAIN[kind][0], text) if PLAIN[kind][1](m)]
        assert base_spans(text) == plain


@pytest.mark.parametrize("unit", ["9", "x", "中", "1.", "a@", "+1 ", "(at", "[", "1 ", "x.y@z", "(1) "])
def test_long_texts_without_an_end_stay_linear(unit):
    text = unit * (400_000 // len(unit))
    start = time.process_time()
    spans = base_spans(text)
    for _ in _occurrences(text, spans):
        pass
    assert time.process_time() - start < 8
