"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter
from fractions import Fraction

from tidemark.llm.collocations import collocations

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def plain(docs, least, inside, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[k : k + size])] += 1
    longer = Counter()
    for (lang, words), a in counts.items():
        if len(words) == 3 and a >= least:
            for part in (words[:2], words[1:]):
                longer[lang, part] = max(longer[lang, part], a)
    out = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least and 100 * longer[lang, words] < inside * a:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((int(Fraction(1000000 * a * a, l * r)), k) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


def test_collocations_match_a_plain_count(spark):
    random.seed(5)
    words = ["New", "york", "of", "the", "é", "Éa", "city", "x'y", "日本", "0"]
    texts = ["", None, " ", "\n", ".", "one", "new york " * 50, "a\tb  c" * 30]
    for _ in range(60):
        drawn = random.choices(words, range(1, 11), k=40)
        texts.append("".join(w + random.choice(["  ", " ", " ", "\t", ". ", ",", "\r\n"]) for w in drawn) + "New York City")
    docs = [(random.choice(["en", "de", None]), t) for t in texts] * 2
    frame = spark.createDataFrame([(k, lang, t, 7) for k, (lang, t) in enumerate(docs)], "doc_id int, lang string, text string, n int").repartition(5)
    for least, inside, top in ((10, 50, 2000), (3, 80, 12)):
        found = collocations(frame, least, inside, top).collect()
        assert {tuple(r[c] for c in COLUMNS) for r in found} == plain(docs, least, inside, top) and found
    assert collocations(frame.limit(0)).columns == list(COLUMNS) and collocations(frame.limit(0)).isEmpty()


def test_words_that_are_names_of_languages(spark):
    docs = [("en", "de facto rule"), ("de", "en bloc rule"), ("de", "de en"), ("en", "en de")] * 12
    frame = spark.createDataFrame(docs, "lang string, text string").coalesce(1)
    assert {tuple(r[c] for c in COLUMNS) for r in collocations(frame).collect()} == plain(docs, 10, 50, 2000)
