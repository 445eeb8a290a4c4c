import random

import pytest

WORDS = "river stone lantern quiet morning harbour copper window garden winter signal market paper bridge candle".split()


def prose(seed: int, size: int) -> str:
    """Invented text of ``size`` words."""
    random.seed(seed)
    return " ".join(random.choice(WORDS) + random.choice(["", "s", "ed", "ing"]) + str(seed % 7) * (seed % 2) for _ in range(size))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, empty, null, short and long texts, with an extra column of a clashing name."""
    texts = [prose(k, 60) for k in range(8)]
    near = texts[0].split()
    near[30] = "changed"
    texts += [texts[1], texts[1].upper(), " ".join(near), "", None, "one", "one", " \n ", prose(99, 3000)]
    return spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, score double")
