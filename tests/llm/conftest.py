import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, words)`` returns reproducible lines."""
    syllables = "ka lo mi ren tu sa vel dor in pa qui sto be zan fer".split()

    def make(seed, n_words, per_line=12):
        rng = random.Random(seed)
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)]
        return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of ``documents`` from texts; ids count from 0 unless given as pairs."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty, blank, repeated and very long texts, and accents."""
    return [None, "", " \n\t ", prose(1, 90), prose(1, 90), prose(2, 30_000), "Ça va? Ñandú «él»\x0b x", "a"]
