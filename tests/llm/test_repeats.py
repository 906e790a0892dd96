import hashlib
from collections import Counter

import numpy as np
import pytest

from tablescope.llm import repeats
from tablescope.llm.fm_index import FMIndex, repeated_windows


def test_index_counts_every_pattern():
    text = np.random.default_rng(1).integers(1, 4, 300)
    index = FMIndex(text)
    for length in (1, 2, 5):
        for start in range(0, 290, 7):
            pattern = text[start : start + length]
            low, high = np.array([0]), np.array([len(text) + 1])
            for symbol in pattern[::-1]:
                low, high = index.extend(np.array([symbol]), low), index.extend(np.array([symbol]), high)
            expected = sum(np.array_equal(text[i : i + length], pattern) for i in range(len(text) - length + 1))
            assert high[0] - low[0] == expected
    assert repeated_windows(np.array([1, 2, 0, 1, 2, 0, 2, 1]), np.array([0, 3, 6]), 2).tolist() == [True, True, False]


def by_brute_force(texts):
    words = [(t or "").encode().split() for t in texts]
    size = repeats.WINDOW
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        yield len(w), len(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most", [repeats.MAX_STRETCHES, 1])
def test_removal_equals_brute_force(documents, prose, odd_texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", most)
    common, short = prose(10, 50), prose(11, 34)
    texts = [
        *odd_texts, *(f"{prose(100 + i, 60)} {common} {prose(200 + i, 9)}" for i in range(12)),
        f"{short} x", f"{short} y", f"{short} x", "same " * 300, common + " " + common, " ".join(common.split()[4:40]),
    ]
    found = repeats.remove_repeated_passages(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:4] for r in found] == list(by_brute_force(texts))


def test_empty_table_and_repeated_ids(documents, prose):
    assert repeats.remove_repeated_passages(documents([])).count() == 0
    rows = [(1, prose(1, 50)), (1, prose(2, 50)), (None, prose(3, 50)), (None, prose(3, 50))]
    found = repeats.remove_repeated_passages(documents(rows)).collect()
    assert sorted(((r["doc_id"] is None), r["n_removed"]) for r in found) == [(False, 0), (False, 0), (True, 50), (True, 50)]
