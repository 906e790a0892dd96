import re

import numpy as np
import pyarrow as pa

from tablescope.llm.words import run_hashes, split_words, text_slices


def test_words_match_a_regular_expression(odd_texts):
    words = split_words(pa.array(odd_texts, pa.string()))
    found = [[] for _ in odd_texts]
    for text, start, end in zip(words.text, words.start, words.end):
        found[text].append(words.data[start:end].tobytes().decode())
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in odd_texts]


def test_equal_words_and_runs_have_equal_hashes_anywhere():
    a, b = split_words(pa.array(["x one two three"])), split_words(pa.array(["", "one two", "three two one"]))
    assert a.hash[1] == b.hash[0] and a.hash[3] == b.hash[2]
    assert run_hashes(a.hash, 2)[1] == run_hashes(b.hash, 2)[0]
    assert len(np.unique(run_hashes(b.hash, 2))) == 4


def test_slices_cover_every_row(odd_texts):
    batch = pa.record_batch([pa.array(odd_texts * 30, pa.string())], ["text"])
    parts = list(text_slices(batch))
    assert len(parts) > 1 and pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
