import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablescope.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers(tokenizer, odd_texts):
    encode = packing.Encoder(VOCABULARY).encode
    spaced = ["a  b", "a ", " ", " a b", "a\n b", "a \nb", "x   y", "a  b", "it's 's 12 a1 \t", "\n\nb c", "<|endoftext|> x", "日本 語 🙂 ok"]
    spaced += ["end <|endoftext|> next", "a<|endoftext|>b  <|endoftext|>", " \n<|endoftext|><|endoftext|>\n\n c", "<|endoftext|", "it<|endoftext|>'s "]
    for text in [t or "" for t in odd_texts] + spaced:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:30])


def test_long_runs_of_white_space(tokenizer):
    encode = packing.Encoder(VOCABULARY).encode
    for text in (" " * 2_000_000, "a" + "\t" * 2_000_000 + "b", "\n" * 2_000_000 + "<|endoftext|>"):
        assert np.array_equal(np.frombuffer(encode(text), "<u4"), tokenizer.encode(text, add_special_tokens=False).ids)


def test_patterns_use_every_length_once():
    rng = np.random.default_rng(2)
    counts = {int(n): int(c) for n, c in zip(rng.choice(np.arange(1, 1025), 300, replace=False), rng.integers(1, 500, 300))}
    patterns = packing.pack_lengths(counts)
    used: dict[int, int] = {}
    for repeats, lengths in patterns:
        assert sum(lengths) <= 1024 and repeats > 0
        for length in lengths:
            used[length] = used.get(length, 0) + repeats
    assert used == counts
    least = sum(n * c for n, c in counts.items()) / 1024
    assert sum(repeats for repeats, _ in patterns) <= 1.04 * least


def test_two_documents_replace_a_smaller_one():
    assert (1, [6, 2, 2]) in packing.pack_lengths({6: 1, 3: 1, 2: 2}, 10)


def test_round_trip(spark, documents, odd_texts, tokenizer):
    texts = [*odd_texts, *odd_texts]
    found = packing.pack(documents(texts), VOCABULARY).toPandas()
    for doc_id, pieces in found.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4")
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() == len(ids)
        assert (pieces["length"][1:] == 1024).all()
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"])]
    for _, places in found.sort_values("offset").groupby("sequence_id"):
        assert places["offset"].tolist() == [0, *places["length"].cumsum()[:-1]] and places["length"].sum() <= 1024
    assert found["doc_id"].nunique() == len(texts)
    assert packing.pack(documents([]), VOCABULARY).count() == 0
    assert packing.pack(documents([(1, "a"), (1, "a"), (None, "b")]), VOCABULARY).count() == 3
