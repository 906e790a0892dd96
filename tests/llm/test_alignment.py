import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tablescope.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARIES = [os.path.join(FOLDER, name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]


@pytest.fixture(scope="module")
def tokenized():
    """Both vocabularies' ids of a whole text, with the byte at which each ends."""
    bytewise = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=VOCABULARIES[1])

    def ends(tokens):
        total, found = 0, []
        for token_id, size in tokens:
            total += size
            found.append((token_id, total))
        return found

    def size(piece_id):
        return 1 if pieces.is_byte(piece_id) else len(pieces.id_to_piece(piece_id).replace("▁", " ").encode())

    def make(text):
        if not text or "▁" in text:
            return [], []
        a = bytewise.encode(" " + text, add_special_tokens=False)
        return ends((i, len(t)) for i, t in zip(a.ids, a.tokens)), ends((i, size(i)) for i in pieces.encode(text))

    return make


def by_brute_force(texts, tokenized):
    """Every token is compared with every token of the other side by its end."""
    documents = []
    for text in texts:
        a, b = tokenized(text)
        common = sorted({end for _, end in a} & {end for _, end in b})
        links = [(i, j) for end in common for i, e in a if e == end for j, f in b if f == end]
        groups, before = [], 0
        for end in common:
            sides = (",".join(str(i) for i, e in side if before < e <= end) for side in (a, b))
            groups.append("|".join(sides))
            before = end
        documents.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in documents for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (
            a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for a, b, groups, links in documents
    ]


def odd_strings():
    """Made-up texts of characters that tokenizers treat specially."""
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "🙂", "日本", "<s>", "<0x0A>", "<|endoftext|>", "'s", "12", " ", "​", "½", "ﬁ", " ", "\x1c", ".", "...", "\x00"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]


def test_alignment_equals_brute_force(documents, odd_texts, prose, tokenized):
    texts = [*(t for t in odd_texts if len(t or "") < 5000), prose(7, 300), "x ▁ y", *odd_strings()]
    found = alignment.align_tokenizers(documents(texts), *VOCABULARIES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == by_brute_force(texts, tokenized)


def test_rare_and_frequent_pairs_meet_the_same_counts(documents, prose, monkeypatch):
    docs = documents([prose(i, 60) for i in range(20)])
    expected = sorted(map(tuple, alignment.align_tokenizers(docs, *VOCABULARIES).collect()))
    monkeypatch.setattr(alignment, "_FREQUENT_PAIRS", 30)
    assert sorted(map(tuple, alignment.align_tokenizers(docs, *VOCABULARIES).collect())) == expected


def test_long_texts_repeated_rows_and_empty_tables(documents, odd_texts):
    docs = documents([(None, odd_texts[5]), (None, odd_texts[5]), (3, " " * 1_200_000)]).withColumn("row", F.lit("clash")).withColumn("pairs", F.lit(1))
    found = alignment.align_tokenizers(docs, *VOCABULARIES).orderBy("doc_id").collect()
    assert found[0] == found[1] and found[0]["n_links"] > 30_000 and found[2]["n_a"] > 1_000_000
    assert alignment.align_tokenizers(documents([]), *VOCABULARIES).count() == 0
