import re
from collections import Counter

from pyspark.sql import functions as F

from tablescope.llm import collocations

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_brute_force(rows, min_count=10, most=2000):
    """Every phrase is counted and every longer phrase around it is looked at."""
    found = []
    for lang in sorted({lang or "und" for _, lang in rows}):
        counts, total = Counter(), 0
        for text, _ in (r for r in rows if (r[1] or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
                words = re.findall(r"[^\x20\x09]+", piece)
                total += len(words)
                counts.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        kept = []
        for phrase, a in often.items():
            if any(100 * b >= 50 * a and phrase in (longer[:-1], longer[1:]) for longer, b in often.items() if len(longer) == 3 > len(phrase)):
                continue
            cuts = [(1000000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return found


def test_phrases_equal_brute_force(spark, data_root, odd_texts):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text", "lang")
    made_up = [(t, None) for t in odd_texts] + [("New York, new york. New\tYork City; É é A\x0bb", "xx")] * 12 + [("a a a a a a a a a a a a a 🙂 b", "yy")] * 2
    docs = docs.union(spark.createDataFrame(made_up, docs.schema))
    rows = [tuple(r) for r in docs.collect()]
    expected = by_brute_force(rows)
    assert len(expected) > 200
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == sorted(expected)
    assert sorted(map(tuple, collocations.collocations(docs, most=7).collect())) == sorted(by_brute_force(rows, most=7))


def test_scores_are_exact_for_products_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 4_000_000_000_003, 3_000_000_000_007
    counts = spark.createDataFrame([("en", 2, "x y", a), ("en", 1, "x", left), ("en", 1, "y", right)], "lang string, size int, phrase string, n long")
    assert collocations._cut_scores(counts).first()["score"] == 1000000 * a * a // (left * right)


def test_clashing_columns_and_empty_tables(documents):
    docs = documents(["p q"] * 10).withColumn("w0", F.lit("clash")).withColumn("n", F.lit(1)).withColumn("size", F.lit(5))
    assert [tuple(r) for r in collocations.collocations(docs).collect()] == [("en", 1, "p q", 10, 10, 10, 20, 1000000)]
    assert collocations.collocations(documents([])).count() == 0
