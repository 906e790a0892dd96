from pyspark.sql import functions as F

from tablescope.llm import lines
from tablescope.llm.stored import stored


def by_brute_force(texts):
    """Every earlier line is compared with every later one."""
    seen, kept = [], []
    for text in texts:
        rest = []
        for line in (text or "").split("\n"):
            words = line.split()
            again = words and any(
                words == other or min(len(words), len(other)) >= 5 and lines.one_word_apart(line, " ".join(other)) for other in seen
            )
            seen += [words] if words else []
            rest += [] if again else [line]
        kept.append(None if text is None else "\n".join(rest))
    return kept


def test_one_word_apart():
    assert lines.one_word_apart("a b c", "a x c") and lines.one_word_apart("a b c", "a c") and lines.one_word_apart("a", "a")
    assert not lines.one_word_apart("a b c", "b a c") and not lines.one_word_apart("a b c d", "a b")


def test_removal_equals_brute_force(documents, prose, odd_texts):
    long = prose(30, 20, per_line=20)
    words = long.split()
    variants = [" ".join(words[:i] + ["new"] + words[i + 1 :]) for i in (0, 7, 19)]
    variants += [" ".join(words[:i] + words[i + 1 :]) for i in (0, 9, 19)] + [long + " more", "Page 3 of 10", "Page 4 of 10"]
    texts = [odd_texts[3], *(f"{prose(40 + i, 30)}\n{v}\n\n{v}" for i, v in enumerate(variants)), long, *odd_texts[:5], *odd_texts[6:]]
    found = lines.remove_repeated_lines(documents(texts)).orderBy("doc_id")
    assert [r["text"] for r in found.collect()] == by_brute_force(texts)


def test_columns_and_odd_rows(documents, prose):
    text = prose(1, 24)
    rows = [(None, text), (2, text), (2, text), (3, "own line here")]
    docs = documents(rows).withColumn("hash", F.lit("clash")).withColumn("line_no", F.lit(5))
    found = lines.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_removed"]
    # Of rows that share an id one keeps the lines, and one without an id comes last.
    kept = sorted((r["doc_id"] or 9, r["text"]) for r in found.collect())
    assert kept == [(2, ""), (2, text), (3, "own line here"), (9, "")]
    assert lines.remove_repeated_lines(documents([])).count() == 0


def test_rows_without_an_id_of_their_own_lose_only_their_own_repeats(documents, prose):
    shared = prose(3, 12)
    for doc_id, from_files in ((None, False), (None, True), (7, True)):
        own = [prose(50 + i, 12) for i in range(6)]
        texts = [f"{shared}\n{own[0]}", f"{own[1]}\n{shared}\n{own[2]}", own[3], f"{own[4]}\n{own[5]}\n\n{shared} more"]
        docs = documents([(1, shared), *((doc_id, t) for t in texts)])
        found = lines.remove_repeated_lines(stored(docs, "documents") if from_files else docs, from_files=from_files)
        kept = {r["text"]: r["n_removed"] for r in found.collect() if r["doc_id"] != 1}
        assert kept == {own[0]: 1, f"{own[1]}\n{own[2]}": 1, own[3]: 0, f"{own[4]}\n{own[5]}\n": 1}
