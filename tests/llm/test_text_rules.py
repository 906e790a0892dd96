import re
from collections import Counter

from pyspark.sql import functions as F

from tablescope.llm import text_rules
from tablescope.llm.text_rules import Rule


def counted(text):
    """The counts by brute force, phrase by phrase."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(phrases)
    repeated = {i + k for i, phrase in enumerate(phrases) if times[phrase] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(documents, odd_texts, prose):
    line = prose(5, 8)
    texts = [*odd_texts, "a a a a", "a b a b a b", f"{line}\n{line} \n\n{line}\n \n", "x#*$ %&|<> ##", "\n a\tb\x0bc d \n", "🙂 🙂é 🙂"]
    found = text_rules.apply_rules(documents(texts)).orderBy("doc_id")
    rows = found.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert [tuple(r) for r in rows] == [counted(t) for t in texts]


def test_verdicts(documents, prose):
    clean = " the ".join(prose(i, 2) for i in range(40))
    texts = {
        "clean": clean,
        "short": " ".join(clean.split()[:49]),
        "repetitive": " ".join([prose(1, 30)] * 3),
        "symbols": clean.replace(" ", "# "),
        "capitals": clean.upper(),
        "lines": "\n".join(f"{prose(i, 1)}\nthe\nof" for i in range(40)),
        "null": None,
    }
    found = {name: r for name, r in zip(texts, text_rules.apply_rules(documents(texts.values())).orderBy("doc_id").collect())}
    assert {name for name, r in found.items() if r["kept"]} == {"clean"}
    assert {name for name, r in found.items() if r["base_failed"]} == {"short", "repetitive", "null"}
    assert "symbols" in found["symbols"]["failed_rules"] and found["lines"]["failed_rules"] == ["repeated_lines"]
    assert found["capitals"]["failed_rules"] == ["stop_words"]


def test_a_rule_is_a_row_of_the_table(documents):
    docs = documents(["a bb\nccc", "a", None])
    failed = text_rules.measures(docs).select("doc_id", text_rules.compiled((Rule("long", "word_chars", "n_words", most=1.5),)).alias("failed"))
    assert {r["doc_id"]: r["failed"] for r in failed.collect()} == {0: ["long"], 1: [], 2: []}
    assert text_rules.measures(docs).select(text_rules.compiled(()).alias("failed")).first()["failed"] == []


def test_clashing_names_repeated_rows_and_empty_tables(documents):
    docs = documents([(None, "a b"), (None, "a b"), (2, None)]).withColumn("n_words", F.lit("clash")).withColumn("words", F.lit(7)).withColumn("row", F.lit("r"))
    found = text_rules.apply_rules(docs)
    assert sorted((r["n_words"], r["words"], r["row"]) for r in found.collect()) == [(0, 7, "r"), (2, 7, "r"), (2, 7, "r")]
    assert text_rules.apply_rules(documents([])).count() == 0
