from pyspark.sql import functions as F

from tablescope.llm import decontamination


def found(spark, documents, benchmark, texts):
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    docs = documents(texts)
    rows = docs.select("doc_id", F.inline(decontamination.overlaps(items, F.col("text")))).collect()
    return {(r["doc_id"], r["item_id"]): (r["first_word"], r["n_words"], r["n_equal"]) for r in rows}


def test_passages_with_changed_words(spark, documents, prose):
    item, other = prose(50, 40), prose(51, 9)
    changed = item.upper().replace(" ", ", ").split()
    changed[7] = changed[21] = changed[33] = "changed"
    half = item.split()[:20]
    texts = [
        prose(60, 300) + " " + item, " ".join(changed), " ".join(half), " ".join(half[:12]), prose(61, 500), None, "",
        "again " + other, prose(62, 40_000) + "\n" + item,
    ]
    hits = found(spark, documents, [(1, item), (2, other), (3, None), (4, "too short"), (5, prose(70, 30))], texts)
    assert hits == {
        (0, 1): (300, 40, 40), (1, 1): (0, 40, 37), (2, 1): (0, 20, 20), (7, 2): (1, 9, 9), (8, 1): (40_000, 40, 40),
    }


def test_blocks_of_a_large_benchmark_add_up(spark, documents, prose, monkeypatch):
    benchmark = [(i, prose(i, 30)) for i in range(6)]
    texts = [prose(i, 30) for i in range(6)]
    whole = found(spark, documents, benchmark, texts)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 60)
    assert found(spark, documents, benchmark, texts) == whole and len(whole) == 6


def test_empty_tables(spark, documents):
    assert found(spark, documents, [], ["some text"]) == {}
    assert found(spark, documents, [(1, "a b c d e f g h i")], []) == {}
