from pyspark.sql import functions as F

import corpus_pipeline
from tablescope.llm.stored import stored


def test_stages_on_odd_rows(spark, documents, prose, odd_texts, tmp_path):
    item, shared = prose(900, 30), prose(901, 24)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = {i: prose(i, 120) for i in range(20, 30)}
    rows = [*enumerate(odd_texts), *clean.items(), (40, item), (41, shared), (42, shared), (None, prose(77, 50)), (20, clean[20])]
    docs = documents(rows).withColumn("score", F.lit(1)).withColumn("first_id", F.lit(2))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns, name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {i: kept.get(i) for i in clean} == clean and None in kept
    assert 40 not in kept and 0 not in kept and 1 not in kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == len(kept)


def test_near_copies_go_whether_or_not_they_have_ids(spark, documents, prose):
    texts = {i: prose(i, 200) for i in range(1, 6)}
    near = texts[1].replace(texts[1].split()[100], "other")
    rows = [(7, near), (1, texts[1]), (None, near), (None, texts[2]), (None, texts[2]), (3, texts[3]), (3, texts[4]), (None, texts[5])]
    docs = stored(documents(rows), "documents")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, texts[1]), (3, texts[3]), (3, texts[4]), (None, texts[2]), (None, texts[5])]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, expected))


def test_empty_corpus(spark, documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
