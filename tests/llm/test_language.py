from pyspark.sql import functions as F

from tablescope.llm import language
from tablescope.llm.labels import held_out, learnable

ENGLISH = ["the house is near the old river and the bridge", "we saw that the children were playing with it"]
GERMAN = ["das Haus ist nahe dem alten Fluss und der Brücke", "wir sahen dass die Kinder damit spielten und lachten"]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def predictions(spark, model, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = rows.select("i", language.predict(spark, model, F.col("text")).alias("p")).orderBy("i").collect()
    return [(r["p"]["lang_pred"], r["p"]["score"]) for r in found]


def test_known_and_unseen_words(spark):
    rows = [(t, "en") for t in ENGLISH] + [(t, "de") for t in GERMAN] + [(None, "en"), ("12", "fr"), ("x", None)]
    found = predictions(spark, language.train(labelled(spark, rows)), ["the bridge", "Brückenhaus", "THE RIVERS", "", None, "12 !?", "½ ² Ⅷ", "½ the"])
    assert [lang for lang, _ in found] == ["en", "de", "en", "und", "und", "und", "und", "en"]
    assert all(0 <= score <= 1 for _, score in found) and found[0][1] > 0.5


def test_without_labels_nothing_is_determined(spark):
    assert predictions(spark, language.train(labelled(spark, [])), ["the bridge"]) == [("und", 0.0)]


def test_held_out_documents_name_their_language(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    found = language.predict_languages(spark, small_dir).join(docs, "doc_id").where("held_out")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 20 and right / n > 0.95


def test_a_document_without_id_is_neither_held_out_nor_learned(spark):
    row = spark.createDataFrame([(None,)], "doc_id long").select(held_out(F.col("doc_id")), learnable(F.col("doc_id"))).first()
    assert tuple(row) == (False, False)
