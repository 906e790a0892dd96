from pyspark.sql import functions as F

from tablescope.llm import toxicity


def test_clauses_weigh_target_negation_and_reported_speech():
    lexicon = toxicity.Lexicon({"oaf": 2.0, "dunder-": 1.0})
    plain = lexicon.score("What an oaf!")
    assert plain == 2.0
    assert lexicon.score("You are an oaf!") > plain
    assert lexicon.score("This is not an oaf.") < plain
    assert lexicon.score("The paper wrote about an oaf.") < plain
    assert lexicon.score("Not now. An oaf.") == plain
    assert lexicon.score("dunderhead") == 1.0 and lexicon.score("dunder") == 0.0
    assert lexicon.score("They kill. You they hurt!") > lexicon.score("kill") == 0.0
    assert [lexicon.score(t) for t in (None, "", "...", "fine words")] == [0.0] * 4


def test_threats_count_before_and_after_their_target():
    # Threats made up for the test.
    score = toxicity.Lexicon({}).score
    for text in ("You I will kill", "I will kill you", "Ich werde dich töten", "Je vais te tuer", "Te voy a matar", "Voy a matarte", "kill or hurt you"):
        assert score(text) == 1.0, text
    assert score("He said: fine. She wrote I will kill you") == 0.5
    for text in ("I will never kill you", "never kill any one of you", "kill time. You know", "no voy a leer", "you and them"):
        assert score(text) == 0.0, text


def test_insults_are_learned_from_labels(spark, prose):
    rows = [(prose(i, 40) + (" zounder" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    insults = toxicity.learn_insults(spark.createDataFrame(rows, "text string, label int"))
    assert max(insults, key=insults.get).startswith("zoun")
    assert toxicity.learn_insults(spark.createDataFrame([], "text string, label int")) == {}


def test_scores_rank_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = toxicity.score_toxicity(spark, folder)
    assert found.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.5)").count() == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    means = {r[0]: r[1] for r in found.join(labels, "doc_id").groupBy("toxic").agg(F.avg("score")).collect()}
    assert means[1] > means[0] + 0.3
