from tablescope.llm.labels import sample_about


def test_samples_are_bounded_and_stable(spark):
    rows = spark.range(20_000)
    assert sample_about(rows, "id", 20_000).count() == 20_000
    found = {r["id"] for r in sample_about(rows, "id", 500).collect()}
    assert 400 < len(found) < 600
    assert found == {r["id"] for r in sample_about(rows.repartition(7), "id", 500).collect()}
