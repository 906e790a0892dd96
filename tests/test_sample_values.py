from tablescope.operators.coltypes import sample_values


def test_first_values_without_sorting_the_table(spark, capsys):
    rows = [(i % 3, i, None if i < 4 else f"a{i}", "same" if i == 5 else None) for i in range(30)]
    df = spark.createDataFrame(rows, "part long, id long, name string, rare string").repartition(5)
    found = sample_values(df, ["part", "id"], 3)
    assert [tuple(r) for r in found.collect()] == [
        ("name", 1, "a6"), ("name", 2, "a9"), ("name", 3, "a12"), ("rare", 1, "same")]
    found.explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "WindowGroupLimit" not in plan
    assert sample_values(df.select("part", "id"), ["part", "id"]).count() == 0
