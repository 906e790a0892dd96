from tablescope.operators import features


def test_feature_names_are_unique(spark):
    """A level called like the pooled one, and a column called like a level."""
    levels = ["infrequent", "a", *(f"v{i:02}" for i in range(30))]
    rows = [(float(i), level, str(i % 2)) for i, level in enumerate(levels * 2 + ["infrequent", "a"] * 3)]
    df = spark.createDataFrame(rows, "c_v01 double, c string, y string")
    spec = features.fit_feature_spec(df, "y", "classification")
    names = spec.feature_names
    assert len(set(names)) == len(names) == 20 and names[0] == "c_v01"
    assert {"c_v01.1", "c_infrequent", "c_infrequent.1"} <= set(names)


def test_repeated_names_avoid_taken_ones():
    found = [features.Feature(name, "x", "numeric") for name in ("a", "a.1", "a", "a")]
    features.number_repeated_names(found)
    assert [f.name for f in found] == ["a", "a.1", "a.2", "a.3"]
