"""The training flow on the labelled tables: held-out accuracy and error
laws, least-squares residuals, persistence round trip and importances."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablescope.operators import features
from tablescope.plans import training, training_jobs


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_least_squares_residuals(spark, mid_dir):
    run = training_jobs._run(spark, mid_dir, "homes", "logistic_regression", with_cv=False)
    train = run.rows("train")
    scored = run.model.transform(train).withColumn("_res", F.col("price") - F.col("prediction_index"))
    scale = scored.agg(F.stddev_pop("price")).first()[0]
    total = scored.agg(F.sum("_res")).first()[0]
    assert abs(total) / scored.count() < 1e-6 * scale
    for name in run.model.spec.feature_names[:4]:
        if name in scored.columns:
            c = scored.agg(F.covar_pop("_res", F.col(name).cast("double"))).first()[0]
            sd = scored.agg(F.stddev_pop(F.col(name).cast("double"))).first()[0] or 1.0
            assert abs(c) / sd < 1e-6 * scale


def test_saved_model_scores_identically(spark, mid_dir):
    run = training_jobs._run(spark, mid_dir, "homes", "logistic_regression", with_cv=False)
    folder = tempfile.mkdtemp(prefix="tablescope-model-")
    training.save_run(run, folder)
    again = training.load_run(spark, folder)
    assert again.record["target"] == "price" and again.record["feature_names"] == run.model.spec.feature_names
    rows = run.rows("train")
    a = {r["home_id"]: r["prediction_index"] for r in again.transform(rows).collect()}
    b = {r["home_id"]: r["prediction_index"] for r in run.model.transform(rows).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-9) for k in a)


def test_svm_regressor_beats_median(spark, mid_dir):
    run = training_jobs._run(spark, mid_dir, "homes", "svm", with_cv=False)
    test = run.rows("test")
    median = run.rows("train").agg(F.percentile("price", 0.5)).first()[0]
    scored = run.model.transform(test)
    model_err = scored.agg(F.percentile(F.abs(F.col("price") - F.col("prediction_index")), 0.5)).first()[0]
    base_err = test.agg(F.percentile(F.abs(F.col("price") - F.lit(median)), 0.5)).first()[0]
    assert model_err < base_err


def test_svm_classifier_beats_majority(spark, mid_dir):
    run = training_jobs._run(spark, mid_dir, "passengers", "svm", with_cv=False)
    test = run.rows("test")
    majority = max(r["count"] for r in test.groupBy("survived").count().collect()) / test.count()
    assert run.test_score > majority
    probs = run.model.transform(test).select(F.col("probability")[1].alias("p")).collect()
    assert all(0.0 <= r["p"] <= 1.0 for r in probs)


def test_features_are_scaled_by_one_aggregate(spark, monkeypatch):
    df = spark.createDataFrame([(float(i), "ab"[i % 2], 5, i % 3) for i in range(8)] + [(None, "a", 5, 0)], "x double, c string, k int, y int")
    monkeypatch.setattr(features.F, "stddev_pop", None)
    spec = features.fit_feature_spec(df, "y", "classification")
    x = [*range(8), 3.5]
    found = {f.name: (f.mean, f.scale) for f in spec.features}
    assert found["x"] == pytest.approx((3.5, math.sqrt(sum((v - 3.5) ** 2 for v in x) / 9)))
    assert found["c_b"] == pytest.approx((4 / 9, math.sqrt(20) / 9))
    assert found["k"] == (5.0, 1.0)
