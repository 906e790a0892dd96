"""The whole training flow on a table and target.

validate -> clean -> detect the task -> stratified split -> fit features on
training rows -> fit the model -> evaluate on all test rows -> k-fold cross-validation on training rows -> save with a record.
Each step is a distributed Spark job; only small fitted state (medians,
levels, class lists, model coefficients) reaches the driver.
"""

from __future__ import annotations

import json
import math
import os
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import col
from tablescope.functions.parallel import side_by_side
from tablescope.operators import evaluation, features, models
from tablescope.sources.loading import MAX_ROWS, sample_rows
from tablescope.sources.storage import run_folder, stored

CV_LARGE = 10_000


@dataclass
class TrainingRun:
    model: models.TrainedModel
    problem_type: str
    n_rows: int
    n_train: int
    n_test: int
    n_classes: int | None
    metric_name: str
    test_score: float | None
    cv_scores: list
    data: DataFrame  # the cleaned rows with their split
    seconds: float

    def rows(self, part: str) -> DataFrame:
        """The cleaned 'train' or 'test' rows."""
        return self.data.where(F.col(features.SPLIT) == part).drop(features.SPLIT)

    @property
    def cv_mean(self):
        s = [x for _, _, x in self.cv_scores if x is not None]
        return sum(s) / len(s) if s else None

    @property
    def cv_std(self):
        s = [x for _, _, x in self.cv_scores if x is not None]
        if not s:
            return None
        m = sum(s) / len(s)
        return math.sqrt(sum((v - m) ** 2 for v in s) / len(s))


def split_table(df: DataFrame, target: str, identity: Sequence[str], seed: int = features.SEED):
    """(cleaned rows with their split, problem type, classes count)."""
    clean = features.handle_missing(df, target)
    problem, n_distinct = features.problem_type(clean, target)
    split = features.stratified_split(clean, target if problem == "classification" else None, identity, seed)
    return split, problem, (n_distinct if problem == "classification" else None)


def cross_validate(model: models.TrainedModel, train: DataFrame, identity: Sequence[str], n_train: int,
                   seed: int = features.SEED) -> list[tuple[int, int, float | None]]:
    """(fold, rows, score) for k folds of the training rows; the fitted
    preprocessing is shared by all folds."""
    k = 3 if n_train > CV_LARGE else 5
    problem = model.problem_type
    target = model.spec.target
    folded = features.fold_assignment(train, target if problem == "classification" else None, identity, k, seed)
    prepared = model._prepared(folded)
    mean, sd = model.label_scale or (0.0, 1.0)
    prepared = prepared.withColumn("__scaled_label", (F.col("__label") - mean) / sd)
    used = [features.FOLD, "__label", "__scaled_label", "features", "rff"]
    prepared = prepared.select(*[c for c in prepared.columns if c in used]).persist()
    n_classes = max(len(model.spec.classes), 2)
    sizes = {r[0]: r[1] for r in prepared.groupBy(features.FOLD).count().collect()}

    def score(fold: int) -> tuple[int, int, float | None]:
        n_held = sizes.get(fold, 0)
        estimator = models.base_estimator(model.model_type, problem, n_train - n_held, n_classes, n_train)
        fitted = models.fit_estimator(estimator, prepared.where(F.col(features.FOLD) != fold))
        pred = fitted.transform(prepared.where(F.col(features.FOLD) == fold))
        if model.label_scale is not None:
            pred = pred.withColumn("prediction", F.col("prediction") * sd + mean)
        return fold, n_held, evaluation.score(pred, problem, "__label", "prediction")

    try:
        return side_by_side(train.sparkSession, score, range(k))
    finally:
        prepared.unpersist()


@dataclass
class PreparedData:
    """A table ready for any model type: split, with its fitted features."""

    data: DataFrame  # the cleaned rows with their split
    spec: features.FeatureSpec
    identity: Sequence[str]
    n_classes: int | None
    n_train: int
    n_test: int

    def rows(self, part: str) -> DataFrame:
        return self.data.where(F.col(features.SPLIT) == part).drop(features.SPLIT)


def prepare(df: DataFrame, target: str, identity: Sequence[str] = ()) -> PreparedData:
    """Check, clean and split a table and learn its features.  The split rows
    are written to the shared folder, dealt out evenly, for every later pass."""
    check = features.training_input(df, target).first()
    if not check["enough_rows"]:
        raise ValueError(f"at least {features.MIN_ROWS} rows are needed, found {check['n_rows']}")
    if clash := [c for c in df.columns if c.startswith("__") and c not in identity]:
        raise ValueError(f"column names that start with two underscores are reserved: {clash}")
    split, problem, n_classes = split_table(df, target, identity)
    folder = run_folder(df.sparkSession, "training_rows")
    split.repartition(*[col(c) for c in identity]).write.parquet(folder)
    split = df.sparkSession.read.schema(split.schema).parquet(folder)
    sizes = {r[0]: r[1] for r in split.groupBy(features.SPLIT).count().collect()}
    train_rows = split.where(F.col(features.SPLIT) == "train").drop(features.SPLIT)
    spec = features.fit_feature_spec(train_rows, target, problem, exclude=identity)
    return PreparedData(split, spec, identity, n_classes, sizes.get("train", 0), sizes.get("test", 0))


def train_prepared(ready: PreparedData, model_type: str = "random_forest", with_cv: bool = True,
                   max_rows: int = MAX_ROWS) -> TrainingRun:
    """Fit and evaluate one model.  A classifier is fitted on a sample of
    ``max_rows`` rows where there are more; a regression always sees all
    training rows, and every test row is scored."""
    start = time.time()
    if model_type not in ("random_forest", "logistic_regression", "svm"):
        model_type = "random_forest"
    problem, train_rows, n_fit = ready.spec.problem_type, ready.rows("train"), ready.n_train
    if problem == "classification" and n_fit > max_rows:
        # Stored, as every step of the fits and folds would otherwise draw it from all rows again.
        sample = sample_rows(train_rows, max_rows, features.SEED, ready.identity)
        train_rows, n_fit = stored(sample, "training_sample"), max_rows
    model = models.fit_model(train_rows, ready.spec, model_type, n_fit)
    test_score = evaluation.score(model.transform(ready.rows("test")), problem, "__label", "prediction_index")
    cv = cross_validate(model, train_rows, ready.identity, n_fit) if with_cv else []
    return TrainingRun(
        model=model,
        problem_type=problem,
        n_rows=ready.n_train + ready.n_test,
        n_train=ready.n_train,
        n_test=ready.n_test,
        n_classes=ready.n_classes,
        metric_name="accuracy" if problem == "classification" else "r2",
        test_score=test_score,
        cv_scores=cv,
        data=ready.data,
        seconds=time.time() - start,
    )


def train(df: DataFrame, target: str, model_type: str = "random_forest", identity: Sequence[str] = (),
          with_cv: bool = True, max_rows: int = MAX_ROWS) -> TrainingRun:
    """Run the whole flow and return the fitted model with its evaluation."""
    return train_prepared(prepare(df, target, identity), model_type, with_cv, max_rows)


def save_run(run: TrainingRun, folder: str) -> str:
    """Writes the model and its one-row record (feature names, problem type,
    metrics, target, training time) and the feature importance table."""
    spark = run.data.sparkSession
    run.model.record.update({
        "feature_names": run.model.spec.feature_names,
        "problem_type": run.problem_type,
        "target": run.model.spec.target,
        "metrics": {run.metric_name: run.test_score, "cv_mean": run.cv_mean, "cv_std": run.cv_std},
        "training_seconds": run.seconds,
        "model_used": run.model.model_used,
    })
    run.model.save(os.path.join(folder, "model"))
    spark.createDataFrame([(json.dumps(run.model.record),)], "record string").coalesce(1).write.mode(
        "overwrite").json(os.path.join(folder, "record"))
    imp = evaluation.importance_table(spark, models.feature_importances(run.model))
    imp.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "feature_importance"))
    return folder


def load_run(spark: SparkSession, folder: str) -> models.TrainedModel:
    """The model that :func:`save_run` stored, with its record."""
    model = models.TrainedModel.load(os.path.join(folder, "model"))
    model.record = json.loads(spark.read.json(os.path.join(folder, "record")).first()["record"])
    return model


def run_summary(run: TrainingRun) -> dict:
    return {
        "problem_type": run.problem_type,
        "model_used": run.model.model_used,
        "n_rows": run.n_rows,
        "n_train": run.n_train,
        "n_test": run.n_test,
        "n_features": len(run.model.spec.features),
        "n_classes": run.n_classes,
        "metric_name": run.metric_name,
        "test_score": run.test_score,
        "cv_mean": run.cv_mean,
        "cv_std": run.cv_std,
    }
