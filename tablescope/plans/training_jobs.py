"""Training jobs over a folder of Parquet tables.

The labelled datasets and their targets: ``passengers`` (survived),
``homes`` (price) and ``subscribers`` (churn).  Rows are identified for
seeded splits by a unique id where the table has one, and otherwise by the
row's values and a copy number, which depend neither on files nor partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import col, is_missing
from tablescope.functions.parallel import side_by_side
from tablescope.operators import evaluation, features, models
from tablescope.plans import backtest, training
from tablescope.sources.loading import row_identity
from tablescope.sources.storage import run_folder
from tablescope.sources.tables import read_table

TARGETS = {"passengers": "survived", "homes": "price", "subscribers": "churn"}
IDENTITY = {"passengers": ("passenger_id",), "homes": ("home_id",), "subscribers": ("__row", "__copy")}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, name)
    if IDENTITY[name][0] == "__row":
        df = row_identity(df)
    return df


def _run(spark, data_dir, name, model_type="random_forest", with_cv=True) -> training.TrainingRun:
    return training.train(_t(spark, data_dir, name), TARGETS[name], model_type, IDENTITY[name], with_cv=with_cv)


def training_input_job(spark, data_dir):
    return features.training_input(_t(spark, data_dir, "passengers"), "survived")


def handle_missing_job(spark, data_dir):
    return features.handle_missing(_t(spark, data_dir, "homes"), "price").select("home_id", "price")


def problem_type_job(spark, data_dir):
    rows = []
    for name, target in TARGETS.items():
        problem, n_distinct = features.problem_type(_t(spark, data_dir, name), target)
        rows.append((name, target, n_distinct, problem))
    return spark.createDataFrame(rows, "table_name string, target string, n_distinct long, problem_type string")


def impute_median_job(spark, data_dir):
    df = _t(spark, data_dir, "passengers")
    numeric, _ = features.feature_columns(df, "survived")
    rows = [(c, m, n) for c, m, n in features.fit_medians(df, numeric)]
    return spark.createDataFrame(rows, "column_name string, median double, n_filled long")


def impute_most_frequent_job(spark, data_dir):
    df = _t(spark, data_dir, "passengers")
    _, categorical = features.feature_columns(df, "survived")
    rows = features.fit_modes(df, categorical)
    return spark.createDataFrame(rows, "column_name string, fill_value string, fill_count long, n_filled long")


def one_hot_encode_job(spark, data_dir):
    df = _t(spark, data_dir, "passengers")
    names = ["sex", "embarked", "cabin", "ticket"]
    fills = {c: v for c, v, _, _ in features.fit_modes(df, names)}
    levels = features.fit_levels(df, fills)
    rows = []
    for c in names:
        if c not in levels:
            continue
        kept, pooled = levels[c]
        out = [(f"{c}_{v}", v) for v in kept[1:]]
        if pooled is None or pooled:
            out.append((f"{c}_infrequent", None))
        rows += [(c, i, n, v) for i, (n, v) in enumerate(out)]
    return spark.createDataFrame(rows, "column_name string, feature_index int, feature_name string, level string")


def assemble_features_job(spark, data_dir):
    df = _t(spark, data_dir, "subscribers")
    spec = features.fit_feature_spec(df, "churn", "classification", scaled=False,
                                     exclude=IDENTITY["subscribers"])
    rows = [(i, f.name, f.source, f.kind) for i, f in enumerate(spec.features)]
    return spark.createDataFrame(rows, "index int, feature_name string, source_column string, kind string")


def encode_label_job(spark, data_dir):
    out = None
    for name in ("subscribers", "passengers"):
        df = _t(spark, data_dir, name)
        target = TARGETS[name]
        classes, _ = features.sorted_classes(df, target)
        mapping = spark.createDataFrame(list(enumerate(classes)), "class_index int, class_value string")
        counts = df.where(~is_missing(df, target)).groupBy(col(target).cast("string").alias("class_value")).count()
        part = mapping.join(counts, "class_value").select(
            F.lit(name).alias("table_name"), "class_value", "class_index", F.col("count").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "class_index")


def train_test_split_job(spark, data_dir):
    df = _t(spark, data_dir, "passengers")
    split, _, _ = training.split_table(df, "survived", IDENTITY["passengers"])
    return split.select("passenger_id", "survived", F.col(features.SPLIT).alias("split"))


def standard_scale_job(spark, data_dir):
    df = _t(spark, data_dir, "homes")
    names = [c for c in features.feature_columns(df, "price")[0]]
    rows = df.select(*[col(c) for c in names]).na.drop()
    aggs = []
    for i, c in enumerate(names):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), (F.min(x) == F.max(x)).alias(f"k{i}")]
    stats = rows.agg(*aggs).first()
    scaled = []
    params = []
    for i, c in enumerate(names):
        mean = stats[f"m{i}"]
        scale = 1.0 if stats[f"k{i}"] or not stats[f"s{i}"] else stats[f"s{i}"]
        params.append((c, mean, scale))
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)
        scaled += [F.avg(z).alias(f"zm{i}"), F.stddev_pop(z).alias(f"zs{i}")]
    z = rows.agg(*scaled).first()
    out = [(c, m, s, z[f"zm{i}"], z[f"zs{i}"]) for i, (c, m, s) in enumerate(params)]
    return spark.createDataFrame(out, "column_name string, mean double, scale double, scaled_mean double, scaled_sd double")


def auto_train_job(spark, data_dir):
    run = _run(spark, data_dir, "passengers", "random_forest")
    training.save_run(run, run_folder(spark, "auto_train"))
    s = training.run_summary(run)
    return spark.createDataFrame([s], "problem_type string, model_used string, n_rows long, n_train long, "
                                      "n_test long, n_features long, n_classes long, metric_name string, "
                                      "test_score double, cv_mean double, cv_std double")


def _test_predictions(run: training.TrainingRun) -> DataFrame:
    return run.model.transform(run.rows("test"))


def predict_job(spark, data_dir):
    run = _run(spark, data_dir, "passengers", "random_forest", with_cv=False)
    scored = run.model.transform(_t(spark, data_dir, "passengers").drop("survived"))
    return scored.select(
        "passenger_id",
        run.model.class_value().cast("bigint").alias("prediction"),
        F.array_max("probability").alias("confidence"),
    )


def save_load_model_job(spark, data_dir):
    run = _run(spark, data_dir, "homes", "logistic_regression", with_cv=False)
    folder = run_folder(spark, "save_load_model")
    training.save_run(run, folder)
    reloaded = training.load_run(spark, folder)
    homes = _t(spark, data_dir, "homes")
    rows = homes.where(~is_missing(homes, "price"))
    a = reloaded.transform(rows).select("home_id", F.col("prediction_index").alias("prediction"))
    b = run.model.transform(rows).select("home_id", F.col("prediction_index").alias("prediction_original"))
    return a.join(b, "home_id")


def forest_classifier_job(spark, data_dir):
    run = _run(spark, data_dir, "passengers", "random_forest", with_cv=False)
    return _test_predictions(run).select(
        "passenger_id", run.model.class_value().cast("bigint").alias("prediction"),
        F.col("probability")[1].alias("probability"))


def forest_regressor_job(spark, data_dir):
    run = _run(spark, data_dir, "homes", "random_forest", with_cv=False)
    return _test_predictions(run).select("home_id", F.col("prediction_index").alias("prediction"))


def logistic_regression_job(spark, data_dir):
    run = _run(spark, data_dir, "subscribers", "logistic_regression", with_cv=False)
    yes = run.model.spec.classes.index("Yes") if "Yes" in run.model.spec.classes else 1
    return _test_predictions(run).select(
        "customer_id", run.model.class_value().alias("prediction"), F.col("probability")[yes].alias("probability"))


def linear_regression_job(spark, data_dir):
    run = _run(spark, data_dir, "homes", "logistic_regression", with_cv=False)
    return _test_predictions(run).select("home_id", F.col("prediction_index").alias("prediction"))


def svm_classifier_job(spark, data_dir):
    run = _run(spark, data_dir, "passengers", "svm", with_cv=False)
    return _test_predictions(run).select(
        "passenger_id", run.model.class_value().cast("bigint").alias("prediction"),
        F.col("probability")[1].alias("probability"))


def svm_regressor_job(spark, data_dir):
    run = _run(spark, data_dir, "homes", "svm", with_cv=False)
    return _test_predictions(run).select("home_id", F.col("prediction_index").alias("prediction"))


def classification_metrics_job(spark, data_dir):
    df = _t(spark, data_dir, "passengers")
    pred = F.when(F.lower(F.trim(F.col("sex"))) == "female", F.lit(1)).otherwise(F.lit(0))
    return evaluation.classification_metrics(df.withColumn("_pred", pred), "survived", "_pred")


def regression_metrics_job(spark, data_dir):
    df = _t(spark, data_dir, "homes")
    rows = df.where(~is_missing(df, "price")).withColumn("_pred", F.col("area_sqft") * 150.0)
    return evaluation.regression_metrics(rows, "price", "_pred")


def cross_validate_job(spark, data_dir):
    run = _run(spark, data_dir, "passengers", "random_forest", with_cv=True)
    rows = evaluation.fold_summary(run.cv_scores)
    return spark.createDataFrame(rows, "fold int, n_rows long, score double, cv_mean double, cv_std double")


def feature_importance_job(spark, data_dir):
    run = _run(spark, data_dir, "passengers", "random_forest", with_cv=False)
    return evaluation.importance_table(spark, models.feature_importances(run.model))


def train_all_targets_job(spark, data_dir):
    """Every labelled dataset with every model type.  A dataset is prepared
    once for its models, and independent fits run side by side."""
    def prepared(name):
        return training.prepare(_t(spark, data_dir, name), TARGETS[name], IDENTITY[name])

    def row(task):
        name, model_type = task
        run = training.train_prepared(datasets[name], model_type)
        training.save_run(run, run_folder(spark, f"train_all_targets/{name}/{model_type}"))
        s = training.run_summary(run)
        return (name, model_type, s["problem_type"], s["model_used"], s["n_train"], s["n_test"],
                s["metric_name"], s["test_score"], s["cv_mean"])

    datasets = dict(zip(TARGETS, side_by_side(spark, prepared, TARGETS), strict=True))
    # The slowest models first, so that none is left to run alone at the end.
    tasks = [(name, model_type) for model_type in ("random_forest", "svm", "logistic_regression") for name in TARGETS]
    rows = side_by_side(spark, row, tasks)
    return spark.createDataFrame(rows, "table_name string, model_type string, problem_type string, "
                                       "model_used string, n_train long, n_test long, metric_name string, "
                                       "test_score double, cv_mean double")


def churn_backtest_job(spark, data_dir):
    """Each quarter's customers predicted by a model of all quarters before."""
    return backtest.backtest(read_table(spark, data_dir, "subscribers"), "churn", "Yes", "updated_at")
