"""Feature preparation for training: input checks, cleaning, problem type,
imputation, one-hot encoding, label encoding, splitting and scaling.

Everything learned from the training rows (medians, fill values, kept
levels, label classes, means and scales) is small - one entry per column,
level or class - and is held in a :class:`FeatureSpec`.  The spec compiles to
one ``SQLTransformer`` statement plus a ``VectorAssembler``, stock MLlib
stages, so a fitted pipeline saves and loads without custom code and scoring
stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import col, is_missing, numeric_value, quote, role_of, text_form
from tablescope.functions.ranking import bucketed_rank, seeded_key
from tablescope.functions.stats import frequency_table, long_text, quantiles
from tablescope.operators.summary import top_values
from tablescope.sources.storage import stored

MIN_ROWS = 10
# A whole-valued numeric target with at most this many classes is classification.
MAX_CLASSES = 20
# One-hot levels per column: all of them up to 20, else the 19 most frequent
# plus one pooled feature.
MAX_LEVELS = 20
KEPT_WHEN_POOLED = 19
# Pooled levels listed by name up to this many per column.
POOLED_LIMIT = 100_000
# Categorical columns encoded, by table position.
MAX_CATEGORICAL = 50
TEST_SHARE = 0.2
SEED = 42
# Columns that splits and folds add.
SPLIT, FOLD = "__split", "__fold"


def training_input(df: DataFrame, target: str) -> DataFrame:
    """One row: target_present, n_rows, enough_rows, ok, candidate_features.
    Raises ``ValueError`` naming the target when it is not a column."""
    if target not in df.columns:
        raise ValueError(f"target column '{target}' is not in the table")
    candidates = [c for c in df.columns if c != target]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(True).alias("target_present"),
        F.col("n_rows").cast("long"),
        (F.col("n_rows") >= MIN_ROWS).alias("enough_rows"),
        (F.col("n_rows") >= MIN_ROWS).alias("ok"),
        F.array(*[F.lit(c) for c in candidates]).cast("array<string>").alias("candidate_features"),
    )


def handle_missing(df: DataFrame, target: str) -> DataFrame:
    """Rows with a target, without the columns that hold no value in them."""
    rows = df.where(~is_missing(df, target))
    counts = rows.agg(*[F.count_if(~is_missing(rows, c)).alias(f"c{i}") for i, c in enumerate(rows.columns)]).first()
    kept = [c for i, c in enumerate(rows.columns) if counts[f"c{i}"] > 0 or c == target]
    return rows.select(*[col(c) for c in kept])


def target_profile(df: DataFrame, target: str) -> tuple[int, bool]:
    """(distinct non-null target values, every value whole)."""
    dtype = df.schema[target].dataType
    t = numeric_value(df, target) if role_of(dtype) == "numeric" else col(target)
    whole = F.bool_and(t % 1 == 0) if role_of(dtype) == "numeric" else F.lit(False)
    r = df.where(t.isNotNull()).agg(F.count_distinct(t).alias("d"), whole.alias("w")).first()
    return int(r["d"]), bool(r["w"])


def problem_type(df: DataFrame, target: str) -> tuple[str, int]:
    """('classification' or 'regression', distinct target values)."""
    dtype = df.schema[target].dataType
    n_distinct, whole = target_profile(df, target)
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return "classification", n_distinct
    if whole and n_distinct <= MAX_CLASSES:
        return "classification", n_distinct
    return "regression", n_distinct


def feature_columns(df: DataFrame, target: str, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(numeric feature columns, categorical feature columns) in table order;
    booleans are categorical, dates and other types are not features, and
    the row-identity columns in ``exclude`` never are."""
    skip = {target, *exclude}
    numeric = [f.name for f in df.schema.fields if f.name not in skip and role_of(f.dataType) == "numeric"]
    categorical = [f.name for f in df.schema.fields if f.name not in skip and role_of(f.dataType) == "categorical"]
    return numeric, categorical


def fit_medians(df: DataFrame, names: Sequence[str]) -> list[tuple[str, float, int]]:
    """(column, median, gaps) for numeric columns with at least one value."""
    if not names:
        return []
    q = {r["column_name"]: r["q0"] for r in quantiles(df, names, [0.5]).collect()}
    gaps = df.agg(*[F.count_if(is_missing(df, c)).alias(f"g{i}") for i, c in enumerate(names)]).first()
    return [(c, float(q[c]), int(gaps[f"g{i}"])) for i, c in enumerate(names) if q.get(c) is not None]


def fit_modes(df: DataFrame, names: Sequence[str]) -> list[tuple[str, str, int, int]]:
    """(column, fill value as text, its count, gaps) for categorical columns
    with at least one value; ties go to the smallest value."""
    if not names:
        return []
    freq = frequency_table(long_text(df, names), ["position", "column_name"])
    modes = {
        r["column_name"]: (r["value"], r["weight"]) for r in top_values(freq, 1).collect()
    }
    gaps = df.agg(*[F.count_if(col(c).isNull()).alias(f"g{i}") for i, c in enumerate(names)]).first()
    return [(c, modes[c][0], int(modes[c][1]), int(gaps[f"g{i}"])) for i, c in enumerate(names) if c in modes]


def filled_text(df: DataFrame, name: str, fill: str | None) -> Column:
    t = text_form(df, name)
    return t if fill is None else F.coalesce(t, F.lit(fill))


def fit_levels(df: DataFrame, fills: dict[str, str]) -> dict[str, tuple[list[str], list[str] | None]]:
    """Per column: (kept levels sorted by code point, pooled levels).

    Only the 20 most frequent levels of each column and the level counts
    reach the driver.  The pooled levels of a column are listed when there are
    at most ``POOLED_LIMIT`` of them; beyond that they are ``None``, meaning
    every value outside the kept levels is pooled.
    """
    names = list(fills)
    if not names:
        return {}
    filled = df.select(*[filled_text(df, c, fills[c]).alias(c) for c in names])
    freq = stored(frequency_table(long_text(filled, names), ["position", "column_name"]), "levels")
    n_levels = {r["column_name"]: r["count"] for r in freq.groupBy("column_name").count().collect()}
    top = top_values(freq, MAX_LEVELS).select("column_name", "value", "rank").collect()
    per: dict[str, list[tuple[int, str]]] = {c: [] for c in names}
    for r in top:
        per[r["column_name"]].append((r["rank"], r["value"]))
    kept = {c: [v for _, v in sorted(per[c])][:KEPT_WHEN_POOLED] for c in names}
    listed = [c for c in names if MAX_LEVELS < n_levels.get(c, 0) <= POOLED_LIMIT + KEPT_WHEN_POOLED]
    pooled: dict[str, list[str]] = {c: [] for c in listed}
    if listed:
        for r in freq.where(F.col("column_name").isin(*listed)).select("column_name", "value").collect():
            if r["value"] not in kept[r["column_name"]]:
                pooled[r["column_name"]].append(r["value"])
    out: dict[str, tuple[list[str], list[str] | None]] = {}
    for c in names:
        levels = [v for _, v in sorted(per[c])]
        if n_levels.get(c, 0) <= MAX_LEVELS:
            out[c] = (sorted(levels, key=_code_points), [])
        else:
            out[c] = (sorted(kept[c], key=_code_points),
                      sorted(pooled[c], key=_code_points) if c in pooled else None)
    return out


def _code_points(s: str):
    return [ord(ch) for ch in s]


@dataclass
class Feature:
    name: str
    source: str
    kind: str  # 'numeric' or 'indicator'
    level: str | None = None
    pooled: list[str] | None = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    mean: float = 0.0
    scale: float = 1.0


@dataclass
class FeatureSpec:
    """Everything the feature pipeline learned from the training rows."""

    target: str
    problem_type: str
    medians: dict[str, float]
    fills: dict[str, str]
    features: list[Feature]
    classes: list[str]
    class_type: str
    scaled: bool = True

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        d = json.loads(text)
        d["features"] = [Feature(**f) for f in d["features"]]
        return FeatureSpec(**d)

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _raw_feature_sql(f: Feature, spec: FeatureSpec, schema: T.StructType) -> str:
    src = quote(f.source)
    if f.kind == "numeric":
        dtype = schema[f.source].dataType
        x = f"CAST({src} AS DOUBLE)"
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            x = f"nanvl({x}, CAST(NULL AS DOUBLE))"
        return f"coalesce({x}, {spec.medians[f.source]!r})"
    text = f"CAST({src} AS STRING)"
    fill = spec.fills.get(f.source)
    if fill is not None:
        text = f"coalesce({text}, {_sql_text(fill)})"
    if f.level is not None:
        return f"CASE WHEN {text} = {_sql_text(f.level)} THEN 1.0 ELSE 0.0 END"
    if f.pooled is None:
        kept = ", ".join(_sql_text(v) for v in f.kept)
        return f"CASE WHEN {text} IS NOT NULL AND {text} NOT IN ({kept}) THEN 1.0 ELSE 0.0 END"
    pooled = ", ".join(_sql_text(v) for v in f.pooled)
    return f"CASE WHEN {text} IN ({pooled}) THEN 1.0 ELSE 0.0 END"


def label_sql(spec: FeatureSpec) -> str:
    t = quote(spec.target)
    if spec.problem_type == "regression":
        return f"CAST({t} AS DOUBLE)"
    cases = " ".join(
        f"WHEN CAST({t} AS STRING) = {_sql_text(c)} THEN {float(i)}" for i, c in enumerate(spec.classes)
    )
    return f"CAST(CASE {cases} END AS DOUBLE)"


def features_sql(spec: FeatureSpec, schema: T.StructType, with_label: bool) -> str:
    parts = ["*"]
    for i, f in enumerate(spec.features):
        raw = _raw_feature_sql(f, spec, schema)
        expr = f"(({raw}) - {f.mean!r}) / {f.scale!r}" if spec.scaled else raw
        parts.append(f"{expr} AS `__f{i}`")
    if with_label and spec.target in schema.fieldNames():
        parts.append(f"{label_sql(spec)} AS `__label`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def feature_stages(spec: FeatureSpec, schema: T.StructType, with_label: bool = True):
    """[SQLTransformer, VectorAssembler] producing ``features`` (and ``__label``)."""
    sql = SQLTransformer(statement=features_sql(spec, schema, with_label))
    assembler = VectorAssembler(inputCols=[f"__f{i}" for i in range(len(spec.features))],
                                outputCol="features", handleInvalid="keep")
    return [sql, assembler]


def sorted_classes(df: DataFrame, target: str) -> tuple[list[str], str]:
    """Distinct non-null target values as text, sorted in their own type."""
    dtype = df.schema[target].dataType
    rows = df.where(~is_missing(df, target)).select(col(target).alias("v")).distinct().collect()
    values = [r["v"] for r in rows]
    if role_of(dtype) == "numeric":
        values.sort()
        as_text = df.sparkSession.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
        texts = [r[0] for r in as_text.select(F.col("v").cast("string")).collect()]
        return texts, "numeric"
    if isinstance(dtype, T.BooleanType):
        values.sort()
        return [str(v).lower() for v in values], "boolean"
    values.sort(key=_code_points)
    return values, "string"


def number_repeated_names(features: list[Feature]) -> None:
    """The first feature of a name keeps it; others get '.1', '.2', ..."""
    taken = {f.name for f in features}
    seen: set[str] = set()
    for f in features:
        if f.name in seen:
            f.name = next(name for i in count(1) if (name := f"{f.name}.{i}") not in taken)
            taken.add(f.name)
        seen.add(f.name)


def fit_feature_spec(train: DataFrame, target: str, problem: str, scaled: bool = True,
                     exclude: Sequence[str] = ()) -> FeatureSpec:
    """Learn imputation, encoding, label classes and scaling on ``train``."""
    numeric, categorical = feature_columns(train, target, [e for e in exclude if e.startswith("_")])
    categorical = categorical[:MAX_CATEGORICAL]
    medians = {c: m for c, m, _ in fit_medians(train, numeric)}
    fills = {c: v for c, v, _, _ in fit_modes(train, categorical)}
    levels = fit_levels(train, fills)
    features = [Feature(name=c, source=c, kind="numeric") for c in numeric if c in medians]
    for c in categorical:
        if c not in fills:
            continue
        kept, pooled = levels[c]
        features += [Feature(name=f"{c}_{v}", source=c, kind="indicator", level=v) for v in kept[1:]]
        if pooled is None or pooled:
            features.append(Feature(name=f"{c}_infrequent", source=c, kind="indicator", pooled=pooled, kept=kept))
    number_repeated_names(features)
    if problem == "classification":
        classes, class_type = sorted_classes(train, target)
    else:
        classes, class_type = [], "numeric"
    spec = FeatureSpec(target, problem, medians, fills, features, classes, class_type, scaled=False)
    if scaled and features:
        # One aggregate of whole vectors: several for each feature are too much code to be compiled.
        vectors = prepare(train, spec, with_label=False)
        r = vectors.select(Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("features")).alias("s")).first()["s"]
        for i, f in enumerate(features):
            f.mean = float(r["mean"][i])
            sd = math.sqrt(r["variance"][i] * (r["count"] - 1) / r["count"])
            f.scale = 1.0 if r["min"][i] == r["max"][i] or sd == 0 or math.isnan(sd) else sd
        spec.scaled = True
    return spec


def prepare(df: DataFrame, spec: FeatureSpec, with_label: bool = True) -> DataFrame:
    model = Pipeline(stages=feature_stages(spec, df.schema, with_label)).fit(df)
    return model.transform(df)


def stratified_split(df: DataFrame, target: str | None, identity: Sequence[str], seed: int = SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """``df`` plus ``__split`` ('train' or 'test').

    n_test = ceil(share * N).  With a target, class c gets floor(N_c * n_test
    / N) test rows and the remaining test rows go one each to the classes with
    the largest fractional parts (ties: smaller class value).  Within a class
    the test rows are those with the smallest seeded keys, ranked by the
    bucketed rank, so the split is the same under any partitioning.
    """
    groups = [target] if target else []
    keyed = df.withColumn("__key", seeded_key(seed, identity))
    counts = keyed.groupBy(*[col(g) for g in groups]).count().collect()
    n = sum(r["count"] for r in counts)
    n_test = math.ceil(test_share * n - 1e-9)
    quotas = []
    for r in counts:
        exact = r["count"] * n_test / n if n else 0
        quotas.append([r[target] if target else None, math.floor(exact), exact - math.floor(exact)])
    left = n_test - sum(q[1] for q in quotas)
    order = sorted(range(len(quotas)), key=lambda i: (-quotas[i][2], _sortable(quotas[i][0])))
    for i in order[:left]:
        quotas[i][1] += 1
    ranked = bucketed_rank(keyed, groups, "__key", identity)
    if target:
        dtype = df.schema[target].dataType
        quota_df = df.sparkSession.createDataFrame(
            [(q[0], q[1]) for q in quotas],
            T.StructType([T.StructField(target, dtype), T.StructField("__quota", T.LongType())]),
        )
        ranked = ranked.join(F.broadcast(quota_df), [target])
    else:
        ranked = ranked.withColumn("__quota", F.lit(quotas[0][1] if quotas else 0))
    return ranked.withColumn(SPLIT, F.when(F.col("__rank") < F.col("__quota"), "test").otherwise("train")).drop(
        "__quota", "__key", "__rank", "__group_n"
    )


def _sortable(v):
    if isinstance(v, str):
        return (1, _code_points(v))
    return (0, v)


def fold_assignment(df: DataFrame, target: str | None, identity: Sequence[str], k: int, seed: int = SEED) -> DataFrame:
    """``df`` plus ``__fold`` 0..k-1: within each class rows are dealt to folds
    in seeded-key order, so per-class fold sizes differ by at most one."""
    groups = [target] if target else []
    keyed = df.withColumn("__key", seeded_key(seed + 1, identity))
    ranked = bucketed_rank(keyed, groups, "__key", identity)
    return ranked.withColumn(FOLD, (F.col("__rank") % k).cast("int")).drop("__key", "__rank", "__group_n")
