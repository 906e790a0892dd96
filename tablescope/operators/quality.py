"""Data-quality scores: completeness, uniqueness, consistency, validity,
accuracy, their weighted total and a letter grade.

Every score takes an optional ``by`` list, so the same code grades a whole
table or each of its groups (for example each export batch) in one pass;
each group is scored as a table of its own that still holds every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col, numeric_columns, string_columns
from tablescope.functions.stats import column_by_column, column_stats, long_text, with_moments, frequency_table
from tablescope.operators.dedupe import duplicate_rows

# Name keywords of the consistency rules (matched as lower-case substrings):
# a negative value costs 5 points in a column whose name holds any keyword;
# a value over 150 costs 10 in a column whose name holds 'age'; a value over
# 1e9 costs 10 in a column whose name holds 'price' or 'salary' but not 'age'.
NON_NEGATIVE_WORDS = ("age", "price", "salary", "amount", "cost")
AGE_WORD = "age"
AGE_LIMIT = 150.0
MONEY_WORDS = ("price", "salary")
MONEY_LIMIT = 1e9
NEGATIVE_PENALTY = 5.0
AGE_PENALTY = 10.0
MONEY_PENALTY = 10.0

# Points lost per text column whose values differ only by letter case.
CASE_PENALTY = 5.0

# Accuracy heuristic: start value, cost of any missing cell, cost per numeric
# column whose signed skewness exceeds the limit.
ACCURACY_START = 85.0
ACCURACY_MISSING_PENALTY = 5.0
ACCURACY_SKEW_PENALTY = 2.0
ACCURACY_SKEW_LIMIT = 10.0

# Weights of the overall score and the grade thresholds.
WEIGHTS = {"completeness": 0.30, "uniqueness": 0.20, "consistency": 0.25, "validity": 0.15, "accuracy": 0.10}
GRADES = ((90.0, "A"), (80.0, "B"), (70.0, "C"), (60.0, "D"))


def _ordered_names(items: Column) -> Column:
    """Aggregate of ``struct(position, name)`` (nulls skipped) into names in table order."""
    return F.transform(F.array_sort(F.collect_list(items)), lambda s: s["name"])


def _join(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return left.join(right, list(by), "left")
    return left.crossJoin(right)


def group_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group (exactly one for the whole table, even when empty)."""
    n = F.count(F.lit(1)).alias("n_rows")
    return df.groupBy(*[col(b) for b in by]).agg(n) if by else df.agg(n)


def completeness(df: DataFrame, by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """``by..., n_rows, missing_cells, completeness_raw``."""
    stats = stats if stats is not None else column_stats(df, by)
    missing = stats.groupBy(*by).agg(F.sum("missing").alias("missing_cells"))
    cells = (F.col("n_rows") * F.lit(len(df.columns))).cast("double")
    m = F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long")
    return _join(group_rows(df, by), missing, by).select(
        *by, "n_rows", m.alias("missing_cells"),
        F.try_divide((cells - m) * F.lit(100.0), cells).alias("completeness_raw"),
    )


def uniqueness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n_rows, duplicates, uniqueness_raw``."""
    d = duplicate_rows(df, by)
    return d.select(
        *by, "n_rows", "duplicates",
        F.try_divide((F.col("n_rows") - F.col("duplicates")) * F.lit(100.0), F.col("n_rows").cast("double"))
        .alias("uniqueness_raw"),
    )


def _consistency_rules(df: DataFrame) -> DataFrame:
    rows = []
    for i, f in enumerate(df.schema.fields):
        if f.name not in numeric_columns(df):
            continue
        low = f.name.lower()
        neg = any(w in low for w in NON_NEGATIVE_WORDS)
        age = AGE_WORD in low
        money = (not age) and any(w in low for w in MONEY_WORDS)
        if neg or age or money:
            rows.append((i, neg, age, money))
    return df.sparkSession.createDataFrame(rows, "position int, r_neg boolean, r_age boolean, r_money boolean")


def consistency(df: DataFrame, by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """``by..., consistency, penalties`` ('column:rule' in table order)."""
    stats = stats if stats is not None else column_stats(df, by)
    rules = _consistency_rules(df)
    hit_neg = F.col("r_neg") & (F.col("min") < 0)
    hit_age = F.col("r_age") & (F.col("max") > AGE_LIMIT)
    hit_money = F.col("r_money") & (F.col("max") > MONEY_LIMIT)
    per_col = stats.join(F.broadcast(rules), "position").select(
        *by,
        "position",
        (F.when(hit_neg, NEGATIVE_PENALTY).otherwise(0.0) + F.when(hit_age, AGE_PENALTY).otherwise(0.0)
         + F.when(hit_money, MONEY_PENALTY).otherwise(0.0)).alias("_p"),
        F.filter(
            F.array(
                F.when(hit_neg, F.concat(F.col("column_name"), F.lit(":negative"))),
                F.when(hit_age, F.concat(F.col("column_name"), F.lit(":over_150"))),
                F.when(hit_money, F.concat(F.col("column_name"), F.lit(":over_1e9"))),
            ),
            lambda x: x.isNotNull(),
        ).alias("_rules"),
    )
    agg = per_col.groupBy(*by).agg(
        F.sum("_p").alias("_penalty"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("position", "_rules"))),
                              lambda s: s["_rules"])).alias("_list"),
    )
    return _join(group_rows(df, by), agg, by).select(
        *by,
        F.greatest(F.lit(0.0), F.lit(100.0) - F.coalesce(F.col("_penalty"), F.lit(0.0))).alias("consistency"),
        F.coalesce(F.col("_list"), F.array().cast("array<string>")).alias("penalties"),
    )


def case_collisions(df: DataFrame, by: Sequence[str] = (), freq: DataFrame | None = None) -> DataFrame:
    """``(by..., position, column_name)`` of text columns holding two distinct
    values that differ only by letter case; ``freq`` may hold their frequencies."""
    if freq is None:
        text = column_by_column(long_text, df, string_columns(df), by)
        freq = frequency_table(text, [*by, "position", "column_name"])
    return (
        freq.groupBy(*by, "position", "column_name", F.lower(F.col("value")).alias("_low"))
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 1)
        .select(*by, "position", "column_name")
        .distinct()
    )


def validity(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., validity, inconsistent_columns``."""
    hits = case_collisions(df, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_k"),
        _ordered_names(F.struct(F.col("position"), F.col("column_name").alias("name"))).alias("_names"),
    )
    return _join(group_rows(df, by), hits, by).select(
        *by,
        F.greatest(F.lit(0.0), F.lit(100.0) - CASE_PENALTY * F.coalesce(F.col("_k"), F.lit(0))).alias("validity"),
        F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("inconsistent_columns"),
    )


def accuracy(df: DataFrame, by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """``by..., accuracy, skewed_columns``."""
    stats = stats if stats is not None else column_stats(df, by)
    m = with_moments(stats)
    skewed = F.col("skewness") > ACCURACY_SKEW_LIMIT
    agg = m.groupBy(*by).agg(
        F.sum("missing").alias("_miss"),
        F.count_if(skewed).alias("_skewed"),
        _ordered_names(F.when(skewed, F.struct(F.col("position"), F.col("column_name").alias("name")))).alias("_names"),
    )
    score = (
        F.lit(ACCURACY_START)
        - F.when(F.coalesce(F.col("_miss"), F.lit(0)) > 0, ACCURACY_MISSING_PENALTY).otherwise(0.0)
        - ACCURACY_SKEW_PENALTY * F.coalesce(F.col("_skewed"), F.lit(0))
    )
    return _join(group_rows(df, by), agg, by).select(
        *by,
        F.greatest(F.lit(0.0), score).alias("accuracy"),
        F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("skewed_columns"),
    )


def grade(score: Column) -> Column:
    expr = F.when(score.isNull(), F.lit(None).cast("string"))
    for limit, label in GRADES:
        expr = expr.when(score >= limit, F.lit(label))
    return expr.otherwise(F.lit("F"))


def column_scores(df: DataFrame, by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Per group, from one pass of column statistics: missing cells, the
    consistency penalty and its 'column:rule' list, and the columns whose
    signed skewness exceeds the accuracy limit."""
    stats = stats if stats is not None else column_stats(df, by)
    rules = _consistency_rules(df)
    m = with_moments(stats).join(F.broadcast(rules), "position", "left")
    hit_neg = F.coalesce(F.col("r_neg"), F.lit(False)) & (F.col("min") < 0)
    hit_age = F.coalesce(F.col("r_age"), F.lit(False)) & (F.col("max") > AGE_LIMIT)
    hit_money = F.coalesce(F.col("r_money"), F.lit(False)) & (F.col("max") > MONEY_LIMIT)
    penalty = (F.when(hit_neg, NEGATIVE_PENALTY).otherwise(0.0) + F.when(hit_age, AGE_PENALTY).otherwise(0.0)
               + F.when(hit_money, MONEY_PENALTY).otherwise(0.0))
    rule_list = F.filter(
        F.array(
            F.when(hit_neg, F.concat(F.col("column_name"), F.lit(":negative"))),
            F.when(hit_age, F.concat(F.col("column_name"), F.lit(":over_150"))),
            F.when(hit_money, F.concat(F.col("column_name"), F.lit(":over_1e9"))),
        ),
        lambda x: x.isNotNull(),
    )
    skewed = F.col("skewness") > ACCURACY_SKEW_LIMIT
    return m.groupBy(*by).agg(
        F.sum("missing").alias("_miss"),
        F.sum(penalty).alias("_penalty"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(F.col("position"), rule_list.alias("r")))),
                              lambda x: x["r"])).alias("_rules"),
        F.count_if(skewed).alias("_skewed"),
        _ordered_names(F.when(skewed, F.struct(F.col("position"), F.col("column_name").alias("name")))).alias(
            "_skew_names"),
    )


def quality_scores(df: DataFrame, by: Sequence[str] = (), stats: DataFrame | None = None,
                   text_freq: DataFrame | None = None) -> DataFrame:
    """All five parts, unrounded, plus ``overall_raw`` and ``grade`` per group.

    Four passes over the table: column statistics, text frequencies (for
    case collisions), distinct rows and the group row count.

    Columns: by..., n_rows, missing_cells, duplicates, completeness_raw,
    uniqueness_raw, consistency, penalties, validity, inconsistent_columns,
    accuracy, skewed_columns, overall_raw, grade.
    """
    by = list(by)
    groups = group_rows(df, by)
    per_group = column_scores(df, by, stats)
    dups = duplicate_rows(df, by).select(*by, "duplicates")
    hits = case_collisions(df, by, text_freq).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_case"),
        _ordered_names(F.struct(F.col("position"), F.col("column_name").alias("name"))).alias("_case_names"),
    )
    out = groups
    for part in (per_group, dups, hits):
        out = out.join(part, by, "left") if by else out.crossJoin(part)
    n = F.col("n_rows")
    cells = (n * F.lit(len(df.columns))).cast("double")
    miss = F.coalesce(F.col("_miss"), F.lit(0)).cast("long")
    dup = F.coalesce(F.col("duplicates"), F.lit(0)).cast("long")
    empty_list = F.array().cast("array<string>")
    out = out.select(
        *by,
        n.cast("long").alias("n_rows"),
        miss.alias("missing_cells"),
        dup.alias("duplicates"),
        F.try_divide((cells - miss) * F.lit(100.0), cells).alias("completeness_raw"),
        F.try_divide((n - dup) * F.lit(100.0), n.cast("double")).alias("uniqueness_raw"),
        F.greatest(F.lit(0.0), F.lit(100.0) - F.coalesce(F.col("_penalty"), F.lit(0.0))).alias("consistency"),
        F.coalesce(F.col("_rules"), empty_list).alias("penalties"),
        F.greatest(F.lit(0.0), F.lit(100.0) - CASE_PENALTY * F.coalesce(F.col("_case"), F.lit(0)))
        .alias("validity"),
        F.coalesce(F.col("_case_names"), empty_list).alias("inconsistent_columns"),
        F.greatest(
            F.lit(0.0),
            F.lit(ACCURACY_START)
            - F.when(miss > 0, ACCURACY_MISSING_PENALTY).otherwise(0.0)
            - ACCURACY_SKEW_PENALTY * F.coalesce(F.col("_skewed"), F.lit(0)),
        ).alias("accuracy"),
        F.coalesce(F.col("_skew_names"), empty_list).alias("skewed_columns"),
    )
    overall = (
        WEIGHTS["completeness"] * F.col("completeness_raw")
        + WEIGHTS["uniqueness"] * F.col("uniqueness_raw")
        + WEIGHTS["consistency"] * F.col("consistency")
        + WEIGHTS["validity"] * F.col("validity")
        + WEIGHTS["accuracy"] * F.col("accuracy")
    )
    return out.withColumn("overall_raw", overall).withColumn("grade", grade(F.col("overall_raw")))


def quality_report(df: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """One row: the five scores, overall (2 places, halves to even) and grade."""
    s = scores if scores is not None else quality_scores(df)
    return s.select(
        F.bround("completeness_raw", 2).alias("completeness"),
        F.bround("uniqueness_raw", 2).alias("uniqueness"),
        F.bround("consistency", 2).alias("consistency"),
        F.bround("validity", 2).alias("validity"),
        F.bround("accuracy", 2).alias("accuracy"),
        F.bround("overall_raw", 2).alias("overall"),
        "grade",
    )


def completeness_score(df: DataFrame) -> DataFrame:
    c = completeness(df)
    return c.select(F.bround("completeness_raw", 2).alias("completeness"), "completeness_raw")


def uniqueness_score(df: DataFrame) -> DataFrame:
    u = uniqueness(df)
    return u.select(F.bround("uniqueness_raw", 2).alias("uniqueness"), "uniqueness_raw")


def consistency_score(df: DataFrame) -> DataFrame:
    return consistency(df, stats=column_stats(df, names=numeric_columns(df)))


def validity_score(df: DataFrame) -> DataFrame:
    return validity(df)


def accuracy_score(df: DataFrame) -> DataFrame:
    return accuracy(df)


def quality_by_group(df: DataFrame, by: Sequence[str], time_col: str | None = None) -> DataFrame:
    """Quality scores and grade of every group, each taken alone as a table."""
    by = list(by)
    s = quality_scores(df, by)
    if time_col is not None:
        first = df.groupBy(*[col(b) for b in by]).agg(F.min(col(time_col)).alias("first_submitted"))
        s = s.join(first, by)
    cols = [*by, "n_rows"] + (["first_submitted"] if time_col is not None else [])
    return s.select(
        *cols,
        F.bround("completeness_raw", 2).alias("completeness"),
        F.bround("uniqueness_raw", 2).alias("uniqueness"),
        F.bround("consistency", 2).alias("consistency"),
        F.bround("validity", 2).alias("validity"),
        F.bround("accuracy", 2).alias("accuracy"),
        F.bround("overall_raw", 2).alias("overall"),
        "grade",
    )


def quality_trend(scores: DataFrame, order: str) -> DataFrame:
    """Change of every score of :func:`quality_by_group` from one group to the
    next by ``order``, and whether the grade got worse.  Works on one row per
    group; the first has nothing to compare with."""
    previous = Window.orderBy(order)
    names = ("completeness", "uniqueness", "consistency", "validity", "accuracy", "overall")
    before = F.lag("grade").over(previous)
    # Grades sort from best to worst as letters do.
    return scores.select(
        order,
        F.lag(order).over(previous).alias(f"previous_{order}"),
        *[F.round(F.col(c) - F.lag(c).over(previous), 2).alias(f"{c}_change") for c in names],
        "grade",
        before.alias("previous_grade"),
        F.coalesce(F.col("grade") > before, F.lit(False)).alias("grade_dropped"),
    )
