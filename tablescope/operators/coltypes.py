"""Types, roles, value shapes and date detection per column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    col,
    is_floating,
    non_numeric_columns,
    numeric_columns,
    present,
    role_of,
    string_columns,
    type_name,
)
from tablescope.functions.stats import column_schema_frame, column_stats, frequency_table, long_text

# Date formats tried on text columns, each with the exact shape it must have
# (no surrounding spaces); the first format that fits every non-null value wins.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}$"),
    ("MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
)

# A decimal number after trimming: optional sign, digits with an optional
# point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Whole numbers below this are told apart as doubles.
EXACT_INTEGERS = float(1 << 53)


def column_roles(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and role of every column, from the schema."""
    return column_schema_frame(df).orderBy("position")


def value_key(df: DataFrame, name: str) -> Column:
    """Exact text identity of a value: strings unchanged, numbers and other
    types by their cast to text; NaN is null and -0.0 equals 0.0."""
    dtype = df.schema[name].dataType
    c = present(df, name)
    if isinstance(dtype, T.StringType):
        return c
    if is_floating(dtype):
        return (c + F.lit(0.0).cast(dtype)).cast("string")
    return c.cast("string")


def distinct_values(df: DataFrame, names: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Frequency table of exact values of every column: ``(by..., position,
    column_name, value, weight)`` with the value's text key."""
    names = list(names) if names is not None else [c for c in df.columns if c not in by]
    positions = {f.name: i for i, f in enumerate(df.schema.fields)}
    structs = [
        F.struct(F.lit(positions[n]).alias("position"), F.lit(n).alias("column_name"),
                 value_key(df, n).alias("value"))
        for n in names
        if role_of(df.schema[n].dataType) != "other"
    ]
    keep = [col(b) for b in by]
    if not structs:
        return df.select(*keep, F.lit(0).alias("position"), F.lit("").alias("column_name"),
                         F.lit("").alias("value"), F.lit(0).cast("long").alias("weight")).limit(0)
    long = df.select(*keep, F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    return frequency_table(long, [*by, "position", "column_name"], "value")


def distinct_counts(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    """``(position, n_unique, single_value)`` per column; single_value is the
    value when there is exactly one."""
    freq = freq if freq is not None else distinct_values(df)
    return freq.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_unique"), F.min("value").alias("_v")
    ).select("position", "n_unique", F.when(F.col("n_unique") == 1, F.col("_v")).alias("single_value"))


def known_distinct_counts(df: DataFrame, stats: DataFrame, numbers: DataFrame, texts: DataFrame) -> DataFrame:
    """:func:`distinct_counts` from what is known of the table: its
    :func:`column_stats`, :func:`counted_numbers` and categorical counts.

    Only dates, times and numbers that a double may not tell apart are counted
    again, and no value is turned into text but a column's only one.
    """
    beyond = (F.col("min") <= -EXACT_INTEGERS) | (F.col("max") >= EXACT_INTEGERS)
    large = {r["column_name"] for r in stats.where(beyond).select("column_name").collect()}
    numeric, dated, rest = {}, {}, []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, (T.DateType, T.TimestampNTZType)):
            dated[i] = f
        elif role_of(f.dataType) == "numeric" and (
                is_floating(f.dataType) or not isinstance(f.dataType, T.DecimalType) and f.name not in large):
            numeric[i] = f
        elif role_of(f.dataType) != "categorical":
            rest.append(f.name)

    def of_type(values: DataFrame, fields: dict[int, T.StructField]) -> DataFrame:
        found = values.where(F.col("position").isin(*fields)).groupBy("position").agg(
            F.count(F.lit(1)).alias("n_unique"), F.min("value").alias("_v"))
        text = F.coalesce(*[F.when(F.col("position") == i, F.col("_v").cast(f.dataType).cast("string"))
                            for i, f in fields.items()])
        return found.select("position", "n_unique", F.when(F.col("n_unique") == 1, text).alias("single_value"))

    out = texts.select("position", "n_unique", F.when(F.col("n_unique") == 1, F.col("most_frequent")).alias("single_value"))
    if numeric:
        out = out.unionAll(of_type(numbers, numeric))
    if dated:
        times = [F.struct(F.lit(i).alias("position"), col(f.name).cast("timestamp_ntz").alias("value"))
                 for i, f in dated.items()]
        out = out.unionAll(of_type(frequency_table(df.select(F.inline(F.array(*times))), ["position"]), dated))
    return out.unionAll(distinct_counts(df, distinct_values(df, rest))) if rest else out


def column_details(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    counts = counts if counts is not None else distinct_counts(df)
    schema = column_schema_frame(df)
    per_type: dict[str, int] = {}
    for f in df.schema.fields:
        per_type[type_name(f.dataType)] = per_type.get(type_name(f.dataType), 0) + 1
    type_count = F.lit(None).cast("int")
    for t, k in per_type.items():
        type_count = F.when(F.col("spark_type") == t, F.lit(k)).otherwise(type_count)
    return (
        schema.join(counts, "position", "left")
        .orderBy("position")
        .select(
            "column_name",
            "spark_type",
            F.when(F.col("role") == "numeric", F.lit("numerical")).otherwise(F.lit("categorical")).alias("role"),
            F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
            type_count.cast("int").alias("type_column_count"),
        )
    )


def sample_values(df: DataFrame, order_by: Sequence[str], k: int = 5) -> DataFrame:
    """First ``k`` non-null values of each text column in row order.

    Every column is read on its own, so that a task keeps ``k`` rows and never
    sorts the others.
    """
    order = [col(c) for c in order_by]
    firsts = [long_text(df, [c], extra=order_by).orderBy(*order).limit(k) for c in string_columns(df)]
    first = reduce(DataFrame.unionAll, firsts, long_text(df, [], extra=order_by))
    rank = F.row_number().over(Window.partitionBy("position").orderBy(*order))
    return (
        first.withColumn("_rank", rank)
        .orderBy("position", "_rank")
        .select("column_name", F.col("_rank").cast("int").alias("position"), "value")
    )


def numeric_flags(df: DataFrame, stats: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    stats = stats if stats is not None else column_stats(df, names=numeric_columns(df))
    return (
        stats.where(F.col("role") == "numeric")
        .orderBy("position")
        .select(
            *by,
            "column_name",
            F.coalesce("has_negative", F.lit(False)).alias("has_negative"),
            F.coalesce("has_zero", F.lit(False)).alias("has_zero"),
            F.coalesce("is_integer", F.lit(False)).alias("is_integer"),
        )
    )


def string_lengths(df: DataFrame, stats: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    stats = stats if stats is not None else column_stats(df, names=non_numeric_columns(df))
    return (
        stats.where(F.col("role").isin("categorical", "temporal"))
        .orderBy("position")
        .select(*by, "column_name", F.col("min_length").cast("int"), F.col("max_length").cast("int"))
    )


def text_shapes(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    """Per string column: non-null count and how many values fit each date
    format and the number pattern; ``(position, column_name, n, fmt0.., num)``.
    With ``freq``, the columns' frequencies, every distinct value counts once."""
    if freq is None:
        long = long_text(df, string_columns(df))
    else:
        long = freq.where(F.col("column_name").isin(*string_columns(df)))
    v = F.col("value")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (fmt, pattern) in enumerate(DATE_FORMATS):
        fits = v.rlike(pattern) & F.try_to_timestamp(v, F.lit(fmt)).isNotNull()
        aggs.append(F.count_if(fits).alias(f"fmt{i}"))
    aggs.append(F.count_if(F.trim(v).rlike(NUMBER_PATTERN)).alias("num"))
    return long.groupBy("position", "column_name").agg(*aggs)


def _date_format_choice() -> Column:
    expr = F.lit(None).cast("string")
    for i in reversed(range(len(DATE_FORMATS))):
        expr = F.when(F.col(f"fmt{i}") == F.col("n"), F.lit(DATE_FORMATS[i][0])).otherwise(expr)
    return F.when(F.col("n") > 0, expr)


def text_recommendations(df: DataFrame, shapes: DataFrame | None = None) -> DataFrame:
    """``(position, column_name, suggested_type, date_format)`` for text
    columns that hold only dates ('datetime') or only numbers ('numeric')."""
    shapes = shapes if shapes is not None else text_shapes(df)
    fmt = _date_format_choice()
    suggested = (
        F.when(fmt.isNotNull(), F.lit("datetime"))
        .when((F.col("n") > 0) & (F.col("num") == F.col("n")), F.lit("numeric"))
    )
    return shapes.select("position", "column_name", suggested.alias("suggested_type"), fmt.alias("date_format")).where(
        F.col("suggested_type").isNotNull()
    )


def type_recommendations(tables: dict[str, DataFrame]) -> DataFrame:
    """Recommendations for several named tables: ``(table_name, column_name,
    suggested_type)``."""
    out = None
    for name, df in tables.items():
        part = text_recommendations(df).select(
            F.lit(name).alias("table_name"), "column_name", "suggested_type", "position"
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "position").drop("position")


def date_columns(df: DataFrame, recs: DataFrame | None = None) -> DataFrame:
    """Date and timestamp columns, and text columns holding only dates."""
    recs = recs if recs is not None else text_recommendations(df)
    native = [
        (i, f.name) for i, f in enumerate(df.schema.fields) if role_of(f.dataType) == "temporal"
    ]
    spark = df.sparkSession
    native_df = spark.createDataFrame(native, "position int, column_name string").withColumn(
        "native", F.lit(True)
    )
    text_dates = recs.where(F.col("suggested_type") == "datetime").select(
        F.col("position").cast("int"), "column_name", F.lit(False).alias("native")
    )
    return (
        native_df.unionByName(text_dates)
        .orderBy("position")
        .select("position", "column_name", "native", F.lit(True).alias("has_temporal_data"))
    )


def date_range(df: DataFrame, recs: DataFrame | None = None) -> DataFrame:
    """Start, end and whole-day span of the first date column.

    The first column is found from the schema when a native date or timestamp
    column comes before every text column; otherwise the (small) list of
    text date columns is read first.
    """
    empty = df.sparkSession.createDataFrame([], "column_name string, start string, end string, days_span bigint")
    first_native = next(
        ((i, f.name) for i, f in enumerate(df.schema.fields) if role_of(f.dataType) == "temporal"), None
    )
    text_positions = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    choice = None
    if first_native is not None and all(p > first_native[0] for p in text_positions):
        choice = (first_native[1], None)
    else:
        recs = recs if recs is not None else text_recommendations(df)
        found = (
            recs.where(F.col("suggested_type") == "datetime")
            .select("position", "column_name", "date_format")
            .orderBy("position")
            .limit(1)
            .collect()
        )
        text_first = (found[0]["position"], found[0]["column_name"], found[0]["date_format"]) if found else None
        if first_native and (text_first is None or first_native[0] < text_first[0]):
            choice = (first_native[1], None)
        elif text_first:
            choice = (text_first[1], text_first[2])
    if choice is None:
        return empty
    name, fmt = choice
    ts = F.try_to_timestamp(col(name), F.lit(fmt)) if fmt else col(name).cast("timestamp_ntz")
    agg = df.agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    return agg.where(F.col("_lo").isNotNull()).select(
        F.lit(name).alias("column_name"),
        F.date_format("_lo", "yyyy-MM-dd").alias("start"),
        F.date_format("_hi", "yyyy-MM-dd").alias("end"),
        F.expr("timestampdiff(DAY, _lo, _hi)").cast("long").alias("days_span"),
    )
