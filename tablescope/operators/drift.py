"""How far each column's values shift from one month to the next.

Numeric columns are compared by the largest gap between the two months' shares
of values at or below any point (Kolmogorov-Smirnov), text and boolean columns
by the part of the rows that would have to change value (total variation).  All
months and columns are compared in one pass over the table's value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col, numeric_value, role_of, text_form
from tablescope.functions.ranges import running_totals
from tablescope.functions.stats import column_schema_frame
from tablescope.sources.storage import stored


def _month_values(df: DataFrame, time_col: str, names: list[str]) -> DataFrame:
    """``month, position, number, text, times``: how often each value occurs.

    Texts, which may be long, are told apart by two 64-bit hashes; a missing
    value has neither number nor text.
    """
    cells = []
    for position, field in enumerate(df.schema.fields):
        if field.name not in names:
            continue
        numeric = role_of(field.dataType) == "numeric"
        text = F.lit(None).cast("string") if numeric else text_form(df, field.name)
        hashes = F.struct(F.xxhash64(text).alias("first"), F.xxhash64(F.lit(1), text).alias("second"))
        cells.append(F.struct(
            F.lit(position).alias("position"),
            (numeric_value(df, field.name) if numeric else F.lit(None).cast("double")).alias("number"),
            F.when(text.isNotNull(), hashes).alias("text"),
        ))
    month = F.trunc(col(time_col), "month").alias("month")
    long = df.where(col(time_col).isNotNull()).select(month, F.inline(F.array(*cells)))
    return long.groupBy("month", "position", "number", "text").agg(F.count("*").alias("times"))


def column_drift(df: DataFrame, time_col: str) -> DataFrame:
    """One row per month with rows and per numeric, text or boolean column:
    ``month, column_name, n, missing_pct, distance``.

    ``distance`` from the latest earlier month with rows is between 0, the same
    distribution, and 1, no value in common.  It is null for the first month and
    where either month has no value.  Rows without a time belong to no month;
    repeated rows count.
    """
    names = [f.name for f in df.schema.fields if role_of(f.dataType) in ("numeric", "categorical")]
    columns = column_schema_frame(df, names)
    if not names:
        return columns.select(
            F.lit(None).cast("date").alias("month"), "column_name", F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("double").alias("missing_pct"), F.lit(None).cast("double").alias("distance"),
        )
    values = stored(_month_values(df, time_col, names), "month_values")
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = values.groupBy("month", "position").agg(
        F.coalesce(F.sum(F.when(present, F.col("times"))), F.lit(0)).alias("n"), F.sum("times").alias("rows")
    )
    # One row per month: small however large the table is.
    months = sizes.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))

    # Each count is compared twice: with the month before and with the one after.
    now = values.where(present).select("month", "position", "number", "text", F.col("times").alias("now"), F.lit(0).cast("long").alias("before"))
    before = values.where(present).join(F.broadcast(months.where("next is not null")), "month").select(
        F.col("next").alias("month"), "position", "number", "text", F.lit(0).cast("long"), "times"
    )
    both = now.union(before).groupBy("month", "position", "number", "text").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    totals = sizes.select("month", "position", F.col("n").alias("n_now")).join(F.broadcast(months), "month")
    earlier = totals.select(F.col("next").alias("month"), "position", F.col("n_now").alias("n_before"))
    compared = totals.drop("next").join(earlier, ["month", "position"]).where("n_now > 0 and n_before > 0")

    def gap(now: str, before: str) -> Column:
        return F.abs(F.col(now) / F.col("n_now") - F.col(before) / F.col("n_before"))

    numbers = running_totals(both.where("number is not null").drop("text"), ["month", "position"], "number", ["now", "before"])
    distances = [
        numbers.join(F.broadcast(compared), ["month", "position"]).groupBy("month", "position").agg(F.max(gap("up_to_now", "up_to_before")).alias("distance")),
        both.where("text is not null").join(F.broadcast(compared), ["month", "position"])
        .groupBy("month", "position").agg((F.sum(gap("now", "before")) / 2).alias("distance")),
    ]
    return (
        sizes.join(distances[0].union(distances[1]), ["month", "position"], "left")
        .join(F.broadcast(columns), "position")
        .select("month", "column_name", "n", (100.0 * (F.col("rows") - F.col("n")) / F.col("rows")).alias("missing_pct"), "distance")
    )
