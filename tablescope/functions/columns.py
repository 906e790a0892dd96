"""Column roles, safe name quoting and value normalisation.

Every operator selects columns by role from the schema alone, so a plan never
depends on the values.  Names may hold dots, spaces or backticks, so they are
always quoted through :func:`col`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def quote(name: str) -> str:
    """Backtick-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that survives dots, spaces and backticks in the name."""
    return F.col(quote(name))


def role_of(dtype: T.DataType) -> str:
    """'numeric', 'categorical', 'temporal' or 'other' for a Spark type."""
    if isinstance(dtype, _INTEGRAL + _FRACTIONAL):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return "categorical"
    if isinstance(dtype, _TEMPORAL):
        return "temporal"
    return "other"


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def columns_with_role(df: DataFrame, role: str) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.dataType) == role]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_with_role(df, "numeric")


def categorical_columns(df: DataFrame) -> list[str]:
    return columns_with_role(df, "categorical")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def non_numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.dataType) in ("categorical", "temporal")]


def type_name(dtype: T.DataType) -> str:
    """Spark's simple type name, e.g. 'bigint' or 'timestamp_ntz'."""
    return dtype.simpleString()


def present(df: DataFrame, name: str) -> Column:
    """The column's value with NaN turned into null; other types unchanged.

    Missing data has one meaning throughout the library: null, or NaN in a
    floating column.
    """
    dtype = df.schema[name].dataType
    c = col(name)
    if is_floating(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def numeric_value(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN turned into null."""
    return present(df, name).cast("double")


def text_form(df: DataFrame, name: str) -> Column:
    """Text form of a non-numeric value: strings unchanged, booleans
    'true'/'false', timestamps 'yyyy-MM-dd HH:mm:ss[.fraction]'."""
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    dtype = df.schema[name].dataType
    c = col(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null keys are equal, as they are in a grouping; the
    keys appear once."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, (col(k).eqNullSafe(col(f"__right_{k}")) for k in keys))
    return left.join(renamed, same, how).drop(*[f"__right_{k}" for k in keys])
