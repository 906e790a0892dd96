"""CSV text held as lines in a table, parsed with Spark expressions.

Uploaded files arrive as one row per physical line: ``(upload_id, line_no,
line)`` with line 0 the header.  Parsing stays columnar and distributed:

* a line splits at commas outside double quotes (a doubled quote inside a
  quoted field is one quote), with Spark's own CSV parser;
* fields are exploded to long form ``(upload_id, line_no, position, value)``
  where missing-value tokens become null, so files of any width share one
  schema and one upload holding most of the lines is spread over every
  task like any other rows;
* each (upload, column) gets one type from a single aggregate over its
  values: 'bigint' when every value is an integer, else 'double' when every
  value is a number, else 'boolean' when every value is True or False, else
  'string'; a column with no value is 'double'.

Header names are made unique per upload: an empty name becomes
'Unnamed: <position>', and a repeated name gets '.1', '.2', ... .
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field text that means "missing", compared exactly (case matters).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# Boolean field text.
TRUE_TEXT = "True"
FALSE_TEXT = "False"

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}

INTEGER_PATTERN = r"^[+-]?\d+$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(inf|Inf|INF|infinity|Infinity)$"

def split_fields(lines: DataFrame, width: int, widest: int) -> Column:
    """``array<string>`` of the first ``width`` fields of each ``line``, quotes
    removed; null where a line is shorter.  No line has over ``widest`` fields."""
    names = [f"f{i}" for i in range(width)]
    options = {"quote": '"', "escape": '"', "maxColumns": str(widest + 1), "mode": "PERMISSIVE"}
    fields = F.from_csv(lines["line"], ", ".join(f"{n} string" for n in names), options)
    return F.transform(F.array(fields), lambda x: F.array(*[x[n] for n in names]))[0]


def field_limits(raw: DataFrame) -> tuple[int, int]:
    """Most fields that a header, and that any line, may have: its commas and one."""
    fields = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit(""))) + 1
    most = raw.agg(F.max(F.when(F.col("line_no") == 0, fields)), F.max(fields)).first()
    return most[0] or 1, most[1] or 1


def null_tokens(value: Column) -> Column:
    return F.when(~value.isin(*NULL_TOKENS), value)


@F.pandas_udf(T.ArrayType(T.StringType()))
def unique_header_names(headers: pd.Series) -> pd.Series:
    """Empty names become 'Unnamed: i'; repeats get '.1', '.2', ..."""

    def fix(names) -> list[str]:
        names = ["" if n is None else str(n) for n in names]
        names = [n if n != "" else f"Unnamed: {i}" for i, n in enumerate(names)]
        taken = set(names)
        seen: dict[str, int] = {}
        out = []
        for n in names:
            k = seen.get(n, 0)
            if k == 0:
                out.append(n)
                seen[n] = 1
                continue
            while f"{n}.{k}" in taken:
                k += 1
            new = f"{n}.{k}"
            taken.add(new)
            out.append(new)
            seen[n] = k + 1
        return out

    return pd.Series([fix(h) for h in headers])


def upload_headers(raw: DataFrame) -> DataFrame:
    """``(upload_id, file_name, names)``: each upload's unique column names."""
    head = raw.where(F.col("line_no") == 0)
    fields = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit(""))) + 1
    parsed = head.select("upload_id", "file_name", "line", fields.alias("_most"), split_fields(head, *field_limits(head)).alias("_raw"))
    # Fields past the last comma of the line don't exist; quoted commas make fewer.
    in_quotes = F.length(F.concat_ws("", "_raw")) - F.length(F.replace(F.concat_ws("", "_raw"), F.lit(","), F.lit("")))
    names = F.slice("_raw", F.lit(1), F.col("_most") - in_quotes)
    return parsed.select("upload_id", "file_name", unique_header_names(names).alias("names"))


def header_columns(headers: DataFrame) -> DataFrame:
    """``(upload_id, position, column_name)``, one row per column of each upload."""
    return headers.select("upload_id", F.posexplode("names").alias("position", "column_name"))


def data_cells(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Long form of every data line: ``(upload_id, line_no, position, value)``
    with null tokens mapped to null; fields beyond the header are dropped and
    short lines simply have no cells past their end."""
    width = headers.select("upload_id", F.size("names").alias("_width"))
    lines = raw.where((F.col("line_no") > 0) & (F.length("line") > 0))
    split = lines.select("upload_id", "line_no", split_fields(lines, *field_limits(raw)).alias("_fields"))
    cells = split.join(width, "upload_id").select(
        "upload_id", "line_no", F.posexplode(F.slice("_fields", F.lit(1), F.col("_width"))).alias("position", "value")
    )
    return cells.select("upload_id", "line_no", "position", null_tokens(F.col("value")).alias("value"))


def inferred_types(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """``(upload_id, position, column_name, inferred_type, non_null)``."""
    v = F.col("value")
    stats = cells.where(v.isNotNull()).groupBy("upload_id", "position").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias("_int"),
        F.count_if(v.rlike(NUMBER_PATTERN)).alias("_num"),
        F.count_if(v.isin(TRUE_TEXT, FALSE_TEXT)).alias("_bool"),
    )
    n = F.coalesce(F.col("non_null"), F.lit(0))
    kind = (
        F.when(n == 0, F.lit("double"))
        .when(F.col("_int") == n, F.lit("bigint"))
        .when(F.col("_num") == n, F.lit("double"))
        .when(F.col("_bool") == n, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return columns.join(stats, ["upload_id", "position"], "left").select(
        "upload_id",
        F.col("position").cast("int"),
        "column_name",
        kind.alias("inferred_type"),
        n.cast("long").alias("non_null"),
    )


def typed_value(value: Column, kind: str) -> Column:
    """Cast a field's text to its inferred type (booleans from True/False)."""
    if kind == "bigint":
        return value.try_cast("bigint")
    if kind == "double":
        return value.try_cast("double")
    if kind == "boolean":
        return F.when(value == TRUE_TEXT, F.lit(True)).when(value == FALSE_TEXT, F.lit(False))
    return value


def write_typed_tables(cells: DataFrame, types: DataFrame, folder: str) -> None:
    """Every upload as a typed table of its own, in one job: JSON lines under
    ``folder/upload_id=...``.  :func:`read_typed_table` reads one."""
    typed_lines(cells, types).select("upload_id", "value").write.partitionBy("upload_id").text(folder)


def typed_lines(cells: DataFrame, types: DataFrame) -> DataFrame:
    """``upload_id, line_no, value``: each line as a JSON object with numbers,
    booleans and text as such, dates kept as text and missing values left out."""
    value, kind = F.col("value"), F.col("inferred_type")
    quoted = lambda text: F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)
    number = F.when(kind == "bigint", value.try_cast("bigint").cast("string")).when(kind == "double", value.try_cast("double").cast("string"))
    plain = F.when(number.rlike("^-?[0-9]"), number).when(kind == "boolean", F.lower(value)).otherwise(quoted(F.coalesce(number, value)))
    field = F.when(value.isNotNull(), F.concat(quoted(F.col("column_name")), F.lit(":"), plain))
    typed = cells.join(types.select("upload_id", "position", "column_name", "inferred_type"), ["upload_id", "position"])
    rows = typed.groupBy("upload_id", "line_no").agg(F.sort_array(F.collect_list(F.struct("position", field.alias("field")))).alias("fields"))
    line = F.concat(F.lit('{"line_no":'), F.col("line_no"), F.expr("aggregate(fields, '', (s, f) -> concat(s, coalesce(concat(',', f.field), '')))"), F.lit("}"))
    return rows.select("upload_id", "line_no", line.alias("value"))


def read_typed_table(types: DataFrame, folder: str, upload_id: int) -> DataFrame:
    """One table that :func:`write_typed_tables` stored: ``line_no`` and the
    upload's columns in header order."""
    columns = types.where(F.col("upload_id") == upload_id).orderBy("position").collect()
    schema = T.StructType([T.StructField("line_no", T.LongType())])
    for c in columns:
        schema = schema.add(c["column_name"], _TYPES[c["inferred_type"]])
    return types.sparkSession.read.schema(schema).json(f"{folder}/upload_id={upload_id}")


def upload_table(cells: DataFrame, types: DataFrame, upload_id: int) -> DataFrame:
    """One upload as a typed table: columns in header order, one row per data
    line (ordered by ``line_no``), values cast to their inferred types and
    dates kept as text."""
    cols = types.where(F.col("upload_id") == upload_id).orderBy("position").collect()
    mine = cells.where(F.col("upload_id") == upload_id)
    if not cols:
        return mine.select("line_no").limit(0)
    wide = (
        mine.groupBy("line_no")
        .pivot("position", [c["position"] for c in cols])
        .agg(F.first("value"))
    )
    return wide.select(
        "line_no",
        *[typed_value(F.col(f"`{c['position']}`"), c["inferred_type"]).alias(c["column_name"]) for c in cols],
    )
