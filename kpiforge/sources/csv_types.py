"""Finding the column types of text exports, so that they load without a written schema.

Every value says which types it fits, as one bit each. The bitwise AND over a
column leaves the types that all of its values fit, and merges from any number of
tasks. All values count, so a single odd one far down a file is never missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.sources.csv import typed
from kpiforge.sources.csv_records import column_names, read_csv_in_parts

#: Spellings of a missing value in the exports.
MISSING = ("", "NA", "NA.0", "NaN")
#: Types from the narrowest to the widest; text fits anything.
TYPES = {
    "boolean": T.BooleanType(), "bigint": T.LongType(), "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampNTZType(),
}
_DATE, _TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"


def _fitting(value: Column) -> Column:
    """One bit for each of :data:`TYPES` that the text fits."""
    real_date = F.substring(value, 1, 10).try_cast("date").isNotNull()
    fits = {
        "boolean": value.rlike(r"(?i)\A(true|false)\z"),
        "bigint": value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"\A[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)\z"),
        "date": value.rlike(rf"\A{_DATE}\z") & real_date,
        "timestamp": value.rlike(rf"\A{_DATE}[ T]{_TIME}\z") & real_date,
    }
    return sum((F.when(fits[name], 1 << bit).otherwise(0) for bit, name in enumerate(TYPES)), F.lit(0))


def column_types(texts: DataFrame, na_values: Sequence[str] = MISSING) -> DataFrame:
    """The narrowest type that every value of each text column fits, one row per column.

    Null and the texts in ``na_values`` are missing. Values are judged as they are,
    with their blanks. Returns position (from 1), column_name, column_type,
    value_count and missing_count; a column without values is a string.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value"))
                      for i, name in enumerate(texts.columns, 1)])
    value = F.when(~F.col("value").isin(*na_values), F.col("value")) if na_values else F.col("value")
    found = texts.select(F.inline(cells)).select("position", "column_name", value.alias("value")).groupBy("position", "column_name").agg(
        F.bit_and(F.when(F.col("value").isNotNull(), _fitting(F.col("value")))).alias("fits"),
        F.count("value").alias("value_count"), F.count_if(F.col("value").isNull()).alias("missing_count"))
    narrowest = F.coalesce(*[F.when(F.col("fits").bitwiseAND(1 << bit) > 0, name) for bit, name in enumerate(TYPES)], F.lit("string"))
    # A table without rows has columns all the same.
    names = texts.sparkSession.createDataFrame(list(enumerate(texts.columns, 1)), "position int, column_name string")
    return names.join(found, ["position", "column_name"], "left").select(
        "position", "column_name", narrowest.alias("column_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"), F.coalesce("missing_count", F.lit(0)).alias("missing_count"))


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files at ``path`` with the columns of their header, all of them text."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in column_names(spark, path)])
    return read_csv_in_parts(spark, path, schema, na_values=())


def read_csv_with_types(spark: SparkSession, path: str, na_values: Sequence[str] = MISSING) -> DataFrame:
    """Read CSV files without a schema: one pass finds the types, the next loads the values with them."""
    texts = read_csv_as_text(spark, path)
    found = {row.column_name: TYPES.get(row.column_type, T.StringType()) for row in column_types(texts, na_values).collect()}
    return typed(texts, T.StructType([T.StructField(name, found[name]) for name in texts.columns]), na_values)
