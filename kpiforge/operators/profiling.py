"""Column profiles: summary statistics, zero and missing counts, frequencies.

Profiles over many columns are computed in a single pass: one aggregation
with a group of expressions per column, turned into a long table
``(column_name, ...)`` with ``inline`` so the number of output rows follows
the schema, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.quantiles import exact_quantiles


def _long(wide: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn ``<col>__<field>`` cells of a one-row table into one row per column."""
    rows = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}__{f}`").alias(f) for f in fields])
        for c in columns
    ]
    out = wide.select(F.inline(F.array(*rows)))
    return out.select("column_name", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def zero_and_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows equal to 0 (negative zero included) and NULL rows."""
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c) == 0).alias(f"{c}__zero_rows"), F.count_if(F.col(c).isNull()).alias(f"{c}__null_rows")]
    return _long(df.agg(*aggs), columns, {"zero_rows": "bigint", "null_rows": "bigint"})


def missing_counts(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ("NA",)) -> DataFrame:
    """Per column: answered rows and rows that are NULL or one of the missing-answer ``tokens``."""
    aggs = []
    for c in columns:
        missing = F.col(c).isNull() | F.col(c).cast("string").isin(*tokens)
        aggs += [F.count_if(~missing).alias(f"{c}__answered"), F.count_if(missing).alias(f"{c}__missing")]
    return _long(df.agg(*aggs), columns, {"answered": "bigint", "missing": "bigint"})


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column.

    Quartiles interpolate linearly at ``p * (count - 1)``; the deviation is
    NULL with fewer than two values.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("cell")).select("cell.*")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"], names=["p25", "p50", "p75"])
    named = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return moments.join(quart.drop("n"), "column_name", "left").select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max",
    ).orderBy(named[F.col("column_name")])


def value_counts(df: DataFrame, column: str, name: str = "count", exclude: Sequence[str] = ()) -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    c = F.col(column)
    kept = df.where(c.isNotNull() & ~c.isin(*exclude)) if exclude else df.where(c.isNotNull())
    return kept.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), F.asc(column))


def conditional_share(df: DataFrame, keys: Sequence[str], predicate: Column, pct: bool = True) -> DataFrame:
    """Rows matching ``predicate`` and their share of all rows, per group.

    A group with no match gets 0 matches and share 0.
    """
    scale = 100.0 if pct else 1.0
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count_if(predicate).alias("matches"))
    return agg.withColumn("share", F.lit(scale) * F.col("matches") / F.col("rows"))
