"""Quantiles of any span of periods from stored summaries of the single periods.

Each period keeps a KLL sketch of a few kilobytes. Sketches merge without losing
accuracy, so a span is answered without reading its rows again, and a new period only
adds its own sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 1000  # ranks are off by about 0.3% of the rows at most


def period_sketches(df: DataFrame, period: str, value: str, accuracy: int = ACCURACY) -> DataFrame:
    """One summary per period: period, n (non-null values) and sketch."""
    kept = df.where(F.col(period).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(F.col(period).alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(accuracy)).alias("sketch"))


def span_quantiles(sketches: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Quantiles of every span from one stored period to the same or a later one.

    Returns first, last, n and the array ``quantiles`` in the order of ``probs``. Each
    is one of the values. The number of spans grows with the square of the periods, which
    the calendar bounds.
    """
    earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per period
    spans = sketches.select(F.col("period").alias("last"), "n", "sketch", F.collect_list("period").over(earlier).alias("firsts"))
    spans = spans.withColumn("first", F.explode("firsts"))
    up_to = Window.partitionBy("first").orderBy("last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select("first", "last", F.sum("n").over(up_to).alias("n"), F.kll_merge_agg_double("sketch").over(up_to).alias("sketch"))
    ranks = F.array(*[F.lit(float(p)) for p in probs])
    return merged.select("first", "last", "n", F.kll_sketch_get_quantile_double("sketch", ranks).alias("quantiles"))
