"""Texts dealt out by sorted ranges whose bounds every task knows.

Spark's own range partitioning keeps its bounds to itself. A sweep over sorted
prefixes needs them: what covers a bound lies in more than one range. The bounds
only balance the work; results are the same for any of them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows looked at for each bound, and the code points kept of each; both bound what reaches the driver.
LOOKS, BOUND_LENGTH = 20, 200


def bounds(texts: DataFrame, column: str) -> list[str]:
    """Bounds that cut the texts of ``column`` into about as many equal ranges as there are shuffle partitions.

    They come from the rows with the smallest hashes, so reruns agree.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    looked = texts.select(F.substring(column, 1, BOUND_LENGTH).alias("at"), F.xxhash64(column).alias("hash"))
    rows = sorted(row.at for row in looked.orderBy("hash", "at").limit(parts * LOOKS).collect() if row.at)
    return sorted(set(rows[LOOKS // 2 :: LOOKS]))


def range_of(text: str | Column, cuts: list[str]) -> Column:
    """Number of the range that holds a text: how many bounds are not above it."""

    def number(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((bisect_right(cuts, t) for t in texts), np.int32, len(texts)))

    return F.pandas_udf(number, "int")(text)


def last_range_of(prefix: str | Column, cuts: list[str]) -> Column:
    """Number of the last range that can hold a text starting with ``prefix``."""

    def number(prefixes: pd.Series) -> pd.Series:
        found = (bisect_right(cuts, p, key=lambda cut, n=len(p): cut[:n]) for p in prefixes)
        return pd.Series(np.fromiter(found, np.int32, len(prefixes)))

    return F.pandas_udf(number, "int")(prefix)


def first_bound_with(prefix: str, cuts: list[str]) -> int | None:
    """Index of the first bound that starts with ``prefix``, or None."""
    at = bisect_left(cuts, prefix)
    return at if at < len(cuts) and cuts[at].startswith(prefix) else None


def deal(rows: DataFrame, cuts: list[str], *order: str) -> DataFrame:
    """One partition for each range in column ``range``, sorted by ``order``."""
    return rows.repartitionById(len(cuts) + 1, "range").sortWithinPartitions(*order)
