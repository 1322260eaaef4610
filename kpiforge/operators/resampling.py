"""Bootstrap intervals for ratios of sums, such as mean spend or return on spend.

Resampling all rows a thousand times would cost a thousand times the data. The
rows of a group are therefore dealt into buckets by a hash of their identity, and
each bucket keeps its sums only; Spark adds them up before anything is shuffled. A resample
then draws whole buckets, each as often as a Poisson variable of mean 1 says. As
rows fall into buckets at random, sums of buckets vary as the rows do: with 4,096
buckets the width of an interval differs by about 1% from that of resampled rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@lru_cache(maxsize=1)
def _weights(replicates: int, buckets: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).poisson(1.0, (replicates, buckets)).astype(np.float64)


def ratio_intervals(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    ratios: dict[str, tuple[Column, Column]],
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 42,
    buckets: int = 4096,
) -> DataFrame:
    """Ratios of two sums per group, each with a bootstrap percentile interval.

    ``ratios`` maps a name to what is summed above and below the line; a null adds
    nothing. ``row_id`` names columns that tell all rows apart, equal ones included, and
    makes results repeat. Returns the keys, n (rows) and for each name the ratio,
    name_lower and name_upper, all null when the lower sum is 0.
    """
    sums = [F.sum(part.cast("double")).alias(f"{side}_{i}") for i, pair in enumerate(ratios.values()) for side, part in zip(("over", "under"), pair)]
    bucket = F.pmod(F.xxhash64(*row_id), F.lit(buckets)).cast("int").alias("bucket")
    dealt = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("rows"), *sums)
    names = [f"{name}{end}" for name in ratios for end in ("", "_lower", "_upper")]
    schema = T.StructType([*df.select(*keys).schema, T.StructField("n", T.LongType()), *(T.StructField(name, T.DoubleType()) for name in names)])
    tails, pairs = [(1 - level) / 2, (1 + level) / 2], len(ratios)

    def resample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.fillna({name: 0.0 for name in group.columns if name.startswith(("over_", "under_"))}).sort_values("bucket")
        weights = _weights(replicates, buckets, seed)[:, group["bucket"].to_numpy()]
        out = [*group[list(keys)].iloc[0], int(group["rows"].sum())]
        for i in range(pairs):
            over, under = group[f"over_{i}"].to_numpy(), group[f"under_{i}"].to_numpy()
            drawn_over, drawn_under = weights @ over, weights @ under
            drawn = drawn_over[drawn_under != 0] / drawn_under[drawn_under != 0]
            known = under.sum() != 0 and len(drawn)
            out += [over.sum() / under.sum(), *np.quantile(drawn, tails)] if known else [None] * 3
        return pd.DataFrame([out], columns=schema.names)

    return dealt.groupBy(*keys).applyInPandas(resample, schema)
