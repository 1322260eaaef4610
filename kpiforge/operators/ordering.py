"""Row positions in a total order, computed without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
:func:`with_positions` numbers rows the way a distributed sort does: range
partition on the order, sort inside each partition, count each partition,
and add the counts of all earlier partitions. Only one row per partition
reaches the broadcast side, so its size is bounded by the partition count,
not by the data.

Range boundaries come from sampling, which may differ between two
executions of the same plan. The partitioned rows are therefore written
once to the shared working folder, and both the partition counts and the
positions are read from that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.sources.sinks import new_run_dir, write_table

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order``; tied rows get distinct, arbitrary positions.

    Range partitioning puts equal keys in the same partition, so a
    partition's row count, and hence every offset, does not depend on how
    ties are ordered inside it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = write_table(ranged.withColumn("_mid", F.monotonically_increasing_id()), new_run_dir(spark, "positions"))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    joined = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).drop("_mid", "_part", "_offset")


def band(value: Column, edges: Sequence[tuple[float, str]], default: str | None = None) -> Column:
    """Label for the first ``(lower_bound, label)`` whose bound ``value`` reaches.

    ``edges`` are checked from the highest bound down; a NULL value stays NULL.
    """
    out = None
    for lower, label in sorted(edges, key=lambda e: e[0], reverse=True):
        cond = value >= lower
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if default is not None:
        out = out.when(value.isNotNull(), F.lit(default))
    return out
