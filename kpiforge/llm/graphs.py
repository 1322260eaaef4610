"""Connected components of an edge table, computed with joins and aggregations.

The method alternates the "large star" and "small star" steps of Kiveris et
al. (2014): every node points its neighbours at the smallest node it knows,
until each component is a star around its smallest node. Every round is written
to the shared folder, which cuts the lineage, so a lost executor costs at most
the current round. A node with very many edges is safe: its minimum comes from
a partial aggregation, and the joins can be split by Spark's skew handling.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.sources.sinks import write_report


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by a spanning forest of stars."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in pairs], pa.int64()), pa.array([r for _, r in pairs], pa.int64())], ["u", "v"]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the two-column edge table.

    Both columns are longs; ``component`` is the smallest node that can be
    reached. Edges with a null end and loops are ignored, so a node without a
    link to another one has no row. An empty table gives an empty result.
    """
    spark = edges.sparkSession
    a, b = edges.columns[:2]
    pairs = edges.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u <> v")
    # In every written round u > v holds.
    current = write_report(spark, pairs.mapInArrow(_contract, "u long, v long").distinct(), "components")
    seen = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = write_report(spark, small.union(down.select("u", F.col("m").alias("v"))).distinct(), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
