"""Link near-duplicate embeddings by cosine similarity, exactly.

Vectors are scaled to length one and rounded to 8-bit integers. With each vector
goes the exact length of what rounding took away, which bounds how far a product
of rounded vectors can be from the true cosine. Tiles of rounded vectors are
multiplied as matrices; nearly all pairs fall clearly below the threshold and some
clearly above it. Only pairs that the bound leaves open are computed again in
double precision from the original vectors.

Copies of a vector are compared once and counted as often as they occur. Pairs
never leave a task one by one: a tile product returns each vector's number of
links and a spanning forest of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.graphs import connected_components
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import table_path

TILE = 2048
#: Products of tiles in one task.
PRODUCTS_PER_TASK = 16
#: Room for the rounding of the bounds' own arithmetic.
_SLACK = 1e-12
_FLOAT_SLACK = 1e-5
_PAIRS_AT_ONCE = 1 << 17


def _tile(rows: pa.Table) -> pa.Table:
    """Pack the vectors of a tile: rounded components, their scale and the length of the rounding error."""
    ids, copies = rows["class_id"].to_numpy(), rows["copies"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(vectors).max(axis=1) / 127
    rounded = np.rint(vectors / scale[:, None])
    error = np.linalg.norm(vectors - rounded * scale[:, None], axis=1) + _SLACK
    packed = [x.tobytes() for x in (ids, copies, rounded.astype(np.int8), scale, error)]
    return pa.table({
        "dims": rows["dims"].slice(0, 1), "tile": rows["tile"].slice(0, 1),
        **{k: pa.array([v], pa.binary()) for k, v in zip(("ids", "copies", "codes", "scale", "error"), packed)},
    })


_TILE = "dims int, tile long, ids binary, copies binary, codes binary, scale binary, error binary"


def _unpack(row: dict, side: str) -> tuple[np.ndarray, ...]:
    ids, copies = (np.frombuffer(row[f"{k}_{side}"], np.int64) for k in ("ids", "copies"))
    scale, error = (np.frombuffer(row[f"{k}_{side}"], np.float64) for k in ("scale", "error"))
    return ids, copies, np.frombuffer(row[f"codes_{side}"], np.int8).reshape(len(ids), -1), scale, error


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each linked vector to the smallest one it reaches through the pairs."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    lowest = np.arange(len(nodes))
    while True:
        least = np.minimum(lowest[a], lowest[b])
        following = lowest.copy()
        np.minimum.at(following, a, least)
        np.minimum.at(following, b, least)
        following = following[following]
        if (following == lowest).all():
            return nodes, nodes[lowest]
        lowest = following


def _products(threshold: float) -> Callable:
    """Per pair of tiles: rows (a, null, links), forest edges (a, b, null) and open pairs (a, b, 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                yield from _product(_unpack(row, "a"), _unpack(row, "b"), row["tile_a"] == row["tile_b"], threshold)

    return run


def _product(left: tuple, right: tuple, same: bool, threshold: float) -> Iterator[pa.RecordBatch]:
    ids_a, copies_a, codes_a, scale_a, error_a = left
    ids_b, copies_b, codes_b, scale_b, error_b = right
    widest = error_a.max() * (1 + error_b.max()) + error_b.max() + _FLOAT_SLACK
    other = (codes_b * scale_b[:, None]).astype(np.float32).T
    links_a, links_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    for low in range(0, len(ids_a), 256):
        near = (codes_a[low : low + 256] * scale_a[low : low + 256, None]).astype(np.float32) @ other >= threshold - widest
        every_a, every_b = np.nonzero(near)
        every_a += low
        if same:
            upper = every_a < every_b
            every_a, every_b = every_a[upper], every_b[upper]
        for at in range(0, len(every_a), _PAIRS_AT_ONCE):
            a, b = every_a[at : at + _PAIRS_AT_ONCE], every_b[at : at + _PAIRS_AT_ONCE]
            product = np.einsum("ij,ij->i", codes_a[a], codes_b[b], dtype=np.int64) * scale_a[a] * scale_b[b]
            bound = error_a[a] * (1 + error_b[b]) + error_b[b] + _SLACK
            sure = product - bound >= threshold
            open_ = ~sure & (product + bound >= threshold)
            if open_.any():
                yield _links(ids_a[a[open_]], ids_b[b[open_]], np.zeros(open_.sum(), np.int64))
            a, b = a[sure], b[sure]
            if len(a):
                links_a += np.bincount(a, copies_b[b], len(ids_a)).astype(np.int64)
                links_b += np.bincount(b, copies_a[a], len(ids_b)).astype(np.int64)
                yield _links(*_forest(ids_a[a], ids_b[b]), None)
    for ids, links in ((ids_a, links_a), (ids_b, links_b)):
        yield _links(ids[links > 0], None, links[links > 0])


def _links(a: np.ndarray, b: np.ndarray | None, n: np.ndarray | None) -> pa.RecordBatch:
    columns = [pa.nulls(len(a), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (a, b, n)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])


def _exact(threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = []
            for a, b in zip(batch.column("vector_a"), batch.column("vector_b")):
                a, b = (x.values.to_numpy(zero_copy_only=False) for x in (a, b))
                a, b = a / np.abs(a).max(), b / np.abs(b).max()  # squares of very large or small numbers leave the range of doubles
                cosine.append(float(a @ b / np.sqrt((a @ a) * (b @ b))))
            yield batch.select(["a", "b", "copies_a", "copies_b"]).filter(pa.array(np.array(cosine) >= threshold))

    return run


def linked_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine similarity is ``threshold`` or more.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers). Returns
    one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (whether
    that is the row's own). A vector that is null, empty, zero or has a null or
    non-finite component links with nothing, and vectors of different lengths
    don't link. Rows that repeat a ``vec_id`` count as vectors of their own. One with
    a null ``vec_id`` links like any other; its ``component_id`` is null only if no
    row that it reaches has an id.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0), F.lit(False))
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector")).withColumn("usable", usable)
    # Two 64-bit hashes name equal vectors; the first one alone numbers them.
    named = named.withColumn("key_1", F.when(F.col("usable"), F.xxhash64("vector"))).withColumn(
        "key_2", F.when(F.col("usable"), F.xxhash64("vector", F.lit(1)))
    )
    classes = (
        named.where("usable").groupBy("key_1", "key_2")
        .agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("class_id", F.col("key_1")).withColumn("dims", F.size("vector"))
    )
    classes = write_report(spark, classes, "vector-classes")
    sizes = {r.dims: r["count"] for r in classes.groupBy("dims").count().collect()}  # one row per vector length
    tiles = {d: -(-n // TILE) for d, n in sizes.items()}
    if not tiles:
        return named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    count = F.element_at(F.create_map(*[F.lit(x) for d, n in tiles.items() for x in (d, n)]), F.col("dims"))
    packed = (
        classes.withColumn("tile", F.pmod(F.xxhash64("class_id"), count).cast("long"))
        .select("dims", "tile", "class_id", "copies", "vector").groupBy("dims", "tile").applyInArrow(_tile, _TILE)
    )
    packed = write_report(spark, packed, "vector-tiles")
    side = lambda s: packed.select("dims", *[F.col(c).alias(f"{c}_{s}") for c in packed.columns if c != "dims"])
    # Every tile meets itself and those after it, in tasks of a few products each.
    pairs = side("a").withColumn("tile_b", F.explode(F.sequence("tile_a", count - 1))).join(side("b"), ["dims", "tile_b"])
    tasks = -(-sum(n * (n + 1) // 2 for n in tiles.values()) // PRODUCTS_PER_TASK)
    found = write_report(spark, pairs.repartition(tasks).mapInArrow(_products(threshold), "a long, b long, n long"), "vector-links")

    ends = lambda s: classes.select(F.col("class_id").alias(s), F.col("vector").alias(f"vector_{s}"), F.col("copies").alias(f"copies_{s}"))
    again = found.where("b is not null and n = 0").select("a", "b").join(ends("a"), "a").join(ends("b"), "b")
    schema = "a long, b long, copies_a long, copies_b long"
    again = write_report(spark, again.mapInArrow(_exact(threshold), schema), "vector-links-checked")

    links = (
        found.where("b is null").select("a", "n").union(again.select("a", "copies_b")).union(again.select("b", "copies_a"))
        .groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("links"))
    )
    groups = connected_components(found.where("n is null").select("a", "b").union(again.select("a", "b")))
    groups = write_report(spark, groups.withColumnRenamed("node", "class_id"), "vector-groups")
    lowest = groups.join(classes.select("class_id", "lowest"), "class_id").groupBy("component").agg(F.min("lowest").alias("reached"))
    labels = (
        classes.select("key_1", "key_2", "class_id", "lowest", "copies").join(links, "class_id", "left")
        .join(groups.join(lowest, "component"), "class_id", "left")
        .select("key_1", "key_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("reached", "lowest").alias("group"))
    )
    return named.join(labels, ["key_1", "key_2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("group", "vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine similarity of 0.9 or more."""
    return linked_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
