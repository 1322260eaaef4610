"""Reading CSV files of any size in parts, although quoted fields run over several lines.

A line break ends a record only outside quotes, and whether a place lies outside
depends on all quotation marks before it. Spark's own reader therefore gives a
whole file to one task. Here every part of a file is first asked for the parity of its
quotation marks. Summed up in file order, one bit per part, this tells each part
whether it begins inside quotes. Then all parts put their lines together to records at the
same time, and only the few pieces of records that cross a part's end are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.sources.csv import CSV_FORMAT, typed

# Where a piece of text starts and ends: a whole record, or one cut off at its start, its end or both.
WHOLE, CONTINUES, OPENS, MIDDLE = 0, 1, 2, 3
_PIECE = "file string, block long, kind int, is_header boolean, record string"


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each part of a file (file, block, inside, odd, value) to records."""
    part, inside, held, held_kind, first = None, False, [], WHOLE, False

    def piece(kind: int, texts: pa.Array, headers: int) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays([
            pa.array([part[0]] * n, pa.string()), pa.array(np.full(n, part[1])), pa.array(np.full(n, kind, np.int32)),
            pa.array(np.arange(n) < headers), texts.cast(pa.string())], ["file", "block", "kind", "is_header", "record"])

    for batch in batches:
        files, blocks = batch.column(0), np.asarray(batch.column(1))
        changes = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        changes = np.union1d(changes, np.flatnonzero(pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)) + 1)
        edges = [0, *changes.astype(int).tolist(), len(batch)] if len(batch) else []
        for start, end in zip(edges, edges[1:]):
            at = (files[start].as_py(), int(blocks[start]))
            if at != part:
                if held:
                    yield piece(held_kind | OPENS, pa.array(["\n".join(held)]), first)
                part, inside, held = at, batch.column(2)[start].as_py(), []
                held_kind, first = CONTINUES if inside else WHOLE, at[1] == 0
            odd = batch.column(3)[start:end].to_numpy(zero_copy_only=False)
            ends = np.flatnonzero((np.cumsum(odd) + inside) % 2 == 0)
            inside = bool((odd.sum() + inside) % 2)
            lines = batch.column(4)[start:end]
            if len(ends):
                if held or held_kind:
                    held += lines[: ends[0] + 1].to_pylist()
                    yield piece(held_kind, pa.array(["\n".join(held)]), first)
                    first = first and held_kind == CONTINUES
                    lines, ends, held, held_kind = lines[ends[0] + 1 :], ends[1:] - ends[0] - 1, [], WHOLE
                if len(ends):
                    offsets = pa.array(np.concatenate([[0], ends + 1]), pa.int32())
                    whole = lines[: ends[-1] + 1]
                    yield piece(WHOLE, pc.binary_join(pa.ListArray.from_arrays(offsets, whole), "\n"), first)
                    first, lines = False, lines[ends[-1] + 1 :]
            held += lines.to_pylist()
    if held:
        yield piece(held_kind | OPENS, pa.array(["\n".join(held)]), first)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record (record) of the CSV files at ``path``, header lines left out.

    Fields with quotation marks or line breaks must be quoted, and marks within them
    doubled. Parts are as large as ``spark.sql.files.maxPartitionBytes`` says.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).alias("odd"), "value")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "block").agg(F.count_if("odd").alias("odd")).select(
        "file", "block", (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    # One row for each part of a file that begins inside quotes. The join must not reorder lines.
    begun = lines.join(F.broadcast(parts.where("inside")), ["file", "block"], "left").select(
        "file", "block", F.coalesce("inside", F.lit(False)).alias("inside"), "odd", "value")
    pieces = begun.mapInArrow(_assemble, _PIECE)
    in_order = Window.partitionBy("file").orderBy("block", F.col("kind") == OPENS)
    cut = pieces.where(F.col("kind") != WHOLE).withColumn("number", F.count(F.when(F.col("kind") == OPENS, 1)).over(in_order))
    joined = cut.groupBy("file", "number").agg(
        F.max("is_header").alias("is_header"), F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces"))
    records = pieces.where(F.col("kind") == WHOLE).select("is_header", "record").union(
        joined.select("is_header", F.array_join("pieces.record", "\n")))
    return records.where(~F.col("is_header")).select(F.regexp_replace("record", "\r\\z", "").alias("record")).where("record <> ''")


def column_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the header of the CSV files at ``path``."""
    return spark.read.options(**CSV_FORMAT).option("header", True).csv(path).columns


def read_csv_in_parts(spark: SparkSession, path: str, schema: T.StructType, na_values: Sequence[str] = ("NA",)) -> DataFrame:
    """Like ``read_csv`` with ``multi_line``, for files too large for a single task."""
    columns = ", ".join(f"`{name.replace('`', '``')}` string" for name in schema.names)
    fields = F.from_csv("record", columns, CSV_FORMAT).alias("fields")
    return typed(csv_records(spark, path).select(fields).select("fields.*"), schema, na_values)
