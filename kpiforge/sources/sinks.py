"""Writing report tables and locating the shared working folder.

Reports are persisted as tables rather than printed. Jobs that must leave a
table behind write it with :func:`write_table`, and every later step reads
the written copy, which also cuts the lineage of long plans.

Working folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or its warehouse when it names no checkpoint
folder, never on an executor's local disk, so that any executor can read what
another one wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of the session.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). A session that names none falls back
    to a folder inside its warehouse (``spark.sql.warehouse.dir``), which a
    cluster also places on shared storage. No machine-local temporary folder
    is ever chosen here.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext handle, such as remote ones
            configured = None
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_kpiforge_work"
    return configured.rstrip("/")


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` as a URI; one without a scheme lies on the cluster's default file system."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    address = place.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return address.replace("file:/", "file:///", 1) if address.startswith("file:/") and not address.startswith("file://") else address


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/kpiforge/{label}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """Persist ``df`` at ``path`` and return the table read back from there.

    CSV output gets a header row so that it reads back with the same names.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        options.setdefault("header", "true")
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def write_report(spark: SparkSession, df: DataFrame, label: str, fmt: str = "parquet") -> DataFrame:
    """Write a report under a fresh run folder and return the written table."""
    return write_table(df, new_run_dir(spark, label), fmt=fmt)


class ScratchTables:
    """Tables that a step writes for itself, removed when the step is done.

    Used in a ``with`` statement. What is read from these tables must be written
    elsewhere before the statement ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.made = spark, []

    def __enter__(self) -> ScratchTables:
        return self

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new folder and return the written table."""
        self.made.append(new_run_dir(self.spark, label))
        return write_table(df, self.made[-1])

    def __exit__(self, *_: object) -> None:
        context = self.spark.sparkContext
        for folder in self.made:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # anything else isn't an absent table
            raise
        return None


def publish(df: DataFrame, target: str, by: str) -> DataFrame:
    """Replace the table at ``target``, a folder that the caller chooses, by ``df`` and return it as read from there.

    The table is divided by the date column ``by``, and any tool that reads Parquet
    sees its current rows. Only the table's own partitions are overwritten: Spark
    swaps each one for the new rows when all are written, and those of dates that ``df``
    no longer has become empty. A stopped call is mended by calling it again. ``df``
    must not read from ``target``.
    """
    spark = df.sparkSession
    table = read_if_present(spark, target)
    earlier = [] if table is None else [row[0] for row in table.select(by).distinct().collect()]
    written = Observation()
    counts = [F.count_if(F.col(by).eqNullSafe(F.lit(value))).alias(f"n{i}") for i, value in enumerate(earlier)]
    df.observe(written, F.count(F.lit(1)).alias("n"), *counts).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(by).parquet(target)
    for i, value in enumerate(earlier):
        if not written.get[f"n{i}"]:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            spark.createDataFrame([], df.drop(by).schema).write.mode("overwrite").parquet(f"{target}/{by}={folder}")
    return spark.read.schema(df.schema).parquet(target)
