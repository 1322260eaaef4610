"""Running A/B test counts maintained by Structured Streaming.

Exposure rows stream in as Parquet files. A stateful streaming aggregation
keeps the per-group (or per-day-and-group) counts in Spark's state store. The
counts are few, one row per group or per day and group, so every micro-batch
writes all of them to ``<target>/batch_id=<n>/``, and the newest folder is the
current result.

Exactly once: the query's checkpoint records which source files each
micro-batch read and the state after it, and a batch's log folder is
written with overwrite, so a micro-batch replayed after a failure or a
restart rewrites the same folder with the same rows instead of adding to
it. Late rows are counted in their own day, however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.formatting import round_half_even
from kpiforge.sources.tables import SCHEMAS


#: New files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def read_exposure_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Exposure rows of ``source_dir`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS["ab_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _log_writer(target_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target_dir}/batch_id={batch_id}")

    return write


def _newest(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rows of the last micro-batch."""
    written = spark.read.parquet(target_dir)
    return written.where(F.col("batch_id") == written.select(F.max("batch_id")).scalar()).drop("batch_id")


def _run(counts: DataFrame, state_dir: str, target_dir: str, name: str) -> None:
    query = (
        counts.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(_log_writer(target_dir))
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_group_summary_stream(
    spark: SparkSession, source_dir: str, state_dir: str, target_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Consume all new exposure files and bring the per-group running totals up to date."""
    events = read_exposure_stream(spark, source_dir, files_per_batch)
    counts = events.where(F.col("test_group").isNotNull()).groupBy("test_group").agg(
        F.count(F.lit(1)).alias("user_count"), F.count_if(F.col("conversion") == 1).alias("conversions")
    )
    _run(counts, state_dir, target_dir, "ab_group_summary")


def current_group_summary(spark: SparkSession, target_dir: str) -> DataFrame:
    """Per-group exposures, conversions and rate (percent, 2 places, ties to even) as of the last batch."""
    latest = _newest(spark, target_dir)
    return latest.select(
        "test_group", "user_count", "conversions",
        round_half_even(F.col("conversions") * 100.0 / F.col("user_count"), 2).alias("conversion_rate"),
    )


def run_daily_conversion_stream(
    spark: SparkSession, source_dir: str, state_dir: str, target_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Consume all new exposure files and update the per-day, per-group counts.

    Days are the calendar dates of the timestamp, whatever the session time
    zone. No row is ever dropped; the state keeps one row per day and group,
    which grows with the calendar, not the data.
    """
    events = read_exposure_stream(spark, source_dir, files_per_batch).where(
        F.col("timestamp").isNotNull() & F.col("test_group").isNotNull()
    )
    grouped = events.groupBy(F.to_date("timestamp").alias("date"), "test_group")
    counts = grouped.agg(F.count("conversion").alias("users_count"), F.sum("conversion").alias("conversions")).select(
        "date", "test_group", "users_count", F.coalesce(F.col("conversions"), F.lit(0)).cast("bigint").alias("conversions")
    )
    _run(counts, state_dir, target_dir, "ab_daily_conversion")


def current_daily_conversion(spark: SparkSession, target_dir: str) -> DataFrame:
    """Per-day, per-group counts and the unrounded conversion rate as of the last batch."""
    latest = _newest(spark, target_dir)
    return latest.select(
        "date", "test_group", "users_count", "conversions",
        F.try_divide(F.col("conversions") * 100.0, F.col("users_count").cast("double")).alias("conversion_rate"),
    )
