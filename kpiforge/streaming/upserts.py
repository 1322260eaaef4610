"""Keyed summary tables kept current by merging batches of new rows.

A :class:`KeyedSums` table holds, per key, sums (and counts) of measures.
Merging a batch aggregates the batch to the same grain, unions it with the
current rows of the months the batch touches and re-aggregates; NULL keys
group together and a sum whose inputs are all NULL stays NULL, exactly as a
full recomputation would give. Raw history is never read again, and months
a batch does not touch are neither read nor rewritten, so a merge costs the
batch plus the touched months' compact state.

Layout under the table's folder:

* ``state/v=<batch>/month=<yyyymm>/``: the rows of one month as of a batch, 0 for rows without a date;
* ``versions/batch_id=<batch>/``: the months that batch rewrote;
* ``applied/batch_id=<batch>/``: the record that the batch is complete.

The current table takes, for every month, the newest version written by an
applied batch; the join on the partition columns lets Spark prune every
other version's files. Every write overwrites its own folder, so a merge
interrupted at any point can be run again: a completed batch is skipped,
and a partly written one is rewritten from the versions it started from.
Batches must be applied in increasing id order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class KeyedSums:
    """A table of per-key sums kept under ``path``, versioned by month.

    ``sums`` maps an output column to the input expression it sums; ``counts``
    lists output columns that count input rows; ``month`` is the name of the
    date key whose calendar month partitions the table.
    """

    path: str
    keys: Sequence[str]
    sums: dict[str, Column]
    month: str
    counts: Sequence[str] = ()
    sum_types: dict[str, str] | None = None
    files_per_month: int = 4

    @property
    def _measures(self) -> list[str]:
        return [*self.sums, *self.counts]

    def _typed(self, df: DataFrame) -> DataFrame:
        types = self.sum_types or {}
        return df.select(*self.keys, *[F.col(c).cast(types[c]) if c in types else F.col(c) for c in self._measures])

    def _with_month(self, df: DataFrame) -> DataFrame:
        """Add the partition; rows without a date are in month 0, since joins don't match null."""
        return df.withColumn("month", F.coalesce(F.year(self.month) * 100 + F.month(self.month), F.lit(0)).cast("int"))

    def _partials(self, batch: DataFrame) -> DataFrame:
        aggs = [F.sum(expr).alias(name) for name, expr in self.sums.items()]
        aggs += [F.count(F.lit(1)).alias(name) for name in self.counts]
        return self._typed(batch.groupBy(*self.keys).agg(*aggs))

    def _read(self, spark: SparkSession, folder: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything else isn't an empty history
                raise
            return None

    def _current(self, spark: SparkSession) -> DataFrame | None:
        applied, versions = self._read(spark, "applied"), self._read(spark, "versions")
        if applied is None:
            return None
        if versions is None:
            raise ValueError(f"{self.path} has applied batches but no versions")
        latest = versions.join(F.broadcast(applied), "batch_id", "left_semi").groupBy("month").agg(F.max("batch_id").alias("v"))
        if latest.isEmpty():  # only empty batches so far
            return None
        state = spark.read.parquet(f"{self.path}/state")
        return state.join(F.broadcast(latest), ["v", "month"], "left_semi")  # one row per month

    def state(self, spark: SparkSession) -> DataFrame | None:
        """The table after the last applied batch, or None before the first row."""
        current = self._current(spark)
        return None if current is None else current.select(*self.keys, *self._measures)

    def _merged(self, previous: DataFrame | None, batch: DataFrame, months: Sequence[int]) -> DataFrame:
        """The rows of ``months`` with the batch merged in.

        Rows move once, to the file of their month that they are written to, and are summed
        there. The batch is summed before, so a key with many new rows arrives as one.
        """
        combined = self._with_month(self._partials(batch))
        if previous is not None:
            combined = previous.where(F.col("month").isin(*months)).select(*self.keys, *self._measures, "month").unionByName(combined)
        types = self.sum_types or {}
        # A month's rows go to a few files, however many tasks there are.
        placed = combined.withColumn("_file", F.pmod(F.xxhash64(*self.keys), F.lit(self.files_per_month)))
        placed = placed.repartition(max(1, len(months) * self.files_per_month), "month", "_file")
        return placed.groupBy("month", "_file", *self.keys).agg(
            *[(F.sum(c).cast(types[c]) if c in types else F.sum(c)).alias(c) for c in self._measures]
        ).select(*self.keys, "month", *self._measures)

    def merge(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch; returns False when the batch was already applied."""
        applied = self._read(spark, "applied")
        if applied is not None:
            if not applied.where(F.col("batch_id") == batch_id).isEmpty():
                return False
            last = applied.agg(F.max("batch_id")).first()[0]
            if batch_id < last:
                raise ValueError(f"batch {batch_id} arrives after batch {last} was applied")
        months = [row.month for row in self._with_month(batch).select("month").distinct().collect()]
        merged = self._merged(self._current(spark), batch, months)
        merged.write.mode("overwrite").partitionBy("month").parquet(f"{self.path}/state/v={batch_id}")
        written = spark.read.schema(merged.schema).parquet(f"{self.path}/state/v={batch_id}").select("month").distinct()
        written.write.mode("overwrite").parquet(f"{self.path}/versions/batch_id={batch_id}")
        marker = spark.range(1).select(F.current_timestamp().alias("applied_at"))
        marker.write.mode("overwrite").parquet(f"{self.path}/applied/batch_id={batch_id}")
        return True


# The two incremental tables of the reports ---------------------------------------

DAILY_TOTAL_KEYS = ["ad_date", "source", "campaign_name", "adset_name"]
DAILY_TOTAL_SUMS = {"t_spend": "spend", "t_impressions": "impressions", "t_clicks": "clicks", "t_value": "value"}


def daily_totals_table(path: str) -> KeyedSums:
    """Daily ad totals per channel, campaign and ad set, every group kept (spend totals may be 0 or NULL)."""
    return KeyedSums(
        path, DAILY_TOTAL_KEYS, {k: F.col(v) for k, v in DAILY_TOTAL_SUMS.items()}, month="ad_date",
        sum_types={k: "bigint" for k in DAILY_TOTAL_SUMS},
    )


def merge_ad_batch(
    spark: SparkSession, table: KeyedSums, fb_batch: DataFrame, google_batch: DataFrame, fb_campaign: DataFrame, batch_id: int
) -> bool:
    """Merge one batch of social and search daily rows into the daily totals table."""
    from kpiforge.plans.ads import raw_facts

    return table.merge(spark, raw_facts(fb_batch, fb_campaign, google_batch), batch_id)


def current_daily_totals(spark: SparkSession, table: KeyedSums) -> DataFrame:
    """The daily totals report: groups whose spend total is above 0."""
    state = table.state(spark)
    if state is None:
        raise ValueError(f"no batch has been merged into {table.path}")
    return state.where(F.col("t_spend") > 0).select(*DAILY_TOTAL_KEYS, *DAILY_TOTAL_SUMS)


MONTHLY_REVENUE_KEYS = ["payment_month", "user_id", "game_name"]


def monthly_revenue_table(path: str) -> KeyedSums:
    """Revenue and payment count per month, user and game."""
    return KeyedSums(
        path, MONTHLY_REVENUE_KEYS, {"total_revenue": F.col("revenue_amount_usd")}, month="payment_month",
        counts=["payment_count"], sum_types={"total_revenue": "decimal(28,2)", "payment_count": "bigint"},
    )


def merge_payment_batch(spark: SparkSession, table: KeyedSums, payments: DataFrame, batch_id: int) -> bool:
    """Merge one batch of payments, late ones for closed months included."""
    from kpiforge.functions.dates import month_start

    return table.merge(spark, payments.withColumn("payment_month", month_start(F.col("payment_date"))), batch_id)


def current_monthly_revenue(spark: SparkSession, table: KeyedSums) -> DataFrame:
    state = table.state(spark)
    if state is None:
        raise ValueError(f"no batch has been merged into {table.path}")
    return state.select(*MONTHLY_REVENUE_KEYS, "total_revenue", "payment_count")
