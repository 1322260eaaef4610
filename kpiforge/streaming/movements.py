"""Revenue movements kept current as payment batches arrive.

A payment changes only rows of its own user: the month's revenue, and through it
what neighbouring months count as expansion or contraction. Merging a batch takes
the stored months of the users it touches, adds the batch and classifies these few
users again. Everyone else's rows stay as they are.

Layout under the table's folder:

* ``rows/batch_id=<batch>/``: all rows, as of that batch, of the users it touched;
* ``applied/batch_id=<batch>/``: the record that the batch is complete, and whether it holds every user.

A user's current rows are those of the newest applied batch that has any. Each
batch adds to what readers go through, so every ``whole_every``-th batch writes all
users, and readers start from there. Every write overwrites the batch's own folder: a
merge stopped at any point can be run again, and a completed one is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans.revenue import MONEY, classify_movements, monthly_revenue, with_profiles
from kpiforge.sources.sinks import read_if_present


@dataclass(frozen=True)
class MovementsTable:
    """Revenue movements per month, user and game, stored under ``path``."""

    path: str
    whole_every: int = 16

    def _applied(self, spark: SparkSession) -> list[tuple[int, bool]]:
        """Ids of the completed batches, with whether they hold every user, from the last one that does."""
        applied = read_if_present(spark, f"{self.path}/applied")
        if applied is None:
            return []
        last_whole = applied.agg(F.max(F.when(F.col("is_whole"), F.col("batch_id")))).first()[0]
        newer = applied if last_whole is None else applied.where(F.col("batch_id") >= last_whole)
        return sorted((row.batch_id, row.is_whole) for row in newer.collect())

    def _current(self, spark: SparkSession, batches: list[tuple[int, bool]]) -> DataFrame:
        """Rows of each user from the newest of ``batches`` that touched them."""
        rows = spark.read.parquet(f"{self.path}/rows").where(F.col("batch_id").isin([batch for batch, _ in batches]))
        newest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(newest, ["user_id", "batch_id"], "left_semi").drop("batch_id")

    def merge(self, spark: SparkSession, payments: DataFrame, batch_id: int) -> bool:
        """Merge one batch of payments; returns False when the batch was already applied.

        Batches must come with increasing ids. A null user_id is nobody's payment and is left out.
        """
        batches = self._applied(spark)
        if batches and batch_id <= batches[-1][0]:
            known = spark.read.parquet(f"{self.path}/applied").where(F.col("batch_id") == batch_id)
            if known.isEmpty():
                raise ValueError(f"batch {batch_id} arrives after batch {batches[-1][0]} was applied")
            return False
        added = monthly_revenue(payments.where("user_id is not null"))
        is_whole = not batches or len(batches) >= self.whole_every
        months, kept = added, None
        if batches:
            current = self._current(spark, batches)
            users = added.select("user_id").distinct()
            months = current.join(users, "user_id", "left_semi").select(*added.columns).unionByName(added)
            months = months.groupBy("payment_month", "user_id", "game_name").agg(F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
            kept = current.join(users, "user_id", "left_anti") if is_whole else None
        changed = classify_movements(months)
        rows = changed if kept is None else changed.unionByName(kept)
        rows.write.mode("overwrite").parquet(f"{self.path}/rows/batch_id={batch_id}")
        spark.range(1).select(F.lit(is_whole).alias("is_whole")).write.mode("overwrite").parquet(f"{self.path}/applied/batch_id={batch_id}")
        return True

    def read(self, spark: SparkSession, users: DataFrame) -> DataFrame:
        """The movements after the last applied batch, with the profiles in ``users``."""
        batches = self._applied(spark)
        if not batches:
            raise ValueError(f"no batch has been merged into {self.path}")
        return with_profiles(self._current(spark, batches), users)
