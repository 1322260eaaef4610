"""Which paying users are about to stop, and what each user will spend, for retention offers.

Past months are the examples: what was known of a user by the end of the month, and what
the user did after it. Regressions learn from the months before the scored one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_start
from kpiforge.plans.revenue import MONEY, months_between_starts
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import read_table

MONTH = dt.date(2023, 10, 1)
FEATURES = ["tenure", "is_first", "months_paid", "paid_share", "gap", "longest_gap", "payments", "spent", "spent_before", "days_left"]
FORECAST_MONTH = dt.date(2023, 8, 1)
#: Months that a revenue forecast covers.
AHEAD = 3
SPENDING = ["quiet", "months_known", "months_paid", "share", "is_active", "is_new", "spent_last", "spent_recently", "monthly"]


def user_history(payments: DataFrame) -> DataFrame:
    """One row per user and month with a payment, with what is known of the user by its end."""
    months = payments.groupBy("user_id", month_start(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_amount_usd").cast("double").alias("revenue"), F.max("payment_date").alias("latest"))
    by_user = Window.partitionBy("user_id").orderBy("month")
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tenure = months_between_starts(F.col("month"), F.first("month").over(so_far))
    spent = F.log1p(F.greatest(F.coalesce("revenue", F.lit(0.0)), F.lit(0.0)))
    known = months.select(
        "user_id", "month", F.lead("month").over(by_user).alias("next_month"), tenure.cast("double").alias("tenure"),
        F.count(F.lit(1)).over(so_far).cast("double").alias("months_paid"),
        F.coalesce(months_between_starts(F.col("month"), F.lag("month").over(by_user)), F.lit(0)).cast("double").alias("gap"),
        F.log1p("n").alias("payments"), spent.alias("spent"), F.coalesce(F.lag(spent).over(by_user), F.lit(0.0)).alias("spent_before"),
        F.date_diff(F.last_day("month"), "latest").cast("double").alias("days_left"))
    return known.select(
        "*", (F.col("tenure") == 0).cast("double").alias("is_first"), (F.col("months_paid") / (F.col("tenure") + 1)).alias("paid_share"),
        F.max("gap").over(so_far).alias("longest_gap"))


def churn_risk(payments: DataFrame, month: dt.date = MONTH) -> DataFrame:
    """For each user who pays in ``month``, how likely they are not to pay in the month after.

    Returns user_id, churn_probability and churned (whether they did not). The
    probability depends on payments up to the end of ``month`` only. Without an
    earlier month to learn from it is 0.5 for everyone.
    """
    after = F.add_months(F.lit(month), 1)
    history = write_report(payments.sparkSession, user_history(payments.where(F.col("payment_date") < after)), "user-history")
    examples = history.where(F.col("month") < F.lit(month)).select(
        *FEATURES, (~F.col("next_month").eqNullSafe(F.add_months("month", 1))).cast("double").alias("label"))
    users = history.where(F.col("month") == F.lit(month))
    if examples.isEmpty():
        scored = users.select("user_id", F.lit(0.5).alias("churn_probability"))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors.transform(examples))
        # The model's own transform would send its training summary to the tasks, and with it the session, which can't always be sent.
        weighed = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        # A model that has never seen a user leave knows one class only.
        chance = 1 / (1 + F.exp(-weighed)) if model.numClasses > 1 else F.lit(0.0)
        scored = users.select("user_id", chance.alias("churn_probability"))
    stayed = payments.where(month_start(F.col("payment_date")) == after).select("user_id").distinct().withColumn("stayed", F.lit(True))
    return scored.join(stayed, "user_id", "left").select("user_id", "churn_probability", F.col("stayed").isNull().alias("churned"))


def snapshots(payments: DataFrame, ends: list[dt.date]) -> DataFrame:
    """What is known of each user by the end of each month in ``ends``, with their revenue of the :data:`AHEAD` months after it.

    Users without a payment by then are left out. Payments roll up to user and month
    first, so a user's many payments are summed before the shuffle.
    """
    months = payments.groupBy("user_id", month_start(F.col("payment_date")).alias("month")).agg(F.sum("revenue_amount_usd").alias("revenue"))
    dated = months.withColumn("end", F.explode(F.array(*map(F.lit, ends)))).withColumn("age", months_between_starts(F.col("end"), F.col("month")))
    revenue, known = F.coalesce("revenue", F.lit(0)), F.col("age") >= 0

    def spent(low: int, high: int | None = None) -> Column:
        within = F.col("age") >= low if high is None else F.col("age").between(low, high)
        return F.coalesce(F.sum(F.when(within, revenue)), F.lit(0)).cast("double")

    users = dated.where(F.col("age") >= -AHEAD).groupBy("user_id", "end").agg(
        F.min(F.when(known, F.col("age"))).cast("double").alias("quiet"), (F.max("age") + 1).cast("double").alias("months_known"),
        F.count_if(known).cast("double").alias("months_paid"), spent(0, 0).alias("spent_last"), spent(1, 2).alias("spent_recently"),
        spent(0).alias("spent_so_far"), spent(-AHEAD, -1).alias("label"))
    return users.where("months_paid > 0").select(
        "*", (F.col("spent_so_far") / F.col("months_known")).alias("monthly"), (F.col("months_paid") / F.col("months_known")).alias("share"),
        (F.col("quiet") == 0).cast("double").alias("is_active"), (F.col("months_known") == 1).cast("double").alias("is_new"))


def revenue_forecast(payments: DataFrame, month: dt.date = FORECAST_MONTH, lessons: int = 6) -> DataFrame:
    """What each user who has paid by the end of ``month`` will bring in the three months after it.

    A linear regression learns from the last ``lessons`` months whose following three had
    passed by then. Returns user_id, expected_revenue (0 at least) and actual_revenue, refunds
    included. The expectation depends on payments up to the end of ``month`` only. Without
    a month to learn from, users are expected to go on as in their average month so far.
    Rows without a user count as one user, those without a date don't count.
    """
    first, after = F.lit(month), F.add_months(F.lit(month), 1)
    known = payments.where(F.col("payment_date") < after)
    ends = [_months_before(month, k) for k in range(AHEAD, AHEAD + lessons)]
    users = write_report(payments.sparkSession, snapshots(known, [month, *ends]), "user-snapshots")
    examples, scored = users.where(F.col("end") != first), users.where(F.col("end") == first)
    if examples.isEmpty():
        scored = scored.withColumn("prediction", AHEAD * F.col("monthly"))
    else:
        vectors = VectorAssembler(inputCols=SPENDING, outputCol="features")
        scored = LinearRegression(regParam=0.01).fit(vectors.transform(examples)).transform(vectors.transform(scored))
    coming = payments.where((F.col("payment_date") >= after) & (F.col("payment_date") < F.add_months(after, AHEAD)))
    actual = coming.groupBy(F.col("user_id").alias("payer")).agg(F.sum("revenue_amount_usd").alias("revenue"))
    return scored.join(actual, F.col("user_id").eqNullSafe(F.col("payer")), "left").select(
        "user_id", F.greatest("prediction", F.lit(0.0)).alias("expected_revenue"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("actual_revenue"))


def _months_before(month: dt.date, n: int) -> dt.date:
    year, at = divmod(month.year * 12 + month.month - 1 - n, 12)
    return dt.date(year, at + 1, 1)


def revenue_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn risk of the users who pay in October 2023."""
    return churn_risk(read_table(spark, tables_dir, "game_payments"))


def revenue_user_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual revenue from September to November 2023 of everyone who had paid before."""
    return revenue_forecast(read_table(spark, tables_dir, "game_payments"))
