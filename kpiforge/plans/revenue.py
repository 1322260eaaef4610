"""Recurring-revenue reports over in-game payments.

Payments roll up to one row per month, user and game; windows over each
user's months then classify revenue as new, expansion, contraction or churn.
Windows always run on the monthly roll-up, partitioned by user, so a
partition holds at most (months x games) rows whatever the payment volume,
and the hash partitioning on ``user_id`` that the window creates is reused by
the join that attaches user profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_start
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import read_table

MONEY = "decimal(28,2)"


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Revenue per month, user and game; every payment counts, refunds included."""
    return payments.groupBy(
        month_start(F.col("payment_date")).alias("payment_month"), "user_id", "game_name"
    ).agg(F.sum("revenue_amount_usd").cast(MONEY).alias("total_revenue"))


def classify_movements(monthly: DataFrame) -> DataFrame:
    """New, expansion, contraction and churned revenue per monthly row.

    Within a user, rows are ordered by month, then game (NULL first); the
    previous and next rows are those neighbours, whatever game they belong
    to. A user's last row counts as churned even when it falls in the final
    month of the data, and ``churn_month`` is the month after a row unless
    the next row falls in it.
    """
    by_user = Window.partitionBy("user_id")
    ordered = by_user.orderBy("payment_month", F.asc_nulls_first("game_name"))
    prev_month = F.lag("payment_month").over(ordered)
    next_month = F.lead("payment_month").over(ordered)
    prev_revenue = F.lag("total_revenue").over(ordered)
    staged = monthly.select(
        "*",
        prev_month.alias("previous_paid_month"),
        next_month.alias("next_paid_month"),
        prev_revenue.alias("_prev_revenue"),
        F.min("payment_month").over(by_user).alias("first_payment_month"),
    )
    total, prev = F.col("total_revenue"), F.col("_prev_revenue")
    zero = F.lit(0).cast(MONEY)
    last_row = F.col("next_paid_month").isNull()
    following = F.add_months(F.col("payment_month"), 1)
    return staged.select(
        "payment_month", "user_id", "game_name", "total_revenue", "first_payment_month",
        F.when(F.col("previous_paid_month").isNull(), total).otherwise(zero).alias("new_mrr"),
        F.when(total > prev, (total - prev).cast(MONEY)).otherwise(zero).alias("expansion_revenue"),
        F.when(prev > total, (prev - total).cast(MONEY)).otherwise(zero).alias("contraction_revenue"),
        F.when(last_row, total).otherwise(zero).alias("churned_revenue"),
        F.when(last_row, 1).otherwise(0).cast("int").alias("churn_users"),
        F.when(last_row | (F.col("next_paid_month") != following), following).alias("churn_month"),
        F.col("previous_paid_month").alias("previous_calendar_month"),
        "previous_paid_month", "next_paid_month",
    )


def revenue_movements_report(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Classified monthly revenue with the user's language, device flag and age."""
    return with_profiles(classify_movements(monthly_revenue(payments)), users)


def with_profiles(movements: DataFrame, users: DataFrame) -> DataFrame:
    """Attach language, device flag and age; all NULL for users without a profile."""
    profiles = users.select("user_id", "language", "has_older_device_model", "age")
    return movements.join(profiles, "user_id", "left").select(
        "payment_month", "user_id", "game_name", "total_revenue", "first_payment_month", "new_mrr",
        "expansion_revenue", "contraction_revenue", "churned_revenue", "churn_users", "churn_month",
        "previous_calendar_month", "previous_paid_month", "next_paid_month",
        "language", "has_older_device_model", "age",
    )


def monthly_summary(movements: DataFrame) -> DataFrame:
    """Dashboard figures per month: MRR, payers, ARPPU and the four movements.

    Movements roll up to one row per month and user first; the movements
    are already hash-partitioned by user after their window, so this step
    needs no shuffle, and paying users then become plain row counts instead
    of distinct counts.
    """
    money = "decimal(38,2)"
    measures = ["total_revenue", "new_mrr", "expansion_revenue", "contraction_revenue", "churned_revenue"]
    per_user = movements.groupBy("payment_month", "user_id").agg(
        *[F.sum(c).alias(c) for c in measures],
        F.sum("churn_users").alias("churn_users"),
        F.max(F.col("first_payment_month") == F.col("payment_month")).alias("is_new"),
    )
    return per_user.groupBy("payment_month").agg(
        F.sum("total_revenue").cast(money).alias("mrr"),
        F.count(F.lit(1)).alias("paid_users"),
        F.count_if("is_new").alias("new_paid_users"),
        *[F.sum(c).cast(money).alias(c) for c in measures[1:]],
        F.sum("churn_users").cast("bigint").alias("churned_users"),
    ).withColumn("arppu", F.try_divide(F.col("mrr").cast("double"), F.col("paid_users").cast("double")))


def _user_months(payments: DataFrame) -> DataFrame:
    """Revenue per user and month: the grain every user-level figure starts from."""
    return payments.groupBy("user_id", month_start(F.col("payment_date")).alias("payment_month")).agg(
        F.sum("revenue_amount_usd").alias("revenue")
    )


def monthly_by_language(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue and paying users per month and profile language (NULL: no profile or language)."""
    joined = _user_months(payments).join(users.select("user_id", "language"), "user_id", "left")
    return joined.groupBy("payment_month", "language").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("paid_users"),
    )


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month start to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_activity(payments: DataFrame) -> DataFrame:
    """Paying users and revenue per first-payment cohort and month."""
    months = _user_months(payments)
    with_cohort = months.withColumn("cohort_month", F.min("payment_month").over(Window.partitionBy("user_id")))
    return with_cohort.groupBy("cohort_month", "payment_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    ).select(
        "cohort_month", "payment_month",
        months_between_starts(F.col("payment_month"), F.col("cohort_month")).alias("months_since"),
        "active_users", "revenue",
    )


def cohort_ltv(payments: DataFrame) -> DataFrame:
    """Cumulative revenue per paying user for each first-payment cohort, by months since the first payment.

    One row per cohort and month offset from 0 to the last month any
    cohort member paid; ``cumulative_revenue`` adds up the cohort's revenue
    through that offset and ``ltv`` divides it by the cohort's size, the
    lifetime-value curve of the dashboard. The window runs per cohort over
    at most one row per calendar month.
    """
    months = Window.partitionBy("cohort_month").orderBy("months_since")
    upto = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = cohort_activity(payments).select(
        "cohort_month", "months_since", F.sum("revenue").over(upto).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.first("active_users").over(upto).alias("cohort_users"),  # everyone pays in the first month
        (F.coalesce(F.lead("months_since").over(months), F.col("months_since") + 1) - 1).alias("_until"),
    )
    # Months without a payment repeat the sum before them.
    return curve.withColumn("months_since", F.explode(F.sequence("months_since", "_until"))).select(
        "cohort_month", "months_since", "cohort_users", "cumulative_revenue",
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_users")).alias("ltv"),
    )


def payer_profile_match(payments: DataFrame, users: DataFrame, year: int = 2023) -> DataFrame:
    """Full outer match of the year's payers with user profiles."""
    in_year = (F.col("payment_date") >= F.lit(f"{year}-01-01").cast("date")) & (
        F.col("payment_date") < F.lit(f"{year + 1}-01-01").cast("date")
    )
    payers = payments.where(in_year).groupBy("user_id").agg(
        F.sum("revenue_amount_usd").cast(MONEY).alias("revenue"), F.lit(True).alias("_paid")
    )
    profiles = users.select("user_id", "language", "age", F.lit(True).alias("_profile"))
    return payers.join(profiles, "user_id", "full").select(
        "user_id",
        F.coalesce("_paid", F.lit(False)).alias("has_payment"),
        F.coalesce("_profile", F.lit(False)).alias("has_profile"),
        "revenue", "language", "age",
    )


def user_lifetime(payments: DataFrame) -> DataFrame:
    """Per paying user: first and last month, months paid, games and lifetime revenue.

    Payments first roll up to user x month x game with a map-side combined
    aggregation; the distinct counts of months and games then run on that
    compact table instead of on every payment.
    """
    rolled = payments.groupBy("user_id", month_start(F.col("payment_date")).alias("month"), "game_name").agg(
        F.sum("revenue_amount_usd").alias("revenue")
    )
    agg = rolled.groupBy("user_id").agg(
        F.min("month").alias("first_payment_month"),
        F.max("month").alias("last_payment_month"),
        F.count_distinct("month").alias("paid_months"),
        F.count_distinct("game_name").alias("games"),
        F.sum("revenue").cast(MONEY).alias("lifetime_revenue"),
    )
    return agg.select(
        "user_id", "first_payment_month", "last_payment_month", "paid_months",
        (months_between_starts(F.col("last_payment_month"), F.col("first_payment_month")) + 1).alias("lifetime_months"),
        "games", "lifetime_revenue",
    )


# Jobs over a folder of tables -------------------------------------------------


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_payments")


def churn_and_return(payments: DataFrame) -> DataFrame:
    """Paying users who left, came back or were new, per calendar month, with the revenue lost and regained.

    Each user's paying month says what it means for itself and for the month
    after, so payments are read once. Payments without a user or date don't count.
    """
    month = month_start(F.col("payment_date"))
    paid = (
        payments.where("user_id is not null and payment_date is not null").groupBy("user_id", month.alias("m"))
        .agg(F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY).alias("revenue"))
    )
    own = Window.partitionBy("user_id").orderBy("m")
    paid = paid.withColumns({"before": F.lag("m").over(own), "after": F.lead("m").over(own), "next": F.add_months("m", 1)})
    effects = paid.selectExpr(
        """inline(array(
            named_struct('payment_month', m, 'paid', 1, 'previous', 0, 'new', int(before is null),
                'returned', int(coalesce(before < add_months(m, -1), false)), 'churned', 0, 'revenue', revenue),
            named_struct('payment_month', next, 'paid', 0, 'previous', 1, 'new', 0,
                'returned', 0, 'churned', int(coalesce(after > next, true)), 'revenue', revenue)))"""
    )
    sums = effects.groupBy("payment_month").agg(
        *[F.sum(c).alias(f"{c}_users") for c in ("paid", "previous", "new", "returned", "churned")],
        *[F.sum(F.col("revenue") * F.col(c)).cast(MONEY).alias(f"{c}_revenue") for c in ("churned", "returned")],
    )
    span = paid.agg(F.min("m").alias("first"), F.max("m").alias("last")).where("first is not null")
    months = span.selectExpr("explode(sequence(first, last, interval 1 month)) as payment_month")
    counts = ["paid_users", "previous_users", "new_users", "returned_users", "churned_users"]
    return months.join(sums, "payment_month", "left").na.fill(0, counts).select(
        "payment_month", *counts,
        *[F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) for c in ("churned_revenue", "returned_revenue")],
        F.try_divide(F.col("churned_users") * 100.0, F.col("previous_users").cast("double")).alias("churn_rate"),
    )


def revenue_churn_and_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly churn rate with the users who come back after a gap."""
    return churn_and_return(read_table(spark, tables_dir, "game_payments"))


def revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the revenue movements table and return it."""
    report = revenue_movements_report(_payments(spark, tables_dir), read_table(spark, tables_dir, "game_users"))
    return write_report(spark, report, "revenue_movements")


def revenue_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary(classify_movements(monthly_revenue(_payments(spark, tables_dir))))


def revenue_monthly_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_by_language(_payments(spark, tables_dir), read_table(spark, tables_dir, "game_users"))


def revenue_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_activity(_payments(spark, tables_dir))


def payer_profile_reconciliation(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    return payer_profile_match(_payments(spark, tables_dir), read_table(spark, tables_dir, "game_users"), year)


def revenue_user_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_lifetime(_payments(spark, tables_dir))


def revenue_cohort_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_ltv(_payments(spark, tables_dir))


# DuckDB SQL stating what each job above returns, used by the tests --------------

_SQL_MONTHLY = """
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, user_id, game_name,
           CAST(sum(revenue_amount_usd) AS DECIMAL(28,2)) AS total_revenue
    FROM game_payments GROUP BY ALL
"""
_SQL_MOVEMENTS = f"""
    SELECT payment_month, user_id, game_name, total_revenue, first_payment_month,
           CAST(CASE WHEN prev_month IS NULL THEN total_revenue ELSE 0 END AS DECIMAL(28,2)) AS new_mrr,
           CAST(CASE WHEN total_revenue > prev_rev THEN total_revenue - prev_rev ELSE 0 END AS DECIMAL(28,2)) AS expansion_revenue,
           CAST(CASE WHEN prev_rev > total_revenue THEN prev_rev - total_revenue ELSE 0 END AS DECIMAL(28,2)) AS contraction_revenue,
           CAST(CASE WHEN next_month IS NULL THEN total_revenue ELSE 0 END AS DECIMAL(28,2)) AS churned_revenue,
           CAST(CASE WHEN next_month IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churn_users,
           CASE WHEN next_month IS NULL OR next_month <> CAST(payment_month + INTERVAL 1 MONTH AS DATE)
                THEN CAST(payment_month + INTERVAL 1 MONTH AS DATE) END AS churn_month,
           prev_month AS previous_calendar_month, prev_month AS previous_paid_month, next_month AS next_paid_month
    FROM (
        SELECT *,
               lag(payment_month) OVER w AS prev_month,
               lead(payment_month) OVER w AS next_month,
               lag(total_revenue) OVER w AS prev_rev,
               min(payment_month) OVER (PARTITION BY user_id) AS first_payment_month
        FROM ({_SQL_MONTHLY})
        WINDOW w AS (PARTITION BY user_id ORDER BY payment_month, game_name NULLS FIRST)
    )
"""

REVENUE_MOVEMENTS_SQL = f"""
SELECT m.*, u.language, u.has_older_device_model, u.age
FROM ({_SQL_MOVEMENTS}) m LEFT JOIN game_users u USING (user_id)
"""

REVENUE_MONTHLY_SUMMARY_SQL = f"""
SELECT payment_month,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS mrr,
       count(DISTINCT user_id) AS paid_users,
       count(DISTINCT CASE WHEN first_payment_month = payment_month THEN user_id END) AS new_paid_users,
       CAST(sum(new_mrr) AS DECIMAL(38,2)) AS new_mrr,
       CAST(sum(expansion_revenue) AS DECIMAL(38,2)) AS expansion_revenue,
       CAST(sum(contraction_revenue) AS DECIMAL(38,2)) AS contraction_revenue,
       CAST(sum(churned_revenue) AS DECIMAL(38,2)) AS churned_revenue,
       CAST(sum(churn_users) AS BIGINT) AS churned_users,
       CAST(sum(total_revenue) AS DOUBLE) / count(DISTINCT user_id) AS arppu
FROM ({_SQL_MOVEMENTS}) GROUP BY payment_month
"""

REVENUE_MONTHLY_BY_LANGUAGE_SQL = """
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS payment_month, u.language,
       CAST(sum(p.revenue_amount_usd) AS DECIMAL(28,2)) AS revenue, count(DISTINCT p.user_id) AS paid_users
FROM game_payments p LEFT JOIN game_users u USING (user_id)
GROUP BY ALL
"""

REVENUE_COHORT_ACTIVITY_SQL = """
WITH c AS (SELECT user_id, CAST(date_trunc('month', min(payment_date)) AS DATE) AS cohort_month
           FROM game_payments GROUP BY user_id)
SELECT c.cohort_month, CAST(date_trunc('month', p.payment_date) AS DATE) AS payment_month,
       CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', p.payment_date) AS DATE)) AS INTEGER) AS months_since,
       count(DISTINCT p.user_id) AS active_users, CAST(sum(p.revenue_amount_usd) AS DECIMAL(28,2)) AS revenue
FROM game_payments p JOIN c USING (user_id)
GROUP BY ALL
"""

PAYER_PROFILE_RECONCILIATION_SQL = """
WITH payers AS (SELECT user_id, CAST(sum(revenue_amount_usd) AS DECIMAL(28,2)) AS revenue
                FROM game_payments WHERE year(payment_date) = 2023 GROUP BY user_id)
SELECT coalesce(p.user_id, u.user_id) AS user_id, p.user_id IS NOT NULL AS has_payment,
       u.user_id IS NOT NULL AS has_profile, p.revenue, u.language, u.age
FROM payers p FULL OUTER JOIN game_users u ON p.user_id = u.user_id
"""

REVENUE_USER_LIFETIME_SQL = """
SELECT user_id,
       CAST(date_trunc('month', min(payment_date)) AS DATE) AS first_payment_month,
       CAST(date_trunc('month', max(payment_date)) AS DATE) AS last_payment_month,
       count(DISTINCT date_trunc('month', payment_date)) AS paid_months,
       CAST(date_diff('month', CAST(date_trunc('month', min(payment_date)) AS DATE),
                      CAST(date_trunc('month', max(payment_date)) AS DATE)) + 1 AS INTEGER) AS lifetime_months,
       count(DISTINCT game_name) AS games,
       CAST(sum(revenue_amount_usd) AS DECIMAL(28,2)) AS lifetime_revenue
FROM game_payments GROUP BY user_id
"""

REVENUE_COHORT_LTV_SQL = f"""
WITH a AS ({REVENUE_COHORT_ACTIVITY_SQL}),
     s AS (SELECT cohort_month, active_users AS cohort_users FROM a WHERE months_since = 0),
     l AS (SELECT cohort_month, max(months_since) AS months FROM a GROUP BY cohort_month)
SELECT s.cohort_month, CAST(o.k AS INTEGER) AS months_since, s.cohort_users,
       CAST(sum(a.revenue) AS DECIMAL(38,2)) AS cumulative_revenue, CAST(sum(a.revenue) AS DOUBLE) / s.cohort_users AS ltv
FROM s JOIN l USING (cohort_month) JOIN range(0, 1000) o(k) ON o.k <= l.months
JOIN a ON a.cohort_month = s.cohort_month AND a.months_since <= o.k
GROUP BY s.cohort_month, o.k, s.cohort_users
"""
