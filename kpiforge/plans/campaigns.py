"""Exploration of exported daily campaign results: time series, distributions, fits.

Most reports read one year of days with non-zero spend. The year filter is
written as a range on the ``yyyy-MM-dd`` text, which Parquet can push down
to skip row groups, and then confirmed on the parsed date so that text that
is not a real date never slips in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.dates import calendar_columns, iso_week, month_start, parse_date
from kpiforge.operators.profiling import zero_and_null_counts
from kpiforge.operators.quantiles import approx_quantiles
from kpiforge.operators.sketches import period_sketches, span_quantiles
from kpiforge.operators.stats import auto_bin_histogram, box_outliers, box_stats, correlation_matrix, linear_fit, linear_fit_band, rolling_mean
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import read_table

MEASURES = ["total_spend", "total_impressions", "total_clicks", "total_value", "cpc", "cpm", "ctr", "romi"]
YEAR = 2021


def spending_days(daily: DataFrame, year: int | None = YEAR) -> DataFrame:
    """Rows with spend other than 0 (a NULL spend stays), optionally of one calendar year, with ``date``."""
    rows = daily.where(~F.col("total_spend").eqNullSafe(0))
    rows = rows.withColumn("date", parse_date(F.col("ad_date")))
    if year is None:
        return rows
    text_range = (F.col("ad_date") >= f"{year}-01-01") & (F.col("ad_date") < f"{year + 1}")
    return rows.where(text_range & (F.year("date") == year))


def weekly_spend(days: DataFrame) -> DataFrame:
    """Total spend per ISO week number; the ISO year is ignored on purpose."""
    return days.groupBy(iso_week(F.col("date")).alias("weeknum")).agg(F.sum("total_spend").alias("total_spend"))


def daily_spend(days: DataFrame) -> DataFrame:
    """Total spend per date present."""
    return days.groupBy("date").agg(F.sum("total_spend").alias("total_spend"))


def rolling_romi(days: DataFrame) -> DataFrame:
    """Daily unweighted means of spend and ROMI with their two-row rolling means.

    The rolling window has no partition key; it runs on one row per date.
    """
    daily = days.groupBy("date").agg(F.avg("total_spend").alias("total_spend"), F.avg("romi").alias("romi"))
    rolled = rolling_mean(daily, ["romi", "total_spend"], "date", n=2)
    return rolled.select("date", "total_spend", "romi", "romi_rm", F.col("total_spend_rm").alias("t_s_rm"))


def campaign_sums(days: DataFrame) -> DataFrame:
    """Sum of spend and plain sum of daily ROMI per campaign (0 when no ROMI)."""
    return days.groupBy("campaign_name").agg(
        F.sum("total_spend").alias("total_spend"), F.coalesce(F.sum("romi"), F.lit(0.0)).alias("romi")
    )


def romi_quartiles_approx(days: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate ROMI quartiles per campaign with exact counts."""
    q = approx_quantiles(days, "romi", [0.25, 0.5, 0.75], ["campaign_name"], accuracy)
    return q.select("campaign_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def monthly_romi_sketches(daily: DataFrame) -> DataFrame:
    """A summary of the ROMI of each month's days with spend, all campaigns together."""
    return period_sketches(spending_days(daily, year=None).withColumn("month", month_start(F.col("date"))), "month", "romi")


def romi_span_quartiles(sketches: DataFrame) -> DataFrame:
    """ROMI quartiles of every span of months, from the monthly summaries alone."""
    q = span_quantiles(sketches, [0.25, 0.5, 0.75])
    return q.select(
        F.col("first").alias("first_month"), F.col("last").alias("last_month"), "n",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])])


def with_calendar(daily: DataFrame) -> DataFrame:
    """Every row with its parsed date and calendar columns (all NULL for invalid text)."""
    day = parse_date(F.col("ad_date"))
    cols = calendar_columns(day)
    return daily.select("ad_date", "campaign_name", day.alias("date"), *[c.alias(k) for k, c in cols.items()])


# Jobs over a folder of tables -------------------------------------------------


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_daily")


def _year_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending_days(_daily(spark, tables_dir))


def campaign_weekly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_spend(_year_days(spark, tables_dir))


def campaign_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_spend(_year_days(spark, tables_dir))


def campaign_rolling_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_romi(_year_days(spark, tables_dir))


def campaign_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_sums(_year_days(spark, tables_dir))


def campaign_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics per campaign; a campaign has at most one row per day, so a window per campaign is safe."""
    return box_stats(_year_days(spark, tables_dir), ["campaign_name"], "romi", whis=2.0, method="window")


def campaign_box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = box_outliers(_year_days(spark, tables_dir), ["campaign_name"], "romi", whis=2.0, method="window")
    return out.select("ad_date", "campaign_name", "romi", "side")


def campaign_romi_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return auto_bin_histogram(_year_days(spark, tables_dir), "romi")


def campaign_kpi_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_matrix(_year_days(spark, tables_dir), MEASURES)


def campaign_value_spend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_fit(_year_days(spark, tables_dir), "total_spend", "total_value")


def campaign_value_spend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted line of value on spend at 100 evenly spaced amounts, with its 95% confidence band."""
    return linear_fit_band(_year_days(spark, tables_dir), "total_spend", "total_value")


def campaign_romi_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return romi_quartiles_approx(spending_days(_daily(spark, tables_dir), year=None))


def campaign_romi_span_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a ROMI summary per month and answer all spans of months from what is stored."""
    return romi_span_quartiles(write_report(spark, monthly_romi_sketches(_daily(spark, tables_dir)), "campaign_romi_sketches"))


def campaign_zero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_and_null_counts(_daily(spark, tables_dir), MEASURES)


def campaign_calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_calendar(_daily(spark, tables_dir))


# DuckDB SQL stating what each job above returns, used by the tests --------------

_SQL_DAYS = """
    SELECT *, TRY_STRPTIME(ad_date, '%Y-%m-%d')::DATE AS date FROM campaign_daily
    WHERE total_spend IS DISTINCT FROM 0 AND year(TRY_STRPTIME(ad_date, '%Y-%m-%d')) = 2021
"""

CAMPAIGN_WEEKLY_SPEND_SQL = f"SELECT CAST(weekofyear(date) AS INTEGER) AS weeknum, sum(total_spend) AS total_spend FROM ({_SQL_DAYS}) GROUP BY 1"

CAMPAIGN_DAILY_SPEND_SQL = f"SELECT date, sum(total_spend) AS total_spend FROM ({_SQL_DAYS}) GROUP BY 1"

CAMPAIGN_ROLLING_ROMI_SQL = f"""
SELECT date, total_spend, romi,
       CASE WHEN count(romi) OVER w = 2 THEN avg(romi) OVER w END AS romi_rm,
       CASE WHEN count(total_spend) OVER w = 2 THEN avg(total_spend) OVER w END AS t_s_rm
FROM (SELECT date, avg(total_spend) AS total_spend, avg(romi) AS romi FROM ({_SQL_DAYS}) GROUP BY date)
WINDOW w AS (ORDER BY date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""

CAMPAIGN_TOTALS_SQL = f"""
SELECT campaign_name, sum(total_spend) AS total_spend, coalesce(sum(romi), 0.0) AS romi FROM ({_SQL_DAYS}) GROUP BY 1
"""

_SQL_FENCES = f"""
    SELECT campaign_name, count(*) AS n, quantile_cont(romi, 0.25) AS q1, quantile_cont(romi, 0.5) AS median,
           quantile_cont(romi, 0.75) AS q3
    FROM ({_SQL_DAYS}) WHERE romi IS NOT NULL GROUP BY 1
"""

CAMPAIGN_BOX_STATS_SQL = f"""
SELECT f.campaign_name, f.n, f.q1, f.median, f.q3, f.q3 - f.q1 AS iqr,
       min(d.romi) FILTER (WHERE d.romi >= f.q1 - 2 * (f.q3 - f.q1)) AS whisker_low,
       max(d.romi) FILTER (WHERE d.romi <= f.q3 + 2 * (f.q3 - f.q1)) AS whisker_high,
       count(*) FILTER (WHERE d.romi < f.q1 - 2 * (f.q3 - f.q1) OR d.romi > f.q3 + 2 * (f.q3 - f.q1)) AS n_outliers
FROM ({_SQL_FENCES}) f JOIN ({_SQL_DAYS}) d ON d.campaign_name = f.campaign_name AND d.romi IS NOT NULL
GROUP BY f.campaign_name, f.n, f.q1, f.median, f.q3
"""

CAMPAIGN_BOX_OUTLIERS_SQL = f"""
SELECT d.ad_date, d.campaign_name, d.romi,
       CASE WHEN d.romi < f.q1 - 2 * (f.q3 - f.q1) THEN 'low' ELSE 'high' END AS side
FROM ({_SQL_FENCES}) f JOIN ({_SQL_DAYS}) d ON d.campaign_name = f.campaign_name
WHERE d.romi < f.q1 - 2 * (f.q3 - f.q1) OR d.romi > f.q3 + 2 * (f.q3 - f.q1)
"""

CAMPAIGN_VALUE_SPEND_FIT_SQL = f"""
SELECT regr_count(total_value, total_spend) AS n,
       CASE WHEN regr_count(total_value, total_spend) >= 2 AND regr_sxx(total_value, total_spend) > 0
            THEN regr_slope(total_value, total_spend) END AS slope,
       CASE WHEN regr_count(total_value, total_spend) >= 2 AND regr_sxx(total_value, total_spend) > 0
            THEN regr_intercept(total_value, total_spend) END AS intercept,
       CASE WHEN regr_sxx(total_value, total_spend) > 0 AND regr_syy(total_value, total_spend) > 0
            THEN power(corr(total_value, total_spend), 2) END AS r2
FROM ({_SQL_DAYS})
"""

CAMPAIGN_ZERO_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS zero_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM campaign_daily"
    for c in MEASURES
)

CAMPAIGN_CALENDAR_COLUMNS_SQL = """
SELECT ad_date, campaign_name, d AS date, CAST(year(d) AS INTEGER) AS year, strftime(d, '%B') AS month_name,
       strftime(d, '%Y %B') AS year_month, strftime(d, '%A') AS weekday, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(isoyear(d) AS VARCHAR) || '-' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0') AS year_week
FROM (SELECT *, TRY_STRPTIME(ad_date, '%Y-%m-%d')::DATE AS d FROM campaign_daily)
"""

CAMPAIGN_KPI_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, "
    + (
        f"CASE WHEN regr_sxx({x}, {x}) > 0 THEN 1.0 END AS r"
        if x == y
        else f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
        f"greatest(least(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 1.0), -1.0) END AS r"
    )
    + f" FROM ({_SQL_DAYS})"
    for x in MEASURES
    for y in MEASURES
)
