"""Credit application cleaning and rule-based scoring.

Applications arrive as a file in which applicants may send several rows;
``row_id`` is each row's position in the file, so an applicant's last row is
the one with the largest ``row_id``. Keeping it uses an aggregation of
``max(struct(row_id, ...))``, which combines map-side: an applicant with
very many rows never needs all of them in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.dates import APPLICATION_TIME_FORMATS, TimeLayout, is_weekend, iso_year_week, parse_timestamp
from kpiforge.functions.formatting import fixed_decimals
from kpiforge.operators.profiling import describe_numeric
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import read_table

DEFAULT_EDUCATION = "Середня"  # "secondary", the default education level


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the largest ``order`` value for each ``key``, all columns unchanged."""
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *others]]).select(
        *df.columns
    )


def normalize_times(df: DataFrame, text: str = "applied_at", formats: list[TimeLayout] = APPLICATION_TIME_FORMATS) -> DataFrame:
    """Add ``applied_ts`` parsed with the first fitting format and an ``unparsed`` flag."""
    ts = parse_timestamp(F.col(text), formats)
    return df.withColumn("applied_ts", ts).withColumn("unparsed", F.col("applied_ts").isNull())


@dataclass(frozen=True)
class ScoringRules:
    """Points awarded per rule; each rule's missing input earns 0."""

    min_age: int = 35
    age_points: int = 20
    married_value: str = "Married"
    married_points: int = 20
    home_location: str = "Київ чи область"  # "Kyiv or the Kyiv region"
    location_points: int = 10
    high_rating: float = 7
    high_rating_points: int = 20
    low_rating: float = 2
    low_rating_points: int = -20
    weekday_points: int = 20
    cap: int = 100
    fill: dict = field(default_factory=lambda: {"external_rating": 0.0, "education_level": DEFAULT_EDUCATION})


def rule_points(rules: ScoringRules) -> list[Column]:
    """One points column per rule, 0 when its input is missing."""

    def award(cond: Column, points: int) -> Column:
        return F.when(cond, F.lit(points)).otherwise(F.lit(0))

    return [
        award(F.col("age") >= rules.min_age, rules.age_points),
        award(F.col("marital_status") == rules.married_value, rules.married_points),
        award(F.col("location") == rules.home_location, rules.location_points),
        award(F.col("external_rating") >= rules.high_rating, rules.high_rating_points),
        award(F.col("external_rating") <= rules.low_rating, rules.low_rating_points),
        award(~F.coalesce(is_weekend(F.col("applied_ts")), F.lit(False)), rules.weekday_points),
    ]


def score_applications(applications: DataFrame, industries: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Clean applications and score each from 1 to 100, with its ISO year-week.

    Steps: keep each applicant's last row; fill a missing rating with 0 and a
    missing education level with the default; attach the industry score
    (NULL industry matches NULL, no match scores 0); drop rows with no amount
    or a zero rating; add the rule points, cap the total and keep totals
    above 0. Rows whose time cannot be parsed keep the weekday points and
    get no week.
    """
    latest = latest_per_key(applications, "applicant_id", "row_id").na.fill(rules.fill)
    scores = industries.select(F.col("industry").alias("_industry"), F.col("score").alias("_score"))
    joined = latest.join(scores, latest["industry"].eqNullSafe(scores["_industry"]), "left")
    kept = joined.where(F.col("amount").isNotNull() & (F.col("external_rating") != 0))
    timed = normalize_times(kept)
    industry_score = F.coalesce(F.col("_score"), F.lit(0)).cast("int")
    total = industry_score
    for points in rule_points(rules):
        total = total + points
    scored = timed.select(
        "row_id", "applicant_id", "applied_ts",
        industry_score.alias("industry_score"),
        F.least(total, F.lit(rules.cap)).cast("int").alias("final_score"),
        iso_year_week(F.col("applied_ts")).alias("year_week"),
    )
    return scored.where(F.col("final_score") > 0)


def weekly_mean_score(scores: DataFrame) -> DataFrame:
    """Mean final score per ISO year-week, as text with two decimals (ties to even)."""
    return scores.where(F.col("year_week").isNotNull()).groupBy("year_week").agg(
        fixed_decimals(F.avg("final_score"), 2).alias("mean_score")
    )


DESCRIBED_COLUMNS = ["applicant_id", "amount", "age", "external_rating"]


# Jobs over a folder of tables -------------------------------------------------


def _applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications")


def _quarantine(spark: SparkSession, normalized: DataFrame) -> DataFrame:
    """Write the rows whose time text fits no format to a side table."""
    return write_report(spark, normalized.where(F.col("unparsed")), "application_unparsed_times")


def application_timestamp_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every row's time text, quarantine the unparsed rows, return all rows."""
    normalized = normalize_times(_applications(spark, tables_dir)).select(
        "row_id", "applicant_id", "applied_at", "applied_ts", "unparsed"
    )
    _quarantine(spark, normalized)
    return normalized


def application_latest_per_applicant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_key(_applications(spark, tables_dir), "applicant_id", "row_id")


def application_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unparsed times, write the scored applications table and return it."""
    apps = _applications(spark, tables_dir)
    _quarantine(spark, normalize_times(apps).select("row_id", "applicant_id", "applied_at", "applied_ts", "unparsed"))
    scored = score_applications(apps, read_table(spark, tables_dir, "industry_scores"))
    return write_report(spark, scored, "application_scores")


def application_weekly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the weekly mean score table and return it."""
    scored = score_applications(_applications(spark, tables_dir), read_table(spark, tables_dir, "industry_scores"))
    return write_report(spark, weekly_mean_score(scored), "application_weekly_score")


def application_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_numeric(_applications(spark, tables_dir), DESCRIBED_COLUMNS)


# DuckDB SQL stating what each job above returns, used by the tests --------------

APPLICATION_LATEST_PER_APPLICANT_SQL = """
SELECT row_id, applicant_id, applied_at, amount, age, marital_status, location, industry, external_rating, education_level
FROM loan_applications QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY row_id DESC) = 1
"""

APPLICATION_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM loan_applications"
    for c in DESCRIBED_COLUMNS
)
