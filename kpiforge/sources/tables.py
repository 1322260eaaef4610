"""Declared schemas and readers for the analytics input tables.

Every job reads its inputs through :func:`read_table`, which applies an
explicit ``StructType`` instead of trusting whatever a file happens to
contain. Parquet column pruning and filter pushdown still apply, because the
schema is only a projection over the file's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_MEASURES = [("spend", _L), ("impressions", _L), ("reach", _L), ("clicks", _L), ("leads", _L), ("value", _L)]

SCHEMAS: dict[str, T.StructType] = {
    # Daily results of social ad sets, named by campaign id.
    "fb_ads_daily": _schema(
        ("ad_date", _DATE), ("campaign_id", _L), ("adset_id", _L), ("url_parameters", _S), *_MEASURES
    ),
    "fb_campaign": _schema(("campaign_id", _L), ("campaign_name", _S)),
    "fb_adset": _schema(("adset_id", _L), ("adset_name", _S)),
    # Daily results of search ad groups, carrying their own names.
    "google_ads_daily": _schema(
        ("ad_date", _DATE), ("campaign_name", _S), ("adset_name", _S), ("url_parameters", _S), *_MEASURES
    ),
    # Exported daily campaign results; ratios precomputed by the exporting system.
    "campaign_daily": _schema(
        ("ad_date", _S), ("campaign_name", _S), ("total_spend", _D), ("total_impressions", _L),
        ("total_clicks", _L), ("total_value", _D), ("cpc", _D), ("cpm", _D), ("ctr", _D), ("romi", _D),
    ),
    "game_payments": _schema(
        ("user_id", _L), ("game_name", _S), ("payment_date", _DATE), ("revenue_amount_usd", T.DecimalType(18, 2))
    ),
    "game_users": _schema(
        ("user_id", _L), ("game_name", _S), ("language", _S), ("has_older_device_model", T.BooleanType()), ("age", _I)
    ),
    "staff": _schema(("employee_id", _L), ("name", _S), ("salary", _L), ("department_id", _I), ("hire_date", _DATE)),
    "departments": _schema(("department_id", _I), ("department_name", _S)),
    # Developer survey export: every answer is text, a missing answer is the token 'NA'.
    "survey_responses": _schema(
        ("ResponseId", _L), ("Age", _S), ("Country", _S), ("EdLevel", _S), ("Industry", _S), ("RemoteWork", _S),
        ("LanguageHaveWorkedWith", _S), ("LearnCodeOnline", _S), ("WorkExp", _S), ("ConvertedCompYearly", _S),
    ),
    "loan_applications": _schema(
        ("row_id", _L), ("applicant_id", _L), ("applied_at", _S), ("amount", _D), ("age", _I),
        ("marital_status", _S), ("location", _S), ("industry", _S), ("external_rating", _D), ("education_level", _S),
    ),
    "industry_scores": _schema(("industry", _S), ("score", _I)),
    "ab_events": _schema(("user_id", _L), ("timestamp", T.TimestampNTZType()), ("test_group", _S), ("conversion", _I)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D), ("c_mktsegment", _S)
    ),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
