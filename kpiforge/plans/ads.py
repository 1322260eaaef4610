"""Cross-channel advertising reports: daily totals, KPIs and monthly trends.

Social (``fb_ads_daily``) and search (``google_ads_daily``) daily rows are
conformed to one schema, tagged with their channel and unioned by name, so a
column order difference between the channels can never swap two measures.
Every report below is a function of DataFrames plus a job taking
``(spark, tables_dir)`` that reads the tables and runs it.

Scale notes: the only joins attach the fixed-size campaign name table, which
Spark broadcasts when its measured size is under the broadcast threshold and
sort-merge joins otherwise. Aggregations combine map-side before the shuffle,
so a campaign holding a large share of the rows never lands whole in one
task. Month-over-month windows run on the monthly aggregate, whose
partitions are bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_start
from kpiforge.functions.ratios import ad_kpis, percent_change, ratio_double, sql_rounded_ratio
from kpiforge.functions.text import decode_label, romanize_ukrainian, utm_campaign_label
from kpiforge.operators.resampling import ratio_intervals
from kpiforge.sources.sinks import new_run_dir, publish, write_report
from kpiforge.sources.tables import read_table

MEASURES = ["spend", "impressions", "reach", "clicks", "leads", "value"]
FACT_COLUMNS = ["ad_date", "source", "campaign_name", "adset_name", "url_parameters", *MEASURES]
SOCIAL, SEARCH = "Facebook", "Google"


def conform_social(fb_ads: DataFrame, fb_campaign: DataFrame, source: str = SOCIAL) -> DataFrame:
    """Social rows with campaign names attached by id and the ad set id as its name."""
    names = fb_campaign.select("campaign_id", "campaign_name")
    return (
        fb_ads.join(names, "campaign_id", "left")
        .withColumns({"source": F.lit(source), "adset_name": F.col("adset_id").cast("string")})
        .select(*FACT_COLUMNS)
    )


def conform_search(google_ads: DataFrame, source: str = SEARCH) -> DataFrame:
    """Search rows, which already carry their campaign and ad group names."""
    return google_ads.withColumn("source", F.lit(source)).select(*FACT_COLUMNS)


def union_channels(*frames: DataFrame) -> DataFrame:
    """UNION ALL of conformed channel facts, matched by column name; repeats stay."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def zero_fill(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Read missing measures as 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in columns})


def raw_facts(fb_ads: DataFrame, fb_campaign: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Both channels' rows, names attached, measures as received (NULLs kept)."""
    return union_channels(conform_social(fb_ads, fb_campaign), conform_search(google_ads))


def unified_daily_facts(fb_ads: DataFrame, fb_campaign: DataFrame, google_ads: DataFrame) -> DataFrame:
    """One fact row per input row of either channel, missing measures read as 0."""
    return zero_fill(raw_facts(fb_ads, fb_campaign, google_ads))


def unnamed_facts(fb_ads: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Both channels' date, source, query string and zero-filled measures.

    The label-level reports never output names, so they skip the name join.
    """
    cols = ["ad_date", "source", "url_parameters", *MEASURES]
    social = fb_ads.withColumn("source", F.lit(SOCIAL)).select(*cols)
    search = google_ads.withColumn("source", F.lit(SEARCH)).select(*cols)
    return zero_fill(social.unionByName(search))


def campaign_name_spellings(facts: DataFrame) -> DataFrame:
    """Each campaign name beside the most used spelling of the same campaign.

    Names that differ only in case, outer spaces or runs of spaces are one
    campaign. Its standard spelling has the most fact rows; among equals, the
    first by code point.
    """
    plain = F.regexp_replace(F.trim(F.lower("campaign_name")), " +", " ")
    names = (
        facts.where("campaign_name is not null").groupBy("campaign_name")
        .agg(F.count("*").alias("fact_rows"), F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"))
    )
    best = F.min(F.struct(-F.col("fact_rows"), "campaign_name")).over(Window.partitionBy(plain))
    return names.select("campaign_name", best["campaign_name"].alias("standard_name"), "fact_rows", "spend")


def published_months(facts: DataFrame) -> DataFrame:
    """Rows, totals and dates of each month and channel in published facts."""
    return facts.groupBy("ad_month", "source").agg(
        F.count("*").alias("fact_rows"), *_totals(measures=tuple(MEASURES)),
        F.min("ad_date").alias("first_date"), F.max("ad_date").alias("last_date"),
    )


def _totals(prefix: str = "t_", measures: tuple[str, ...] = ("spend", "impressions", "clicks", "value")) -> list[Column]:
    return [F.sum(m).alias(prefix + m) for m in measures]


def _kpi_columns(scales: dict[str, int]) -> dict[str, Column]:
    return ad_kpis(F.col("t_clicks"), F.col("t_impressions"), F.col("t_spend"), F.col("t_value"), scales)


def daily_totals(facts: DataFrame) -> DataFrame:
    """Totals by day, channel, campaign and ad set for groups that spent money.

    Measures are summed as received: a group whose values are all missing has
    a NULL total, and a group with no positive spend total is dropped.
    """
    return (
        facts.groupBy("ad_date", "source", "campaign_name", "adset_name")
        .agg(*_totals())
        .filter(F.col("t_spend") > 0)
    )


def campaign_romi(facts: DataFrame, min_spend: int = 500000) -> DataFrame:
    """Unrounded ROMI per channel and campaign whose total spend exceeds ``min_spend``, best first."""
    agg = facts.groupBy("source", "campaign_name").agg(F.sum("spend").alias("s_spend"), F.sum("value").alias("s_value"))
    romi = (F.col("s_value") - F.col("s_spend")).cast("decimal(38,0)") * 100
    return (
        agg.filter(F.col("s_spend") > min_spend)
        .select("source", "campaign_name", ratio_double(romi, F.col("s_spend")).alias("romi"))
        .orderBy(F.desc_nulls_first("romi"), "source", "campaign_name")
    )


def with_utm_label(df: DataFrame, column: str = "utm_campaign") -> DataFrame:
    """Add the raw UTM campaign label of ``url_parameters``."""
    return df.withColumn(column, utm_campaign_label(F.col("url_parameters")))


def daily_utm_kpis(facts: DataFrame) -> DataFrame:
    """Daily totals and whole-number KPIs per campaign, ad set and UTM label, channels merged."""
    scales = {"ctr": 0, "cpc": 0, "cpm": 0, "romi": 0}
    return (
        with_utm_label(facts)
        .groupBy("ad_date", "campaign_name", "adset_name", "utm_campaign")
        .agg(*_totals())
        .withColumns(_kpi_columns(scales))
    )


TREND_SCALES = {"ctr": 2, "cpc": 2, "cpm": 0, "romi": 0}


def monthly_label_kpis(facts: DataFrame) -> DataFrame:
    """Monthly totals and KPIs per raw (still encoded) UTM label."""
    return (
        with_utm_label(facts.withColumn("ad_month", month_start(F.col("ad_date"))), "raw_label")
        .groupBy("ad_month", "raw_label")
        .agg(*_totals())
        .withColumns(_kpi_columns(TREND_SCALES))
    )


def readable_label(raw: Column) -> Column:
    """Decode, then romanize, a raw UTM label for display."""
    decoded, _ = decode_label(raw)
    return romanize_ukrainian(decoded)


def monthly_kpi_trend(facts: DataFrame) -> DataFrame:
    """Monthly KPIs per UTM label with each KPI's percent change.

    The change compares a label with its latest earlier month present, on
    the rounded KPIs; labels are grouped and ordered while still encoded and
    decoded only for the output, so output labels may repeat.
    """
    monthly = monthly_label_kpis(facts)
    w = Window.partitionBy("raw_label").orderBy("ad_month")
    diffs = {
        f"{k}{suffix}": percent_change(F.col(k), F.lag(k).over(w), 2, TREND_SCALES[k])
        for k, suffix in (("ctr", "__diff"), ("cpc", "_diff"), ("cpm", "__diff"), ("romi", "__diff"))
    }
    return monthly.withColumns(diffs).select(
        "ad_month", readable_label(F.col("raw_label")).alias("utm_campaign"),
        "t_spend", "t_impressions", "t_clicks", "t_value",
        "ctr", "ctr__diff", "cpc", "cpc_diff", "cpm", "cpm__diff", "romi", "romi__diff",
    )


def previous_month_ctr(facts: DataFrame) -> DataFrame:
    """Each label's monthly CTR beside its CTR exactly one calendar month earlier.

    Months are unique per label, so the previous row of a month-ordered window
    is the only candidate; it counts only when it is the preceding calendar
    month. This replaces a self-join with one sort of the monthly aggregate.
    """
    monthly = monthly_label_kpis(facts)
    w = Window.partitionBy("raw_label").orderBy("ad_month")
    prior_month = F.lag("ad_month").over(w)
    prior_ctr = F.lag("ctr").over(w)
    return monthly.select(
        "ad_month",
        readable_label(F.col("raw_label")).alias("utm_campaign"),
        F.col("ctr").alias("current_ctr"),
        F.when(prior_month == F.add_months(F.col("ad_month"), -1), prior_ctr).alias("previous_ctr"),
    )


def monthly_source_kpis(facts: DataFrame) -> DataFrame:
    """Monthly totals and KPIs per channel."""
    return (
        facts.withColumn("ad_month", month_start(F.col("ad_date")))
        .groupBy("ad_month", "source")
        .agg(*_totals())
        .withColumns(_kpi_columns(TREND_SCALES))
    )


def campaign_kpis(facts: DataFrame) -> DataFrame:
    """Whole-period totals and KPIs per channel and campaign name."""
    return (
        facts.groupBy("source", "campaign_name")
        .agg(*_totals(measures=("spend", "impressions", "clicks", "value", "leads")))
        .withColumns(_kpi_columns(TREND_SCALES))
        .select("source", "campaign_name", "t_spend", "t_impressions", "t_clicks", "t_value", "t_leads",
                "ctr", "cpc", "cpm", "romi")
    )


def adset_word_kpis(fb_ads: DataFrame, fb_adset: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Spend and return per word in ad set names, both channels together.

    Words are what stands between blanks, ``|`` and ``_``, in lower case. A row counts once
    for each different word of its name, and under NULL without any. Rows are summed
    per ad set before names are cut into words.
    """
    measures = ["spend", "impressions", "clicks", "value"]
    sums = [F.count(F.lit(1)).alias("fact_rows"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]]
    social = fb_ads.groupBy("adset_id").agg(*sums).join(fb_adset, "adset_id", "left").select("adset_name", "fact_rows", *measures)
    named = social.unionByName(google_ads.groupBy("adset_name").agg(*sums))
    words = F.filter(F.array_distinct(F.split(F.lower("adset_name"), "[ |_]+")), lambda word: word != "")
    per_word = named.select(F.explode_outer(words).alias("word"), "fact_rows", *measures).groupBy("word").agg(
        F.sum("fact_rows").alias("fact_rows"), *[F.sum(m).alias(f"t_{m}") for m in measures])
    kpis = ad_kpis(*[F.col(f"t_{m}") for m in ("clicks", "impressions", "spend", "value")], {"ctr": 2, "cpc": 2, "cpm": 2, "romi": 0})
    return per_word.select("word", "fact_rows", *[f"t_{m}" for m in measures], kpis["ctr"].alias("ctr"), kpis["romi"].alias("romi"))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form: equal rows (NULL equal to NULL) give equal digests.

    The JSON form names every non-null field and escapes text, so it is a
    one-to-one encoding of the row; two different rows share a digest only
    through a SHA-256 collision.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def repeated_rows(df: DataFrame, source: str, spend: str = "spend") -> DataFrame:
    """Exact duplicate rows of one table: totals, distinct rows and the spend they repeat.

    Rows are grouped by their digest instead of their full contents, so the
    shuffle carries 32 bytes and the spend per row rather than whole rows
    with their long query strings. Equal rows have equal spend, so the
    group's spend is any one of them.
    """
    groups = df.groupBy(row_digest(df).alias("_digest")).agg(
        F.count(F.lit(1)).alias("c"), F.max(F.coalesce(F.col(spend), F.lit(0))).alias("_spend")
    )
    return groups.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.col("_spend") * (F.col("c") - 1)), F.lit(0)).alias("repeated_spend"),
    )


def unmatched_campaigns(fb_ads: DataFrame, fb_campaign: DataFrame) -> DataFrame:
    """Social fact rows whose campaign id has no name row, grouped by id."""
    orphans = fb_ads.join(fb_campaign.select("campaign_id"), "campaign_id", "left_anti")
    return orphans.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("spend").alias("spend"),
        F.min("ad_date").alias("first_date"),
        F.max("ad_date").alias("last_date"),
    )


def distinct_query_strings(fb_ads: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Every distinct non-null URL query string of either channel."""
    def present(df: DataFrame) -> DataFrame:
        return df.select("url_parameters").where(F.col("url_parameters").isNotNull())

    return present(fb_ads).unionByName(present(google_ads)).distinct()


def utm_extract(fb_ads: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Map each distinct query string to its raw UTM label."""
    return with_utm_label(distinct_query_strings(fb_ads, google_ads))


def raw_labels(fb_ads: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Distinct non-null raw UTM labels; query strings are deduplicated first."""
    labels = utm_extract(fb_ads, google_ads).select(F.col("utm_campaign").alias("raw_label"))
    return labels.where(F.col("raw_label").isNotNull()).distinct()


def label_decode(fb_ads: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Each raw label percent-decoded, with a flag for labels that cannot be decoded."""
    decoded, undecodable = decode_label(F.col("raw_label"))
    return raw_labels(fb_ads, google_ads).select("raw_label", decoded.alias("decoded"), undecodable.alias("undecodable"))


def label_romanize(fb_ads: DataFrame, google_ads: DataFrame) -> DataFrame:
    """Each distinct decoded label beside its romanized form."""
    decoded = label_decode(fb_ads, google_ads).select("decoded").distinct()
    return decoded.select("decoded", romanize_ukrainian(F.col("decoded")).alias("romanized"))


def monthly_bootstrap_intervals(rows: DataFrame, row_id: list[str]) -> DataFrame:
    """Monthly mean spend and ROMI per channel with 95% bootstrap intervals; ``row_id`` tells all rows apart."""
    dated = zero_fill(rows, ["spend", "value"]).withColumn("ad_month", month_start(F.col("ad_date")))
    spend, value = F.col("spend"), F.col("value")
    return ratio_intervals(dated, ["ad_month", "source"], row_id, {"mean_spend": (spend, F.lit(1)), "romi": (100 * (value - spend), spend)})


# Jobs over a folder of tables -------------------------------------------------


def campaign_label_map(facts: DataFrame) -> DataFrame:
    """The readable UTM labels that each campaign name's rows carry, with their number and spend.

    Raw labels are counted first, so each distinct one is decoded once.
    """
    raw = with_utm_label(facts, "raw_label").groupBy("source", "campaign_name", "raw_label").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("spend").alias("spend")
    )
    return raw.groupBy("source", "campaign_name", readable_label(F.col("raw_label")).alias("utm_campaign")).agg(
        F.sum("fact_rows").alias("fact_rows"), F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend")
    )


def _channels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "fb_ads_daily"),
        read_table(spark, tables_dir, "fb_campaign"),
        read_table(spark, tables_dir, "google_ads_daily"),
    )


def ads_unified_daily_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unified daily fact table and return it."""
    return write_report(spark, unified_daily_facts(*_channels(spark, tables_dir)), "ads_unified_daily_facts")


def ads_campaign_label_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match channel campaign names with the UTM labels of their links."""
    return campaign_label_map(raw_facts(*_channels(spark, tables_dir)))


def ads_campaign_name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every spelling of a campaign name to one, so that reports don't split a campaign."""
    return campaign_name_spellings(unified_daily_facts(*_channels(spark, tables_dir)))


def ads_facts_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the unified facts by month at ``target`` (a new folder if none is given) and report what lies there."""
    facts = unified_daily_facts(*_channels(spark, tables_dir)).withColumn("ad_month", month_start(F.col("ad_date")))
    by_month = facts.hint("rebalance", F.col("ad_month"))  # a month's files have the size that Spark aims at
    return published_months(publish(by_month, target or new_run_dir(spark, "ads-facts"), "ad_month"))


def ads_monthly_bootstrap_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean spend and ROMI per channel with bootstrap intervals; a row's place in its file tells it from equal ones."""
    place = ["file_name", "row_index"]
    channels = [
        read_table(spark, tables_dir, table).select("ad_date", "spend", "value", F.lit(source).alias("source"), *[f"_metadata.{c}" for c in place])
        for table, source in (("fb_ads_daily", SOCIAL), ("google_ads_daily", SEARCH))
    ]
    return monthly_bootstrap_intervals(union_channels(*channels), place)


def ads_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily totals report and return it."""
    return write_report(spark, daily_totals(raw_facts(*_channels(spark, tables_dir))), "ads_daily_totals")


def ads_campaign_romi(spark: SparkSession, tables_dir: str, min_spend: int = 500000) -> DataFrame:
    return campaign_romi(raw_facts(*_channels(spark, tables_dir)), min_spend)


def ads_daily_utm_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_utm_kpis(unified_daily_facts(*_channels(spark, tables_dir)))


def ads_monthly_kpi_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly trend report and return it."""
    fb, _, google = _channels(spark, tables_dir)
    return write_report(spark, monthly_kpi_trend(unnamed_facts(fb, google)), "ads_monthly_kpi_trend")


def ads_previous_month_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, _, google = _channels(spark, tables_dir)
    return previous_month_ctr(unnamed_facts(fb, google))


def ads_monthly_source_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, _, google = _channels(spark, tables_dir)
    return monthly_source_kpis(unnamed_facts(fb, google))


def ads_campaign_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_kpis(unified_daily_facts(*_channels(spark, tables_dir)))


def ads_adset_word_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, _, google = _channels(spark, tables_dir)
    return adset_word_kpis(fb, read_table(spark, tables_dir, "fb_adset"), google)


def ads_repeated_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, _, google = _channels(spark, tables_dir)
    return repeated_rows(fb, SOCIAL).unionByName(repeated_rows(google, SEARCH))


def ads_unmatched_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, names, _ = _channels(spark, tables_dir)
    return unmatched_campaigns(fb, names)


def ads_utm_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, _, google = _channels(spark, tables_dir)
    return utm_extract(fb, google)


def ads_utm_label_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, _, google = _channels(spark, tables_dir)
    return label_decode(fb, google)


def ads_utm_label_romanize(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb, _, google = _channels(spark, tables_dir)
    return label_romanize(fb, google)


# DuckDB SQL stating what each job above returns, used by the tests --------------

_SQL_FACTS = """
    SELECT f.ad_date, 'Facebook' AS source, c.campaign_name, CAST(f.adset_id AS VARCHAR) AS adset_name,
           f.url_parameters, f.spend, f.impressions, f.reach, f.clicks, f.leads, f.value
    FROM fb_ads_daily f LEFT JOIN fb_campaign c ON f.campaign_id = c.campaign_id
    UNION ALL
    SELECT ad_date, 'Google', campaign_name, adset_name, url_parameters, spend, impressions, reach, clicks, leads, value
    FROM google_ads_daily
"""
_SQL_FILLED = f"""
    SELECT ad_date, source, campaign_name, adset_name, url_parameters,
           coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions, coalesce(reach, 0) AS reach,
           coalesce(clicks, 0) AS clicks, coalesce(leads, 0) AS leads, coalesce(value, 0) AS value
    FROM ({_SQL_FACTS})
"""
_SQL_LABEL = (
    "CASE WHEN lower(regexp_extract(url_parameters, 'utm_campaign=([^&]+)', 1)) NOT IN ('', 'nan') "
    "THEN lower(regexp_extract(url_parameters, 'utm_campaign=([^&]+)', 1)) END"
)


def _sql_kpis(scales: dict[str, int]) -> str:
    return ", ".join([
        sql_rounded_ratio("100 * t_clicks", "t_impressions", scales["ctr"]) + " AS ctr",
        sql_rounded_ratio("t_spend", "t_clicks", scales["cpc"]) + " AS cpc",
        sql_rounded_ratio("1000 * t_spend", "t_impressions", scales["cpm"]) + " AS cpm",
        sql_rounded_ratio("100 * (t_value - t_spend)", "t_spend", scales["romi"]) + " AS romi",
    ])


_SQL_SUMS = ("CAST(sum(spend) AS BIGINT) AS t_spend, CAST(sum(impressions) AS BIGINT) AS t_impressions, "
             "CAST(sum(clicks) AS BIGINT) AS t_clicks, CAST(sum(value) AS BIGINT) AS t_value")

ADS_UNIFIED_DAILY_FACTS_SQL = _SQL_FILLED

ADS_DAILY_TOTALS_SQL = f"""
SELECT ad_date, source, campaign_name, adset_name, {_SQL_SUMS}
FROM ({_SQL_FACTS}) GROUP BY ALL HAVING sum(spend) > 0
"""

ADS_CAMPAIGN_ROMI_SQL = f"""
SELECT source, campaign_name, CAST(100 * (sum(value) - sum(spend)) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) AS romi
FROM ({_SQL_FACTS}) GROUP BY ALL HAVING sum(spend) > 500000
"""

ADS_DAILY_UTM_KPIS_SQL = f"""
SELECT *, {_sql_kpis({"ctr": 0, "cpc": 0, "cpm": 0, "romi": 0})}
FROM (SELECT ad_date, campaign_name, adset_name, {_SQL_LABEL} AS utm_campaign, {_SQL_SUMS}
      FROM ({_SQL_FILLED}) GROUP BY ALL)
"""

ADS_MONTHLY_SOURCE_KPIS_SQL = f"""
SELECT *, {_sql_kpis(TREND_SCALES)}
FROM (SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, source, {_SQL_SUMS}
      FROM ({_SQL_FILLED}) GROUP BY ALL)
"""

ADS_ADSET_WORD_KPIS_SQL = f"""
WITH facts AS (
    SELECT adset_name, spend, impressions, clicks, value FROM fb_ads_daily LEFT JOIN fb_adset USING (adset_id)
    UNION ALL SELECT adset_name, spend, impressions, clicks, value FROM google_ads_daily
), named AS (
    SELECT *, list_filter(list_distinct(regexp_split_to_array(lower(adset_name), '[ |_]+')), lambda w: w <> '') AS words FROM facts
), worded AS (
    SELECT * EXCLUDE (words), unnest(CASE WHEN len(words) > 0 THEN words ELSE [NULL] END) AS word FROM named
)
SELECT word, fact_rows, t_spend, t_impressions, t_clicks, t_value,
    {sql_rounded_ratio("100 * t_clicks", "t_impressions", 2)} AS ctr, {sql_rounded_ratio("100 * (t_value - t_spend)", "t_spend", 0)} AS romi
FROM (SELECT word, count(*) AS fact_rows, CAST(coalesce(sum(spend), 0) AS BIGINT) AS t_spend, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS t_impressions,
        CAST(coalesce(sum(clicks), 0) AS BIGINT) AS t_clicks, CAST(coalesce(sum(value), 0) AS BIGINT) AS t_value FROM worded GROUP BY word)
"""

ADS_CAMPAIGN_KPIS_SQL = f"""
SELECT source, campaign_name, t_spend, t_impressions, t_clicks, t_value, t_leads, {_sql_kpis(TREND_SCALES)}
FROM (SELECT source, campaign_name, {_SQL_SUMS}, CAST(sum(leads) AS BIGINT) AS t_leads
      FROM ({_SQL_FILLED}) GROUP BY ALL)
"""

_SQL_MONTHLY_LABELS = f"""
SELECT *, {_sql_kpis(TREND_SCALES)}
FROM (SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, {_SQL_LABEL} AS raw_label, {_SQL_SUMS}
      FROM ({_SQL_FILLED}) GROUP BY ALL)
"""

ADS_REPEATED_FACT_ROWS_SQL = """
SELECT 'Facebook' AS source, CAST(sum(c) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(c - 1) AS BIGINT) AS repeated_rows, CAST(sum(coalesce(spend, 0) * (c - 1)) AS BIGINT) AS repeated_spend
FROM (SELECT spend, count(*) AS c FROM fb_ads_daily GROUP BY ALL_COLUMNS_FB)
UNION ALL
SELECT 'Google', CAST(sum(c) AS BIGINT), count(*), CAST(sum(c - 1) AS BIGINT),
       CAST(sum(coalesce(spend, 0) * (c - 1)) AS BIGINT)
FROM (SELECT spend, count(*) AS c FROM google_ads_daily GROUP BY ALL_COLUMNS_GOOGLE)
""".replace(
    "ALL_COLUMNS_FB", "ad_date, campaign_id, adset_id, url_parameters, spend, impressions, reach, clicks, leads, value"
).replace(
    "ALL_COLUMNS_GOOGLE", "ad_date, campaign_name, adset_name, url_parameters, spend, impressions, reach, clicks, leads, value"
)

ADS_UNMATCHED_DIMENSIONS_SQL = """
SELECT campaign_id, count(*) AS fact_rows, CAST(sum(spend) AS BIGINT) AS spend,
       min(ad_date) AS first_date, max(ad_date) AS last_date
FROM fb_ads_daily f
WHERE NOT EXISTS (SELECT 1 FROM fb_campaign c WHERE c.campaign_id = f.campaign_id)
GROUP BY campaign_id
"""

ADS_UTM_EXTRACT_SQL = f"""
SELECT url_parameters, {_SQL_LABEL} AS utm_campaign
FROM (SELECT url_parameters FROM fb_ads_daily UNION SELECT url_parameters FROM google_ads_daily)
WHERE url_parameters IS NOT NULL
"""
