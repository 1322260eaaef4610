from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import ads
from tests.compare import assert_matches_sql

CASES = [
    (ads.ads_unified_daily_facts, ads.ADS_UNIFIED_DAILY_FACTS_SQL),
    (ads.ads_daily_totals, ads.ADS_DAILY_TOTALS_SQL),
    (ads.ads_campaign_romi, ads.ADS_CAMPAIGN_ROMI_SQL),
    (ads.ads_daily_utm_kpis, ads.ADS_DAILY_UTM_KPIS_SQL),
    (ads.ads_monthly_source_kpis, ads.ADS_MONTHLY_SOURCE_KPIS_SQL),
    (ads.ads_campaign_kpis, ads.ADS_CAMPAIGN_KPIS_SQL),
    (ads.ads_adset_word_kpis, ads.ADS_ADSET_WORD_KPIS_SQL),
    (ads.ads_repeated_fact_rows, ads.ADS_REPEATED_FACT_ROWS_SQL),
    (ads.ads_unmatched_dimensions, ads.ADS_UNMATCHED_DIMENSIONS_SQL),
    (ads.ads_utm_extract, ads.ADS_UTM_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_matches_sql(job(spark, tables), sql, tables)


def _facts(spark, rows):
    schema = ("ad_date date, source string, url_parameters string, spend bigint, impressions bigint, "
              "reach bigint, clicks bigint, leads bigint, value bigint")
    return spark.createDataFrame(rows, schema)


def test_trend_compares_with_previous_observed_month_on_rounded_kpis(spark):
    d = dt.date
    rows = [
        # made-up ad rows for one label, with a gap in March
        (d(2023, 1, 5), "Google", "utm_campaign=Big+Sale", 100, 1000, 0, 10, 0, 50),
        (d(2023, 2, 5), "Facebook", "utm_campaign=big+sale", 200, 1000, 0, 20, 0, 100),
        (d(2023, 4, 5), "Google", "x=1&utm_campaign=big+sale", 300, 1000, 0, 20, 0, 0),
        (d(2023, 1, 7), "Google", "utm_campaign=%D0%B7%D0%B8%D0%BC%D0%B0", 10, 0, 0, 0, 0, 0),
    ]
    out = {(r.ad_month, r.utm_campaign): r for r in ads.monthly_kpi_trend(_facts(spark, rows)).collect()}
    jan = out[(d(2023, 1, 1), "big sale")]
    feb = out[(d(2023, 2, 1), "big sale")]
    apr = out[(d(2023, 4, 1), "big sale")]
    assert jan.ctr == Decimal("1.00") and jan.ctr__diff is None
    assert feb.ctr == Decimal("2.00") and feb.ctr__diff == Decimal("100.00")
    assert apr.romi == Decimal("-100") and apr.romi__diff == Decimal("100.00")  # -50 -> -100
    winter = out[(d(2023, 1, 1), "zyma")]
    assert winter.ctr is None and winter.cpm is None and winter.romi == Decimal("-100")
    prev = {(r.ad_month, r.utm_campaign): r for r in ads.previous_month_ctr(_facts(spark, rows)).collect()}
    assert prev[(d(2023, 2, 1), "big sale")].previous_ctr == Decimal("1.00")
    assert prev[(d(2023, 4, 1), "big sale")].previous_ctr is None


def test_rounding_is_half_away_from_zero(spark):
    from kpiforge.functions.ratios import rounded_ratio

    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 2), (-5, 2), (1, 0), (None, 3), (2, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("2.50"), Decimal("-2.50"), None, None, Decimal("0.67")]
    got0 = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 0)).collect()]
    assert got0 == [Decimal("0"), Decimal("0"), Decimal("3"), Decimal("-3"), None, None, Decimal("1")]


def test_label_decode_and_romanize(spark, data_root):
    tables = f"{data_root}/odd"
    decoded = ads.ads_utm_label_decode(spark, tables)
    assert decoded.count() == decoded.select("raw_label").distinct().count()
    rom = ads.ads_utm_label_romanize(spark, tables).collect()
    assert len(rom) == len({r.decoded for r in rom})
    df = spark.createDataFrame([("%d0%b7%d0%b8%d0%bc%d0%b0",), ("big+sale",), ("100%25off",), ("50%",), ("%ff%fe",)], "raw_label string")
    from kpiforge.functions.text import decode_label

    dec, bad = decode_label(F.col("raw_label"))
    got = [(r[0], r[1]) for r in df.select(dec, bad).collect()]
    assert got == [("зима", False), ("big sale", False), ("100%off", False), ("50%", True), ("%ff%fe", True)]


def test_union_is_by_name_and_conserves_measures(spark, sf001):
    fb, names, google = ads._channels(spark, sf001)
    facts = ads.unified_daily_facts(fb, names, google)
    assert facts.count() == fb.count() + google.count()
    by_source = {r.source: r.s for r in facts.groupBy("source").agg(F.sum("impressions").alias("s")).collect()}
    assert by_source["Facebook"] == fb.agg(F.sum("impressions")).first()[0]
    assert by_source["Google"] == google.agg(F.sum("impressions")).first()[0]


def test_rounding_survives_64_bit_overflow(spark):
    from decimal import ROUND_HALF_UP

    from kpiforge.functions.ratios import rounded_ratio

    big = 9223372036854775807
    pairs = [(big, 1), (-big, 3), (big, -7), (123456789012345678, 10), (-5, 2)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n").cast("decimal(38,0)") * 100, F.col("d"), 2)).collect()]
    want = [(Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want
