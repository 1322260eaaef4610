"""Edge cases of merges, streams, statistics and reports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from kpiforge.plans import ads, revenue
from kpiforge.sources.tables import SCHEMAS
from kpiforge.streaming import ab_stream, upserts

PAYMENTS = "user_id bigint, game_name string, payment_date date, revenue_amount_usd decimal(18,2)"
D = dt.date


def _payments(spark, *rows):
    return spark.createDataFrame([(u, "g", day, Decimal(x)) for u, day, x in rows], PAYMENTS)


def _revenue(spark, table):
    return {(str(r.payment_month), r.user_id): float(r.total_revenue) for r in upserts.current_monthly_revenue(spark, table).collect()}


def test_merges_take_empty_batches(spark):
    table = upserts.monthly_revenue_table(tempfile.mkdtemp(prefix="merge-test-"))
    batches = [[], [(1, D(2023, 1, 5), "1.50")], [], [(1, D(2023, 1, 9), "2.00")]]
    for i, rows in enumerate(batches):
        assert upserts.merge_payment_batch(spark, table, _payments(spark, *rows), i)
    assert _revenue(spark, table) == {("2023-01-01", 1): 3.5}


def test_merge_can_be_repeated_after_a_stop(spark):
    folder = tempfile.mkdtemp(prefix="merge-test-")
    table = upserts.monthly_revenue_table(f"{folder}/whole")
    first, second = _payments(spark, (1, D(2023, 1, 5), "1.50")), _payments(spark, (1, D(2023, 1, 6), "2.00"))
    upserts.merge_payment_batch(spark, table, first, 0)
    upserts.merge_payment_batch(spark, table, second, 1)
    # Everything but the record that batch 1 is complete: what a run stopped after its state write leaves.
    stopped = upserts.monthly_revenue_table(f"{folder}/stopped")
    shutil.copytree(table.path, stopped.path, ignore=lambda d, names: [n for n in names if d.endswith("applied") and n == "batch_id=1"])
    assert _revenue(spark, stopped) == {("2023-01-01", 1): 1.5}
    assert upserts.merge_payment_batch(spark, stopped, second, 1)
    assert _revenue(spark, stopped) == {("2023-01-01", 1): 3.5}


def test_stream_result_does_not_depend_on_files_per_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = [(i, dt.datetime(2023, 7, 1 + i % 3), "ab"[i % 2], i % 5 == 0) for i in range(60)]
    events = spark.createDataFrame([(u, t, g, int(c)) for u, t, g, c in rows], SCHEMAS["ab_events"])
    events.repartition(6).write.parquet(f"{root}/source")
    results = []
    for files in (1, 4, 1000):
        ab_stream.run_daily_conversion_stream(spark, f"{root}/source", f"{root}/s{files}", f"{root}/t{files}", files)
        results.append(sorted(ab_stream.current_daily_conversion(spark, f"{root}/t{files}").collect()))
    assert results[0] == results[1] == results[2] and len(results[0]) == 6


def test_cohort_curve_has_every_month(spark):
    rows = _payments(spark, (1, D(2023, 1, 5), "2.00"), (2, D(2023, 1, 7), "2.00"), (1, D(2023, 4, 5), "4.00"))
    got = [(r.months_since, float(r.cumulative_revenue), r.ltv) for r in revenue.cohort_ltv(rows).orderBy("months_since").collect()]
    assert got == [(0, 4.0, 2.0), (1, 4.0, 2.0), (2, 4.0, 2.0), (3, 8.0, 4.0)]


def test_label_map_counts_every_row_once(spark, data_root):
    got = ads.ads_campaign_label_map(spark, f"{data_root}/odd")
    rows = {r.source: r.n for r in got.groupBy("source").agg(F.sum("fact_rows").alias("n")).collect()}
    tables = {"Facebook": "fb_ads_daily", "Google": "google_ads_daily"}
    assert rows == {s: spark.read.parquet(f"{data_root}/odd/{t}.parquet").count() for s, t in tables.items()}
    assert got.count() == got.select("source", "campaign_name", "utm_campaign").distinct().count()
