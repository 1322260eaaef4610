from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from kpiforge.plans import revenue
from kpiforge.plans.ads import daily_totals, raw_facts
from kpiforge.sources.tables import SCHEMAS
from kpiforge.streaming import upserts

T = dt.datetime


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ab_events"])


# made-up exposures; the third file holds a row two days late and repeats
FILES = [
    [(1, T(2023, 7, 1, 10), "a", 1), (2, T(2023, 7, 1, 11), "b", 0), (3, T(2023, 7, 2, 9), "a", None)],
    [(4, T(2023, 7, 3, 8), "b", 1), (5, T(2023, 7, 4, 8), None, 1), (6, T(2023, 7, 4, 9), "a", 0)],
    [(7, T(2023, 7, 2, 23), "b", 1), (7, T(2023, 7, 2, 23), "b", 1), (8, T(2023, 7, 5, 1), "A", 1)],
]


def _write(spark, rows, folder):
    _events(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _ads(spark):
    d = dt.date
    # made-up ad rows; batch 2 restates day 1 and pushes one group below zero spend
    fb = spark.createDataFrame(
        [(d(2023, 1, 1), 1, 7, "utm_campaign=x", 10, 100, 0, 1, 0, 20, 0),
         (d(2023, 1, 2), 2, 7, None, None, None, None, None, None, None, 0),
         (d(2023, 1, 1), 1, 7, "utm_campaign=x", 5, 10, 0, 1, 0, None, 1),
         (d(2023, 1, 3), 9, None, None, 4, 1, 0, 0, 0, 2, 2),
         (d(2023, 1, 3), 9, None, None, -4, 1, 0, 0, 0, 2, 2)],
        "ad_date date, campaign_id bigint, adset_id bigint, url_parameters string, spend bigint, impressions bigint, "
        "reach bigint, clicks bigint, leads bigint, value bigint, batch int",
    )
    google = spark.createDataFrame(
        [(d(2023, 1, 1), "Brand ", None, None, 3, 3, 0, 0, 0, 3, 0), (d(2023, 1, 1), "Brand ", None, None, 3, 3, 0, 0, 0, 3, 2)],
        "ad_date date, campaign_name string, adset_name string, url_parameters string, spend bigint, impressions bigint, "
        "reach bigint, clicks bigint, leads bigint, value bigint, batch int",
    )
    names = spark.createDataFrame([(1, "one"), (2, None)], "campaign_id bigint, campaign_name string")
    return fb, google, names


def test_daily_totals_merge_equals_full_recomputation_and_is_idempotent(spark):
    fb, google, names = _ads(spark)
    table = upserts.daily_totals_table(tempfile.mkdtemp(prefix="upsert-test-"))
    for b in range(3):
        assert upserts.merge_ad_batch(spark, table, fb.where(F.col("batch") == b).drop("batch"),
                                      google.where(F.col("batch") == b).drop("batch"), names, b)
    assert not upserts.merge_ad_batch(spark, table, fb.drop("batch"), google.drop("batch"), names, 1)
    got = sorted(upserts.current_daily_totals(spark, table).collect())
    want = sorted(daily_totals(raw_facts(fb.drop("batch"), names, google.drop("batch"))).collect())
    assert got == want
    applied = spark.read.parquet(f"{table.path}/applied")
    assert sorted(r.batch_id for r in applied.collect()) == [0, 1, 2]


def test_monthly_revenue_merge_handles_late_payments(spark):
    d = dt.date
    # made-up payments; the last batch brings a late payment for January
    pays = spark.createDataFrame(
        [(1, "g", d(2023, 1, 5), Decimal("1.50"), 0), (1, None, d(2023, 2, 5), Decimal("2.00"), 0),
         (1, "g", d(2023, 1, 5), Decimal("1.50"), 1), (2, "g", d(2023, 3, 1), Decimal("-1.00"), 1),
         (1, "g", d(2023, 1, 30), Decimal("4.00"), 2)],
        "user_id bigint, game_name string, payment_date date, revenue_amount_usd decimal(18,2), batch int",
    )
    table = upserts.monthly_revenue_table(tempfile.mkdtemp(prefix="upsert-test-"))
    for b in range(3):
        upserts.merge_payment_batch(spark, table, pays.where(F.col("batch") == b).drop("batch"), b)
    got = {(r.payment_month, r.user_id, r.game_name): (r.total_revenue, r.payment_count)
           for r in upserts.current_monthly_revenue(spark, table).collect()}
    assert got[(d(2023, 1, 1), 1, "g")] == (Decimal("7.00"), 3)
    assert got[(d(2023, 2, 1), 1, None)] == (Decimal("2.00"), 1)
    full = revenue.monthly_revenue(pays.drop("batch")).collect()
    assert {(r.payment_month, r.user_id, r.game_name): r.total_revenue for r in full} == {k: v[0] for k, v in got.items()}


def test_merges_keep_rows_without_a_date(spark):
    # made-up payments
    pays = spark.createDataFrame([(1, "g", None, Decimal("1.50")), (1, "g", dt.date(2023, 1, 5), Decimal("2.00"))],
                                 "user_id bigint, game_name string, payment_date date, revenue_amount_usd decimal(18,2)")
    table = upserts.monthly_revenue_table(tempfile.mkdtemp(prefix="upsert-test-"))
    upserts.merge_payment_batch(spark, table, pays, 0)
    upserts.merge_payment_batch(spark, table, pays, 1)
    got = {r.payment_month: (r.total_revenue, r.payment_count) for r in upserts.current_monthly_revenue(spark, table).collect()}
    assert got == {None: (Decimal("3.00"), 2), dt.date(2023, 1, 1): (Decimal("4.00"), 2)}


def test_merged_tables_keep_their_declared_types(spark):
    d = dt.date
    pays = spark.createDataFrame([(1, "g", d(2023, 1, 5), Decimal("1.50"))],
                                 "user_id bigint, game_name string, payment_date date, revenue_amount_usd decimal(18,2)")
    table = upserts.monthly_revenue_table(tempfile.mkdtemp(prefix="upsert-test-"))
    upserts.merge_payment_batch(spark, table, pays, 0)
    upserts.merge_payment_batch(spark, table, pays, 1)
    types = dict((f.name, f.dataType.simpleString()) for f in upserts.current_monthly_revenue(spark, table).schema.fields)
    assert types == {"payment_month": "date", "user_id": "bigint", "game_name": "string",
                     "total_revenue": "decimal(28,2)", "payment_count": "bigint"}


def test_a_merge_moves_the_kept_rows_once(spark, tmp_path):
    # Made-up sums; without broadcasts by size, as with large tables.
    table = upserts.KeyedSums(str(tmp_path), ["day", "name"], {"total": F.col("v")}, month="day")
    batch = spark.range(20).selectExpr("date'2023-01-01' + cast(id * 5 as int) as day", "'n' as name", "id as v")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table.merge(spark, batch, 0)
        table.merge(spark, batch, 1)
        plan = table._merged(table._current(spark), batch, [202301])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
    kept = plan[: plan.index("Union")]
    assert kept.count("Exchange hashpartitioning") == 1
    assert {r.day: r.total for r in table.state(spark).collect()} == {r.day: 2 * r.v for r in batch.collect()}
