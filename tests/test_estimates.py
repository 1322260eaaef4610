"""Bootstrap intervals, stored quantile summaries, rolling means and churn risk against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kpiforge.operators.resampling import ratio_intervals
from kpiforge.plans import ads, campaigns, retention
from kpiforge.sources.tables import read_table


def _resampled(spend, value, rng, draws=4000):
    rows = rng.integers(len(spend), size=(draws, len(spend)))
    s, v = spend[rows].sum(1), value[rows].sum(1)
    return np.quantile(s / len(spend), [0.025, 0.975]), np.quantile(100 * (v - s) / s, [0.025, 0.975])


def test_intervals_agree_with_resampled_rows(spark):
    rng = np.random.default_rng(1)
    n = [300, 3000, 20_000]
    frame = pd.DataFrame({
        "g": np.repeat(["a", "b", None], n), "id": np.arange(sum(n)),
        "spend": np.where(rng.random(sum(n)) < 0.3, 0, rng.lognormal(3, 1, sum(n)).round()), "value": rng.lognormal(3, 1.2, sum(n)).round()})
    measures = {"mean": (F.col("spend"), F.lit(1)), "romi": (100 * (F.col("value") - F.col("spend")), F.col("spend")), "none": (F.lit(1), F.lit(0))}
    table = spark.createDataFrame(frame)
    got = {r.g: r for r in ratio_intervals(table, ["g"], ["id"], measures).collect()}
    off = []
    for g, group in frame.groupby("g", dropna=False):
        r, spend, value = got[g if isinstance(g, str) else None], group.spend.to_numpy(), group.value.to_numpy()
        assert r.n == len(group) and r.none is r.none_lower is r.none_upper is None
        assert r["mean"] == pytest.approx(spend.mean()) and r.romi == pytest.approx(100 * (value.sum() - spend.sum()) / spend.sum())
        for bounds, name in zip(_resampled(spend, value, rng, 2000), ("mean", "romi")):
            off += [abs(r[f"{name}_{end}"] - b) / (bounds[1] - bounds[0]) for end, b in zip(("lower", "upper"), bounds)]
    assert max(off) < 0.15 and np.mean(off) < 0.05
    again = ratio_intervals(table.orderBy("value").repartition(5), ["g"], ["id"], measures)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got.values()), key=str)


def test_monthly_intervals_count_every_row(spark, odd):
    rows = ads.ads_monthly_bootstrap_interval(spark, odd).collect()
    for source, table in (("Facebook", "fb_ads_daily"), ("Google", "google_ads_daily")):
        mine = [r for r in rows if r.source == source]
        facts = read_table(spark, odd, table)
        assert sum(r.n for r in mine) == facts.count()
        assert sum(r.n * r.mean_spend for r in mine) == pytest.approx(facts.agg(F.sum("spend")).first()[0])
        assert all(r.mean_spend_lower <= r.mean_spend_upper for r in mine)


def test_span_quartiles_lie_near_the_exact_rank(spark, sf001):
    by_month = defaultdict(list)
    for r in campaigns.spending_days(read_table(spark, sf001, "campaign_daily"), year=None).where("romi is not null and date is not null").collect():
        by_month[r.date.replace(day=1)].append(r.romi)
    rows = campaigns.campaign_romi_span_quartiles(spark, sf001).collect()
    assert {(r.first_month, r.last_month) for r in rows} == {(a, b) for a in by_month for b in by_month if a <= b}
    for r in rows:
        values = np.sort(np.concatenate([v for m, v in by_month.items() if r.first_month <= m <= r.last_month]))
        assert r.n == len(values)
        for p, q in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3)):
            low, high = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            assert high >= low
            assert max(low - math.ceil(p * r.n), math.ceil(p * r.n) - high, 0) <= max(1, 0.01 * r.n)


def test_churn_risk_ranks_users_and_ignores_the_future(spark, sf001):
    payments = read_table(spark, sf001, "game_payments")
    rows = retention.churn_risk(payments).toPandas()
    left, stayed = (rows.churn_probability[rows.churned == c].to_numpy() for c in (True, False))
    right = (left[:, None] > stayed).mean() + (left[:, None] == stayed).mean() / 2
    assert right >= 0.7 and abs(rows.churn_probability.mean() - rows.churned.mean()) < 0.1
    changed = retention.churn_risk(payments.where("payment_date < '2023-11-01' or user_id % 2 = 0")).toPandas()
    both = rows.merge(changed, on="user_id")
    assert len(both) == len(rows) and np.allclose(both.churn_probability_x, both.churn_probability_y, atol=1e-9)
    assert changed.churned.sum() > rows.churned.sum()


def test_churn_risk_without_history(spark):
    rows = [(1, "g", dt.date(2023, 10, 5), Decimal(3)), (2, "g", dt.date(2023, 10, 9), None), (1, "g", dt.date(2023, 11, 5), Decimal(3))]  # made-up payments
    payments = spark.createDataFrame(rows, "user_id long, game_name string, payment_date date, revenue_amount_usd decimal(18,2)")
    assert {tuple(r) for r in retention.churn_risk(payments).collect()} == {(1, 0.5, False), (2, 0.5, True)}
    assert retention.churn_risk(payments, dt.date(2023, 12, 1)).count() == 0


def test_churn_risk_in_a_session_that_observes(spark):
    # Made-up payments: even users pay in every month, odd ones once.
    rows = [(u, "g", dt.date(2023, m, 5), Decimal(3)) for u in range(40) for m in range(6, 12) if u % 2 == 0 or m == 6 + u % 5]
    payments = spark.createDataFrame(rows, "user_id long, game_name string, payment_date date, revenue_amount_usd decimal(18,2)")
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    risks = {r.user_id: r.churn_probability for r in retention.churn_risk(payments).collect()}
    assert set(risks) == {*range(0, 40, 2), 9, 19, 29, 39}
    assert max(p for u, p in risks.items() if u % 2 == 0) < 0.5 < min(p for u, p in risks.items() if u % 2)


def test_forecast_finds_the_best_users_and_ignores_the_future(spark, sf001):
    payments = read_table(spark, sf001, "game_payments")
    rows = retention.revenue_forecast(payments).toPandas().astype({"actual_revenue": float})
    best = rows.nlargest(len(rows) // 5, "expected_revenue")
    assert best.actual_revenue.sum() >= 0.5 * rows.actual_revenue.sum()
    assert rows.expected_revenue.mean() == pytest.approx(rows.actual_revenue.mean(), rel=0.3)
    plain = payments.toPandas()
    day = pd.to_datetime(plain.payment_date)
    assert set(rows.user_id) == set(plain.user_id[day < "2023-09-01"])
    spent = plain[(day >= "2023-09-01") & (day < "2023-12-01")].groupby("user_id").revenue_amount_usd.sum().astype(float)
    assert np.allclose(rows.actual_revenue, rows.user_id.map(spent).fillna(0))
    changed = retention.revenue_forecast(payments.where("payment_date < '2023-09-01'")).toPandas()
    both = rows.merge(changed, on="user_id")
    assert len(both) == len(rows) and np.allclose(both.expected_revenue_x, both.expected_revenue_y, atol=1e-9)
    assert not changed.actual_revenue.astype(float).any()


def test_snapshots_sum_what_was_known(spark):
    # Made-up payments of one user, one of them late, one without an amount and one without a date.
    rows = [(1, dt.date(2023, 1, 9), 10), (1, dt.date(2023, 3, 2), 4), (1, dt.date(2023, 3, 30), None), (1, dt.date(2023, 4, 1), -1),
            (1, dt.date(2023, 7, 1), 50), (1, None, 9), (2, dt.date(2023, 4, 2), 5)]
    payments = spark.createDataFrame(rows, "user_id long, payment_date date, revenue_amount_usd long").select(
        "user_id", "payment_date", F.col("revenue_amount_usd").cast("decimal(18,2)"))
    (got,) = retention.snapshots(payments, [dt.date(2023, 3, 1)]).collect()
    assert (got.user_id, got.quiet, got.months_known, got.months_paid, got.spent_last, got.spent_recently, got.label) == (1, 0, 3, 2, 4, 10, -1)


def test_forecast_without_history(spark):
    rows = [(1, dt.date(2023, 8, 5), 3), (None, dt.date(2023, 7, 9), 4), (None, dt.date(2023, 9, 9), 2), (2, dt.date(2023, 9, 9), 2)]  # made-up payments
    payments = spark.createDataFrame(rows, "user_id long, payment_date date, revenue_amount_usd long").select(
        "user_id", "payment_date", F.col("revenue_amount_usd").cast("decimal(18,2)"))
    assert {tuple(r) for r in retention.revenue_forecast(payments).collect()} == {(1, 9.0, Decimal(0)), (None, 6.0, Decimal(2))}
    assert retention.revenue_forecast(payments.where("false")).count() == 0
