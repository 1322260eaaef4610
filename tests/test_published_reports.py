"""Published facts, name spellings, churn with returns and the language ranking against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest

from kpiforge.plans import ads, revenue
from kpiforge.sources.sinks import publish
from kpiforge.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_campaign_name_spellings(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows, spend = Counter(), Counter()
    for r in ads.ads_unified_daily_facts(spark, tables).select("campaign_name", "spend").toLocalIterator():
        if r[0] is not None:
            rows[r[0]] += 1
            spend[r[0]] += r[1]
    groups = defaultdict(list)
    for name in rows:
        groups[re.sub(" +", " ", name.lower().strip(" "))].append(name)
    best = {n: min(names, key=lambda x: (-rows[x], x)) for names in groups.values() for n in names}
    got = {tuple(r) for r in ads.ads_campaign_name_spellings(spark, tables).collect()}
    assert got == {(n, best[n], rows[n], spend[n]) for n in rows}


def test_publishing_again_replaces_the_copy(spark, odd, tmp_path):
    target = str(tmp_path / "facts")
    first = sorted(map(tuple, ads.ads_facts_publish(spark, odd, target).collect()), key=str)
    again = sorted(map(tuple, ads.ads_facts_publish(spark, odd, target).collect()), key=str)
    facts = ads.ads_unified_daily_facts(spark, odd)
    assert first == again
    assert sum(r[2] for r in first) == facts.count() == spark.read.parquet(target).count()
    assert duckdb.sql(f"SELECT count(*) FROM read_parquet('{target}/*/*.parquet', hive_partitioning=true)").fetchall()[0][0] == facts.count()


def test_published_table_has_only_the_current_months(spark, tmp_path):
    target = str(tmp_path / "table")
    months = [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1), None]
    for turn, present in enumerate([months, months[1:3], [], months[:1], [None], months]):
        rows = [(turn * 10 + i, f"ü{i}", month) for i, month in enumerate(present * 2)]
        published = publish(spark.createDataFrame(rows, "id long, name string, month date"), target, "month")
        assert sorted(map(tuple, published.collect())) == rows
        assert {r.id for r in spark.read.parquet(target).collect()} == {r[0] for r in rows}


def _months(first, last):
    while first <= last:
        yield first
        first = (first + dt.timedelta(days=32)).replace(day=1)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_churn_and_return(spark, folder, request):
    tables = request.getfixturevalue(folder)
    paid = defaultdict(lambda: defaultdict(Decimal))
    for r in read_table(spark, tables, "game_payments").toLocalIterator():
        if r.user_id is not None and r.payment_date is not None:
            paid[r.payment_date.replace(day=1)][r.user_id] += r.revenue_amount_usd or 0
    expected, seen, before = [], set(), {}
    for month in _months(min(paid), max(paid)):
        now = paid.get(month, {})
        gone, back = before.keys() - now.keys(), (now.keys() & seen) - before.keys()
        rate = 100 * len(gone) / len(before) if before else None
        expected.append((month, len(now), len(before), len(now.keys() - seen), len(back), len(gone),
                         sum(before[u] for u in gone), sum(now[u] for u in back), rate))
        seen |= now.keys()
        before = now
    got = sorted(map(tuple, revenue.revenue_churn_and_return(spark, tables).collect()))
    assert [r[:8] for r in got] == [r[:8] for r in expected]
    assert [r[8] for r in got] == pytest.approx([r[8] for r in expected])


def test_churn_with_a_month_nobody_pays_in(spark):
    rows = [(1, dt.date(2023, m, 5), Decimal(m)) for m in (1, 2, 4)]  # made-up payments
    payments = spark.createDataFrame(rows, "user_id long, payment_date date, revenue_amount_usd decimal(18,2)")
    got = sorted(map(tuple, revenue.churn_and_return(payments).collect()))
    assert [r[1:6] for r in got] == [(1, 0, 1, 0, 0), (1, 1, 0, 0, 0), (0, 1, 0, 0, 1), (1, 0, 0, 1, 0)]
    assert revenue.churn_and_return(payments.limit(0)).count() == 0
