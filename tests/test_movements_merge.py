"""Movements merged batch by batch equal those of all payments at once."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from kpiforge.plans.revenue import revenue_movements_report
from kpiforge.streaming.movements import MovementsTable

PAYMENTS = "user_id long, game_name string, payment_date date, revenue_amount_usd decimal(18,2)"
USERS = "user_id long, game_name string, language string, has_older_device_model boolean, age int"


def test_merged_batches_equal_one_computation(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.randint(1, 12), rng.choice([None, "a", "A"]), dt.date(2023, rng.randint(1, 9), 3), Decimal(rng.randint(-5, 40)))
            for _ in range(150)]  # made-up payments
    users = spark.createDataFrame([(1, "a", "uk", True, 30), (2, None, None, None, None)], USERS)
    table, start = MovementsTable(str(tmp_path / "movements"), whole_every=2), 0
    for batch_id, end in enumerate([70, 70, 95, 100, 150]):
        batch = spark.createDataFrame(rows[start:end], PAYMENTS)
        assert table.merge(spark, batch, batch_id * 3)
        assert not table.merge(spark, batch, batch_id * 3)
        start = end
        if batch_id in (0, 3, 4):
            expected = revenue_movements_report(spark.createDataFrame(rows[:end], PAYMENTS), users).collect()
            assert sorted(map(str, table.read(spark, users).collect())) == sorted(map(str, expected))
    with pytest.raises(ValueError):
        table.merge(spark, batch, 4)


def test_a_stopped_merge_can_run_again(spark, tmp_path):
    path = str(tmp_path / "movements")
    payments = spark.createDataFrame([(1, "a", dt.date(2023, 1, 5), Decimal(10)), (1, "a", dt.date(2023, 3, 5), Decimal(30))], PAYMENTS)
    late = spark.createDataFrame([(1, "a", dt.date(2023, 2, 5), Decimal(25))], PAYMENTS)
    users, table = spark.createDataFrame([], USERS), MovementsTable(path)
    with pytest.raises(ValueError):
        table.read(spark, users)
    table.merge(spark, payments, 0)
    # Rows of a batch that never was completed, as a stop between the two writes leaves them.
    spark.read.parquet(f"{path}/rows/batch_id=0").write.parquet(f"{path}/rows/batch_id=1")
    assert [r.expansion_revenue for r in table.read(spark, users).orderBy("payment_month").collect()] == [0, 20]
    table.merge(spark, late, 1)
    assert [r.expansion_revenue for r in table.read(spark, users).orderBy("payment_month").collect()] == [0, 15, 5]
