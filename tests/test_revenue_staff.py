from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiforge.plans import revenue, staff
from tests.compare import assert_matches_sql

CASES = [
    (revenue.revenue_movements, revenue.REVENUE_MOVEMENTS_SQL),
    (revenue.revenue_monthly_summary, revenue.REVENUE_MONTHLY_SUMMARY_SQL),
    (revenue.revenue_monthly_by_language, revenue.REVENUE_MONTHLY_BY_LANGUAGE_SQL),
    (revenue.revenue_cohort_activity, revenue.REVENUE_COHORT_ACTIVITY_SQL),
    (revenue.payer_profile_reconciliation, revenue.PAYER_PROFILE_RECONCILIATION_SQL),
    (revenue.revenue_user_lifetime, revenue.REVENUE_USER_LIFETIME_SQL),
    (staff.staff_listing_above_salary, staff.STAFF_LISTING_ABOVE_SALARY_SQL),
    (staff.staff_department_count, staff.STAFF_DEPARTMENT_COUNT_SQL),
    (staff.staff_departments_with_staff, staff.STAFF_DEPARTMENTS_WITH_STAFF_SQL),
    (staff.staff_department_headcount_pay, staff.STAFF_DEPARTMENT_HEADCOUNT_PAY_SQL),
    (staff.staff_top_earners, staff.STAFF_TOP_EARNERS_SQL),
    (staff.staff_top_earner, staff.STAFF_TOP_EARNER_SQL),
    (staff.staff_payroll_by_department, staff.STAFF_PAYROLL_BY_DEPARTMENT_SQL),
    (staff.staff_recent_hire_pay, staff.STAFF_RECENT_HIRE_PAY_SQL),
    (staff.staff_top3_departments_by_pay, staff.STAFF_TOP3_DEPARTMENTS_BY_PAY_SQL),
    (staff.staff_second_department_by_pay, staff.STAFF_SECOND_DEPARTMENT_BY_PAY_SQL),
    (staff.staff_unique_it_salaries, staff.STAFF_UNIQUE_IT_SALARIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_matches_sql(job(spark, tables), sql, tables)


def test_movements_balance_per_user(spark, sf001):
    moves = revenue.revenue_movements(spark, sf001)
    net = moves.groupBy("user_id").agg(
        F.sum(F.col("new_mrr") + F.col("expansion_revenue") - F.col("contraction_revenue") - F.col("churned_revenue")).alias("net")
    )
    assert net.where(F.col("net") != 0).count() == 0


def test_movements_on_a_small_history(spark):
    d = dt.date
    # made-up payments: one user, two games in March, a gap in April
    pays = spark.createDataFrame(
        [(1, "g1", d(2023, 3, 2), Decimal("10.00")), (1, None, d(2023, 3, 9), Decimal("4.00")),
         (1, "g1", d(2023, 5, 1), Decimal("7.00")), (1, "g1", d(2023, 5, 1), Decimal("7.00"))],
        "user_id bigint, game_name string, payment_date date, revenue_amount_usd decimal(18,2)",
    )
    rows = revenue.classify_movements(revenue.monthly_revenue(pays)).orderBy("payment_month", F.asc_nulls_first("game_name")).collect()
    assert [(r.game_name, r.total_revenue) for r in rows] == [(None, Decimal("4.00")), ("g1", Decimal("10.00")), ("g1", Decimal("14.00"))]
    assert rows[0].new_mrr == Decimal("4.00") and rows[1].new_mrr == 0
    assert rows[1].expansion_revenue == Decimal("6.00")
    assert rows[1].churn_month == d(2023, 4, 1) and rows[0].churn_month == d(2023, 4, 1)
    assert rows[2].churned_revenue == Decimal("14.00") and rows[2].churn_users == 1


def test_top_earner_prefers_null_salary_then_lowest_id(spark):
    people = spark.createDataFrame(
        [(3, "a", None, 1, None), (2, "b", None, 1, None), (1, "c", 900, 2, None)],
        "employee_id bigint, name string, salary bigint, department_id int, hire_date date",
    )
    depts = spark.createDataFrame([(1, "IT")], "department_id int, department_name string")
    assert staff.top_earner(people, depts).first().employee_id == 2
    assert [r.employee_id for r in staff.top_earners(people, depts).collect()] == [1]
