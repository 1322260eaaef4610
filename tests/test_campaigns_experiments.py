from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from kpiforge.plans import applications, campaigns
from tests.compare import assert_matches_sql


def _numpy_histogram(values):
    counts, edges = np.histogram(np.asarray(values), bins="auto")
    return list(counts), list(edges)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_histogram_matches_numpy(spark, data_root, which):
    tables = f"{data_root}/{which}"
    days = campaigns._year_days(spark, tables)
    values = [r[0] for r in days.select("romi").collect() if r[0] is not None]
    got = campaigns.campaign_romi_histogram(spark, tables).orderBy("bin").collect()
    counts, edges = _numpy_histogram(values)
    assert [r["count"] for r in got] == counts
    assert [r.lower for r in got] == pytest.approx(edges[:-1])
    assert sum(r["count"] for r in got) == len(values)


def test_scores_lie_in_range_and_weekly_text(spark, sf001):
    scored = applications.application_scores(spark, sf001)
    bounds = scored.agg(F.min("final_score"), F.max("final_score")).first()
    assert bounds[0] >= 1 and bounds[1] <= 100
    assert scored.count() == scored.select("applicant_id").distinct().count()
    weekly = applications.application_weekly_score(spark, sf001).collect()
    assert all(len(r.mean_score.split(".")[1]) == 2 for r in weekly)


def test_scoring_rules_on_made_up_rows(spark):
    # made-up applications; the second row of applicant 1 replaces the first
    apps = spark.createDataFrame(
        [(1, 1, "2023-01-02 10:00:00", 100.0, 40, "Married", "Київ чи область", "IT", 8.0, None),
         (2, 1, "2023-01-07 10:00:00", 100.0, 40, "Married", "Київ чи область", "IT", 8.0, None),
         (3, 2, "junk", 50.0, None, None, None, None, None, None),
         (4, 3, "13.02.2022 10:00", None, 20, None, None, None, 5.0, None),
         (5, 4, "01.02.2022 10:00", 10.0, 20, "single", "Lviv", None, 5.0, "Вища")],
        "row_id bigint, applicant_id bigint, applied_at string, amount double, age int, marital_status string, "
        "location string, industry string, external_rating double, education_level string",
    )
    inds = spark.createDataFrame([("IT", 20), (None, 5)], "industry string, score int")
    got = {r.applicant_id: r for r in applications.score_applications(apps, inds).collect()}
    assert set(got) == {1, 4}
    assert got[1].row_id == 2 and got[1].final_score == 90 and got[1].year_week == "2023-01"
    assert got[4].industry_score == 5 and got[4].final_score == 5 and got[4].year_week == "2021-52"


def test_cohort_ltv_matches_sql(spark, data_root):
    from kpiforge.plans import revenue

    for which in ("sf0.01", "odd"):
        tables = f"{data_root}/{which}"
        assert_matches_sql(revenue.revenue_cohort_ltv(spark, tables), revenue.REVENUE_COHORT_LTV_SQL, tables)
