from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kpiforge.functions.dates import APPLICATION_TIME_FORMATS, calendar_columns, parse_timestamp
from kpiforge.functions.formatting import fixed_decimals, grouped_whole_number, round_half_even
from kpiforge.functions.text import distinct_code_points, romanize_ukrainian, utm_campaign_label
from kpiforge.operators.ordering import with_positions


def test_distinct_code_points_laws(spark):
    texts = ["", None, "aAa", "😀😀x", "a\n\tb ", "éé", "абв" * 3]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(distinct_code_points(F.col("t"))).collect()]
    assert got == [0, None, 2, 2, 5, 3, 3]
    doubled = df.select(distinct_code_points(F.concat(F.col("t"), F.col("t")))).collect()
    assert [r[0] for r in doubled] == got


def test_utm_label_rules(spark):
    cases = {
        "utm_campaign=&utm_campaign=Brand": "brand",
        "UTM_CAMPAIGN=x": None,
        "a=1&utm_campaign=NaN&b=2": None,
        "xutm_campaign=Sale%20A &y": "sale%20a ",
        "utm_campaign=%D0%96": "%d0%96",
        "utm_source=x": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r[0]: r[1] for r in df.select("u", utm_campaign_label(F.col("u"))).collect()}
    assert got == cases


def test_romanize_examples(spark):
    df = spark.createDataFrame([("зима",), ("Жара",), ("їжак",), ("Щастя ok",), ("ёлка",)], "t string")
    got = [r[0] for r in df.select(romanize_ukrainian(F.col("t"))).collect()]
    assert got == ["zyma", "Zhara", "izhak", "Shchastia ok", "ёlka"]


def test_mixed_time_formats(spark):
    texts = ["2022-03-04 05:06:07", "01.02.2022 10:00", "13.02.2022 10:00", "31.02.2022 10:00", " 01.02.2022 10:00", "junk", None,
             "01.02.2022 10:00\n", "1.2.2022 24:00", "12.31.2022 23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"), APPLICATION_TIME_FORMATS)).collect()]
    assert got == [dt.datetime(2022, 3, 4, 5, 6, 7), dt.datetime(2022, 1, 2, 10), dt.datetime(2022, 2, 13, 10), None, None, None, None,
                   None, None, dt.datetime(2022, 12, 31, 23, 59)]


def test_calendar_columns_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 4),)], "d date")
    cols = calendar_columns(F.col("d"))
    rows = df.select(*[c.alias(k) for k, c in cols.items()]).collect()
    assert (rows[0].weekday, rows[0].iso_year, rows[0].iso_week, rows[0].year_week, rows[0].is_weekend) == ("Friday", 2020, 53, "2020-53", False)
    assert (rows[1].month_name, rows[1].year_month, rows[1].year_week) == ("January", "2021 January", "2021-01")


def test_formatting_rounds_like_numpy(spark):
    import numpy as np

    values = [12.125, 2.675, 1234567.5, 0.125, -2.5, 1.005]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = df.select(round_half_even(F.col("x"), 2), fixed_decimals(F.col("x"), 2), grouped_whole_number(F.col("x"))).collect()
    assert [r[0] for r in got[:-1]] == [float(np.round(v, 2)) for v in values]
    assert [r[1] for r in got[:-1]] == [f"{np.round(v, 2):.2f}" for v in values]
    assert [r[2] for r in got[:-1]] == [f"{np.round(v):,.0f}" for v in values]
    assert tuple(got[-1]) == (None, None, None)


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    got = with_positions(df, ["k", "id"], "pos", partitions=7).collect()
    assert sorted(r.pos for r in got) == list(range(1, 5001))
    ordered = sorted(got, key=lambda r: r.pos)
    assert [(r.k, r.id) for r in ordered] == sorted((r.k, r.id) for r in got)


def test_romanization_with_another_mapping(spark):
    rows = [("Щука і жаба",), ("ґ😀x",), ("",), (None,)]
    text = spark.createDataFrame(rows, "t string").coalesce(1)
    letters = {"щ": "šč", "Щ": "Šč", "у": "u", "ж": "ž", "ž": "never", "і": "i", "а": "a", "б": "b", "к": "k", "😀": ""}
    assert [r[0] for r in text.select(romanize_ukrainian(F.col("t"), letters)).collect()] == ["Ščuka i žaba", "ґx", "", None]
    assert text.select(romanize_ukrainian(F.col("t"), {})).first()[0] == rows[0][0]
