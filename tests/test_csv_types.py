"""Column types of CSV exports against plain Python over all values."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from kpiforge.sources.csv_types import MISSING, column_types
from kpiforge.sources.tables import read_table


def _is_date(text):
    try:
        return re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A) is not None and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def _is_time(text):
    return re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?", text, re.A) is not None


FITS = {
    "boolean": lambda v: v.lower() in ("true", "false"),
    "bigint": lambda v: re.fullmatch(r"[+-]?\d+", v, re.A) and -(2**63) <= int(v) < 2**63,
    "double": lambda v: re.fullmatch(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)", v, re.A),
    "date": _is_date,
    "timestamp": lambda v: _is_date(v[:10]) and v[10:11] in (" ", "T") and _is_time(v[11:]),
}


def _plain(values):
    present = [v for v in values if v is not None and v not in MISSING]
    kind = next((k for k, fits in FITS.items() if present and all(fits(v) for v in present)), "string")
    return kind, len(present), len(values) - len(present)


def test_types_of_single_columns(spark):
    columns = [  # made-up exports, some with one value that decides
        ["3", "4.5", "NA"], ["3", "4.5", "n/a"], ["1", "-9223372036854775808", "+7"], ["1", "9223372036854775808"], ["true", "FALSE", ""],
        ["true", "1"], ["2023-02-28", "NaN"], ["2023-02-29"], ["2023-02-28", "2023-02-28 10:00:00"], ["2023-02-28T23:59:59.123456", "2023-02-28 00:00:00"],
        ["2023-02-28 24:00:00"], ["NA", "NA.0", None, ""], [" 1"], ["1\n"], ["1e5", ".5", "-Infinity"], ["."], ["٣"], ["0" * 40 + "5"], ["2023-1-02"], ["1d"],
    ]
    length = max(map(len, columns))
    rows = list(zip(*[[*c, *[None] * (length - len(c))] for c in columns]))
    names = [f"c.{i}" for i in range(len(columns))]
    got = column_types(spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(i, n, *_plain([*c, *[None] * (length - len(c))])) for i, (n, c) in enumerate(zip(names, columns), 1)]


def test_a_table_without_rows(spark):
    got = column_types(spark.createDataFrame([], "a string, b string")).collect()
    assert {tuple(r) for r in got} == {(1, "a", "string", 0, 0), (2, "b", "string", 0, 0)}
