"""Generated cases checked against plain Python versions of the same definitions."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from kpiforge.functions.ratios import rounded_ratio
from kpiforge.functions.text import (
    UKRAINIAN_DIGRAPHS,
    UKRAINIAN_DROPPED,
    UKRAINIAN_LETTERS_FROM,
    UKRAINIAN_LETTERS_TO,
    decode_label,
    distinct_code_points,
    romanize_ukrainian,
    utm_campaign_label,
)

RNG = random.Random(20240117)
PIECES = ["a", "Z", "0", "9", "f", "F", "+", "%", "%2", "%25", "%20", "%d0%b7", "%D0%96", "%ff", "%e2%82", "%ef%bf%bd",
          "з", "Ї", "😀", " ", "&", "=", "nan", "utm_campaign=", "UTM_CAMPAIGN=", "�", "'", "’"]


def _random_text(max_pieces: int = 8) -> str:
    return "".join(RNG.choice(PIECES) for _ in range(RNG.randint(0, max_pieces)))


def _decode(raw: str) -> tuple[str, bool]:
    out = bytearray()
    i = 0
    while i < len(raw):
        ch = raw[i]
        if ch == "+":
            out += b" "
            i += 1
        elif ch == "%":
            pair = raw[i + 1:i + 3]
            if len(pair) == 2 and all(c in "0123456789abcdefABCDEF" for c in pair):
                out.append(int(pair, 16))
                i += 3
            else:
                return raw, True
        else:
            out += ch.encode("utf-8")
            i += 1
    try:
        return out.decode("utf-8"), False
    except UnicodeDecodeError:
        return raw, True


def test_decode_matches_the_byte_level_definition(spark):
    raws = sorted({_random_text() for _ in range(3000)})
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    dec, bad = decode_label(F.col("raw"))
    got = {r[0]: (r[1], r[2]) for r in df.select("raw", dec, bad).collect()}
    for raw in raws:
        assert got[raw] == _decode(raw), raw


def _romanize(text: str) -> str:
    for cyr, lat in UKRAINIAN_DIGRAPHS:
        text = text.replace(cyr, lat)
    table = {ord(c): t for c, t in zip(UKRAINIAN_LETTERS_FROM, UKRAINIAN_LETTERS_TO)}
    table.update({ord(c): None for c in UKRAINIAN_DROPPED})
    return text.translate(table)


def test_romanize_matches_letter_table(spark):
    alphabet = UKRAINIAN_LETTERS_FROM + "".join(c for c, _ in UKRAINIAN_DIGRAPHS) + UKRAINIAN_DROPPED + "ыэъё abc1😀"
    texts = ["".join(RNG.choice(alphabet) for _ in range(RNG.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(romanize_ukrainian(F.col("t"))).collect()]
    assert got == [_romanize(t) for t in texts]


def _label(url: str | None) -> str | None:
    if url is None:
        return None
    m = re.search(r"utm_campaign=([^&]+)", url)
    if not m:
        return None
    value = m.group(1).lower()
    return None if value == "nan" else value


def test_utm_label_matches_first_non_empty_occurrence(spark):
    urls = [_random_text(10) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(utm_campaign_label(F.col("u"))).collect()]
    assert got == [_label(u) for u in urls]


def test_rounded_ratio_matches_decimal_arithmetic(spark):
    cases = []
    for _ in range(3000):
        span = RNG.choice([10, 10**6, 10**12, 2**62])
        cases.append((RNG.randint(-span, span), RNG.choice([0, 1, -1]) or RNG.randint(-span, span)))
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    for scale in (0, 2):
        got = [r[0] for r in df.select(rounded_ratio(F.col("n").cast("decimal(38,0)") * 100, F.col("d"), scale,
                                                     num_long=F.try_multiply(F.col("n"), F.lit(100)))).collect()]
        quantum = Decimal(1).scaleb(-scale)
        want = [None if d == 0 else (Decimal(n * 100) / Decimal(d)).quantize(quantum, rounding=ROUND_HALF_UP) for n, d in cases]
        assert got == want


def test_distinct_code_points_match_python_sets(spark):
    texts = ["".join(RNG.choice("aAbB \n\t😀é́ñз") for _ in range(RNG.randint(0, 30))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(distinct_code_points(F.col("t"))).collect()]
    assert got == [len(set(t)) for t in texts]


def test_calendar_columns_match_python_isocalendar(spark):
    import datetime as dt

    from kpiforge.functions.dates import calendar_columns

    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(7 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = calendar_columns(F.col("d"))
    got = df.select("d", *[c.alias(k) for k, c in cols.items()]).collect()
    for r in got:
        iso = r.d.isocalendar()
        assert (r.iso_year, r.iso_week) == (iso[0], iso[1])
        assert r.year_week == f"{iso[0]}-{iso[1]:02d}"
        assert r.weekday == r.d.strftime("%A") and r.month_name == r.d.strftime("%B")
        assert r.is_weekend == (r.d.weekday() >= 5)


def _parse(text):
    import datetime as dt

    layouts = [
        (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", ("year", "month", "day", "hour", "minute", "second")),
        (r"(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{2}):(\d{2})", ("month", "day", "year", "hour", "minute")),
        (r"(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{2}):(\d{2})", ("day", "month", "year", "hour", "minute")),
    ]
    if text is None:
        return None
    for pattern, fields in layouts:
        m = re.fullmatch(pattern, text, flags=re.ASCII)
        if m:
            parts = dict(zip(fields, map(int, m.groups())))
            try:
                return dt.datetime(parts["year"], parts["month"], parts["day"], parts["hour"], parts["minute"], parts.get("second", 0))
            except ValueError:
                continue
    return None


def test_time_parsing_matches_layout_definition(spark):
    from kpiforge.functions.dates import APPLICATION_TIME_FORMATS, parse_timestamp

    texts = []
    for _ in range(3000):
        a, b = RNG.randint(0, 32), RNG.randint(0, 32)
        y = RNG.choice([1999, 2020, 2021, 2022, 2023, 2024, 900])
        hh, mm, ss = RNG.randint(0, 25), RNG.randint(0, 61), RNG.randint(0, 61)
        form = RNG.randint(0, 3)
        if form == 0:
            texts.append(f"{y:04d}-{a:02d}-{b:02d} {hh:02d}:{mm:02d}:{ss:02d}")
        elif form == 1:
            texts.append(f"{a}.{b}.{y} {hh:02d}:{mm:02d}")
        elif form == 2:
            texts.append(f"{a:02d}.{b:02d}.{y} {hh:02d}:{mm:02d}")
        else:
            texts.append(RNG.choice(["", " ", "junk", f"{a}.{b}.{y} {hh}:{mm}", f"{a}/{b}/{y} 10:00", f"29.02.{y} 10:00"]))
    texts.append(None)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"), APPLICATION_TIME_FORMATS)).collect()]
    assert got == [_parse(t) for t in texts]


def test_percent_change_matches_decimal_arithmetic(spark):
    from kpiforge.functions.ratios import percent_change

    cases = []
    for _ in range(2000):
        cur = Decimal(RNG.randint(-10**8, 10**8)).scaleb(-2)
        prev = RNG.choice([Decimal(0), None, Decimal(RNG.randint(-10**6, 10**6)).scaleb(-2)])
        cases.append((cur, prev))
    df = spark.createDataFrame(cases, "c decimal(38,2), p decimal(38,2)")
    got = [r[0] for r in df.select(percent_change(F.col("c"), F.col("p"), 2, 2)).collect()]
    want = [None if p is None or p == 0 else (100 * (c - p) / p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for c, p in cases]
    assert got == want
