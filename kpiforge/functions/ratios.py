"""Exact ratio and rounding expressions for KPI columns.

Advertising KPIs are ratios of integer sums. Rounding them through floating
point or through Spark's decimal division (which first rounds to six places)
can flip a half-way case, and percent changes are computed from rounded KPIs,
so one flipped tie would corrupt two rows. These helpers keep every step in
exact integer arithmetic and round once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_int(col: Column, input_scale: int) -> Column:
    wide = col.cast(f"decimal(38,{input_scale})") if input_scale else col.cast(_WIDE)
    if input_scale:
        wide = (wide * F.lit(10**input_scale)).cast(_WIDE)
    return wide


_LONG_MIN = -(2**63)


def _scaled(q: Column, scale: int) -> Column:
    out = q.cast(_WIDE)
    if scale:
        out = out * F.lit(Decimal(1).scaleb(-scale))
    return out.cast(f"decimal(38,{scale})")


def _decimal_quotient(n: Column, d: Column) -> Column:
    """Exact ``(2|n| + |d|) // (2|d|)`` on decimal integers.

    Decimal division keeps six places and rounds half up, so its floor can
    only overshoot the true floor by one; the product check corrects that.
    """
    a, b = F.abs(n) * 2 + F.abs(d), F.abs(d) * 2
    q0 = F.floor(a / b).cast(_WIDE)
    return F.when(q0 * b > a, q0 - 1).otherwise(q0)


def _decimal_path(num: Column, den: Column, scale: int, input_scale: int) -> Column:
    n = _as_int(num, input_scale) * F.lit(10**scale)
    d = _as_int(den, input_scale)
    q = _decimal_quotient(n, d)
    return _scaled(F.when((n < 0) != (d < 0), -q).otherwise(q), scale)


def _long_path(num: Column, den: Column, scale: int) -> Column:
    """The same rounding on 64-bit integers; NULL whenever a step would overflow."""
    n = F.try_multiply(num, F.lit(10**scale))
    ok = n.isNotNull() & den.isNotNull() & (n != _LONG_MIN) & (den != _LONG_MIN)
    a = F.try_add(F.try_multiply(F.abs(F.when(ok, n)), F.lit(2)), F.abs(F.when(ok, den)))
    b = F.try_multiply(F.abs(F.when(ok, den)), F.lit(2))
    q = F.call_function("div", a, b)
    return _scaled(F.when((n < 0) != (den < 0), -q).otherwise(q), scale)


def rounded_ratio(
    num: Column, den: Column, scale: int, input_scale: int = 0, num_long: Column | None = None
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are exact numbers with at most ``input_scale`` decimal
    places. The result is ``decimal(38, scale)`` and NULL when ``den`` is 0 or
    either side is NULL. The quotient is the integer division of
    ``2|n| + |d|`` by ``2|d|``, which is exact half-away-from-zero rounding.

    Integer inputs take a 64-bit path first (``num_long``, when given, is the
    numerator computed in 64-bit integers with ``try_`` arithmetic); only rows
    where that would overflow fall back to 38-digit decimals, which are exact
    but several times slower.
    """
    exact = _decimal_path(num, den, scale, input_scale)
    if input_scale:
        return F.when(den != 0, exact)
    fast = _long_path(num_long if num_long is not None else num.try_cast("long"), den.try_cast("long"), scale)
    return F.when(den != 0, F.coalesce(fast, exact))


def percent_change(current: Column, previous: Column, scale: int, input_scale: int) -> Column:
    """``100 * (current - previous) / previous`` rounded half away from zero.

    NULL when ``previous`` is NULL or 0, as the month-over-month columns need.
    """
    return rounded_ratio((current - previous) * F.lit(100), previous, scale, input_scale)


def ratio_double(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double, NULL on a zero or NULL divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ad_kpis(clicks: Column, impressions: Column, spend: Column, value: Column, scales: dict[str, int]) -> dict[str, Column]:
    """CTR, CPC, CPM and ROMI from integer totals, each rounded to its scale.

    CTR = 100 clicks / impressions, CPC = spend / clicks,
    CPM = 1000 spend / impressions, ROMI = 100 (value - spend) / spend.
    """
    def big(c: Column) -> Column:
        return c.cast(_WIDE)

    return {
        "ctr": rounded_ratio(big(clicks) * 100, impressions, scales["ctr"], num_long=F.try_multiply(clicks, F.lit(100))),
        "cpc": rounded_ratio(big(spend), clicks, scales["cpc"], num_long=spend),
        "cpm": rounded_ratio(big(spend) * 1000, impressions, scales["cpm"], num_long=F.try_multiply(spend, F.lit(1000))),
        "romi": rounded_ratio(
            (big(value) - big(spend)) * 100, spend, scales["romi"],
            num_long=F.try_multiply(F.try_subtract(value, spend), F.lit(100)),
        ),
    }


def sql_rounded_ratio(num: str, den: str, scale: int) -> str:
    """The same rounding as :func:`rounded_ratio`, as DuckDB SQL text.

    Used by the DuckDB SQL that tests the Spark jobs.
    """
    n = f"(CAST({num} AS HUGEINT) * {10**scale})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({signed} / {10**scale}.0 AS DECIMAL(38,{scale})) END)"
