"""Display formatting and float rounding as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, scale: int) -> Column:
    """Round a double to ``scale`` places the way NumPy does.

    The value is scaled, rounded to the nearest integer with ties to even and
    scaled back, exactly as ``numpy.round``: 12.125 gives 12.12, and 2.675
    gives 2.68 because 2.675 * 100 is exactly 267.5 in floating point.
    """
    factor = float(10**scale)
    return F.rint(x.cast("double") * factor) / factor


def fixed_decimals(x: Column, scale: int = 2) -> Column:
    """Text with exactly ``scale`` decimals and no grouping, ties to even; NULL stays NULL."""
    pattern = "0." + "0" * scale if scale else "0"
    return F.call_function("format_number", round_half_even(x, scale), F.lit(pattern))


def grouped_whole_number(x: Column) -> Column:
    """Whole number with a comma every three digits, such as '1,234,567'; ties to even."""
    return F.format_number(F.rint(x.cast("double")), 0)
