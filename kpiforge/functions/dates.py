"""Calendar expressions: month buckets, ISO weeks, names and mixed-format parsing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

@dataclass(frozen=True)
class TimeLayout:
    """A text layout of a timestamp: a whole-text pattern and the field of each group.

    Fields are ``year``, ``month``, ``day``, ``hour``, ``minute`` and
    ``second``; a layout without seconds reads them as 0.
    """

    name: str
    pattern: str
    fields: tuple[str, ...]


_DMY = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{2}):(\d{2})\z"

# Application time text arrives in these layouts; the first that fits wins,
# so an ambiguous '01.02.2022 10:00' reads month first (2 January).
APPLICATION_TIME_FORMATS = [
    TimeLayout("yyyy-MM-dd HH:mm:ss", r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z",
               ("year", "month", "day", "hour", "minute", "second")),
    TimeLayout("M.d.yyyy HH:mm", _DMY, ("month", "day", "year", "hour", "minute")),
    TimeLayout("d.M.yyyy HH:mm", _DMY, ("day", "month", "year", "hour", "minute")),
]


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(day, "month")


def iso_year(day: Column) -> Column:
    """ISO 8601 week-numbering year (the year of the week's Thursday)."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("int")


def iso_week(day: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(day)


def iso_year_week(day: Column) -> Column:
    """ISO year, '-', and the zero-padded ISO week, such as '2020-53'."""
    return F.concat(iso_year(day).cast("string"), F.lit("-"), F.lpad(iso_week(day).cast("string"), 2, "0"))


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(day).isin(1, 7)


def calendar_columns(day: Column) -> dict[str, Column]:
    """Calendar attributes of a date, with English month and weekday names in full."""
    year = F.year(day)
    month_name = F.date_format(day, "MMMM")
    return {
        "year": year,
        "month_name": month_name,
        "year_month": F.concat(year.cast("string"), F.lit(" "), month_name),
        "weekday": F.date_format(day, "EEEE"),
        "is_weekend": is_weekend(day),
        "iso_year": iso_year(day),
        "iso_week": iso_week(day),
        "year_week": iso_year_week(day),
    }


def parse_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in one layout; text that is no valid date gives NULL."""
    return F.try_to_date(text, fmt)


def parse_timestamp(text: Column, layouts: list[TimeLayout]) -> Column:
    """Timestamp without time zone from text in the first layout that fits.

    A layout must match the whole text and name a real calendar time (no
    30 February, no hour 24); anything else, including blanks and junk,
    gives NULL. The parts are read with a regular expression and assembled
    with ``try_make_timestamp_ntz``, so the session time zone plays no part.
    """
    attempts = []
    for layout in layouts:
        part = {f: F.regexp_extract(text, layout.pattern, i + 1).try_cast("int") for i, f in enumerate(layout.fields)}
        seconds = part.get("second", F.lit(0))
        built = F.try_make_timestamp_ntz(part["year"], part["month"], part["day"], part["hour"], part["minute"], seconds)
        # The constructor rolls a 60th second into the next minute; a real time has none.
        attempts.append(F.when(text.rlike(layout.pattern) & (seconds < 60), built))
    return F.coalesce(*attempts)
