"""Date and time column expressions.

Tills send sale dates as free text: Gregorian or Buddhist-era years, ``-`` or
``/`` separators, unpadded parts, Thai digits, with or without a time. The
normaliser below turns such text into a wall-clock ``timestamp_ntz`` using
native expressions only, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai digits zero to nine, and the ASCII digits they stand for.
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"

# Years above this are Buddhist era; the Buddhist era runs 543 years ahead.
BUDDHIST_YEAR_THRESHOLD = 2500
BUDDHIST_ERA_OFFSET = 543

# Year, month and day joined by one separator used throughout, then an
# optional space and H:M:S. Group 2 is the separator, repeated by \2.
DATE_TEXT_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
    r"(?: ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?\z"
)

MICROS_PER_DAY = 86_400_000_000


def gregorian_year(year: Column) -> Column:
    """Years above 2500 are Buddhist era and lose 543; others are kept."""
    return F.when(year > BUDDHIST_YEAR_THRESHOLD, year - BUDDHIST_ERA_OFFSET).otherwise(year)


def normalize_date_text(text: Column) -> Column:
    """Mixed-era, mixed-format sale date text to ``timestamp_ntz``, or null.

    The year is shifted before the calendar check, so the Buddhist leap day
    ``2567-02-29`` is 2024-02-29. Text without a time means midnight; any
    other shape, padding, or an impossible date or time gives null.
    """
    digits = F.translate(text, THAI_DIGITS, ASCII_DIGITS)
    # Once the whole text has the expected shape, its digit runs are, in
    # order: year, month, day and optionally hour, minute, second. As the one element of an
    # array they are found once, not again for each place that reads them.
    runs = F.array(F.regexp_extract_all(digits, F.lit("[0-9]+"), 0))
    return F.when(digits.rlike(DATE_TEXT_PATTERN), F.get(F.transform(runs, _moment), 0)).cast("timestamp_ntz")


def _moment(parts: Column) -> Column:
    """The moment that up to six digit runs name, or null if there is none."""
    def number(i: int, default: int | None = None) -> Column:
        value = F.get(parts, i).try_cast("int")
        return value if default is None else F.coalesce(value, F.lit(default))

    hour, minute, second = number(3, 0), number(4, 0), number(5, 0)
    built = F.try_make_timestamp_ntz(gregorian_year(number(0)), number(1), number(2), hour, minute, second)
    return F.when((second < 60) & (minute < 60) & (hour < 24), built)


def parse_timestamp_strict(text: Column) -> Column:
    """Already-clean ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; malformed text fails the query.

    For text that an earlier cleaning step wrote: a failure here means the
    staged data is corrupt, so it must stop the job rather than become null.
    """
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def date_to_midnight(day: Column) -> Column:
    """A calendar date as the timestamp of its midnight."""
    return F.to_date(day).cast("timestamp_ntz")


def first_of_month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("int")


def ntz_literal(moment: _dt.datetime | _dt.date) -> Column:
    """A wall-clock timestamp literal, independent of any time zone setting."""
    if not isinstance(moment, _dt.datetime):
        moment = _dt.datetime(moment.year, moment.month, moment.day)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def year_range_filter(ts: Column, year: int) -> Column:
    """``ts`` within calendar year ``year``, as a half-open range the Parquet scan can push down."""
    return (ts >= ntz_literal(_dt.datetime(year, 1, 1))) & (ts < ntz_literal(_dt.datetime(year + 1, 1, 1)))


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """A reporting date literal, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def as_of_timestamp(as_of: _dt.datetime | str | None) -> Column:
    """A reporting moment literal (wall clock), or the current local time when none is given."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return ntz_literal(as_of)


def calendar_days_between(later_date: Column, earlier: Column) -> Column:
    """Midnights crossed from ``earlier`` (date or timestamp) to ``later_date``."""
    return F.datediff(later_date, F.to_date(earlier)).cast("bigint")


def elapsed_whole_days(ts: Column, until: Column) -> Column:
    """Whole 24-hour periods from ``ts`` to ``until``, rounded down (one hour ahead is -1)."""
    micros = F.timestamp_diff("MICROSECOND", ts, until)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
