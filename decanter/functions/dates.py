"""Date expressions: day-first parsing, week starts, calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_day_first_date(text: Column | str, first_year: int = 1950) -> Column:
    """Parse ``d/M/yy`` or ``d/M/yyyy`` text into a date.

    Day and month have one or two digits. A four-digit year stands; a
    two-digit year is placed in the hundred years that start at
    ``first_year`` (1950 gives 1950-2049). Text of another shape or an
    impossible date (``31/2/17``) gives NULL, never an error.

    Built on Spark's strict date formatter rather than regular expressions:
    the two-digit pattern reads years as 2000-2099 and the result is moved
    by whole centuries into range, dropping a 29 February that the target
    year lacks. The part-length guard keeps ``005/3/17`` out, since the
    formatter would accept extra leading zeros.
    """
    s = F.col(text) if isinstance(text, str) else text
    short_parts = (F.length(F.substring_index(s, "/", 1)) <= 2) & (
        F.length(F.substring_index(F.substring_index(s, "/", 2), "/", -1)) <= 2
    )
    two = F.try_to_date(s, "d/M/yy")
    centuries = F.floor((F.year(two) - F.lit(first_year)) / 100).cast("int")
    moved = F.add_months(two, centuries * -1200)
    two = F.when(F.dayofmonth(moved) == F.dayofmonth(two), moved)
    four = F.try_to_date(s, "d/M/yyyy")
    return F.when(short_parts, F.coalesce(two, four))


def week_start(date: Column | str) -> Column:
    """The Monday on or before ``date``."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Day of month, ISO week, month, calendar year and weekday (Sunday = 1).

    ``week`` is the ISO-8601 week while ``year`` is the calendar year, so
    2017-01-01 is week 52 of 2017, as the time dimension has always held it.
    """
    d = F.col(date) if isinstance(date, str) else date
    return {
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.dayofweek(d),
    }
