"""Column expressions used by the operators; all are built-in Spark SQL."""

from decanter.functions.dates import (
    calendar_parts,
    parse_day_first_date,
    utc_date,
    week_start,
)
from decanter.functions.text import (
    label_fingerprint,
    point_latitude,
    point_longitude,
    proper_case,
    recode,
)
from decanter.functions.typing import is_present, typed

__all__ = [
    "calendar_parts",
    "is_present",
    "label_fingerprint",
    "parse_day_first_date",
    "point_latitude",
    "point_longitude",
    "proper_case",
    "recode",
    "typed",
    "utc_date",
    "week_start",
]
