"""Typing of delivered text by a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions.dates import parse_day_first_date


def typed(text: Column | str, data_type: T.DataType) -> Column:
    """Type raw text; text that is no valid value of the type becomes NULL.

    Dates are read day first (see ``parse_day_first_date``); numbers use
    Spark's ``try_cast``, so ``$3.50``, ``50123-4567``, ``57.0`` for an
    integer, and overflow all give NULL instead of failing the job.
    """
    s = F.col(text) if isinstance(text, str) else text
    if isinstance(data_type, T.StringType):
        return s
    if isinstance(data_type, T.DateType):
        return parse_day_first_date(s)
    return s.try_cast(data_type)


def is_present(text: Column | str) -> Column:
    """True for raw text that is neither NULL nor empty."""
    s = F.col(text) if isinstance(text, str) else text
    return s.isNotNull() & (s != F.lit(""))
