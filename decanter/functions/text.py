"""Text expressions: proper case, location tokens, recoding, label fingerprints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def proper_case(text: Column | str) -> Column:
    """Upper-case the first character of each space-separated word, lower-case
    the rest; spaces are kept as they are (``O'DELLY`` gives ``O'delly``)."""
    return F.initcap(_col(text))


def _point_token(text: Column | str, index: int, strip: str) -> Column:
    token = F.get(F.split(_col(text), " "), index)
    return F.translate(token, strip, "")


def point_longitude(location: Column | str) -> Column:
    """Second space-separated token of ``POINT (lon lat)`` without ``(``; NULL
    when the token is missing."""
    return _point_token(location, 1, "(")


def point_latitude(location: Column | str) -> Column:
    """Third space-separated token of ``POINT (lon lat)`` without ``)``; NULL
    when the token is missing."""
    return _point_token(location, 2, ")")


def recode(value: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact, case-sensitive spellings by their mapped value; other
    values and NULL pass through unchanged."""
    v = _col(value)
    out = None
    for old, new in mapping.items():
        out = F.when(v == F.lit(old), F.lit(new)) if out is None else out.when(v == F.lit(old), F.lit(new))
    return v if out is None else out.otherwise(v)


def label_fingerprint(label: Column | str) -> Column:
    """Lower-cased label keeping only letters and digits, without one final
    ``s``: spellings that differ in case, spacing, punctuation or a plural
    share a fingerprint."""
    kept = F.regexp_replace(F.lower(_col(label)), r"[^\p{L}\p{Nd}]", "")
    return F.regexp_replace(kept, "s$", "")
