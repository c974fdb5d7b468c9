"""Typing and cleansing of the three staged sources."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions import (
    parse_day_first_date,
    point_latitude,
    point_longitude,
    proper_case,
    recode,
    typed,
)
from decanter.schema import (
    CATEGORY_SPELLINGS,
    DELIVERY_COLUMNS,
    HOLIDAY_RENAMES,
    SALES_SCHEMA,
    WEATHER_COLUMNS,
    WEATHER_RENAMES,
)


def stage_sales(raw: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """Type the 24 sales fields by the declared schema, nothing else.

    Invalid text becomes NULL and no row is dropped. ``keep_delivery`` keeps
    ``source_file`` and ``ingested_at`` at the end.
    """
    cols = [typed(name, t).alias(name) for name, t in SALES_SCHEMA]
    if keep_delivery:
        cols += [F.col(c) for c in DELIVERY_COLUMNS]
    return raw.select(*cols)


def cleanse_sales(raw: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """Typed sales with the location split, categories recoded and county
    proper-cased. Every input row gives one output row.

    Columns: the 24 typed sales fields, then ``latitude`` and ``longitude``
    (text), then the delivery columns when ``keep_delivery`` is set.
    """
    cols = []
    for name, t in SALES_SCHEMA:
        c = typed(name, t)
        if name == "category_name":
            c = recode(c, CATEGORY_SPELLINGS)
        elif name == "county":
            c = proper_case(c)
        cols.append(c.alias(name))
    cols += [
        point_latitude("store_location").alias("latitude"),
        point_longitude("store_location").alias("longitude"),
    ]
    if keep_delivery:
        cols += [F.col(c) for c in DELIVERY_COLUMNS]
    return raw.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name; other columns keep theirs."""
    return df.withColumnsRenamed(dict(mapping))


def cleanse_holidays(raw: DataFrame, first_year: int = 1950) -> DataFrame:
    """Parse the day-first holiday date and rename to ``date, holiday_name``.

    Repeated records and name variants are kept as delivered.
    """
    return raw.select(
        parse_day_first_date("Date", first_year).alias(HOLIDAY_RENAMES["Date"]),
        F.col("Holiday").alias(HOLIDAY_RENAMES["Holiday"]),
    )


def cleanse_weather(weather: DataFrame) -> DataFrame:
    """Select the weather columns by name and rename the temperature to
    ``climate_temp``. County names keep their spelling and case."""
    return weather.select(*[F.col(c).alias(WEATHER_RENAMES.get(c, c)) for c in WEATHER_COLUMNS])


def normalized_name(name: str) -> str:
    """Lower-case; spaces and brackets to ``_``; runs of ``_`` collapsed; no
    leading or trailing ``_``."""
    out = re.sub(r"[ ()]", "_", name.lower())
    out = re.sub(r"_+", "_", out)
    return out.strip("_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower-case snake case; fails on a collision."""
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def validate_weather_schema(weather: DataFrame) -> DataFrame:
    """Compare the weather headers with the expected ones and their order.

    One row per expected header: ``column_name, expected_position,
    actual_position, passed``; extra columns are not reported.
    """
    actual = {c: i + 1 for i, c in enumerate(weather.columns)}
    rows = [(c, i + 1, actual.get(c), actual.get(c) == i + 1) for i, c in enumerate(WEATHER_COLUMNS)]
    return weather.sparkSession.createDataFrame(
        rows,
        "column_name string, expected_position int, actual_position int, passed boolean",
    )


class SchemaMismatch(ValueError):
    """Raised when delivered headers do not match the expected layout."""


def require_weather_schema(weather: DataFrame) -> DataFrame:
    """Return ``weather`` when its headers pass ``validate_weather_schema``;
    stop the load otherwise."""
    actual = {c: i + 1 for i, c in enumerate(weather.columns)}
    failed = [c for i, c in enumerate(WEATHER_COLUMNS) if actual.get(c) != i + 1]
    if failed:
        raise SchemaMismatch(f"weather headers out of place or missing: {failed}")
    return weather


def load_weather(weather: DataFrame) -> DataFrame:
    """Validate the weather layout, then cleanse it."""
    return cleanse_weather(require_weather_schema(weather))
