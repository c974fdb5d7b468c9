"""Star-schema modelling: the sales fact, five dimensions and their lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.functions import calendar_parts
from decanter.schema import (
    COUNTY_COLUMNS,
    FACT_COLUMNS,
    ITEM_COLUMNS,
    STORE_COLUMNS,
    TIME_COLUMNS,
    VENDOR_COLUMNS,
)
from decanter.session import bounded_broadcast

# Lookups broadcast only below these row counts. Weather has one row per county
# and month, holidays about ten a year: both stay far below the bound, and a
# larger input falls back to a shuffled join.
LOOKUP_MAX_ROWS = 2_000_000


# --------------------------------------------------------------------------
# Weather and the fact
# --------------------------------------------------------------------------

def weather_lookup(weather: DataFrame) -> DataFrame:
    """Monthly temperature per county name from cleansed weather."""
    return weather.select(
        F.col("county").alias("_w_county"),
        F.col("year").alias("_w_year"),
        F.col("month").alias("_w_month"),
        "climate_temp",
    )


def attach_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``climate_temp``: the weather row of the sale's year and month whose
    county equals the cleaned sales county exactly. Unmatched rows, and rows
    with a NULL date or county, keep a NULL temperature; no row is dropped.

    The lookup is broadcast after a size check, so the sales side is never
    shuffled and a hot store or county cannot skew the join.
    """
    w = bounded_broadcast(weather_lookup(weather), LOOKUP_MAX_ROWS)
    cond = (
        (F.year(sales["sales_date"]) == w["_w_year"])
        & (F.month(sales["sales_date"]) == w["_w_month"])
        & (sales["county"] == w["_w_county"])
    )
    return sales.join(w, cond, "left").drop("_w_county", "_w_year", "_w_month")


def fact_sales(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """One fact row per cleaned sales line: keys, measures and temperature."""
    return attach_weather(sales, weather).select(*FACT_COLUMNS)


# --------------------------------------------------------------------------
# Dimensions as distinct attribute combinations
# --------------------------------------------------------------------------

def distinct_projection(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL equals NULL."""
    return df.select(*cols).distinct()


def dim_items(sales: DataFrame) -> DataFrame:
    return distinct_projection(sales, ITEM_COLUMNS)


def dim_vendors(sales: DataFrame) -> DataFrame:
    return distinct_projection(sales, VENDOR_COLUMNS)


def dim_counties(sales: DataFrame) -> DataFrame:
    return distinct_projection(sales, COUNTY_COLUMNS)


def dim_stores(sales: DataFrame) -> DataFrame:
    return distinct_projection(sales, STORE_COLUMNS)


def holiday_names_by_date(holidays: DataFrame) -> DataFrame:
    """Distinct ``(sales_date, holiday_name)`` pairs of dated holidays."""
    return (
        holidays.where(F.col("date").isNotNull())
        .select(F.col("date").alias("sales_date"), "holiday_name")
        .distinct()
    )


def dim_time_from_dates(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Time dimension over a frame of distinct ``sales_date`` values.

    Each date gets one row per distinct holiday name on it, else one row with
    a NULL name. A NULL date keeps NULL parts and ``is_holiday`` false.
    """
    names = bounded_broadcast(holiday_names_by_date(holidays), LOOKUP_MAX_ROWS)
    parts = calendar_parts("sales_date")
    return (
        dates.join(names, "sales_date", "left")
        .select(
            "sales_date",
            *[parts[c].alias(c) for c in ("day", "week", "month", "year", "weekday")],
            F.col("holiday_name").isNotNull().alias("is_holiday"),
            "holiday_name",
        )
        .select(*TIME_COLUMNS)
    )


def dim_time(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar of the dates that have sales, with parts and holiday names.

    Dates are made distinct before the holiday lookup, so the join sees one
    row per day instead of one per sales line.
    """
    return dim_time_from_dates(sales.select("sales_date").distinct(), holidays)


# --------------------------------------------------------------------------
# All dimensions from one scan
# --------------------------------------------------------------------------

_DIMENSION_SETS = {
    "items": ITEM_COLUMNS,
    "vendors": VENDOR_COLUMNS,
    "counties": COUNTY_COLUMNS,
    "stores": STORE_COLUMNS,
    "dates": ["sales_date"],
}


def dimension_members(sales: DataFrame) -> DataFrame:
    """Distinct members of all dimensions plus row totals, in one aggregation.

    A single ``groupingSets`` pass over the cleaned sales yields the distinct
    item, vendor, county, store and date combinations, and the grand total
    (set ``()``) with the row count and the NULL invoice count that the
    quality checks need. The aggregation is partial on the map side, so only
    each task's distinct members are shuffled. ``_gid`` tells the sets apart.
    """
    sets = list(_DIMENSION_SETS.values())
    all_cols = list(dict.fromkeys(c for cols in sets for c in cols))
    grouped = sales.groupingSets(
        [[F.col(c) for c in cols] for cols in sets] + [[]],
        *[F.col(c) for c in all_cols],
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("invoice_number").isNull()).alias("_null_invoices"),
        F.grouping_id().alias("_gid"),
    )
    return grouped


def split_dimension_members(members: DataFrame) -> dict[str, DataFrame]:
    """Split ``dimension_members`` output into one frame per set.

    Returns ``items, vendors, counties, stores, dates`` and ``totals`` (one row:
    ``rows, null_invoices``).
    """
    sets = list(_DIMENSION_SETS.items())
    all_cols = list(dict.fromkeys(c for _, cols in sets for c in cols))
    n = len(all_cols)

    def gid_of(cols: Sequence[str]) -> int:
        # grouping_id sets bit (n - 1 - i) for every column i left out of the set.
        return sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in cols)

    out = {
        name: members.where(F.col("_gid") == gid_of(cols)).select(*cols)
        for name, cols in sets
    }
    out["totals"] = members.where(F.col("_gid") == gid_of([])).select(
        F.col("_rows").alias("rows"), F.col("_null_invoices").alias("null_invoices")
    )
    return out


def member_counts(members: DataFrame) -> dict[str, int]:
    """Row counts of each set of ``dimension_members`` (``items`` ...
    ``dates``), plus ``rows`` and ``null_invoices`` of the fact, from one
    small aggregation over the members."""
    sets = list(_DIMENSION_SETS.items())
    all_cols = list(dict.fromkeys(c for _, cols in sets for c in cols))
    n = len(all_cols)
    gid = {sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in cols): name for name, cols in sets}
    total_gid = (1 << n) - 1
    out = {name: 0 for name, _ in sets}
    out.update(rows=0, null_invoices=0)
    for r in members.groupBy("_gid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_rows").alias("rows"), F.sum("_null_invoices").alias("nulls")
    ).collect():
        if r["_gid"] == total_gid:
            out.update(rows=r["rows"], null_invoices=r["nulls"])
        elif r["_gid"] in gid:
            out[gid[r["_gid"]]] = r["n"]
    return out


# --------------------------------------------------------------------------
# Latest attributes per key
# --------------------------------------------------------------------------

def latest_attributes(
    sales: DataFrame,
    key: str,
    attrs: Sequence[str],
    date_col: str = "sales_date",
) -> DataFrame:
    """One row per non-NULL ``key`` with the attributes of its latest row.

    Latest means the greatest ``date_col`` (NULL dates oldest); ties go to the
    greatest attribute tuple, compared column by column with NULL lowest.

    The sales are first reduced to distinct ``(key, attrs)`` with their last
    date by a hash aggregation that is partial on the map side, so the final
    struct maximum runs on a few rows per key, whatever a hot key's volume.
    """
    last = (
        sales.where(F.col(key).isNotNull())
        .groupBy(key, *attrs)
        .agg(F.max(date_col).alias("_last"))
    )
    best = F.max(F.struct(F.col("_last"), *[F.col(a) for a in attrs])).alias("_best")
    return last.groupBy(key).agg(best).select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])


def dim_items_latest(sales: DataFrame) -> DataFrame:
    return latest_attributes(sales, "item_number", ITEM_COLUMNS[1:])


def dim_stores_latest(sales: DataFrame) -> DataFrame:
    return latest_attributes(sales, "store_number", STORE_COLUMNS[1:])


def dim_vendors_latest(sales: DataFrame) -> DataFrame:
    return latest_attributes(sales, "vendor_number", VENDOR_COLUMNS[1:])
