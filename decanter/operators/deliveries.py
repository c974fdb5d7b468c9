"""What a delivery changes: current lines, and aggregates that are kept up to date.

The current line of an invoice is the one delivered last. A delivery is reduced to the
lines that it takes away (``sign`` -1) and those it brings (``sign`` 1). Sums and counts
are then corrected by adding signed lines, so neither needs the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.operators.cleanse import cleanse_sales
from decanter.operators.joins import matching_rows
from decanter.operators.model import dimension_members
from decanter.operators.quality import latest_delivery_per_invoice
from decanter.schema import RAW_SALES_COLUMNS
from decanter.session import stored

SIGN = "sign"


def net_changes(signed: DataFrame) -> DataFrame:
    """Rows left when equal rows of opposite sign cancel out."""
    return signed.groupBy(*[c for c in signed.columns if c != SIGN]).agg(F.sum(SIGN).alias(SIGN)).where(f"{SIGN} != 0")


def line_changes(known: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Current lines that a delivery takes away and brings.

    ``known`` holds at least the current line of every invoice in the delivery that
    has one; older lines may be there too. It is None before the first delivery. An
    invoice's earlier delivery is replaced, a later one stays. Lines without an
    invoice number are left out.
    """
    delivery = delivery.select(RAW_SALES_COLUMNS)
    if known is None:
        return latest_delivery_per_invoice(delivery).withColumn(SIGN, F.lit(1))
    # Known lines are picked by hashes of their numbers. Lines that the delivery does
    # not touch may be among them, but stay as they are and cancel out below.
    key = F.xxhash64("invoice_number").alias("_key")
    touched = delivery.where("invoice_number is not null").select(key).distinct()
    found = known.select(key).join(touched, "_key", "left_semi").distinct()
    picked = matching_rows(known.select(RAW_SALES_COLUMNS), key, stored(found, "known-invoices"), "left_semi")
    before = stored(latest_delivery_per_invoice(picked), "known-lines")
    after = latest_delivery_per_invoice(before.unionByName(delivery))
    return net_changes(before.withColumn(SIGN, F.lit(-1)).unionByName(after.withColumn(SIGN, F.lit(1))))


def clean_changes(changes: DataFrame) -> dict[int, DataFrame]:
    """Cleaned lines of each sign."""
    return {sign: cleanse_sales(changes.where(F.col(SIGN) == sign)) for sign in (-1, 1)}


def month_of(date: str) -> Column:
    """The month of a date as text, ``none`` without a date."""
    return F.coalesce(F.date_format(date, "'m'yyyy-MM"), F.lit("none"))


STORE_DAY = ["sales_date", "county_number", "store_number"]
_SUMS = {"lines": "bigint", "bottle_lines": "bigint", "bottles": "bigint", "spend_lines": "bigint", "spend": "decimal(20,2)"}


def store_day_changes(changes: dict[int, DataFrame]) -> DataFrame:
    """Signed sums per date, county and store. They count the lines with a value beside
    each sum, so that a sum over none can be told from one of 0."""
    parts = [
        sales.groupBy(*STORE_DAY).agg(
            (sign * F.count("*")).alias("lines"),
            (sign * F.count("bottles_sold")).alias("bottle_lines"),
            (sign * F.coalesce(F.sum(F.col("bottles_sold").cast("bigint")), F.lit(0))).alias("bottles"),
            (sign * F.count("sales_usd")).alias("spend_lines"),
            (sign * F.coalesce(F.sum("sales_usd"), F.lit(0))).cast("decimal(20,2)").alias("spend"),
        )
        for sign, sales in changes.items()
    ]
    return add_store_days(*parts)


def add_store_days(first: DataFrame, second: DataFrame) -> DataFrame:
    """Sums of both; a group whose last line is gone has no lines but may have a row."""
    both = first.select(*STORE_DAY, *_SUMS).unionByName(second.select(*STORE_DAY, *_SUMS))
    return both.groupBy(*STORE_DAY).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()])


def county_days(store_days: DataFrame) -> DataFrame:
    """Lines, distinct stores, bottles and spend per date and county."""
    return store_days.groupBy("sales_date", "county_number").agg(
        F.sum("lines").alias("lines"),
        F.count("store_number").alias("stores"),
        F.when(F.sum("bottle_lines") > 0, F.sum("bottles")).alias("bottles"),
        F.when(F.sum("spend_lines") > 0, F.sum("spend")).cast("decimal(20,2)").alias("spend"),
    )


def add_members(members: DataFrame | None, changes: dict[int, DataFrame]) -> DataFrame:
    """``dimension_members`` brought up to date; members without a line are gone."""
    parts = [
        dimension_members(sales).withColumns({c: sign * F.col(c) for c in ("_rows", "_null_invoices")})
        for sign, sales in changes.items()
    ]
    rows = parts[0].unionByName(parts[1])
    if members is not None:
        rows = rows.unionByName(members.select(rows.columns))
    keys = [c for c in rows.columns if c not in ("_rows", "_null_invoices")]
    return rows.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"), F.sum("_null_invoices").alias("_null_invoices")
    ).where("_rows > 0")
