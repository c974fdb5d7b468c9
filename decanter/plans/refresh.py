"""Weekly refresh by what a delivery changes: dashboard totals and published star schemas.

Both jobs keep the current line of every invoice beside their tables. The first delivery,
which holds all history, is stored as it is read; later ones are dealt into parts by
a hash of the invoice number. Both jobs publish all they write as one version. Applying a
delivery again finds no changes and publishes nothing, so any run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.operators import deliveries as D
from decanter.operators.model import dim_time_from_dates, fact_sales, member_counts, split_dimension_members
from decanter.operators.quality import latest_delivery_per_invoice
from decanter.plans.jobs import require_checks
from decanter.schema import FACT_COLUMNS, RAW_SALES_COLUMNS, STAR_TABLES
from decanter.session import stored
from decanter.sources.versions import SLICE, Update, VersionedTables

LINE_PARTS = 64
HISTORY = "history"

LINES, STORE_DAYS, TOTALS, MEMBERS = "current_lines", "store_days", "county_days", "dimension_members"


def _part() -> F.Column:
    return F.format_string("part-%03d", F.pmod(F.xxhash64("invoice_number"), F.lit(LINE_PARTS)))


def _slices(rows: DataFrame) -> list[str]:
    """At most one per month or part."""
    return [r[0] for r in rows.select(SLICE).distinct().collect()]


def _changes(tables: VersionedTables, delivery: DataFrame) -> tuple[DataFrame, Update]:
    """The lines that a delivery takes away and brings, and the update of the current lines.

    The first delivery only brings lines. They are written once, as the table keeps them.
    Of later deliveries, only their own parts are read.
    """
    if not tables.latest():
        update = tables.write_ahead(LINES, D.line_changes(None, delivery).select(RAW_SALES_COLUMNS), HISTORY)
        return update.rows.withColumn(D.SIGN, F.lit(1)), update
    parts = _slices(delivery.where("invoice_number is not null").withColumn(SLICE, _part()))
    changes = stored(D.line_changes(tables.read(LINES, slices=[HISTORY, *parts]), delivery), "line-changes")
    return changes, _lines_update(tables, changes)


def _lines_update(tables: VersionedTables, changes: DataFrame) -> Update:
    """New lines join their parts. Lines that they replace stay until a part has
    gathered many runs and is written anew."""
    new = changes.where(f"{D.SIGN} = 1").select(RAW_SALES_COLUMNS)
    crowded = tables.crowded(LINES)
    new = new.withColumn(SLICE, _part())
    if crowded:
        merged = latest_delivery_per_invoice(tables.read(LINES, slices=crowded).unionByName(new.where(F.col(SLICE).isin(crowded))))
        new = new.where(~F.col(SLICE).isin(crowded)).unionByName(merged)
    return Update(new, crowded)


def refresh_dashboard(tables: VersionedTables, delivery: DataFrame) -> int:
    """Brings the stored totals per day and county up to date with a delivery.

    The first delivery builds them. Only months whose lines change are computed anew,
    from sums per store, which are kept as well. Returns the current version.
    """
    version = tables.latest()
    changes, lines = _changes(tables, delivery)
    if changes.isEmpty() and version:
        return version
    delta = D.store_day_changes(D.clean_changes(changes))
    months = _slices(delta.withColumn(SLICE, D.month_of("sales_date")))
    days = D.add_store_days(delta, tables.read(STORE_DAYS, slices=months)) if version else delta
    days = stored(days.where("lines > 0"), STORE_DAYS)
    return tables.publish({
        LINES: lines,
        STORE_DAYS: Update(days.withColumn(SLICE, D.month_of("sales_date")), months),
        TOTALS: Update(D.county_days(days).withColumn(SLICE, D.month_of("sales_date")), months),
    })


def dashboard(tables: VersionedTables, version: int | None = None) -> DataFrame:
    """Lines, stores, bottles and spend per day and county."""
    return tables.read(TOTALS, version).drop(SLICE)


def dashboard_changes(tables: VersionedTables, before: int, after: int) -> DataFrame:
    """The later totals, with ``changed`` where the earlier ones differ or lack the row."""
    new, old = dashboard(tables, after), dashboard(tables, before)
    old = old.toDF(*[f"old_{c}" for c in new.columns]).withColumn("same", F.lit(True))
    equal = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in new.columns]
    return new.join(old, equal, "left").select(*new.columns, F.col("same").isNull().alias("changed"))


def publish_delivery(tables: VersionedTables, delivery: DataFrame, holidays: DataFrame, weather: DataFrame) -> DataFrame:
    """Publishes the star schema after a delivery, corrections included, as one version.

    Dimensions follow from counts of lines per member, so that a member goes with its last
    line. The fact is kept by month of sale: months that lose rows, or have gathered many
    runs, are written anew, and others only gain files. Both quality checks come first; if
    one fails, ``ChecksFailed`` is raised and nothing is published. Holidays apply as
    given; temperatures are looked up for the lines that a delivery brings.

    Returns per table ``old_rows``, ``new_rows``, ``added_rows`` and ``removed_rows``.
    """
    spark, version = tables.spark, tables.latest()
    changes, lines = _changes(tables, delivery)
    clean = D.clean_changes(changes)
    members = stored(D.add_members(tables.read(MEMBERS) if version else None, clean), MEMBERS)
    parts = split_dimension_members(members)
    new = {name: parts[name] for name in ("items", "vendors", "counties", "stores")}
    new["time"] = stored(dim_time_from_dates(parts["dates"], holidays), "time")
    counts = member_counts(members)
    counts |= {"time": new["time"].count(), "liquor_sales": counts["rows"]}
    require_checks(spark, counts, counts["null_invoices"])

    report, updates = {}, {LINES: lines, MEMBERS: Update(members.withColumn(SLICE, F.lit("all")))}
    for name, rows in new.items():
        old = tables.read(name).drop(SLICE) if version else rows.limit(0)
        signed = old.withColumn(D.SIGN, F.lit(-1)).unionByName(rows.withColumn(D.SIGN, F.lit(1)))
        report[name] = _gains(D.net_changes(signed))
        if any(report[name]) or not version:
            updates[name] = Update(rows.withColumn(SLICE, F.lit("all")))

    rows, months = fact_sales(clean[1], weather), []
    if version:
        # Earlier rows leave as they stand in the fact.
        numbers = changes.where(f"{D.SIGN} = -1").select("invoice_number")
        gone = tables.read("liquor_sales").join(numbers, "invoice_number", "left_semi").select(FACT_COLUMNS)
        signed = rows.withColumn(D.SIGN, F.lit(1)).unionByName(gone.withColumn(D.SIGN, F.lit(-1)))
        moved = stored(D.net_changes(signed).withColumn(SLICE, D.month_of("sales_date")), "fact-changes")
        report["liquor_sales"] = _gains(moved)
        lost = moved.where(f"{D.SIGN} = -1")
        months = sorted({*_slices(lost), *tables.crowded("liquor_sales")})
        stay = tables.read("liquor_sales", slices=months).join(lost.select("invoice_number"), "invoice_number", "left_anti")
        rows = moved.where(f"{D.SIGN} = 1").drop(D.SIGN)
        rows = rows.unionByName(stay.select(rows.columns))
    else:
        # Nothing can cancel out, so the rows go to their months at once.
        rows = rows.withColumn(SLICE, D.month_of("sales_date"))
        report["liquor_sales"] = counts["rows"], 0
    updates["liquor_sales"] = Update(rows, months)

    before = tables.rows() if version else {}
    if not version or not changes.isEmpty() or any(map(any, report.values())):
        tables.publish(updates)
    after = tables.rows()
    return spark.createDataFrame(
        [(t, before.get(t, 0), after[t], *report[t]) for t in STAR_TABLES],
        "table_name string, old_rows bigint, new_rows bigint, added_rows bigint, removed_rows bigint",
    )


def _gains(changes: DataFrame) -> tuple[int, int]:
    """Rows gained and lost."""
    return tuple(changes.agg(F.count_if(F.col(D.SIGN) > 0), F.count_if(F.col(D.SIGN) < 0)).first())


def published_tables(tables: VersionedTables, version: int | None = None) -> dict[str, DataFrame]:
    """The six tables, all of one version (the latest at the time of the call)."""
    version = tables.latest() if version is None else version
    return {name: tables.read(name, version).drop(SLICE) for name in STAR_TABLES}
