"""Versioned tables, the dashboard refresh and published star schemas: after any number
of deliveries they hold what a build from all lines would."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from decanter.operators import cleanse as C
from decanter.operators import deliveries as D
from decanter.operators.quality import latest_delivery_per_invoice
from decanter.plans import jobs as J
from decanter.plans import refresh as R
from decanter.schema import RAW_SALES_COLUMNS
from decanter.session import stored
from decanter.sources import versions as V
from decanter.sources.versions import SLICE, Update, VersionedTables


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    def read(t):
        return spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet"))

    lines = read("liquor_lines")
    # A correction made up for the test: one invoice moves to another month, item and store.
    moved = lines.where("sales_date is not null").limit(1).withColumns({
        "sales_date": F.lit("1/2/17"), "description": F.lit("made up"), "store_number": F.lit("12345"),
        "ingested_at": F.lit("2021-01-01").cast("timestamp")})
    return {
        "deliveries": [lines, read("liquor_batch").unionByName(moved)],
        "holidays": C.cleanse_holidays(read("holiday_calendar")),
        "weather": C.load_weather(read("county_weather")),
    }


def same(a, b) -> bool:
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def stop(*_):
    raise RuntimeError("stopped")


def test_dashboard_equals_a_build_from_all_lines(spark, inputs, scratch, monkeypatch):
    first, second = inputs["deliveries"]
    tables = VersionedTables(spark, os.path.join(scratch, "dashboard"))
    assert R.refresh_dashboard(tables, first) == 1
    old = R.dashboard(tables)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "_announce", stop)
        with pytest.raises(RuntimeError):
            R.refresh_dashboard(tables, second)
    assert same(R.dashboard(tables), old)
    assert R.refresh_dashboard(tables, second) == 2
    current = C.cleanse_sales(latest_delivery_per_invoice(first.unionByName(second)))
    expected = current.groupBy("sales_date", "county_number").agg(
        F.count("*").alias("lines"), F.countDistinct("store_number").alias("stores"),
        F.sum("bottles_sold").alias("bottles"), F.sum("sales_usd").cast("decimal(20,2)").alias("spend"))
    assert same(R.dashboard(tables), expected)
    # Either delivery again, late or not, changes nothing.
    assert R.refresh_dashboard(tables, second) == R.refresh_dashboard(tables, first) == 2
    changed = R.dashboard_changes(tables, 1, 2).where("changed").drop("changed")
    assert same(changed, expected.exceptAll(old.select(expected.columns))) and not changed.isEmpty()


def test_published_tables_equal_a_build_from_all_lines(spark, inputs, scratch, monkeypatch):
    first, second = inputs["deliveries"]
    rest = inputs["holidays"], inputs["weather"]
    tables = VersionedTables(spark, os.path.join(scratch, "published"))
    R.publish_delivery(tables, first, *rest)
    old = R.published_tables(tables)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "_announce", stop)
        with pytest.raises(RuntimeError):
            R.publish_delivery(tables, second, *rest)
    assert tables.latest() == 1
    report = {r.table_name: r for r in R.publish_delivery(tables, second, *rest).collect()}
    builds = [J.star_schema_tables(C.cleanse_sales(latest_delivery_per_invoice(lines)), *rest)
              for lines in (first, first.unionByName(second))]
    new = R.published_tables(tables)
    for name, row in report.items():
        assert same(new[name], builds[1][name]) and same(old[name], builds[0][name]), name
        assert (row.old_rows, row.new_rows) == (old[name].count(), new[name].count())
        assert row.added_rows == new[name].exceptAll(old[name]).count()
        assert row.removed_rows == old[name].exceptAll(new[name]).count()
    assert report["liquor_sales"].removed_rows > 0 and report["items"].added_rows > 0
    again = R.publish_delivery(tables, second, *rest).collect()
    assert all(r.added_rows == r.removed_rows == 0 for r in again) and tables.latest() == 2
    with pytest.raises(J.ChecksFailed):
        R.publish_delivery(VersionedTables(spark, os.path.join(scratch, "empty")), first.limit(0), *rest)


def test_many_deliveries_leave_few_runs(spark, inputs, scratch, monkeypatch):
    monkeypatch.setattr(V, "MAX_RUNS", 2)
    monkeypatch.setattr(R, "LINE_PARTS", 2)
    lines = inputs["deliveries"][0].where("invoice_number is not null").limit(60)
    tables = VersionedTables(spark, os.path.join(scratch, "weekly"))
    for number in range(5):
        part = lines.where(F.pmod(F.xxhash64("invoice_number"), F.lit(5)) == number)
        R.refresh_dashboard(tables, part)
    runs = [(r.table_name, r.slice) for r in tables._runs(None)]
    assert max(map(runs.count, runs)) <= 2
    assert R.dashboard(tables).agg(F.sum("lines")).first()[0] == lines.select("invoice_number").distinct().count()


def test_versions_share_what_they_do_not_touch(spark, scratch):
    tables = VersionedTables(spark, os.path.join(scratch, "tables"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], f"n int, {SLICE} string")
    tables.publish({"one": Update(rows), "two": Update(rows.limit(0))})
    tables.publish({"one": Update(rows.where("n = 1").withColumn("n", F.lit(9)), ["a", "b"])})
    assert [tuple(r) for r in tables.read("one").collect()] == [(9, "a")]
    assert sorted(map(tuple, tables.read("one", 1).collect())) == [(1, "a"), (2, "b")]
    assert tables.read("two").columns == ["n", SLICE] and tables.rows() == {"one": 1, "two": 0}


def test_history_is_stored_as_it_is_read(spark, scratch):
    tables = VersionedTables(spark, os.path.join(scratch, "tables"))
    rows = spark.range(6).repartition(3)
    tables.publish({"one": Update(rows, [], "history")})
    tables.publish({"one": Update(spark.range(6, 7).withColumn(SLICE, F.lit("new")), [])})
    assert sorted(map(tuple, tables.read("one").collect())) == [(n, "history") for n in range(6)] + [(6, "new")]
    assert len(tables.read("one", 1).inputFiles()) == rows.rdd.getNumPartitions() and tables.rows() == {"one": 7}


def test_changes_of_later_deliveries(spark):
    def lines(*rows):
        """Lines made up for the test, from invoice, pack and day of delivery."""
        values = [(n, pack, f"2020-01-0{day}") for n, pack, day in rows]
        df = spark.createDataFrame(values, "invoice_number string, pack string, ingested_at string")
        rest = {c: F.lit(None).cast("string") for c in RAW_SALES_COLUMNS if c not in df.columns}
        return df.withColumn("ingested_at", F.col("ingested_at").cast("timestamp")).withColumns(rest)

    def changes(known, delivery):
        return sorted(tuple(r) for r in D.line_changes(known, delivery).select("invoice_number", "pack", D.SIGN).collect())

    first = lines(("a", "1", 1), ("a", "2", 2), ("b", "3", 3), (None, "4", 1))
    assert changes(None, first) == [("a", "2", 1), ("b", "3", 1)]
    assert changes(first, lines(("a", "5", 3), ("b", "6", 1), ("c", "7", 1))) == [("a", "2", -1), ("a", "5", 1), ("c", "7", 1)]


def test_net_changes_cancel_equal_rows(spark):
    rows = spark.createDataFrame([(1, None, 1), (1, None, -1), (2, "x", 1), (2, "y", -1)], "a int, b string, sign int")
    assert sorted(map(tuple, D.net_changes(rows).collect())) == [(2, "x", 1), (2, "y", -1)]


def test_first_delivery_is_written_once(spark, inputs, scratch, monkeypatch):
    lines = inputs["deliveries"][0].where("invoice_number is not null").limit(60)
    kept = []
    monkeypatch.setattr(R, "stored", lambda rows, name: kept.append(rows.columns) or stored(rows, name))
    tables = VersionedTables(spark, os.path.join(scratch, "published"))
    R.publish_delivery(tables, lines, inputs["holidays"], inputs["weather"])
    assert not [columns for columns in kept if "invoice_number" in columns]
    number = lines.select("invoice_number").distinct().count()
    assert tables.rows()[R.LINES] == tables.rows()["liquor_sales"] == tables.read("liquor_sales").count() == number
