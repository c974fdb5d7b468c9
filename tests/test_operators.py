"""Operators on small hand-built tables. Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from decanter.operators import analytics as A
from decanter.operators import cleanse as C
from decanter.operators import graph as G
from decanter.operators import model as M
from decanter.operators import profiling as P
from decanter.operators import quality as Q
from decanter.schema import RAW_SALES_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_SALES_COLUMNS[:-1]) + ", ingested_at timestamp"

BASE = {
    "invoice_number": "INV-1",
    "sales_date": "6/1/16",
    "store_number": "1002",
    "store_name": "Corner Store",
    "address": "1 Main St",
    "city": "Fenwil",
    "zipcode": "52326",
    "store_location": "POINT (-94.6 41.7)",
    "county_number": "18",
    "county": "BEL HARROW",
    "category": "1020000",
    "category_name": "American Vodkas",
    "vendor_number": "41",
    "vendor_name": "Vendor A",
    "item_number": "900",
    "description": "Some Whiskey",
    "pack": "12",
    "bottle_volume": "750",
    "item_cost_price": "10.00",
    "item_retail_price": "15.00",
    "bottles_sold": "2",
    "sales_usd": "30.00",
    "volume_sold_litres": "1.50",
    "volume_sold_gallons": "0.40",
    "source_file": "liquor_sales_20160104.csv",
    "ingested_at": dt.datetime(2016, 1, 11, 6, 0),
}


def raw(spark, *overrides):
    rows = [tuple({**BASE, **o}[c] for c in RAW_SALES_COLUMNS) for o in overrides]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def weather(spark, rows):
    return spark.createDataFrame(
        [(c, "Northmark", t, 1.0, 2.0, y, m) for c, y, m, t in rows],
        "county string, state string, climate_temp double, latitude_generated double, "
        "longitude_generated double, year int, month int",
    )


def holidays(spark, rows):
    return spark.createDataFrame(rows, "date date, holiday_name string")


def test_cleanse_keeps_rows_and_nulls_bad_fields(spark):
    df = raw(spark, {}, {"invoice_number": "INV-2", "zipcode": "712-2", "sales_usd": "$3.50"},
             {"invoice_number": "INV-3", "sales_date": "31/2/16"})
    out = {r.invoice_number: r for r in C.cleanse_sales(df).collect()}
    assert len(out) == 3
    assert out["INV-2"].zipcode is None and out["INV-2"].sales_usd is None
    assert out["INV-2"].bottles_sold == 2
    assert out["INV-3"].sales_date is None
    assert out["INV-1"].category_name == "American Vodka"
    assert out["INV-1"].county == "Bel Harrow"
    assert (out["INV-1"].latitude, out["INV-1"].longitude) == ("41.7", "-94.6")


def test_weather_join_keeps_unmatched_rows(spark):
    sales = C.cleanse_sales(raw(
        spark,
        {"invoice_number": "a"},
        {"invoice_number": "b", "county": None},
        {"invoice_number": "c", "county": "NOWHERE"},
        {"invoice_number": "d", "sales_date": "6/2/16"},
    ))
    w = weather(spark, [("Bel Harrow", 2016, 1, 12.5)])
    got = {r.invoice_number: r.climate_temp for r in M.fact_sales(sales, w).collect()}
    assert got == {"a": 12.5, "b": None, "c": None, "d": None}


def test_dim_time_holiday_rows(spark):
    sales = C.cleanse_sales(raw(
        spark,
        {"sales_date": "4/7/16"},
        {"sales_date": "11/11/16"},
        {"sales_date": "1/1/16"},
        {"sales_date": "bad"},
    ))
    h = holidays(spark, [
        (dt.date(2016, 7, 4), "Charter Day"),
        (dt.date(2016, 7, 4), "Charter Day"),
        (dt.date(2016, 11, 11), "Veterans' Remembrance"),
        (dt.date(2016, 11, 11), "Armistice"),
        (dt.date(2016, 12, 25), "Winter Feast"),
    ])
    rows = M.dim_time(sales, h).collect()
    by_date = {}
    for r in rows:
        by_date.setdefault(r.sales_date, []).append(r)
    assert len(by_date[dt.date(2016, 7, 4)]) == 1
    assert sorted(r.holiday_name for r in by_date[dt.date(2016, 11, 11)]) == ["Armistice", "Veterans' Remembrance"]
    assert by_date[dt.date(2016, 1, 1)][0].is_holiday is False
    null_row = by_date[None][0]
    assert null_row.is_holiday is False and null_row.day is None
    assert dt.date(2016, 12, 25) not in by_date


def test_dimension_members_match_distincts(spark, data_dir):
    sales = C.cleanse_sales(spark.read.parquet(f"{data_dir}/sf0.01/liquor_lines.parquet"))
    parts = M.split_dimension_members(M.dimension_members(sales))
    for name, build in [("items", M.dim_items), ("vendors", M.dim_vendors),
                        ("counties", M.dim_counties), ("stores", M.dim_stores)]:
        a, b = parts[name], build(sales)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    totals = parts["totals"].first()
    assert totals.rows == sales.count() and totals.null_invoices == 0


def test_top_items_counts_every_description(spark):
    sales = C.cleanse_sales(raw(
        spark,
        {"invoice_number": "a", "item_number": "1", "description": "Old Name", "bottles_sold": "5"},
        {"invoice_number": "b", "item_number": "1", "description": "New Name", "bottles_sold": "7"},
        {"invoice_number": "c", "item_number": "2", "description": "Other", "bottles_sold": "1"},
        {"invoice_number": "d", "item_number": None, "description": "Other", "bottles_sold": "3"},
    ))
    w = weather(spark, [])
    fact = M.fact_sales(sales, w)
    joined = {r.description: r.total_bottles_sold for r in A.top_items_by_bottles(fact, M.dim_items(sales)).collect()}
    one_scan = {r.description: r.total_bottles_sold for r in A.top_items_by_bottles_from_sales(sales).collect()}
    assert joined == one_scan == {"Old Name": 12, "New Name": 12, "Other": 1, None: 3}


def test_top_counties_null_group(spark):
    sales = C.cleanse_sales(raw(
        spark,
        {"invoice_number": "a", "county_number": None, "county": None, "sales_usd": "5.00"},
        {"invoice_number": "b", "county_number": None, "county": "X", "sales_usd": "1.00"},
        {"invoice_number": "c", "county_number": "7", "county": "SEVEN", "sales_usd": "2.00"},
        {"invoice_number": "d", "county_number": "7", "county": "seven ", "sales_usd": "3.00"},
    ))
    fact = M.fact_sales(sales, weather(spark, []))
    joined = {r.county: float(r.total_spend) for r in A.top_counties_by_spend(fact, M.dim_counties(sales)).collect()}
    one_scan = {r.county: float(r.total_spend) for r in A.top_counties_by_spend_from_sales(sales).collect()}
    assert joined == one_scan == {None: 6.0, "Seven": 5.0, "Seven ": 5.0}


def test_checks_fail_and_pass(spark):
    empty = raw(spark, {}).limit(0)
    one = raw(spark, {})
    report = {r.table_name: r.passed for r in Q.check_non_empty({"empty": empty, "one": one}).collect()}
    assert report == {"empty": False, "one": True}
    nulls = raw(spark, {"invoice_number": None}, {"invoice_number": ""})
    r = Q.check_not_null(nulls, "invoice_number", "liquor_sales").first()
    assert (r.observed, r.passed) == (1, False)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    r = P.profile_numeric({"t": df}).first()
    assert (r["count"], r.p25, r.p50, r.p75, r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    empty = P.profile_numeric({"t": df.where("x is null")}).first()
    assert empty["count"] == 0 and empty.p50 is None and empty.mean is None


def test_constant_temperature_gives_null_correlation(spark):
    fact = spark.createDataFrame(
        [(float(c), dt.date(2016, m, 1), dt.date(2016, m, 1), 10.0, "1.00") for c in (1, 2) for m in (1, 2, 3)],
        "county_number double, sales_date date, d2 date, climate_temp double, sales_usd string",
    ).withColumn("sales_usd", F.col("sales_usd").cast("decimal(10,2)"))
    r = A.temperature_effect(fact).first()
    assert r.county_months == 6 and r.correlation is None and r.slope is None


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2.0)], "`Average Temperature` int, `Latitude (generated)` double")
    assert C.normalize_column_names(df).columns == ["average_temperature", "latitude_generated"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        C.normalize_column_names(clash)


def test_weather_layout_is_enforced(spark):
    good = weather(spark, []).withColumnRenamed("climate_temp", "average_temperature")
    C.require_weather_schema(good)
    bad = good.select("state", "county", *good.columns[2:])
    report = {r.column_name: r.passed for r in C.validate_weather_schema(bad).collect()}
    assert report["county"] is False and report["state"] is False and report["year"] is True
    with pytest.raises(C.SchemaMismatch):
        C.load_weather(bad)


def _brute_components(edges, items):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in items:
        find(("i", i))
    for i, d in edges:
        a, b = find(("i", i)), find(("d", d))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        its = [v for k, v in members if k == "i"]
        ds = [v for k, v in members if k == "d"]
        for i in its:
            out[i] = (min(its), len(its), len(ds))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(7)
    rows = []
    for n in range(200):
        rows.append((float(n), f"d{rng.randrange(150)}"))
    for n in range(200, 260):  # a long chain: item n shares a description with n + 1
        rows.append((float(n), f"chain{n}"))
        rows.append((float(n + 1), f"chain{n}"))
    rows.append((999.0, None))
    rows.append((None, "orphan"))
    sales = spark.createDataFrame(rows, "item_number double, description string")
    got = {r.item_number: (r.component_id, r.items, r.descriptions)
           for r in G.description_components(sales).collect()}
    edges = [(i, d) for i, d in rows if i is not None and d is not None]
    items = {i for i, _ in rows if i is not None}
    assert got == _brute_components(edges, items)


def test_quarantine_splits_every_row(spark):
    df = raw(spark, {"invoice_number": "a"}, {"invoice_number": "", "zipcode": "1-2"},
             {"invoice_number": None}, {"invoice_number": "b", "pack": "x", "sales_usd": "$1"})
    good, bad = Q.quarantine_sales(df)
    reasons = {r.invoice_number: r.reason for r in bad.collect()}
    assert good.count() + bad.count() == df.count()
    assert reasons == {"": "invoice_number,zipcode", None: "invoice_number", "b": "pack,sales_usd"}


def test_latest_and_first_delivery(spark):
    t = dt.datetime
    df = raw(
        spark,
        {"invoice_number": "a", "bottles_sold": "5", "ingested_at": t(2016, 1, 11)},
        {"invoice_number": "a", "bottles_sold": "4", "ingested_at": t(2016, 2, 1), "source_file": "f.fix"},
        {"invoice_number": "a", "bottles_sold": "3", "ingested_at": t(2016, 2, 1), "source_file": "f.csv"},
        {"invoice_number": None},
    )
    latest = Q.latest_delivery_per_invoice(df).collect()
    first = Q.first_arrival_per_invoice(df).collect()
    assert [(r.invoice_number, r.bottles_sold) for r in latest] == [("a", "4")]
    assert [(r.invoice_number, r.bottles_sold) for r in first] == [("a", "5")]


def compared_lines(spark, monkeypatch, question) -> list:
    """Invoice numbers of the lines that are compared in full, of ``a, b, b, c`` and two without a number."""
    compared, collapse = [], Q.collapse_copies
    monkeypatch.setattr(Q, "collapse_copies", lambda rows: compared.append(rows) or collapse(rows))
    question(raw(spark, *[{"invoice_number": n, "pack": str(i)} for i, n in enumerate(["a", "b", "b", "c", None, None])])).collect()
    return sorted((r.invoice_number for r in compared[0].collect()), key=str)


def test_latest_delivery_compares_only_repeated_invoices(spark, monkeypatch):
    assert compared_lines(spark, monkeypatch, Q.latest_delivery_per_invoice) == ["b", "b"]


def test_too_many_repeated_invoices_to_broadcast(spark, monkeypatch):
    df = raw(spark, *[{"invoice_number": n, "pack": str(i)} for i, n in enumerate("abbcdda")])
    expected = sorted(map(tuple, Q.latest_delivery_per_invoice(df).collect()))
    monkeypatch.setattr(Q, "BROADCAST_MAX_KEYS", 2)
    assert sorted(map(tuple, Q.latest_delivery_per_invoice(df).collect())) == expected and len(expected) == 4


def test_first_arrival_compares_only_repeated_invoices(spark, monkeypatch):
    assert compared_lines(spark, monkeypatch, Q.first_arrival_per_invoice) == ["b", "b"]


def test_corrections_compare_only_repeated_invoices(spark, monkeypatch):
    assert compared_lines(spark, monkeypatch, Q.invoice_corrections) == ["b", "b"]


def test_file_report_compares_only_repeated_invoices(spark, monkeypatch):
    assert compared_lines(spark, monkeypatch, Q.file_quality_report) == [None, None, "b", "b"]


def test_approx_distinct_within_tolerance(spark, data_dir):
    sales = C.cleanse_sales(spark.read.parquet(f"{data_dir}/sf0.01/liquor_lines.parquet"))
    approx = {r.county_number: r.distinct_items for r in A.approx_distinct_items_per_county(sales).collect()}
    exact = {r.county_number: r.n for r in sales.groupBy("county_number").agg(
        F.count_distinct("item_number").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert (approx[k] == 0) == (n == 0)
        assert abs(approx[k] - n) <= 0.1 * n


def test_approx_quartiles_rank_bound(spark, data_dir):
    from decanter.operators.cleanse import stage_sales

    staged = stage_sales(spark.read.parquet(f"{data_dir}/sf0.01/liquor_lines.parquet"))
    approx = P.profile_numeric({"s": staged}, exact=False).collect()
    for r in approx:
        vals = sorted(x[0] for x in staged.select(F.col(r.column_name).cast("double")).collect() if x[0] is not None)
        n = len(vals)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            target = -(-int(q * n * 1000) // 1000)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.column_name, q)


def test_quarantine_tables_split_the_input(spark, scratch):
    df = raw(spark, {"invoice_number": "a"}, {"invoice_number": "b", "zipcode": "1-2"}, {"invoice_number": "c"})
    Q.quarantine_to_tables(df, f"{scratch}/bad", f"{scratch}/good")
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    good = spark.read.parquet(f"{scratch}/good").collect()
    assert [r.invoice_number for r in bad] == ["b"] and bad[0].reason == "zipcode"
    assert sorted(r.invoice_number for r in good) == ["a", "c"]
    assert good[0].county == "Bel Harrow"


@pytest.mark.parametrize("accuracy", [50, 400])
def test_exact_quartiles_through_sketch_brackets(spark, data_dir, accuracy):
    import duckdb

    from decanter.operators.cleanse import stage_sales
    from decanter.plans.reference_sql import PROFILE_NUMERIC
    from tests.conftest import assert_same_rows

    root = f"{data_dir}/sf0.01"
    staged = stage_sales(spark.read.parquet(f"{root}/liquor_lines.parquet"))
    weather = spark.read.parquet(f"{root}/county_weather.parquet")
    got = P.profile_numeric({"staged_sales": staged, "county_weather": weather}, accuracy=accuracy)
    con = duckdb.connect()
    for t in ("liquor_lines", "county_weather"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    assert_same_rows(got.collect(), con.execute(PROFILE_NUMERIC).fetchall(), label=f"accuracy {accuracy}")


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_quartiles_of_columns_of_every_length(spark, accuracy):
    rng = random.Random(5)
    lengths = [0, 1, 2, 3, 4, 5, 9, 40, 333, 2000, 2000]
    columns = [[float(rng.choice([1, 1, 2, rng.randint(-500, 500)])) for _ in range(n)] for n in lengths]
    columns[-1] = [7.0] * 1999 + [8.0]
    rows = [tuple(c[i] if i < len(c) else None for c in columns) for i in range(2000)]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(len(lengths)))).repartition(7)
    got = {r.column_name: (r["count"], r.p25, r.p50, r.p75) for r in P.profile_numeric({"t": df}, accuracy=accuracy).collect()}
    for i, values in enumerate(columns):
        quartiles = np.quantile(values, [0.25, 0.5, 0.75]) if values else [None] * 3
        assert got[f"c{i}"] == (len(values), *quartiles), f"{len(values)} values"


def test_components_of_a_long_path_in_an_awkward_order(spark):
    path = [0, *range(1000, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "a long, b long")
    found = {r.node: r.component for r in G.connected_components(edges).collect()}
    assert found == dict.fromkeys(range(1001), 0)


def test_constant_temperature_has_no_slope(spark):
    rows = [(1.0, dt.date(2018, m, 1), 0.1, Decimal(m * 10)) for m in (1, 2, 2, 2)]
    fact = spark.createDataFrame(rows, "county_number double, sales_date date, climate_temp double, sales_usd decimal(10,2)")
    assert tuple(A.temperature_effect(fact).first()) == (2, None, None)
    assert tuple(A.temperature_effect_by_county(fact).first()) == (1.0, 2, None, None)
