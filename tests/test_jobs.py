"""Writing jobs: the star-schema build, the weekly append and the partitioned
fact, run against the sf0.001 tables in a fresh folder per test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from decanter.operators import cleanse as C
from decanter.operators import model as M
from decanter.plans import jobs as J
from decanter.schema import FACT_COLUMNS, STAR_TABLES


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")

    def read(t):
        return spark.read.parquet(f"{root}/{t}.parquet")

    return {
        "raw": read("liquor_lines"),
        "batch": read("liquor_batch"),
        "holidays": C.cleanse_holidays(read("holiday_calendar")),
        "weather": C.load_weather(read("county_weather")),
    }


def _counts(spark, root):
    return {t: spark.read.parquet(f"{root}/{t}").count() for t in STAR_TABLES}


def _snapshot(spark, root):
    return {t: sorted(map(tuple, spark.read.parquet(f"{root}/{t}").collect()), key=str) for t in STAR_TABLES}


def test_build_writes_six_tables_and_reruns_in_place(spark, inputs, scratch):
    out = os.path.join(scratch, "star")
    first = {r.table_name: r.row_count for r in J.build_star_schema(
        spark, inputs["raw"], inputs["holidays"], inputs["weather"], out).collect()}
    assert set(first) == set(STAR_TABLES)
    assert _counts(spark, out) == first
    sales = C.cleanse_sales(inputs["raw"])
    fact = spark.read.parquet(f"{out}/liquor_sales")
    expected = M.fact_sales(sales, inputs["weather"])
    assert fact.columns == FACT_COLUMNS
    assert fact.exceptAll(expected).count() == 0 and expected.exceptAll(fact).count() == 0
    second = {r.table_name: r.row_count for r in J.build_star_schema(
        spark, inputs["raw"], inputs["holidays"], inputs["weather"], out).collect()}
    assert second == first == _counts(spark, out)


def test_failed_check_writes_nothing(spark, inputs, scratch):
    out = os.path.join(scratch, "star")
    bad = inputs["raw"].withColumn("invoice_number", F.when(F.rand(1) < 0.5, F.lit(None)).otherwise(F.col("invoice_number")))
    with pytest.raises(J.ChecksFailed):
        J.build_star_schema(spark, bad, inputs["holidays"], inputs["weather"], out)
    assert not os.path.exists(out) or not any(os.scandir(out))
    empty = inputs["raw"].limit(0)
    with pytest.raises(J.ChecksFailed):
        J.build_star_schema(spark, empty, inputs["holidays"], inputs["weather"], out)
    assert not os.path.exists(out) or not any(os.scandir(out))


def test_append_is_idempotent(spark, inputs, scratch):
    out = os.path.join(scratch, "star")
    J.build_star_schema(spark, inputs["raw"], inputs["holidays"], inputs["weather"], out)
    before = _counts(spark, out)
    first = {r.table_name: (r.row_count, r.added) for r in J.append_weekly(
        spark, out, inputs["batch"], inputs["holidays"], inputs["weather"]).collect()}
    assert first["liquor_sales"][1] > 0
    assert all(first[t][0] == before[t] + first[t][1] for t in STAR_TABLES)
    fact = spark.read.parquet(f"{out}/liquor_sales")
    assert fact.groupBy("invoice_number").count().where("count > 1").count() == \
        C.cleanse_sales(inputs["raw"]).groupBy("invoice_number").count().where("count > 1").count()
    state = _snapshot(spark, out)
    second = {r.table_name: (r.row_count, r.added) for r in J.append_weekly(
        spark, out, inputs["batch"], inputs["holidays"], inputs["weather"]).collect()}
    assert all(v[1] == 0 for v in second.values())
    assert _snapshot(spark, out) == state


def test_append_resumes_after_a_stop(spark, inputs, scratch):
    straight = os.path.join(scratch, "straight")
    resumed = os.path.join(scratch, "resumed")
    for root in (straight, resumed):
        J.build_star_schema(spark, inputs["raw"], inputs["holidays"], inputs["weather"], root)
    J.append_weekly(spark, straight, inputs["batch"], inputs["holidays"], inputs["weather"])

    # A run that stopped after the dimensions and part of the fact.
    old, new = J.read_star_schema(spark, resumed), J.read_star_schema(spark, straight)
    for name in set(STAR_TABLES) - {"liquor_sales"}:
        new[name].subtract(old[name]).write.mode("append").parquet(f"{resumed}/{name}")
    added = new["liquor_sales"].join(old["liquor_sales"], "invoice_number", "left_anti").select(new["liquor_sales"].columns)
    added.where("pmod(xxhash64(invoice_number), 2) = 0").write.mode("append").parquet(f"{resumed}/liquor_sales")

    J.append_weekly(spark, resumed, inputs["batch"], inputs["holidays"], inputs["weather"])
    assert _snapshot(spark, resumed) == _snapshot(spark, straight)


def test_repeating_an_older_batch_loses_nothing(spark, inputs, scratch):
    out = os.path.join(scratch, "star")
    J.build_star_schema(spark, inputs["raw"], inputs["holidays"], inputs["weather"], out)
    some = inputs["batch"].where("invoice_number is not null")
    # Items and vendors made up for the test, so that the second batch has new ones.
    later = some.limit(20).select(
        *[F.concat(F.col(c), F.lit("-later")).alias(c) if c in ("invoice_number", "description", "vendor_name") else c
          for c in some.columns])
    J.append_weekly(spark, out, some, inputs["holidays"], inputs["weather"])
    grown = {r.table_name: r.added for r in
             J.append_weekly(spark, out, later, inputs["holidays"], inputs["weather"]).collect()}
    assert grown["items"] > 0 and grown["vendors"] > 0
    state = _snapshot(spark, out)
    again = J.append_weekly(spark, out, some, inputs["holidays"], inputs["weather"]).collect()
    assert all(r.added == 0 for r in again)
    assert _snapshot(spark, out) == state


def test_append_with_null_invoice_changes_nothing(spark, inputs, scratch):
    out = os.path.join(scratch, "star")
    J.build_star_schema(spark, inputs["raw"], inputs["holidays"], inputs["weather"], out)
    state = _snapshot(spark, out)
    batch = inputs["batch"].withColumn(
        "invoice_number", F.when(F.col("invoice_number") == F.lit(inputs["batch"].first().invoice_number),
                                 F.lit(None)).otherwise(F.col("invoice_number")))
    res = J.append_weekly(spark, out, batch, inputs["holidays"], inputs["weather"]).collect()
    assert all(r.added == 0 for r in res)
    assert _snapshot(spark, out) == state


def test_partitioned_sink_replaces_partitions(spark, inputs, scratch):
    out = os.path.join(scratch, "by_month")
    fact = M.fact_sales(C.cleanse_sales(inputs["raw"]), inputs["weather"])
    first = {(r.year, r.month): r.rows for r in J.sink_partitioned(fact, out).collect()}
    again = {(r.year, r.month): r.rows for r in J.sink_partitioned(fact, out).collect()}
    assert first == again and sum(first.values()) == fact.count()
    (y, m), n = next((k, v) for k, v in first.items() if k[0] is not None)
    month = spark.read.parquet(f"{out}/year={y}/month={m}")
    assert month.count() == n
    assert month.where((F.year("sales_date") != y) | (F.month("sales_date") != m)).count() == 0
    only = fact.where((F.year("sales_date") == y) & (F.month("sales_date") == m))
    assert [tuple(r) for r in J.sink_partitioned(only, out).collect()] == [(y, m, n)]
    assert J.sink_partitioned(fact.limit(0), out).collect() == []
    assert spark.read.parquet(out).count() == fact.count()


def test_written_tables_answer_sql_through_views(spark, inputs, scratch):
    from decanter.operators import analytics as A
    from decanter.sources import register_views

    out = os.path.join(scratch, "star")
    J.build_star_schema(spark, inputs["raw"], inputs["holidays"], inputs["weather"], out)
    register_views(J.read_star_schema(spark, out))
    by_sql = spark.sql("""
        SELECT c.county, CAST(sum(f.sales_usd) AS DECIMAL(20,2)) AS total_spend
        FROM liquor_sales f LEFT JOIN counties c ON c.county_number = f.county_number
        GROUP BY c.county ORDER BY total_spend DESC NULLS LAST, county ASC NULLS LAST LIMIT 5""").collect()
    by_library = A.top_counties_by_spend_from_sales(C.cleanse_sales(inputs["raw"])).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in by_library]


def test_command_line_build_append_and_query(spark, data_dir, scratch):
    from decanter.__main__ import main

    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "warehouse")
    assert main(["build", "--tables", tables, "--out", out], spark=spark) == 0
    before = spark.read.parquet(f"{out}/liquor_sales").count()
    assert main(["append", "--tables", tables, "--out", out], spark=spark) == 0
    assert spark.read.parquet(f"{out}/liquor_sales").count() > before
    result = os.path.join(scratch, "top")
    assert main(["query", "top_counties_by_spend", "--tables", tables, "--out", result], spark=spark) == 0
    assert spark.read.parquet(result).columns == ["county", "total_spend"]
    assert main(["query", "no_such_query", "--tables", tables], spark=spark) == 2
