"""Column expressions on hand-built values (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions import (
    calendar_parts,
    label_fingerprint,
    parse_day_first_date,
    point_latitude,
    point_longitude,
    proper_case,
    recode,
    typed,
    utc_date,
    week_start,
)
from decanter.schema import CATEGORY_SPELLINGS


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_day_first_dates(spark):
    cases = {
        "5/3/17": dt.date(2017, 3, 5),
        "05/03/17": dt.date(2017, 3, 5),
        "5/3/2017": dt.date(2017, 3, 5),
        "25/12/66": dt.date(1966, 12, 25),
        "29/2/00": dt.date(2000, 2, 29),
        "31/2/17": None,
        "1/1/49": dt.date(2049, 1, 1),
        "1/1/50": dt.date(1950, 1, 1),
        "29/2/52": dt.date(1952, 2, 29),
        "29/2/51": None,
        "005/3/17": None,
        "5/003/17": None,
        "5/3/017": None,
        "1/13/17": None,
        "0/1/17": None,
        "x": None,
        "": None,
        None: None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_day_first_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_day_first_dates_other_century_window(spark):
    rows = one_col(spark, ["1/1/00", "1/1/99", "29/2/00"]).select(
        "v", parse_day_first_date("v", first_year=1900).alias("d")
    ).collect()
    assert {r.v: r.d for r in rows} == {
        "1/1/00": dt.date(1900, 1, 1),
        "1/1/99": dt.date(1999, 1, 1),
        "29/2/00": None,  # 1900 is not a leap year
    }


def test_point_tokens(spark):
    rows = one_col(spark, ["POINT (-1.5 2.5)", None, "", "x", "POINT (-94.1)"]).select(
        "v", point_latitude("v").alias("lat"), point_longitude("v").alias("lon")
    ).collect()
    got = {r.v: (r.lat, r.lon) for r in rows}
    assert got["POINT (-1.5 2.5)"] == ("2.5", "-1.5")
    assert got[None] == (None, None)
    assert got[""] == (None, None)
    assert got["x"] == (None, None)
    assert got["POINT (-94.1)"] == (None, "-94.1)")


def test_proper_case(spark):
    rows = one_col(spark, ["BLACK HAWK", "O'BRIEN", "bel  harrow ", "mcARRAN", None]).select(
        "v", proper_case("v").alias("p")
    ).collect()
    assert {r.v: r.p for r in rows} == {
        "BLACK HAWK": "Black Hawk",
        "O'BRIEN": "O'brien",
        "bel  harrow ": "Bel  Harrow ",
        "mcARRAN": "Mcarran",
        None: None,
    }


def test_calendar_parts_iso_week_and_sunday(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),)], "d date")
    parts = calendar_parts("d")
    r = df.select(*[parts[k].alias(k) for k in parts]).first()
    assert (r.day, r.week, r.month, r.year, r.weekday) == (1, 52, 1, 2017, 1)


def test_week_start_is_monday(spark):
    days = [dt.date(2020, 6, 28) + dt.timedelta(days=i) for i in range(9)]
    rows = spark.createDataFrame([(d,) for d in days], "d date").select("d", week_start("d").alias("w")).collect()
    for r in rows:
        assert r.w.weekday() == 0 and 0 <= (r.d - r.w).days < 7


def test_recode_exact_only(spark):
    rows = one_col(spark, ["American Vodkas", "AMERICAN VODKAS", None, "Temporary &  Specialty Packages"]).select(
        "v", recode("v", CATEGORY_SPELLINGS).alias("r")
    ).collect()
    assert {r.v: r.r for r in rows} == {
        "American Vodkas": "American Vodka",
        "AMERICAN VODKAS": "AMERICAN VODKAS",
        None: None,
        "Temporary &  Specialty Packages": "Temporary & Specialty Packages",
    }


def test_typed_invalid_text_is_null(spark):
    df = spark.createDataFrame([("712-2", "$3.50", "57.0", "57.0"), ("52001", "3.50", "12", "1e3")],
                               "z string, m string, i string, d string")
    rows = df.select(
        typed("z", T.IntegerType()).alias("z"),
        typed("m", T.DecimalType(10, 2)).alias("m"),
        typed("i", T.IntegerType()).alias("i"),
        typed("d", T.DoubleType()).alias("d"),
    ).collect()
    assert rows[0].z is None and rows[0].m is None and rows[0].i is None and rows[0].d == 57.0
    assert rows[1].z == 52001 and float(rows[1].m) == 3.5 and rows[1].i == 12 and rows[1].d == 1000.0


def test_label_fingerprint(spark):
    rows = one_col(spark, ["Founders’ Day", "Founders' Day", "AMERICAN VODKAS", "American Vodka ",
                           "Cocktails /RTD", "Cocktails / RTD"]).select(
        "v", label_fingerprint("v").alias("f")).collect()
    f = {r.v: r.f for r in rows}
    assert f["Founders’ Day"] == f["Founders' Day"] == "foundersday"
    assert f["AMERICAN VODKAS"] == f["American Vodka "] == "americanvodka"
    assert f["Cocktails /RTD"] == f["Cocktails / RTD"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 7, 5, 23, 30),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        ts = spark.createDataFrame([("2020-07-06T02:30:00Z",)], "s string").select(
            F.to_timestamp("s").alias("t"))
        assert ts.select(utc_date("t")).first()[0] == dt.date(2020, 7, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert df.count() == 1
