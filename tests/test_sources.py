"""File readers: round trips through the raw delivery formats."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.operators import cleanse as C
from decanter.schema import SALES_COLUMNS
from decanter.sources import read_csv_by_name, read_csv_with_header, read_json_array, read_sales_csv
from tests.conftest import assert_same_rows


def test_sales_csv_round_trip(spark, data_dir, scratch):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "liquor_lines.parquet"))
    text = raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SALES_COLUMNS])
    path = os.path.join(scratch, "sales_csv")
    (text.write.option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_sales_csv(spark, path)
    assert back.columns == SALES_COLUMNS
    assert_same_rows(back.collect(), text.collect(), label="csv text")
    assert_same_rows(C.cleanse_sales(back).collect(), C.cleanse_sales(text).collect(), label="cleaned")


def test_holiday_json_array(spark, data_dir, scratch):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "holiday_calendar.parquet")).collect()
    path = os.path.join(scratch, "holidays.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"Date": r.Date, "Holiday": r.Holiday} for r in rows], f, indent=4, ensure_ascii=False)
    back = read_json_array(spark, path, "Date string, Holiday string")
    assert_same_rows(back.collect(), [tuple(r) for r in rows], label="json")


WEATHER_SCHEMA = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("average_temperature", T.DoubleType()),
    T.StructField("latitude_generated", T.DoubleType()),
    T.StructField("longitude_generated", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


@pytest.fixture
def weather_files(data_dir, scratch):
    w = pd.read_parquet(os.path.join(data_dir, "sf0.001", "county_weather.parquet"))
    cols = [f.name for f in WEATHER_SCHEMA.fields]
    paths = []
    for i, (name, month) in enumerate(w.groupby("source_file")):
        part = month[cols]
        if i == 1:
            part = part[list(reversed(cols))]  # a delivery with its columns reordered
        p = os.path.join(scratch, "weather", name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        part.to_csv(p, index=False, lineterminator="\r\n")
        paths.append(p)
        if i == 3:
            break
    return w[w["source_file"].isin([os.path.basename(p) for p in paths])][cols], paths


def test_weather_stacked_by_name(spark, weather_files):
    expected, paths = weather_files
    got = read_csv_by_name(spark, paths, WEATHER_SCHEMA)
    assert got.columns == [f.name for f in WEATHER_SCHEMA.fields]
    assert_same_rows(got.collect(), list(expected.itertuples(index=False, name=None)), label="by name")


def test_reordered_header_is_rejected(spark, weather_files):
    _, paths = weather_files
    with pytest.raises(Exception):
        read_csv_with_header(spark, paths, WEATHER_SCHEMA).collect()
    read_csv_with_header(spark, [paths[0]], WEATHER_SCHEMA).collect()
