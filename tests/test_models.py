"""Model-based queries: held-out accuracy of the forecast, and k-means
assignments checked against the fitted centres by brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from decanter.operators import analytics as A
from decanter.operators import cleanse as C
from decanter.operators import forecast as FC
from decanter.operators import model as M
from decanter.operators import segments as SG


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sales = C.cleanse_sales(spark.read.parquet(f"{root}/liquor_lines.parquet"))
    weather = C.load_weather(spark.read.parquet(f"{root}/county_weather.parquet"))
    holidays = C.cleanse_holidays(spark.read.parquet(f"{root}/holiday_calendar.parquet"))
    return sales, M.fact_sales(sales, weather), holidays


def test_forecast_beats_last_week_on_held_out_weeks(tables):
    _, fact, holidays = tables
    actual = A.weekly_county_spend(fact).select(
        "county_number", "week_start", F.col("spend").cast("double").alias("actual"))
    model_err, naive_err = [], []
    for cut in ["2019-06-01", "2019-12-01", "2020-03-01"]:
        rows = FC.forecast_frame(fact.where(F.col("sales_date") < F.lit(cut)), holidays)
        origins = rows.where(F.col("_from_end") == 1)
        pred = FC.predict(FC.fit(rows), origins).join(
            origins.select("county_number", "week_start", "spend_now"), ["county_number", "week_start"])
        r = pred.join(actual, ["county_number", "week_start"]).agg(
            F.avg(F.abs(F.col("forecast_spend") - F.col("actual"))).alias("model"),
            F.avg(F.abs(F.col("spend_now") - F.col("actual"))).alias("naive"),
        ).first()
        model_err.append(r.model)
        naive_err.append(r.naive)
    assert np.mean(model_err) < np.mean(naive_err)


def test_forecast_covers_each_county_and_horizon(tables):
    _, fact, holidays = tables
    out = FC.weekly_spend_forecast(fact, holidays).collect()
    last = {r.county_number: r.last for r in fact.where(F.col("county_number").isNotNull() & F.col("sales_date").isNotNull())
            .groupBy("county_number").agg(F.max("sales_date").alias("last")).collect()}
    assert {r.county_number for r in out} == set(last)
    assert len(out) == len(last) * FC.HORIZON
    for r in out:
        assert r.week_start > last[r.county_number]
        assert (r.week_start - r.origin_week).days == 7 * r.horizon


def test_segments_are_nearest_centres(tables):
    sales, _, _ = tables
    features = SG.store_features(sales)
    model = SG.fit_segments(features, k=4, seed=3)
    scored = model.transform(features).select("store_number", "features", "segment").collect()
    centres = np.array(model.stages[-1].clusterCenters())
    assert len({r.store_number for r in scored}) == len(scored) == sales.select("store_number").distinct().where(
        "store_number is not null").count()
    for r in scored:
        d = ((centres - r.features.toArray()) ** 2).sum(axis=1)
        assert d[r.segment] <= d.min() + 1e-9
    out = SG.store_segments(sales, k=4, seed=3)
    assert out.count() == len(scored) and out.select("segment").distinct().count() <= 4


def test_a_single_store_or_none_can_be_segmented(spark, data_dir):
    sales = C.cleanse_sales(spark.read.parquet(os.path.join(data_dir, "sf0.001", "liquor_lines.parquet")))
    one = sales.where(F.col("store_number") == 9001)
    assert [(r.store_number, r.segment) for r in SG.store_segments(one).collect()] == [(9001.0, 0)]
    assert SG.store_segments(sales.limit(0)).count() == 0
