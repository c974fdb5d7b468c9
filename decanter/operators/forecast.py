"""Weekly spend forecast per county from history, temperature and holidays.

Direct multi-horizon regression: for an origin week ``t`` and horizon ``h``
the target is the spend of week ``t + h``; features are known at ``t`` (this
week's spend, 4- and 13-week means, the spend a year before the target week)
or calendar facts of the target week (the county's normal temperature for
that month and the number of holiday dates in it). One Spark ML linear model
is fitted over every county, origin and horizon; forecasts are made from each
county's last week.

Everything is computed on the dense weekly series per county (one row per
county and week), built from one aggregation of the fact; lags are window
functions partitioned by county, so no step gathers a county's lines.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import week_start
from decanter.operators.analytics import attach_one_row, weekly_county_spend
from decanter.operators.model import LOOKUP_MAX_ROWS
from decanter.session import bounded_broadcast, checkpoint

HORIZON = 4
FEATURES = ["spend_now", "mean_4", "mean_13", "year_before", "normal_temp", "holidays", "horizon"]


def _temperature_normals(fact: DataFrame) -> DataFrame:
    """Mean temperature per county and calendar month over the known years."""
    return (
        fact.where(F.col("climate_temp").isNotNull() & F.col("county_number").isNotNull())
        .groupBy("county_number", F.month("sales_date").alias("_month"))
        .agg(F.avg("climate_temp").alias("normal_temp"))
    )


def _holiday_weeks(holidays: DataFrame) -> DataFrame:
    return (
        holidays.where(F.col("date").isNotNull())
        .select("date")
        .distinct()
        .groupBy(week_start("date").alias("_target"))
        .agg(F.count(F.lit(1)).alias("holidays"))
    )


def _origin_features(weekly: DataFrame) -> DataFrame:
    """Per county and week: the features known at that week."""
    w = Window.partitionBy("county_number").orderBy("week_start")
    s = F.col("spend").cast("double")
    return weekly.select(
        "county_number",
        "week_start",
        s.alias("spend_now"),
        F.avg(s).over(w.rowsBetween(-3, 0)).alias("mean_4"),
        F.avg(s).over(w.rowsBetween(-12, 0)).alias("mean_13"),
        *[F.lead(s, h).over(w).alias(f"_y{h}") for h in range(1, HORIZON + 1)],
        *[F.lag(s, 52 - h).over(w).alias(f"_yb{h}") for h in range(1, HORIZON + 1)],
        F.row_number().over(w.orderBy(F.col("week_start").desc())).alias("_from_end"),
    )


def _expand(origins: DataFrame, normals: DataFrame, holiday_weeks: DataFrame) -> DataFrame:
    """One row per origin and horizon, with target week features joined."""
    rows = origins.select(
        "county_number",
        "week_start",
        "spend_now",
        "mean_4",
        "mean_13",
        "_from_end",
        F.explode(F.array(*[
            F.struct(F.lit(h).alias("horizon"), F.col(f"_y{h}").alias("label"), F.col(f"_yb{h}").alias("year_before"))
            for h in range(1, HORIZON + 1)
        ])).alias("_h"),
    ).select("*", "_h.*").drop("_h")
    rows = rows.withColumn("_target", F.date_add("week_start", F.col("horizon") * 7))
    rows = rows.join(bounded_broadcast(holiday_weeks, LOOKUP_MAX_ROWS), "_target", "left")
    rows = rows.withColumn("_target_month", F.month("_target"))
    lookup = normals.select(
        F.col("county_number").alias("_n_county"), F.col("_month").alias("_target_month"), "normal_temp"
    )
    rows = rows.join(
        bounded_broadcast(lookup, LOOKUP_MAX_ROWS),
        (rows["county_number"] == lookup["_n_county"]) & (rows["_target_month"] == lookup["_target_month"]),
        "left",
    ).drop("_n_county", "_target_month")
    return rows.select(
        "county_number",
        F.col("week_start").alias("origin_week"),
        F.col("_target").alias("week_start"),
        F.col("horizon").cast("double").alias("horizon"),
        "spend_now",
        "mean_4",
        "mean_13",
        F.coalesce("year_before", "mean_13").alias("year_before"),
        "normal_temp",
        F.coalesce(F.col("holidays"), F.lit(0)).cast("double").alias("holidays"),
        "label",
        "_from_end",
    )


def forecast_frame(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """All (county, origin, horizon) rows with features and, where known, the
    realised spend (``label``); checkpointed, as it is read more than once."""
    weekly = weekly_county_spend(fact)
    normals = checkpoint(_temperature_normals(fact))
    rows = _expand(_origin_features(weekly), normals, _holiday_weeks(holidays))
    overall = normals.agg(F.avg("normal_temp").alias("_overall"))
    rows = attach_one_row(rows, overall)
    return checkpoint(
        rows.withColumn("normal_temp", F.coalesce("normal_temp", "_overall", F.lit(0.0))).drop("_overall")
    )


def fit(rows: DataFrame) -> LinearRegressionModel:
    train = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.where(F.col("label").isNotNull())
    )
    return LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                            elasticNetParam=0.0).fit(train)


def predict(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    out = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return out.select(
        "county_number",
        "origin_week",
        "week_start",
        F.col("horizon").cast("int").alias("horizon"),
        F.round("prediction", 2).alias("forecast_spend"),
    )


def weekly_spend_forecast(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forecast spend for the ``HORIZON`` weeks after each county's last week."""
    rows = forecast_frame(fact, holidays)
    model = fit(rows)
    return predict(model, rows.where(F.col("_from_end") == 1))
