"""Store segments: k-means over what each store buys and how it orders.

Features per store, all shares so stores of any size compare:

* category mix: share of litres per category, with spelling variants merged
  by their fingerprint (case, spacing, punctuation, plural);
* bottle sizes: share of bottles per bottle volume;
* order rhythm: ordering days per active week, lines per ordering day, and
  the share of ordering days on each weekday.

Features come from two aggregations (per store and label, then per store) and
Spark's pivot; clustering is Spark ML's distributed k-means on standardized
features, so the work grows with stores, not sales lines, after the first
aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import label_fingerprint, week_start
from decanter.session import checkpoint


def _shares(sales: DataFrame, label, measure, prefix: str) -> DataFrame:
    per = sales.groupBy("store_number", label.alias("_label")).agg(F.sum(measure).alias("_v"))
    wide = per.groupBy("store_number").pivot("_label").agg(F.first("_v")).na.fill(0)
    cols = [c for c in wide.columns if c != "store_number"]
    total = sum((F.col(f"`{c}`") for c in cols), F.lit(0.0))
    return wide.select(
        "store_number",
        *[F.when(total != 0, F.col(f"`{c}`") / total).otherwise(0.0).alias(f"{prefix}{i}")
          for i, c in enumerate(cols)],
    )


def store_features(sales: DataFrame) -> DataFrame:
    """One row per store: purchase mix and ordering rhythm features, plus
    ``lines``, ``spend``, ``litres`` and ``top_category`` for reporting."""
    s = sales.where(F.col("store_number").isNotNull())
    cat = F.coalesce(label_fingerprint("category_name"), F.lit("unknown"))
    size = F.coalesce(F.col("bottle_volume").cast("string"), F.lit("unknown"))
    categories = _shares(s, cat, F.coalesce(F.col("volume_sold_litres").cast("double"), F.lit(0.0)), "cat_")
    sizes = _shares(s, size, F.coalesce(F.col("bottles_sold").cast("double"), F.lit(0.0)), "size_")

    dated = s.where(F.col("sales_date").isNotNull())
    days = dated.groupBy("store_number", "sales_date").agg(F.count(F.lit(1)).alias("_lines"))
    rhythm = days.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_distinct(week_start("sales_date")).alias("_weeks"),
        F.avg("_lines").alias("lines_per_order_day"),
        *[F.avg((F.dayofweek("sales_date") == d).cast("double")).alias(f"weekday_{d}") for d in range(1, 8)],
    ).select(
        "store_number",
        (F.col("_days") / F.col("_weeks")).alias("order_days_per_week"),
        "lines_per_order_day",
        *[f"weekday_{d}" for d in range(1, 8)],
    )

    top = s.groupBy("store_number", F.col("category_name")).agg(
        F.sum("volume_sold_litres").alias("_l")
    )
    top = top.withColumn(
        "_rn",
        F.row_number().over(
            Window.partitionBy("store_number").orderBy(
                F.col("_l").desc_nulls_last(), F.col("category_name").asc_nulls_last())
        ),
    ).where("_rn = 1").select("store_number", F.col("category_name").alias("top_category"))

    totals = s.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_usd").cast("decimal(20,2)").alias("spend"),
        F.sum("volume_sold_litres").cast("decimal(20,2)").alias("litres"),
    )
    return (
        totals.join(categories, "store_number")
        .join(sizes, "store_number")
        .join(rhythm, "store_number", "left")
        .join(top, "store_number", "left")
        .na.fill(0.0)
    )


REPORT_COLUMNS = ["lines", "spend", "litres", "top_category", "store_number"]


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in REPORT_COLUMNS]


def fit_segments(features: DataFrame, k: int = 5, seed: int = 7) -> PipelineModel:
    """Standardize the features and fit k-means with a fixed seed."""
    cols = feature_columns(features)
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50),
    ]).fit(features)


def store_segments(sales: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Each store's segment with its size, spend, main category and rhythm.

    A single store is segment 0.
    """
    features = checkpoint(store_features(sales))
    n = features.count()
    if n > 1:
        segmented = fit_segments(features, k=min(k, n), seed=seed).transform(features)
    else:
        segmented = features.withColumn("segment", F.lit(0))
    return segmented.select(
        "store_number",
        F.col("segment").cast("int").alias("segment"),
        "lines",
        "spend",
        "litres",
        "top_category",
        F.round("order_days_per_week", 4).alias("order_days_per_week"),
        F.round("lines_per_order_day", 4).alias("lines_per_order_day"),
    )
