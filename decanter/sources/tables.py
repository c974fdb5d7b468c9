"""Staged tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read staged table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose tables to ad-hoc ``spark.sql`` under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
