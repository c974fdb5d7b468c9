"""Parquet sinks for the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Rows per output file; keeps files near a few hundred MB for fact rows.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    files: int | None = None,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``files`` lowers the number of output files with ``coalesce`` (no
    shuffle) for small tables; large tables keep their scan partitioning and
    are split by ``max_records_per_file``. ``mode`` is a Spark save mode; the
    default replaces an earlier run's output instead of appending to it.
    """
    out = df.coalesce(files) if files else df
    (
        out.write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(path)
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    *,
    spread_cols: Sequence[str] = (),
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    Rows are range-partitioned on the partition columns followed by
    ``spread_cols``: each task then covers a contiguous slice of few output
    partitions, and one large month is split over many tasks instead of
    landing on a single one. ``maxRecordsPerFile`` bounds file size.
    """
    (
        df.repartitionByRange(*partition_cols, *spread_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
