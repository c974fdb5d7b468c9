"""Profiling of staged inputs as distributed aggregates.

Each profile is one scan per table: every column's statistics are computed in
a single aggregation and turned into rows with ``stack``; numeric summaries
group ``(column, value)`` rows by column, so columns merge in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions import label_fingerprint
from decanter.session import checkpoint

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.DecimalType, T.ShortType)
QUARTILES = [0.25, 0.5, 0.75]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts per table."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
         for name, df in tables.items()]
    )


def profile_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Name, position and type of every column, read from the table schemas."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL and NULL counts of every column, one scan per table."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count(F.col(_quote(c))).alias(f"c{i}") for i, c in enumerate(df.columns)
        ]
        stack = ", ".join(f"{_sql_text(c)}, c{i}" for i, c in enumerate(df.columns))
        frames.append(
            df.agg(*aggs).selectExpr(
                f"{_sql_text(name)} as table_name",
                f"stack({len(df.columns)}, {stack}) as (column_name, non_null)",
                "__rows",
            ).select("table_name", "column_name", "non_null",
                     (F.col("__rows") - F.col("non_null")).alias("null_count"))
        )
    return _union(frames)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` rows, values as doubles, NULLs kept so that
    every column forms a group."""
    stack = ", ".join(f"{_sql_text(c)}, cast({_quote(c)} as double)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, value)")


PROFILE_COLUMNS = ["table_name", "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]
NAMES = ["p25", "p50", "p75"]


def _with_exact_quartiles(long: DataFrame, aggs: Sequence[Column], accuracy: int) -> DataFrame:
    """Statistics and exact interpolated quartiles of all columns, in two passes.

    The first pass computes ``aggs`` (``count`` among them) and, by a quantile
    sketch, a narrow range of values around every quartile. The second one
    counts each distinct value within these ranges, and all values between two
    ranges as one run with its least and greatest value. The runs in order
    then tell which value stands at a rank, whatever the size of the column,
    and no task holds more than about ``12 / accuracy`` of it.
    """
    v, n, least, most = F.col("value"), F.col("_n"), F.col("_least"), F.col("_most")
    margin = 2.0 / accuracy
    probes = [max(0.0, q - margin) for q in QUARTILES] + [min(1.0, q + margin) for q in QUARTILES]
    summary = checkpoint(
        long.groupBy("column_name").agg(*aggs, F.percentile_approx(v, probes, accuracy).alias("_ends"))
    )
    ends = [F.col("_ends")[i] for i in range(len(probes))]
    ranges = list(zip(ends[:len(QUARTILES)], ends[len(QUARTILES):]))
    within = reduce(Column.__or__, [v.between(low, high) for low, high in ranges])
    gap = reduce(Column.__add__, [(v > high).cast("int") for _, high in ranges])
    one_per_column = F.broadcast(summary.select("column_name", "count", "_ends"))
    runs = (
        long.where(v.isNotNull()).join(one_per_column, "column_name")
        .groupBy("column_name", "count", gap.alias("_gap"), F.when(within, v).alias("_value"))
        .agg(F.count(v).alias("_n"), F.min(v).alias("_least"), F.max(v).alias("_most"))
    )
    earlier = Window.partitionBy("column_name").orderBy("_least").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))

    def value_at(rank: Column) -> Column:
        place = rank - F.col("_before")
        value = (
            F.when((place == 0) | (least == most), least)
            .when(place == n - 1, most)
            .otherwise(F.raise_error(F.lit("a quartile lies outside the range that its sketch gave")).cast("double"))
        )
        return F.max(F.when((place >= 0) & (place < n), value))

    quartiles = []
    for name, q in zip(NAMES, QUARTILES):
        position = (F.col("count") - 1) * F.lit(q)
        low, high = value_at(F.floor(position)), value_at(F.ceil(position))
        quartiles.append((low + (high - low) * (position - F.floor(position))).alias(name))
    return summary.drop("_ends").join(
        placed.groupBy("column_name", "count").agg(*quartiles).drop("count"), "column_name", "left"
    )


def profile_numeric(tables: Mapping[str, DataFrame], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column.

    Values are turned into ``(column, value)`` rows and aggregated per
    column, so columns are summarized in parallel. ``exact`` quartiles
    interpolate at position (n-1)q like pandas' ``describe``. Without
    ``exact``, quartiles come from mergeable sketches within ``1/accuracy``
    of the requested rank, in a single pass.
    """
    v = F.col("value")
    aggs = [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    frames = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        long = _long_values(df, cols)
        if exact:
            summary = _with_exact_quartiles(long, aggs, accuracy)
        else:
            sketch = F.percentile_approx(v, QUARTILES, accuracy).alias("_q")
            summary = long.groupBy("column_name").agg(*aggs, sketch).select(
                "*", *[F.col("_q")[i].cast("double").alias(p) for i, p in enumerate(NAMES)])
        frames.append(summary.select(F.lit(name).alias("table_name"), *PROFILE_COLUMNS[1:]))
    return _union(frames)


def profile_distinct_values(columns: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows per distinct value of labelled text columns; NULL is a value.

    ``columns`` maps a table name to its frame and the columns to profile.
    """
    frames = []
    for name, (df, cols) in columns.items():
        stack = ", ".join(f"{_sql_text(c)}, {_quote(c)}" for c in cols)
        long = df.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, value)")
        frames.append(
            long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "column_name", "value", "rows")
        )
    return _union(frames)


def find_label_variants(columns: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Label spellings that share a fingerprint (case, spacing, punctuation or
    a final plural ``s`` apart), with the rows that hold them.

    Values are counted per spelling first; the grouping by fingerprint then
    sees each spelling once, so the collected lists stay small.
    """
    frames = []
    for name, (df, cols) in columns.items():
        stack = ", ".join(f"{_sql_text(c)}, {_quote(c)}" for c in cols)
        long = df.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, value)").where(
            F.col("value").isNotNull()
        )
        spellings = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        grouped = spellings.groupBy("column_name", label_fingerprint("value").alias("fingerprint")).agg(
            F.array_sort(F.collect_list("value")).alias("spellings"),
            F.sum("_n").alias("rows"),
        )
        frames.append(
            grouped.where(F.size("spellings") >= 2).select(
                F.lit(name).alias("table_name"), "column_name", "fingerprint", "spellings", "rows")
        )
    return _union(frames)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns, NULLs first, by
    default); planned as a top-k, without a global sort."""
    cols = list(order_by) if order_by else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
