"""Readers for the raw delivery formats: headerless sales CSV, a JSON array of
holidays, and folders of monthly weather CSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from decanter.schema import SALES_COLUMNS


def read_sales_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read headerless sales CSV by position as 24 text columns.

    Every field stays text exactly as delivered, spaces included (an empty
    unquoted field reads as NULL, a quoted ``""`` as empty text);
    ``decanter.operators.cleanse.cleanse_sales`` types it afterwards, so an
    invalid field becomes NULL without touching the rest of the row. Quotes
    inside quoted fields are doubled. ``multi_line`` allows line breaks in
    quoted fields; each file is then read by one task.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SALES_COLUMNS])
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a pretty-printed JSON array, one row per object."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv_with_header(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read CSV files that share one header.

    With a schema, each file's header must name the schema's columns in the
    same order, or the read fails: a reordered file is rejected instead of
    being silently mixed by position.
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_csv_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Stack CSV files with headers, aligning columns by name, never position.

    Each file is read with its own header and the results are combined with
    ``unionByName``, so files whose columns come in another order still line
    up. With a schema, every file is cast to it by name.
    """
    frames = []
    for p in paths:
        df = spark.read.option("header", "true").option("inferSchema", schema is None).csv(p)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        frames.append(df)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
