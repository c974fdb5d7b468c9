"""Data-quality checks, field validation, quarantine and delivery reports.

Checks return report frames ``(table_name, check_name, column_name, observed,
passed)`` instead of printing, so a job can stop before writing anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import is_present, typed, utc_date, week_start
from decanter.operators.cleanse import cleanse_sales
from decanter.operators.joins import BROADCAST_MAX_KEYS, matching_rows
from decanter.schema import (
    ML_PER_GALLON,
    RAW_SALES_COLUMNS,
    SALES_COLUMNS,
    SALES_SCHEMA,
    TYPED_SALES_COLUMNS,
)
from decanter.session import stored

CHECK_SCHEMA = "table_name string, check_name string, column_name string, observed bigint, passed boolean"

# Days after its sale that a line may arrive before it counts as late.
LATE_AFTER_DAYS = 7


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------
# Star-schema checks
# --------------------------------------------------------------------------

def non_empty_report(counts: DataFrame) -> DataFrame:
    """Non-empty check rows from a frame of ``table_name, observed`` counts."""
    return counts.select(
        "table_name",
        F.lit("non_empty").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("observed").cast("bigint").alias("observed"),
        (F.col("observed") >= 1).alias("passed"),
    )


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fail every table without rows; all tables are reported together."""
    counts = _union(
        [df.agg(F.count(F.lit(1)).alias("observed")).select(F.lit(name).alias("table_name"), "observed")
         for name, df in tables.items()]
    )
    return non_empty_report(counts)


def not_null_report(table_name: str, column: str, observed: Column) -> list[Column]:
    return [
        F.lit(table_name).alias("table_name"),
        F.lit("not_null").alias("check_name"),
        F.lit(column).alias("column_name"),
        observed.cast("bigint").alias("observed"),
        (observed == 0).alias("passed"),
    ]


def check_not_null(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Count rows whose ``column`` is NULL; passes at zero. Empty text is a value."""
    agg = df.agg(F.count_if(F.col(column).isNull()).alias("_n"))
    return agg.select(*not_null_report(table_name, column, F.col("_n")))


def failed_checks(report: DataFrame) -> list[str]:
    """Descriptions of failed checks; the report is a handful of rows."""
    return [
        f"{r.table_name}.{r.column_name or '*'} {r.check_name} (observed {r.observed})"
        for r in report.where(~F.col("passed")).collect()
    ]


def key_uniqueness(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Row, NULL-key, distinct-key and duplicate counts of one key column.

    Two aggregations: rows per key (partial on the map side), then totals
    over the keys; no key's rows are ever gathered in one place.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col(key)
    agg = per_key.agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(k.isNull(), F.col("_n"))).alias("_null"),
        F.count(k).alias("distinct_keys"),
        F.count_if(k.isNotNull() & (F.col("_n") > 1)).alias("duplicated_keys"),
        F.sum(F.when(k.isNotNull(), F.col("_n"))).alias("_non_null"),
    )
    null_keys = F.coalesce(F.col("_null"), F.lit(0).cast("bigint"))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.col("row_count"), F.lit(0).cast("bigint")).alias("row_count"),
        null_keys.alias("null_keys"),
        F.col("distinct_keys"),
        F.col("duplicated_keys"),
        (F.coalesce(F.col("_non_null"), F.lit(0).cast("bigint")) - F.col("distinct_keys")).alias("extra_rows"),
        ((F.col("duplicated_keys") == 0) & (null_keys == 0)).alias("passed"),
    )


def check_unique_key(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``key_uniqueness`` for each ``table_name -> (frame, key)``."""
    return _union([key_uniqueness(df, key, name) for name, (df, key) in tables.items()])


def check_measures(sales: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Count lines whose stored amount, litres or gallons break their formula.

    Computed values are exact decimals; a line is checked for a rule when its
    inputs and stored value are all present, and fails when they differ by
    more than ``tolerance``.
    """
    bottles = F.col("bottles_sold").cast("decimal(12,0)")
    volume = F.col("bottle_volume").cast("decimal(12,0)")
    rules = {
        "sale_amount": ("sales_usd", [F.col("bottles_sold"), F.col("item_retail_price")],
                        bottles * F.col("item_retail_price")),
        "litres": ("volume_sold_litres", [F.col("bottle_volume"), F.col("bottles_sold")],
                   volume * bottles / F.lit(1000).cast("decimal(4,0)")),
        "gallons": ("volume_sold_gallons", [F.col("bottle_volume"), F.col("bottles_sold")],
                    volume * bottles / F.lit(ML_PER_GALLON).cast("decimal(10,6)")),
    }
    aggs = []
    for rule, (stored, inputs, computed) in rules.items():
        present = reduce(lambda a, b: a & b, [c.isNotNull() for c in inputs + [F.col(stored)]])
        bad = present & (F.abs(F.col(stored) - computed) > F.lit(tolerance).cast("decimal(10,4)"))
        aggs += [
            F.count_if(present).alias(f"{rule}__checked"),
            F.count_if(bad).alias(f"{rule}__failed"),
            F.count_if(~present).alias(f"{rule}__unchecked"),
        ]
    wide = sales.agg(*aggs)
    stack = ", ".join(
        f"'{r}', `{r}__checked`, `{r}__failed`, `{r}__unchecked`" for r in rules
    )
    return wide.selectExpr(
        f"stack({len(rules)}, {stack}) as (rule, checked, failed, unchecked)"
    ).withColumn("passed", F.col("failed") == 0)


# --------------------------------------------------------------------------
# Raw field validation and quarantine
# --------------------------------------------------------------------------

_TYPES = dict(SALES_SCHEMA)


def invalid_field(name: str) -> Column:
    """True when raw ``name`` holds present text that fails its declared type."""
    return is_present(name) & typed(name, _TYPES[name]).isNull()


def validate_sales_fields(raw: DataFrame) -> DataFrame:
    """Per typed sales column: present values, invalid ones and the smallest
    invalid text. One pass over the raw lines."""
    aggs = []
    for c in TYPED_SALES_COLUMNS:
        aggs += [
            F.count_if(is_present(c)).alias(f"{c}__present"),
            F.count_if(invalid_field(c)).alias(f"{c}__invalid"),
            F.min(F.when(invalid_field(c), F.col(c))).alias(f"{c}__example"),
        ]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__present`, `{c}__invalid`, `{c}__example`" for c in TYPED_SALES_COLUMNS)
    return wide.selectExpr(
        f"stack({len(TYPED_SALES_COLUMNS)}, {stack}) as (column_name, present, invalid, example)"
    )


def bad_reason() -> Column:
    """Comma-separated failing columns in table order; NULL for a good line.
    A missing or empty invoice number comes first."""
    parts = [F.when(~is_present("invoice_number"), F.lit("invoice_number"))]
    parts += [F.when(invalid_field(c), F.lit(c)) for c in TYPED_SALES_COLUMNS]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def quarantine_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(good, bad)``; bad lines carry ``reason``.

    Both come from one reason column, so every line lands on exactly one
    side and together they are the whole input.
    """
    flagged = raw.withColumn("reason", bad_reason())
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_to_tables(raw: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write bad lines with reasons to ``quarantine_path`` and the good lines,
    cleaned by ``cleanse_sales``, to ``clean_path``; both replace earlier runs."""
    good, bad = quarantine_sales(raw)
    bad.write.mode("overwrite").parquet(quarantine_path)
    cleanse_sales(good, keep_delivery=True).write.mode("overwrite").parquet(clean_path)


def delay_days() -> Column:
    """Days from the typed sales date to the UTC date the line was ingested."""
    return F.datediff(utc_date("ingested_at"), typed("sales_date", _TYPES["sales_date"]))


def late_lines_report(raw: DataFrame) -> DataFrame:
    """Per sales week: lines, lines that arrived late and the largest delay."""
    d = typed("sales_date", _TYPES["sales_date"])
    rows = raw.where(d.isNotNull()).select(week_start(d).alias("week_start"), delay_days().alias("_delay"))
    return rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > LATE_AFTER_DAYS).alias("late_lines"),
        F.max("_delay").alias("max_delay_days"),
    )


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct invoices, repeated rows, invalid and
    late lines and the first ingestion time.

    Lines that are alone with their invoice number are counted where they are
    read. The others take three narrowing aggregations: identical rows first
    (whole-row key, spread evenly), then file and invoice, then file. Per-row flags
    depend only on the row, so they are computed once per distinct row and
    weighted by its count.
    """
    late = F.coalesce(delay_days() > LATE_AFTER_DAYS, F.lit(False))
    alone, repeated = split_repeated(raw.select(RAW_SALES_COLUMNS))

    def flagged(rows: DataFrame) -> DataFrame:
        return rows.select(
            "source_file",
            "invoice_number",
            "ingested_at",
            "_n",
            bad_reason().isNotNull().cast("bigint").alias("_bad"),
            late.cast("bigint").alias("_late"),
        )

    distinct_rows = flagged(collapse_copies(repeated).withColumnRenamed("_copies", "_n"))
    per_invoice = distinct_rows.groupBy("source_file", "invoice_number").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_bad") * F.col("_n")).alias("_bad"),
        F.sum(F.col("_late") * F.col("_n")).alias("_late"),
        F.min("ingested_at").alias("_first"),
    )
    single = flagged(alone.withColumn("_n", F.lit(1).cast("bigint"))).select(
        "source_file", "invoice_number", F.col("_n").alias("_rows"), F.col("_n").alias("_distinct"), "_bad", "_late",
        F.col("ingested_at").alias("_first"),
    )
    per_file = per_invoice.unionByName(single).groupBy("source_file").agg(
        F.sum("_rows").alias("rows"),
        F.count("invoice_number").alias("distinct_invoices"),
        F.sum("_distinct").alias("_distinct"),
        F.sum("_bad").alias("invalid_rows"),
        F.sum("_late").alias("late_rows"),
        F.min("_first").alias("first_ingested_at"),
    )
    return per_file.select(
        "source_file",
        "rows",
        "distinct_invoices",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "invalid_rows",
        "late_rows",
        "first_ingested_at",
    )


# --------------------------------------------------------------------------
# One line per invoice
# --------------------------------------------------------------------------

def _whole_row_order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def collapse_copies(raw: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies``, the number of identical rows.

    The aggregation combines copies on the map side, so a row repeated a
    million times costs one row after the shuffle; windows over invoice
    numbers then never see a hot group of copies in one task.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def split_repeated(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that are alone with their invoice number, and all others.

    Only hashes of the numbers are shuffled to tell them apart. Lines whose
    numbers share a hash count as repeated, so these must still be compared by
    their numbers. If too many numbers are repeated to broadcast them, all lines do.
    """
    key = F.xxhash64("invoice_number").alias("_key")
    repeated = stored(raw.select(key).groupBy("_key").count().where("count > 1").select("_key"), "repeated-invoices")
    if repeated.count() > BROADCAST_MAX_KEYS:
        return raw.limit(0), raw
    return matching_rows(raw, key, repeated, "left_anti"), matching_rows(raw, key, repeated, "left_semi")


def _first_per_invoice(raw: DataFrame, order: list[Column]) -> DataFrame:
    cols = raw.columns
    w = Window.partitionBy("invoice_number").orderBy(*order, *_whole_row_order(cols))
    alone, repeated = split_repeated(raw.where(F.col("invoice_number").isNotNull()))
    first = collapse_copies(repeated).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return alone.unionByName(first.select(*cols))


def latest_delivery_per_invoice(raw: DataFrame) -> DataFrame:
    """The most recently delivered raw line of each non-NULL invoice.

    Latest ``ingested_at``, then greatest ``source_file``, then the smallest
    whole row. Identical copies are collapsed first, so each window partition
    holds one invoice's distinct versions.
    """
    return _first_per_invoice(
        raw, [F.col("ingested_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
    )


def first_arrival_per_invoice(raw: DataFrame) -> DataFrame:
    """The earliest-arriving raw line of each non-NULL invoice: least
    ``ingested_at``, then least ``source_file``, then the smallest row."""
    return _first_per_invoice(
        raw, [F.col("ingested_at").asc_nulls_first(), F.col("source_file").asc_nulls_first()]
    )


def invoice_corrections(raw: DataFrame) -> DataFrame:
    """Invoices delivered with more than one content over the 24 sales fields.

    One row per such invoice: the number of distinct contents (``versions``)
    and delivered lines (``deliveries``); the delivery file, bottles and amount
    of its first arrival (least ``ingested_at``, then ``source_file``) and of
    its latest delivery (greatest ``ingested_at``, then ``source_file``), both
    tie-broken by the smallest whole row; and ``changed_columns``, the sales
    fields that differ between those two lines, in table order. These are the
    invoices where first-arrival ingest and latest-delivery de-duplication keep
    different lines.

    Only lines with a repeated invoice number are compared. Identical copies are
    collapsed first (map-side), then one window partitioned by invoice sees each
    invoice's distinct versions only.
    """
    _, raw = split_repeated(raw.where(F.col("invoice_number").isNotNull()))
    cols = raw.columns
    w = Window.partitionBy("invoice_number")
    first = F.row_number().over(w.orderBy(
        F.col("ingested_at").asc_nulls_first(), F.col("source_file").asc_nulls_first(), *_whole_row_order(cols)))
    latest = F.row_number().over(w.orderBy(
        F.col("ingested_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(), *_whole_row_order(cols)))
    content = F.struct(*[F.col(c) for c in SALES_COLUMNS])
    ranked = collapse_copies(raw).select(
        "*",
        first.alias("_first"),
        latest.alias("_latest"),
        F.size(F.collect_set(content).over(w)).alias("versions"),
        F.sum("_copies").over(w).alias("deliveries"),
    ).where(F.col("versions") > 1)
    line = F.struct(*[F.col(c) for c in SALES_COLUMNS + ["source_file"]])
    per = ranked.groupBy("invoice_number").agg(
        F.max("versions").alias("versions"),
        F.max("deliveries").alias("deliveries"),
        F.max(F.when(F.col("_first") == 1, line)).alias("_f"),
        F.max(F.when(F.col("_latest") == 1, line)).alias("_l"),
    )
    changed = F.concat_ws(",", *[
        F.when(~F.equal_null(F.col(f"_f.{c}"), F.col(f"_l.{c}")), F.lit(c)) for c in SALES_COLUMNS
    ])
    return per.select(
        "invoice_number",
        "versions",
        "deliveries",
        F.col("_f.source_file").alias("first_source_file"),
        F.col("_l.source_file").alias("latest_source_file"),
        F.col("_f.bottles_sold").alias("first_bottles_sold"),
        F.col("_l.bottles_sold").alias("latest_bottles_sold"),
        F.col("_f.sales_usd").alias("first_sales_usd"),
        F.col("_l.sales_usd").alias("latest_sales_usd"),
        changed.alias("changed_columns"),
    )
