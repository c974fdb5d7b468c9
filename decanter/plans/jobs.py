"""Jobs that write: the star-schema build, the weekly append and the
partitioned fact layout.

Writes are made safe to repeat. The build checks everything before its first
write and overwrites each table, so a restarted run ends in the same state.
The weekly append only adds rows that are missing, so every step can be redone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from decanter.operators.cleanse import cleanse_holidays, cleanse_sales, load_weather, normalize_column_names
from decanter.operators.model import (
    attach_weather,
    dim_counties,
    dim_items,
    dim_stores,
    dim_time_from_dates,
    dim_vendors,
    dimension_members,
    fact_sales,
    member_counts,
    split_dimension_members,
)
from decanter.operators.quality import collapse_copies, failed_checks, non_empty_report, not_null_report
from decanter.schema import CLEAN_SALES_COLUMNS, FACT_COLUMNS, STAR_TABLES, WEATHER_FILE_SCHEMA
from decanter.session import checkpoint, stored
from decanter.sources.files import read_csv_with_header, read_json_array, read_sales_csv
from decanter.sources.sinks import write_partitioned, write_table

# Rows per output file of a small dimension table.
DIMENSION_ROWS_PER_FILE = 2_000_000


class ChecksFailed(RuntimeError):
    """A quality check failed; nothing was written."""


def _files_for(rows: int) -> int:
    return max(1, -(-rows // DIMENSION_ROWS_PER_FILE))


# --------------------------------------------------------------------------
# Star-schema build
# --------------------------------------------------------------------------

def star_schema_tables(sales: DataFrame, holidays: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """The six tables as lazy frames over cleaned inputs."""
    members = split_dimension_members(dimension_members(sales))
    return {
        "items": members["items"],
        "vendors": members["vendors"],
        "counties": members["counties"],
        "stores": members["stores"],
        "time": dim_time_from_dates(members["dates"], holidays),
        "liquor_sales": fact_sales(sales, weather),
    }


def require_checks(spark: SparkSession, counts: Mapping[str, int], null_invoices: int) -> None:
    """Raise ``ChecksFailed`` if a table is empty or a fact row lacks its invoice number."""
    count_rows = spark.createDataFrame(
        [(t, counts[t]) for t in STAR_TABLES], "table_name string, observed bigint"
    )
    report = non_empty_report(count_rows).unionByName(
        spark.range(1).select(*not_null_report("liquor_sales", "invoice_number", F.lit(null_invoices)))
    )
    failures = failed_checks(report)
    if failures:
        raise ChecksFailed("star schema not written; failed checks: " + "; ".join(failures))


def build_star_schema(
    spark: SparkSession,
    raw_sales: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    output_root: str,
) -> DataFrame:
    """Clean, model, check and write the six star-schema tables.

    1. One ``groupingSets`` scan of the cleaned sales yields every dimension's
       members and the fact's row and NULL-invoice counts; the small result is
       checkpointed to the shared folder.
    2. The non-empty and not-null checks run on those counts. Any failure
       raises ``ChecksFailed`` before a single file is written.
    3. Each table is written under ``output_root/<table>``, replacing an
       earlier run's output. The fact is a second scan of the raw sales with a
       broadcast weather lookup, written straight from the scan partitions.

    Returns ``table_name, row_count`` for the six written tables.
    """
    sales = cleanse_sales(raw_sales)
    members = checkpoint(dimension_members(sales))
    parts = split_dimension_members(members)
    time = checkpoint(dim_time_from_dates(parts["dates"], holidays))
    dims = {
        "items": parts["items"],
        "vendors": parts["vendors"],
        "counties": parts["counties"],
        "stores": parts["stores"],
        "time": time,
    }

    member = member_counts(members)
    counts = {name: member[name] for name in ("items", "vendors", "counties", "stores")}
    counts["time"] = time.count()
    fact_rows, null_invoices = member["rows"], member["null_invoices"]
    counts["liquor_sales"] = fact_rows

    require_checks(spark, counts, null_invoices)

    root = output_root.rstrip("/")
    for name, df in dims.items():
        write_table(df, f"{root}/{name}", files=_files_for(counts[name]))
    write_table(fact_sales(sales, weather), f"{root}/liquor_sales")

    return spark.createDataFrame(
        [(t, counts[t]) for t in STAR_TABLES], "table_name string, row_count bigint"
    )


def read_star_schema(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{root.rstrip('/')}/{t}") for t in STAR_TABLES}


# --------------------------------------------------------------------------
# Weekly append
# --------------------------------------------------------------------------

def _new_batch_lines(raw_batch: DataFrame, weather: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleaned batch lines with a temperature whose invoice is not in the fact,
    one per invoice: the smallest by fact columns, then the other columns."""
    clean = stored(attach_weather(cleanse_sales(raw_batch), weather), "batch")
    loaded = fact.select("invoice_number").join(clean.select("invoice_number"), "invoice_number", "left_semi").distinct()
    new = collapse_copies(clean.join(loaded, "invoice_number", "left_anti")).drop("_copies")
    rest = [c for c in CLEAN_SALES_COLUMNS if c not in FACT_COLUMNS]
    order = [F.col(c).asc_nulls_first() for c in FACT_COLUMNS + rest]
    w = Window.partitionBy("invoice_number").orderBy(*order)
    return new.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def append_weekly(
    spark: SparkSession,
    root: str,
    raw_batch: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Merge a weekly delivery into the star schema stored at ``root``.

    1. Stop with no change when any batch invoice number is NULL.
    2. Find the batch's new lines: invoices not yet in the fact, one line each.
    3. Append to every dimension the rows of these lines that it lacks, and to
       the time dimension the dates that it lacks.
    4. Append the new lines to the fact.

    Stored rows are never rewritten, and each step adds only what is missing
    at that moment. So batches can come in any order and more than once, and a
    run that stopped anywhere is finished by running it again. Returns
    ``table_name, row_count, added`` per table.
    """
    root = root.rstrip("/")
    tables = read_star_schema(spark, root)
    before = {t: tables[t].count() for t in STAR_TABLES}

    if raw_batch.where(F.col("invoice_number").isNull()).limit(1).count() > 0:
        return _append_summary(spark, before, before)

    new = stored(_new_batch_lines(raw_batch, weather, tables["liquor_sales"]), "new-lines")
    builders = {"items": dim_items, "vendors": dim_vendors, "counties": dim_counties, "stores": dim_stores}
    missing = {name: build(new).subtract(tables[name]) for name, build in builders.items()}
    dates = new.select("sales_date").subtract(tables["time"].select("sales_date"))
    missing["time"] = dim_time_from_dates(dates, holidays)
    for name, rows in missing.items():
        rows = stored(rows.select(tables[name].columns), f"new-{name}")
        if not rows.isEmpty():
            write_table(rows, f"{root}/{name}", mode="append")
    if not new.isEmpty():
        write_table(new.select(*FACT_COLUMNS), f"{root}/liquor_sales", mode="append")

    after = {t: c.count() for t, c in read_star_schema(spark, root).items()}
    return _append_summary(spark, after, before)


def _append_summary(spark: SparkSession, after: dict[str, int], before: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(t, after[t], after[t] - before[t]) for t in STAR_TABLES],
        "table_name string, row_count bigint, added bigint",
    )


def load_raw_files(
    spark: SparkSession, sales: str, batch: str, holidays: str, weather: str, output_root: str
) -> DataFrame:
    """Build the star schema from delivered files, then append the next delivery.

    ``sales`` and ``batch`` are headerless sales CSV, ``holidays`` is a JSON
    array and ``weather`` holds monthly CSV files with headers; each is a
    file, a folder or a pattern. Returns per table its ``built_rows`` and the
    ``added_rows`` of the batch.
    """
    dates = cleanse_holidays(read_json_array(spark, holidays, "Date string, Holiday string"))
    temperatures = load_weather(normalize_column_names(read_csv_with_header(spark, weather, WEATHER_FILE_SCHEMA)))
    built = build_star_schema(spark, read_sales_csv(spark, sales, multi_line=True), dates, temperatures, output_root)
    added = append_weekly(spark, output_root, read_sales_csv(spark, batch, multi_line=True), dates, temperatures)
    return built.join(added.drop("row_count"), "table_name").toDF("table_name", "built_rows", "added_rows")


# --------------------------------------------------------------------------
# Partitioned fact
# --------------------------------------------------------------------------

def sink_partitioned(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by year and month of sale.

    NULL dates land in their own partition. Re-running replaces the written
    partitions (dynamic overwrite) instead of adding files. Returns the rows of
    each partition that this call wrote; others in the folder are not listed.
    """
    month = F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0))
    laid = fact.withColumn("year", F.year("sales_date")).withColumn("month", F.month("sales_date"))
    written = Observation()
    write_partitioned(
        laid.observe(written, F.array_join(F.collect_set(month.cast("string")), ",").alias("months")),
        path, ["year", "month"], spread_cols=["invoice_number"],
    )
    # Row counts come from the footers of the new files; the fact is not read again.
    files = fact.sparkSession.read.schema(laid.schema).parquet(path)
    months = [int(m) for m in written.get["months"].split(",") if m]
    return files.where(month.isin(months)).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
