"""Streaming ingest of sales deliveries and weekly county totals.

Both jobs use ``foreachBatch`` sinks that write one Parquet partition per
micro-batch id with dynamic partition overwrite. Spark's checkpoint records
which offsets each batch id covers, so a batch replayed after a stop rewrites
exactly its own partition: no line is lost or written twice.

Ingest keeps the first arrival of each invoice. Within a micro-batch the
earliest line wins (least ``ingested_at``, then ``source_file``, then the whole
row); across batches, a line whose invoice an earlier batch already stored
is dropped; that reads only the key column of the stored table.

Weekly totals close a week 14 days after it ends *in arrival time*: a line
counts when its ``ingested_at`` is at most 14 days after its week's end.
Spark's event-time watermark closes windows on event-time progress, which is
a different rule, so the job keeps per-batch partial sums and emits a week's
totals once the arrival clock (largest ``ingested_at`` seen) passes its close
time. Lines that arrive out of order but still within the rule re-emit their
week, so the latest emission of each week is always its full total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decanter.functions import week_start
from decanter.operators.cleanse import cleanse_sales
from decanter.operators.quality import first_arrival_per_invoice
from decanter.session import stored
from decanter.sources.sinks import path_exists
from decanter.streaming.invoice_keys import merge_keys, stored_invoices

BATCH = "batch_id"
CLOSE_AFTER_DAYS = 14


# Sums of the lines that each ingest batch stored.
PARTIALS = f"week_start date, county_number double, lines bigint, spend decimal(20,2), {BATCH} bigint"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    _replace(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path)


def _replace(df: DataFrame, path: str) -> None:
    """Writes the partitions of the batches in ``df`` in place of earlier ones."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None before the first."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < batch_id)


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def ingest_sales_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from raw sales files landing in folder
    ``source`` (only names matching ``file_glob`` when given).

    Each micro-batch keeps the first arrival per invoice, drops invoices
    stored by earlier batches, cleans the rest as ``cleanse_sales`` does
    (keeping ``source_file`` and ``ingested_at``) and appends them to
    ``table_path``. Their invoice numbers are kept in ``<table_path>-keys``.
    """
    keys_path = table_path.rstrip("/") + "-keys"
    batch_reader = spark.read
    reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.schema(batch_reader.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def store(batch: DataFrame, batch_id: int) -> None:
        first = stored(first_arrival_per_invoice(batch), "first-arrivals")
        earlier = _earlier(batch.sparkSession, table_path, batch_id)
        if earlier is not None:
            merge_keys(earlier, keys_path, batch_id)
            first = first.join(stored_invoices(earlier, keys_path, first, batch_id), "invoice_number", "left_anti")
        _write_batch(cleanse_sales(first, keep_delivery=True), table_path, batch_id)

    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested lines: one cleaned row per invoice, first arrival."""
    return spark.read.parquet(table_path).drop(BATCH)


# --------------------------------------------------------------------------
# Weekly county totals
# --------------------------------------------------------------------------

def close_time(week: F.Column, days: int = CLOSE_AFTER_DAYS) -> F.Column:
    """UTC instant ``days`` after the week ends (7 days after its Monday)."""
    return F.timestamp_seconds((F.unix_date(week) + 7 + days).cast("long") * 86_400)


def weekly_totals_stream(
    spark: SparkSession,
    ingested_path: str,
    out_path: str,
    checkpoint_path: str,
    *,
    close_after_days: int = CLOSE_AFTER_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the weekly totals stream over the ingested lines.

    Writes three tables under ``out_path``: ``partials`` (per ingest batch, week
    and county), ``clock`` (largest ``ingested_at`` of each batch) and ``closed``
    (the final totals of the weeks each batch closed).
    """
    schema = spark.read.parquet(ingested_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(ingested_path)
    partials_path = f"{out_path}/partials"
    clock_path = f"{out_path}/clock"
    closed_path = f"{out_path}/closed"

    def update(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # An ingest batch that is replayed comes back under new file names, so
        # its sums are made anew from all its lines and replace the old ones.
        touched_batches = [r[0] for r in batch.select(BATCH).distinct().collect()]
        whole = s.read.schema(schema).parquet(ingested_path).where(F.col(BATCH).isin(touched_batches))
        rows = whole.where(F.col("sales_date").isNotNull()).withColumn("week_start", week_start("sales_date"))
        counted = rows.where(F.col("ingested_at") <= close_time(F.col("week_start"), close_after_days))
        partial = counted.groupBy(BATCH, "week_start", "county_number").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sales_usd").alias("spend")
        )
        _replace(partial, partials_path)

        earlier_clock = _earlier(s, clock_path, batch_id)
        previous = earlier_clock.agg(F.max("clock")).first()[0] if earlier_clock is not None else None
        now = batch.agg(F.max("ingested_at")).first()[0]
        if previous is not None and (now is None or previous > now):
            now = previous
        _write_batch(s.createDataFrame([(now,)], "clock timestamp"), clock_path, batch_id)

        # Emit weeks the clock has just passed, and re-emit closed weeks that
        # this batch changed (lines that arrived out of order but still
        # within the rule), so the latest emission of a week is its total.
        totals = s.read.schema(PARTIALS).parquet(partials_path)
        touched = partial.select("week_start").distinct().withColumn("_touched", F.lit(True))
        totals = totals.join(touched, "week_start", "left")
        closes = close_time(F.col("week_start"), close_after_days)
        newly = F.lit(True) if previous is None else (closes > F.lit(previous)) | F.col("_touched").isNotNull()
        closed = totals.where((closes <= F.lit(now)) & newly) if now is not None else totals.limit(0)
        _write_batch(
            closed.groupBy("week_start", "county_number").agg(
                F.sum("lines").alias("lines"), F.sum("spend").alias("spend")
            ),
            closed_path,
            batch_id,
        )

    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_weekly_totals(spark: SparkSession, out_path: str, closed_only: bool = False) -> DataFrame:
    """Weekly totals per ``week_start, county_number``: all counted lines, or
    only the weeks already closed (each at its latest emission)."""
    if closed_only:
        closed = spark.read.parquet(f"{out_path}/closed")
        latest = Window.partitionBy("week_start", "county_number").orderBy(F.col(BATCH).desc())
        return (
            closed.withColumn("_rn", F.row_number().over(latest))
            .where("_rn = 1")
            .select("week_start", "county_number", "lines", F.col("spend").cast("decimal(20,2)").alias("spend"))
        )
    partials = spark.read.schema(PARTIALS).parquet(f"{out_path}/partials")
    return partials.groupBy("week_start", "county_number").agg(
        F.sum("lines").alias("lines"), F.sum("spend").cast("decimal(20,2)").alias("spend")
    )
