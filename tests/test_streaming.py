"""Streaming ingest and weekly totals over deliveries landing as separate
files, stopped and restarted part-way; results are checked against the same
rules computed in batch."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from decanter.functions import week_start
from decanter.operators import cleanse as C
from decanter.operators import quality as Q
from decanter.streaming import (
    ingest_sales_stream,
    read_ingested,
    read_weekly_totals,
    weekly_totals_stream,
)
from decanter.streaming.ingest import close_time
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def deliveries(data_dir):
    """The sf0.001 lines split into yearly deliveries, in arrival order."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "liquor_lines.parquet")).to_pandas()
    table = table.sort_values(["ingested_at", "source_file"])
    years = table["ingested_at"].dt.year
    return [table[years == y] for y in sorted(years.unique())]


def land(folder, parts, start):
    os.makedirs(folder, exist_ok=True)
    import pyarrow as pa

    for i, part in enumerate(parts, start=start):
        path = os.path.join(folder, f"delivery-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        stamp = 1_600_000_000 + i * 60
        os.utime(path, (stamp, stamp))


def expected_ingest(spark, raw):
    return C.cleanse_sales(Q.first_arrival_per_invoice(raw), keep_delivery=True)


def test_ingest_restart_loses_and_repeats_nothing(spark, deliveries, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    half = len(deliveries) // 2
    land(landing, deliveries[:half], 0)
    ingest_sales_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    first_part = read_ingested(spark, table).count()
    land(landing, deliveries[half:], half)
    time.sleep(1)
    ingest_sales_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = read_ingested(spark, table)
    raw = spark.read.parquet(landing)
    want = expected_ingest(spark, raw)
    assert 0 < first_part < got.count()
    assert got.columns == want.columns
    assert got.groupBy("invoice_number").count().where("count > 1").count() == 0
    assert_same_rows(got.collect(), want.collect(), label="ingest")
    batches = spark.read.parquet(table).select("batch_id").distinct().count()
    assert batches == len(deliveries)


def test_replayed_batch_rewrites_its_own_partition(spark, deliveries, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    land(landing, deliveries[:2], 0)
    ingest_sales_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    before = read_ingested(spark, table).count()
    # Forget that the last batch committed, as if the stop came after its write.
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: (len(n), n))
    os.remove(os.path.join(ckpt, "commits", commits[-1]))
    ingest_sales_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert read_ingested(spark, table).count() == before


def test_weekly_totals_match_the_rule(spark, deliveries, scratch):
    landing, table, out = (os.path.join(scratch, p) for p in ("landing", "table", "weekly"))
    half = len(deliveries) // 2
    land(landing, deliveries[:half], 0)
    ingest_sales_stream(spark, landing, table, f"{scratch}/c1", max_files_per_trigger=1).awaitTermination()
    weekly_totals_stream(spark, table, out, f"{scratch}/c2", max_files_per_trigger=1).awaitTermination()
    land(landing, deliveries[half:], half)
    time.sleep(1)
    ingest_sales_stream(spark, landing, table, f"{scratch}/c1", max_files_per_trigger=1).awaitTermination()
    weekly_totals_stream(spark, table, out, f"{scratch}/c2", max_files_per_trigger=1).awaitTermination()

    kept = expected_ingest(spark, spark.read.parquet(landing)).where(F.col("sales_date").isNotNull())
    kept = kept.withColumn("week_start", week_start("sales_date"))
    counted = kept.where(F.col("ingested_at") <= close_time(F.col("week_start")))
    want = counted.groupBy("week_start", "county_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_usd").cast("decimal(20,2)").alias("spend"))
    got = read_weekly_totals(spark, out)
    assert_same_rows(got.collect(), want.collect(), label="weekly")

    closed = read_weekly_totals(spark, out, closed_only=True)
    assert closed.groupBy("week_start", "county_number").count().where("count > 1").count() == 0
    clock = read_ingested(spark, table).agg(F.max("ingested_at")).first()[0]
    closed_rows = closed.select("week_start", "county_number", "lines", "spend").collect()
    want_closed = want.where(close_time(F.col("week_start")) <= F.lit(clock)).collect()
    assert_same_rows(closed_rows, want_closed, label="closed")


def test_totals_survive_a_replayed_ingest_batch(spark, deliveries, scratch):
    landing, table, out = (os.path.join(scratch, p) for p in ("landing", "table", "weekly"))
    land(landing, deliveries[:2], 0)
    ingest_sales_stream(spark, landing, table, os.path.join(scratch, "c1"), max_files_per_trigger=1).awaitTermination()
    weekly_totals_stream(spark, table, out, os.path.join(scratch, "c2")).awaitTermination()
    before = read_weekly_totals(spark, out).collect()
    # What a replay does: the partition is written again under new file names.
    copy = os.path.join(scratch, "copy")
    spark.read.parquet(table).where("batch_id = 0").write.parquet(copy)
    spark.read.parquet(copy).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)
    weekly_totals_stream(spark, table, out, os.path.join(scratch, "c2")).awaitTermination()
    assert_same_rows(read_weekly_totals(spark, out).collect(), before, label="totals")


def test_ingest_reads_a_folder_as_it_reads_a_file(spark, data_dir, scratch):
    from decanter.plans import queries as q

    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "liquor_lines.parquet"))
    lines.repartition(3).write.parquet(os.path.join(scratch, "liquor_lines.parquet"))
    by_file = q.stream_ingest_sales(spark, os.path.join(data_dir, "sf0.001"))
    by_folder = q.stream_ingest_sales(spark, scratch)
    assert by_file.count() == by_folder.count() > 0
