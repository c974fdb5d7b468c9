"""Looking up stored invoices through merged runs of keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from decanter.streaming import invoice_keys


@pytest.mark.parametrize("fan", [2, 3, 16])
def test_runs_cover_all_but_the_last_batches(monkeypatch, fan):
    monkeypatch.setattr(invoice_keys, "FAN", fan)
    for end in range(300):
        runs = invoice_keys.covering_runs(end)
        covered = [b for start, stop in runs for b in range(start, stop)]
        assert covered == list(range(len(covered))) and end - len(covered) < fan
        # Each run was due when its last batch had been stored.
        assert all(stop % (stop - start) == 0 for start, stop in runs)


def test_stored_invoices_equal_a_search_of_the_whole_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(invoice_keys, "FAN", 2)
    path, keys = os.path.join(scratch, "table"), os.path.join(scratch, "keys")
    for batch_id in range(6):
        lines = spark.range(batch_id * 10, batch_id * 10 + 10).select(F.concat(F.lit("INV-"), "id").alias("invoice_number"))
        lines.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)
        if batch_id != 1:  # the run that ends here is missing, as after an upgrade
            invoice_keys.merge_keys(spark.read.parquet(path), keys, batch_id + 1)
    assert "batches-0-4" in os.listdir(keys) and "batches-0-2" not in os.listdir(keys)
    table = spark.read.parquet(path)
    batch = spark.createDataFrame([("INV-3",), ("INV-3",), ("INV-44",), ("INV-59",), ("INV-60",), (None,)], "invoice_number string")
    for batch_id, want in [(6, {"INV-3", "INV-44", "INV-59"}), (5, {"INV-3", "INV-44"}), (1, {"INV-3"}), (0, set())]:
        found = [r[0] for r in invoice_keys.stored_invoices(table, keys, batch, batch_id).collect()]
        assert sorted(found) == sorted(want)


def test_a_small_batch_reads_only_the_parts_of_its_invoices(spark, scratch, monkeypatch):
    monkeypatch.setattr(invoice_keys, "FAN", 2)
    path, keys = os.path.join(scratch, "table"), os.path.join(scratch, "keys")
    lines = spark.range(4000).select(F.concat(F.lit("INV-"), "id").alias("invoice_number"), (F.col("id") % 2).cast("int").alias("batch_id"))
    lines.write.partitionBy("batch_id").parquet(path)
    table = spark.read.parquet(path)
    invoice_keys.merge_keys(table, keys, 2)
    parts = [invoice_keys.PARTS - 1, 0]
    found = invoice_keys._stored_keys(table, keys, [(0, 2)], 0, 2, parts)
    files = {r[0] for r in found.select(F.input_file_name()).distinct().collect()}
    assert len(files) == 2 and all("part=0/" in f or f"part={parts[0]}/" in f for f in files)
    scans = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in scans.replace("isnotnull(part", "part")
