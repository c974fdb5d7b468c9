"""Which invoices an ingest table already holds, without reading its history.

The table is partitioned by micro-batch. Every ``FAN`` batches their invoice
numbers are merged into a run, every ``FAN`` runs into a longer one, and so on.
A run is laid out by a hash of the number, so looking up a batch reads only the
parts that its own invoices fall in, of a few runs per level, and the key column
of fewer than ``FAN`` recent batches.

Runs are only ever added. One covers whole batches that cannot change any more,
so writing it again after a stop gives the same run. A run that is missing, as
in a table from before there were any, is read from the table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.sources.sinks import path_exists

FAN = 16
PARTS = 256


def _part() -> Column:
    return F.pmod(F.xxhash64("invoice_number"), F.lit(PARTS)).cast("int")


def _run_path(keys_path: str, start: int, end: int) -> str:
    return f"{keys_path}/batches-{start}-{end}"


def covering_runs(end: int, start: int = 0, longest: int | None = None) -> list[tuple[int, int]]:
    """The fewest runs, as ``(start, end)``, that cover the batches from ``start`` up to ``end``.

    What is left after the last run, fewer than ``FAN`` batches, has none.
    ``longest`` bounds the length of a run.
    """
    runs = []
    while end - start >= FAN:
        length = FAN
        while length * FAN <= min(end - start, longest or end) and start % (length * FAN) == 0:
            length *= FAN
        runs.append((start, start + length))
        start += length
    return runs


def _stored_keys(table: DataFrame, keys_path: str, runs: list[tuple[int, int]], start: int, end: int, parts: list[int] | None) -> DataFrame:
    """``invoice_number, part`` of the batches from ``start`` to ``end``, read from ``runs`` as far as these exist."""
    spark = table.sparkSession
    found = [run for run in runs if path_exists(spark, _run_path(keys_path, *run))]
    batch = F.col("batch_id")
    loose = (batch >= start) & (batch < end)
    for first, last in found:
        loose &= ~((batch >= first) & (batch < last))
    keys = table.where(loose).select("invoice_number", _part().alias("part"))
    for run in found:
        keys = keys.unionByName(spark.read.schema("invoice_number string, part int").parquet(_run_path(keys_path, *run)))
    return keys if parts is None else keys.where(F.col("part").isin(parts))


def merge_keys(table: DataFrame, keys_path: str, batch_id: int) -> None:
    """Writes the runs that end where ``batch_id`` starts, short ones first."""
    length = FAN
    while batch_id and batch_id % length == 0:
        start = batch_id - length
        runs = covering_runs(batch_id, start, length // FAN) if length > FAN else []
        (
            _stored_keys(table, keys_path, runs, start, batch_id, None)
            .repartition("part").write.mode("overwrite").partitionBy("part").parquet(_run_path(keys_path, start, batch_id))
        )
        length *= FAN


def stored_invoices(table: DataFrame, keys_path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Invoice numbers of ``batch`` that batches before ``batch_id`` stored in ``table``."""
    wanted = batch.select("invoice_number")
    parts = [r.part for r in wanted.select(_part().alias("part")).distinct().collect()]
    keys = _stored_keys(table, keys_path, covering_runs(batch_id), 0, batch_id, parts)
    return keys.select("invoice_number").join(wanted, "invoice_number", "left_semi").distinct()
