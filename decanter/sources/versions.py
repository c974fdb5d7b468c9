"""Tables that change together and are read as one consistent version.

A table is a set of slices (months, say), and a slice is a few runs of files.
Publishing writes new runs beside the old ones and then one small file that lists all
runs of the new version. Readers go by the latest list, so they see the whole old
version until that file appears and the whole new one from then on. A load that stops
before leaves files that no list names. Runs are never changed: what a version does not
touch it shares with the one before, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.sources.sinks import MAX_RECORDS_PER_FILE, path_exists, write_table

# Runs of a slice, after which it should be written anew as one.
MAX_RUNS = 8

SLICE = "slice"

_LIST = "version bigint, table_name string, slice string, path string, rows bigint, columns string"


@dataclass
class Update:
    """Rows to write, each with its ``slice``. They take the place of what the slices
    in ``replaced`` held (of the whole table if that is None) and are added to others.
    Rows without that column all belong to slice ``whole`` and are not shuffled.
    ``load`` is the folder that holds the rows if they are written already."""

    rows: DataFrame
    replaced: Iterable[str] | None = None
    whole: str | None = None
    load: str | None = None


class VersionedTables:
    """The versions kept under ``root``. One load at a time may publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _lists(self) -> DataFrame:
        path = f"{self.root}/versions"
        return self.spark.read.schema(_LIST).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], _LIST)

    def latest(self) -> int:
        """The number of the latest version, 0 before the first."""
        return self._lists().agg(F.max("version")).first()[0] or 0

    def _runs(self, version: int | None) -> list[T.Row]:
        version = self.latest() if version is None else version
        return self._lists().where(F.col("version") == version).collect()

    def rows(self, version: int | None = None) -> dict[str, int]:
        """Row counts of all tables, from the list alone."""
        counts: dict[str, int] = {}
        for run in self._runs(version):
            counts[run.table_name] = counts.get(run.table_name, 0) + run.rows
        return counts

    def crowded(self, name: str) -> list[str]:
        """Slices that have gathered ``MAX_RUNS`` runs."""
        runs = [r.slice for r in self._runs(None) if r.table_name == name and r.slice is not None]
        return sorted({s for s in runs if runs.count(s) >= MAX_RUNS})

    def read(self, name: str, version: int | None = None, slices: Iterable[str] | None = None) -> DataFrame:
        """A table as of a version, with its ``slice`` column; only the given slices if any are."""
        runs = [r for r in self._runs(version) if r.table_name == name]
        if not runs:
            raise ValueError(f"no table {name}")
        schema = T.StructType.fromJson(json.loads(runs[0].columns))
        wanted = None if slices is None else set(slices)
        paths = [r.path for r in runs if r.slice is not None and (wanted is None or r.slice in wanted)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*paths).select(schema.names)

    def _new_load(self, name: str) -> str:
        return f"{self.root}/{name}/load={uuid.uuid4().hex}"

    def write_ahead(self, name: str, rows: DataFrame, whole: str) -> Update:
        """Writes rows of one slice before the rest of a version is known. They can be read
        from the update at once; readers of the table see them when it is published."""
        load = self._new_load(name)
        path = f"{load}/{SLICE}={whole}"
        write_table(rows, path)
        return Update(self.spark.read.schema(rows.schema).parquet(path), [], whole, load)

    def publish(self, updates: Mapping[str, Update]) -> int:
        """Writes the updates and makes them the next version, together with all else
        that the latest version holds. Returns the new version's number."""
        version = self.latest()
        runs = [r.asDict() for r in self._runs(version)]
        for name, update in updates.items():
            path = update.load or self._new_load(name)
            columns = T.StructType([T.StructField(f.name, f.dataType) for f in update.rows.schema])
            if update.whole is not None:
                if update.load is None:
                    write_table(update.rows, f"{path}/{SLICE}={update.whole}")
                columns = columns.add(SLICE, T.StringType())
            else:
                spread = [c for c in update.rows.columns if c != SLICE][:1]
                (
                    update.rows.repartitionByRange(SLICE, *spread).write.partitionBy(SLICE)
                    .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
                )
            replaced = None if update.replaced is None else set(update.replaced)
            new = {"table_name": name, "columns": columns.json()}
            runs = [r for r in runs if r["table_name"] != name or (replaced is not None and r["slice"] not in replaced)]
            written = self.spark.read.schema(columns).parquet(path).groupBy(SLICE).count().collect()
            runs += [{**new, "slice": r[SLICE], "path": f"{path}/{SLICE}={r[SLICE]}", "rows": r["count"]} for r in written]
            if not any(r["table_name"] == name for r in runs):
                runs.append({**new, "slice": None, "path": None, "rows": 0})
        self._announce([(version + 1, r["table_name"], r["slice"], r["path"], r["rows"], r["columns"]) for r in runs])
        return version + 1

    def _announce(self, runs: list[tuple]) -> None:
        """Lists a version's runs in one file, which appears whole or not at all."""
        self.spark.createDataFrame(runs, _LIST).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
