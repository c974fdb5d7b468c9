"""Shards that follow a Hilbert curve through several metadata columns.

Every column is cut into ranges of about equally many rows, so a document falls
into one cell of a grid. The curve visits all cells and always steps to a
neighbour, so a run of it covers a compact box of the grid. Shards are such runs:
each holds few languages, few sources and a narrow span of lengths, and a reader
that filters by any of these columns skips most files by their statistics.

Runs are cut by bytes. Documents of one cell follow each other by text, so equal
texts stay together as far as an even cut allows. The running total comes in two
steps, within slices of the order and over the slices, so no task holds more than
a slice, however many documents one cell has.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.session import stored

SHARDS = 16

# The grid has 2 ** CELL_BITS cells, whatever the number of columns.
CELL_BITS = 12

# Rows of one slice of the order, which a single task sorts.
SLICE_ROWS = 1_000_000

# Texts are cut into ranges by as many bytes, after those that all values begin with.
KEY_BYTES = 6
PREFIX_CHARS = 200


def curve_place(cell: tuple[int, ...], bits: int) -> int:
    """How many cells a Hilbert curve visits before ``cell``, whose coordinates have ``bits`` bits.

    From the highest bit down, each halving of the grid is mirrored or turned back
    into the curve's basic position; what remains is a Gray code.
    """
    at = list(cell)
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis, value in enumerate(at):
            if value >> bit & 1:
                at[0] ^= below
            else:
                swapped = (at[0] ^ at[axis]) & below
                at[0] ^= swapped
                at[axis] ^= swapped
    place, parity = 0, 0
    for bit in reversed(range(bits)):
        for value in at:
            parity ^= value >> bit & 1
            place = place << 1 | parity
    return place


def _range_keys(docs: DataFrame, columns: list[str]) -> list[Column]:
    """A number per column that rises with its values."""
    texts = [c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)]
    ends = docs.agg(*[f(F.col(c)).substr(1, PREFIX_CHARS) for c in texts for f in (F.min, F.max)]).first() if texts else []
    keys = []
    for column in columns:
        value = F.col(column)
        if column in texts:
            at = 2 * texts.index(column)
            common = os.path.commonprefix([x or "" for x in ends[at:at + 2]])
            tail = F.substring(F.encode(F.substring(value, len(common) + 1, KEY_BYTES), "utf-8"), 1, KEY_BYTES)
            value = F.conv(F.rpad(F.hex(tail), 2 * KEY_BYTES, "0"), 16, 10)
        elif isinstance(docs.schema[column].dataType, T.DateType):
            value = F.unix_date(value)
        keys.append(value.cast("double"))
    return keys


def _curve(docs: DataFrame, columns: list[str]) -> Column:
    """The place on the curve of every row's cell."""
    keys = _range_keys(docs, columns)
    bits = max(1, CELL_BITS // len(columns))
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = docs.agg(*[F.percentile_approx(key, shares, 10_000) for key in keys]).first()
    cell = F.lit(0)
    for key, limits in zip(keys, bounds):
        above = F.lit(0)
        for limit in sorted(set(limits or [])):
            above += F.coalesce(key > limit, F.lit(False)).cast("int")
        cell = cell * 2**bits + above
    places = [curve_place(at, bits) for at in product(range(2**bits), repeat=len(columns))]
    return F.get(F.expr(f"array({','.join(map(str, places))})"), cell)


def assign_shards(
    docs: DataFrame, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"), shards: int = SHARDS, key: str = "doc_id"
) -> DataFrame:
    """The shard and the place in it of every document.

    A document weighs the bytes of its text and one more. Shards hold equal shares
    of the weight, but for one document at each cut. Returns ``key``, ``size``,
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place in the shard, from 0
    without gaps), one row per input row, repeated ones included. A null text has
    no bytes; a null in a dimension belongs to the first range. A document larger
    than a share can leave shards empty. Columns other than ``key``, ``text``
    and the dimensions are ignored.
    """
    rows = stored(
        docs.select(
            F.col(key).alias("key"),
            *[F.col(c).alias(f"dimension_{i}") for i, c in enumerate(dimensions)],
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.xxhash64("text").alias("same_text"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-sizes",
    )
    order = ["place", "same_text", "key", "row"]
    slices = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // SLICE_ROWS)
    ordered = stored(
        rows.withColumn("place", _curve(rows, [f"dimension_{i}" for i in range(len(dimensions))]))
        .select("size", "text_crc32", *order)
        .repartitionByRange(slices, *order).withColumn("slice", F.spark_partition_id()),
        "curve-order",
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    starts = ordered.groupBy("slice").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "slice",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(whole).alias("total"),
    )
    so_far = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The middle of a document decides, in half bytes.
    placed = stored(
        ordered.join(F.broadcast(starts), "slice")
        .withColumn("middle", 2 * (F.col("bytes_before") + F.sum("size").over(so_far)) - F.col("size"))
        .select(
            "key", "size", "text_crc32",
            F.expr(f"cast(middle * {shards} div (2 * total) as int)").alias("shard"),
            (F.col("rows_before") + F.count("*").over(so_far)).alias("number"),
        ),
        "shard-places",
    )
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"), shards: int = SHARDS,
    rows_per_file: int = SLICE_ROWS,
) -> None:
    """Writes all columns of ``docs`` in curve order, as Parquet in one folder per shard.

    Columns named ``shard`` and ``slot`` are replaced by those of ``assign_shards``.
    """
    numbered = stored(
        docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents"
    )
    flat = numbered.select("row", *[F.col(f"document.{c}").alias(c) for c in {"text", *dimensions}])
    kept = [F.col(f"document.{c}") for c in docs.columns if c.lower() not in ("shard", "slot")]
    (
        numbered.join(assign_shards(flat, dimensions, shards, key="row"), "row").select(*kept, "shard", "slot")
        .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
    )
