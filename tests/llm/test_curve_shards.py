"""Shards in curve order: the curve itself, even cuts, and what a filter has to read."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from decanter.llm.curve_shards import assign_shards, curve_place, write_shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    places = {curve_place(cell, bits): cell for cell in product(range(2**bits), repeat=axes)}
    assert sorted(places) == list(range(2 ** (bits * axes)))
    for here in range(len(places) - 1):
        assert sum(abs(a - b) for a, b in zip(places[here], places[here + 1])) == 1


def corpus(spark, rows: int):
    """A third of the rows are copies of one text."""
    texts = ["one text that is copied" if i % 3 == 0 else f"text {i} " * (i * i % 97) for i in range(rows)]
    return spark.createDataFrame(
        [(i, t, ["en", "de", "fr", None][i % 7 % 4], f"https://site-{i % 11}", len(t)) for i, t in enumerate(texts)], DOCS
    )


def test_shards_are_even_and_slots_have_no_gaps(spark):
    docs = corpus(spark, 3000)
    texts = {r.doc_id: r.text.encode() for r in docs.collect()}
    shards, sizes = defaultdict(list), defaultdict(int)
    rows = assign_shards(docs, shards=5).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        shards[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(shards) == list(range(5)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(map(len, texts.values())) + 2


def test_odd_rows_have_places(spark):
    long = "long " * 50_000
    rows = [(1, None, None, None, None), (None, "no id", "en", "s", 5), (2, "", "", "", 0), (3, long, "en", "s", len(long)),
            (4, "same", "en", "s", 4), (4, "same", "en", "s", 4), (4, "same", "en", "s", 4)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("x")).withColumn("row", F.lit(1))
    found = assign_shards(docs).collect()
    assert len(found) == len(rows) and len({(r.shard, r.slot) for r in found}) == len(rows)
    assert {r.doc_id: (r.size, r.text_crc32) for r in found}[1] == (1, 0)
    assert assign_shards(docs.limit(0)).count() == 0


def test_written_shards_keep_all_rows_and_narrow_searches(spark, scratch):
    docs = corpus(spark, 3000).withColumn("row", F.lit(1))
    path = os.path.join(scratch, "shards")
    write_shards(docs, path)
    written = spark.read.parquet(path)
    assert written.select(docs.columns).exceptAll(docs).isEmpty() and written.count() == docs.count()

    def to_read(*conditions) -> int:
        """Shards whose least and greatest values leave room for a match."""
        ends = written.groupBy("shard").agg(
            *[f(c).alias(f"{c}_{n}") for c in ("source", "n_chars") for n, f in (("min", F.min), ("max", F.max))])
        return ends.where(" and ".join(conditions)).count()

    assert to_read("source_min <= 'https://site-1'") <= 8
    assert to_read("n_chars_max >= 800", "source_max >= 'https://site-9'") <= 8
