"""Mined negatives equal those found by ranking all rows for every anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from decanter.llm import hard_negatives
from decanter.llm.hard_negatives import mine_hard_negatives

ROWS = "vec_id long, label int, embedding array<double>"


def plain_negatives(rows, every: int) -> list[tuple]:
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = []
    for anchor, label, v in whole:
        if anchor % every:
            continue
        ranked = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, other, w in whole if i != anchor and len(w) == len(v))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside, 1)]
    return sorted(out)


def vectors(rows: int, scale: float, seed: int = 2) -> list[tuple]:
    """Coarse components, so that many scores are equal."""
    rng = np.random.default_rng(seed)
    return [(i, int(rng.integers(3)), (np.round(rng.normal(0.3, 0.5, 6), 1) * scale).tolist()) for i in range(rows)]


@pytest.mark.parametrize("scale", [1, 1e3, 1e5])
def test_equals_ranking_all_rows(spark, scale):
    rows = vectors(400, scale)
    rows += [(400, 1, [0.1 * scale] * 4), (401, 2, [0.09 * scale] * 4), (402, 1, [0.2 * scale] * 4), (450, 7, [0.0] * 6)]
    found = mine_hard_negatives(spark.createDataFrame(rows, ROWS).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_odd_rows(spark):
    rows = vectors(60, 1)
    odd = [(None, 1, [0.1] * 6), (100, None, [0.1] * 6), (110, 1, None), (120, 1, [0.1, None] * 3),
           (130, 1, [math.nan] * 6), (140, 1, [math.inf] * 6), rows[10], rows[10], (20, 9, [5.0] * 6)]
    frame = spark.createDataFrame(rows + odd, ROWS).withColumn("limits", F.lit(1)).withColumn("id", F.lit("x"))
    assert sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == plain_negatives(rows, 10)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_candidates_are_cut_to_the_best_of_each_slot():
    found = np.array([[1, 1, 1, 1, 2], [0, 0, 0, 1, 0], [7, 5, 6, 9, 3], [10, 10, 20, 5, 1]])
    assert hard_negatives._best(found, 2).T.tolist() == [[1, 0, 6, 20], [1, 0, 5, 10], [1, 1, 9, 5], [2, 0, 3, 1]]
