"""Hard negatives: vectors of another class that come close to an anchor, but not
as close as its positives.

Every anchor has a few positives, and each sets a window of scores for its
negatives. The windows overlap, so they are not searched one by one: their upper
limits cut the scores into slots that do not, and the best few of each slot are
all that any window needs. A window's negatives then stand in the slots from its
own downwards.

Anchors meet all vectors in blocks, by matrix products over whole numbers, which are
exact. Each task keeps the best candidates of every slot while it works and passes
only those on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import stored

SCALE = 256

# Vectors of a block, and anchors of a block.
BLOCK = 4096
ANCHOR_BLOCK = 1024

# Candidates that a task holds before it passes the best of them on.
HELD = 2_000_000

# Scores beyond are held at this value, so that percentages of them still fit.
MAX_SCORE = 2**55

_BLOCK = "ids binary, labels binary, vectors binary, limits binary"
_FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def _packed(size: int) -> Callable:
    """Rows of ``id, label, vector, limits`` as blocks of vectors that are equally long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(lambda b: pa.Table.from_batches([b]), batches):
            widths = pa.compute.list_value_length(table["vector"]).to_numpy()
            for width in np.unique(widths):
                rows = table.take(np.flatnonzero(widths == width))
                for block in (rows.slice(at, size) for at in range(0, len(rows), size)):
                    columns = [
                        block["id"].to_numpy(), block["label"].to_numpy(), block["vector"].combine_chunks().flatten().to_numpy(),
                        block["limits"].combine_chunks().flatten().to_numpy(),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "labels", "vectors", "limits"]
                    )

    return run


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    bound = anchors.shape[1] * np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0)
    if bound < 2**24:
        return (anchors.astype(np.float32) @ vectors.astype(np.float32).T).astype(np.int64)
    if bound < 2**53:
        return (anchors @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(anchors) @ whole(vectors).T, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _best(found: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` first candidates of each anchor and slot; columns as in ``_FOUND``."""
    anchor, slot, ids, score = found
    found = found[:, np.lexsort((ids, -score, slot, anchor))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return found[:, np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1])) < count]


def _nearest_alike(scores: np.ndarray, alike: np.ndarray, itself: np.ndarray, limits: np.ndarray, count: int) -> tuple:
    """Others of the same label from each anchor's ``count``-th score upwards, all in slot 0."""
    alike &= ~itself
    if scores.shape[1] > count:
        scores = np.where(alike, scores, np.iinfo(np.int64).min)
        least = np.partition(scores, -count, axis=1)[:, -count]
        alike &= scores >= least[:, None]
    anchor, row = np.nonzero(alike)
    return anchor, row, np.zeros(len(anchor), np.int64)


def _within_limits(scores: np.ndarray, alike: np.ndarray, itself: np.ndarray, limits: np.ndarray, count: int) -> tuple:
    """Those of other labels in any window. ``limits`` holds each anchor's least score
    and then its upper limits; the slot is the number of upper limits below a score."""
    anchor, row = np.nonzero((scores >= limits[:, :1]) & (scores <= limits[:, 1:].max(axis=1)[:, None]) & ~alike)
    return anchor, row, (limits[anchor, 1:] < scores[anchor, row][:, None]).sum(axis=1)


def _search(choose: Callable, count: int) -> Callable:
    """Candidates among pairs of blocks, the best ``count`` of each slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed_on() -> pa.RecordBatch:
            found = _best(np.concatenate(held, axis=1), count)
            return pa.RecordBatch.from_arrays(
                [pa.array(found[0]), pa.array(found[1].astype(np.int32)), pa.array(found[2]), pa.array(found[3])],
                ["anchor_id", "slot", "id", "score"],
            )

        for batch in batches:
            for pair in zip(*(column.to_pylist() for column in batch.columns)):
                ids, labels, limits, anchor_ids, anchor_labels, anchor_limits = (
                    np.frombuffer(pair[i], np.int64) for i in (0, 1, 3, 4, 5, 7)
                )
                vectors, anchors = (np.frombuffer(pair[i]).reshape(len(n), -1) for i, n in ((2, ids), (6, anchor_ids)))
                if vectors.shape[1] != anchors.shape[1]:
                    continue
                scores = _scores(anchors, vectors)
                alike, itself = anchor_labels[:, None] == labels, anchor_ids[:, None] == ids
                anchor, row, slot = choose(scores, alike, itself, anchor_limits.reshape(len(anchor_ids), -1), count)
                held.append(_best(np.stack([anchor_ids[anchor], slot, ids[row], scores[anchor, row]]), count))
                size += held[-1].shape[1]
                if size > HELD:
                    yield passed_on()
                    held, size = [], 0
        if held:
            yield passed_on()

    return run


def _floor_percent(percent: int, score: str) -> str:
    """``percent`` hundredths of a score, rounded down, in SQL."""
    return f"(({percent} * {score} - pmod({percent} * {score}, 100)) div 100)"


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, at_least: int = 50, at_most: int = 95
) -> DataFrame:
    """The hardest negatives of each positive of each row for which ``anchor`` holds.

    ``rows`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``, whose
    components count as floor(256 x). A score is the inner product with the anchor.
    Positives are the ``positives`` best other rows of the anchor's label, negatives
    the ``negatives`` best rows of other labels that score from ``at_least`` to
    ``at_most`` percent of the positive; ties go to the smaller ``vec_id``, and where
    there are fewer, all count. Returns ``anchor_id``, ``positive_id``, ``rank`` (of the
    negative, from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null ``vec_id``, label or vector, or a component that is null or not
    finite, take no part. Of rows that share a ``vec_id`` the one with the least label
    and vector counts. Vectors are only compared with equally long ones. Scores beyond
    ``MAX_SCORE`` count as that.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = stored(
        rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .select(
            F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
            F.coalesce(anchor, F.lit(False)).alias("anchor"), F.array(F.lit(0).cast("bigint")).alias("limits"),
        )
        .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor", "limits")).alias("row")).select("id", "row.*"),
        "vectors",
    )
    columns = ["id", "label", "vector", "limits"]
    blocks = stored(vectors.select(columns).mapInArrow(_packed(BLOCK), _BLOCK), "vector-blocks")
    spread = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))

    def found(anchors: DataFrame, choose: Callable, count: int) -> DataFrame:
        packed = stored(anchors.select(columns).mapInArrow(_packed(ANCHOR_BLOCK), _BLOCK), "anchor-blocks")
        best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
        return (
            spread.crossJoin(packed.toDF("anchor_ids", "anchor_labels", "anchors", "anchor_limits"))
            .mapInArrow(_search(choose, count), _FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        )

    anchors = vectors.where("anchor")
    pairs = stored(
        found(anchors, _nearest_alike, positives).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.expr(f"-{_floor_percent(-at_least, 'score')}").alias("low"), F.expr(_floor_percent(at_most, "score")).alias("high"),
        ),
        "positives",
    )
    limits = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.min("low").alias("low"), F.collect_list("high").alias("highs"))
    # Anchors with fewer positives repeat a limit.
    limits = limits.select(
        "id", F.expr(f"concat(array(low), highs, array_repeat(highs[0], {positives} - size(highs)))").alias("limits")
    )
    slots = found(anchors.drop("limits").join(limits, "id"), _within_limits, negatives)
    downwards = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))).alias("found"))
    window = f"slice(filter(found, f -> -f.down between low and high), 1, {negatives})"
    return pairs.join(downwards, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.expr(window)).alias("place", "negative")
    ).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", (-F.col("negative.down")).alias("negative_score"),
    )
