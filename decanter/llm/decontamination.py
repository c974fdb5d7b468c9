"""Documents that hold copies of benchmark items, edited ones included.

Any run of four words shared with a benchmark item nominates the place of a
document where a copy may lie. Common phrases nominate many; those are told by
the words of the item that the place has at all, which limit the score it can
reach. All others are aligned word by word with the whole item
(Smith-Waterman), which tolerates replaced, missing and added words. So a copy
is found if its score is high enough and four words in a row are left of it.

Each text is handled where it is read, and only copies leave the scan. The
benchmark is read in blocks of bounded size, so it may be larger than memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.shingles import split_words, window_hashes

# Words in a row that a copy has in common with its item.
GRAM_WORDS = 4

# Shorter items occur by chance and match nothing.
MIN_ITEM_WORDS = 8

# Least share of the best possible score.
MIN_SCORE = 0.4

# Characters of benchmark text that are held in memory at a time.
BLOCK_CHARS = 20_000_000

_MATCH, _MISMATCH, _GAP = 2, -1, -1


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences and where it ends in ``words``."""
    best, end = 0, 0
    row = np.zeros(len(words) + 1, np.int64)
    slope = -_GAP * np.arange(len(words) + 1)
    for word in item:
        step = np.where(words == word, _MATCH, _MISMATCH)
        reached = np.maximum(row + _GAP, 0)
        reached[1:] = np.maximum(reached[1:], row[:-1] + step)
        row = np.maximum.accumulate(reached + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def best_possible(item: np.ndarray, words: np.ndarray) -> int:
    """A score that ``align`` cannot exceed, from which words of ``item`` occur in ``words``."""
    sums = np.concatenate(([0], np.cumsum(np.where(np.isin(item, words), _MATCH, max(_MISMATCH, _GAP)))))
    return int((sums - np.minimum.accumulate(sums)).max())


class _Benchmark:
    """Items of a block with an index of their n-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(i, split_words(t)) for i, t in items]
        self.ids = [i for i, w in split if len(w) >= MIN_ITEM_WORDS]
        words = [w for _, w in split if len(w) >= MIN_ITEM_WORDS]
        self.words = [window_hashes(w, 1) for w in words]
        item_grams = [window_hashes(w, GRAM_WORDS) for w in words]
        grams = np.concatenate([*item_grams, np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.item = np.repeat(np.arange(len(words)), [len(g) for g in item_grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in item_grams] or [np.zeros(0, np.int64)])[order]
        self.maybe = np.zeros(1 << 24, bool)
        self.maybe[self.grams >> np.uint64(40)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` and rows of the index that are equal."""
        found = np.flatnonzero(self.maybe[grams >> np.uint64(40)])
        if not len(found):
            return found, found
        low = np.searchsorted(self.grams, grams[found], "left")
        count = np.searchsorted(self.grams, grams[found], "right") - low
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(found, count), rows

    def copies(self, words: list[bytes], min_score: float) -> list[tuple[int, float, int, int]]:
        """Item id, score, first and last word (exclusive) of every copy in a document."""
        at, rows = self.hits(window_hashes(words, GRAM_WORDS))
        if not len(at):
            return []
        item, begin = self.item[rows], at - self.at[rows]
        order = np.lexsort((begin, item))
        item, begin = item[order], begin[order]
        hashes = window_hashes(words, 1)
        # Hits of one copy begin within a few words of each other.
        new = np.flatnonzero((np.diff(item) != 0) | (np.diff(begin) > GRAM_WORDS)) + 1
        found: dict[int, list[tuple[int, int, int]]] = {}
        for low, high in zip([0, *new], [*new, len(item)]):
            target = self.words[item[low]]
            slack = len(target) // 4 + GRAM_WORDS
            first = max(0, int(begin[low]) - slack)
            place = hashes[first:int(begin[high - 1]) + len(target) + slack]
            least = min_score * _MATCH * len(target)
            if best_possible(target, place) < least:
                continue
            score, end = align(target, place)
            if score >= least:
                _, back = align(target[::-1], place[:end][::-1])
                found.setdefault(int(item[low]), []).append((-score, first + end - back, first + end))
        # Phrases that an item repeats lead to the same copy from several places.
        result = []
        for own, places in found.items():
            apart: list[tuple[int, int, int]] = []
            for place in sorted(places):
                if all(place[2] <= other[1] or other[2] <= place[1] for other in apart):
                    apart.append(place)
            result += [(self.ids[own], -s / (_MATCH * len(self.words[own])), start, end) for s, start, end in apart]
        return result


def _search(texts: DataFrame, items: list[tuple[int, str]], min_score: float) -> DataFrame:
    benchmark = texts.sparkSession.sparkContext.broadcast(_Benchmark(items))  # at most a block of the benchmark

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: _Benchmark = benchmark.value
        for batch in batches:
            rows = [
                (doc_id, *copy)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for copy in index.copies(split_words(text.as_py()), min_score)
            ]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "score", "start_word", "end_word"]
            )

    return texts.mapInArrow(run, "doc_id bigint, item_id bigint, score double, start_word bigint, end_word bigint")


def find_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Places of ``docs`` that copy an item of ``benchmark`` (``item_id, text``).

    Returns ``doc_id``, ``item_id``, ``score`` (1 for a verbatim copy),
    ``start_word`` and ``end_word`` (exclusive), for scores of ``min_score``
    or more. A document can have several rows, and clean ones have none.
    Null or empty texts and items of fewer than eight words match nothing;
    repeated rows are each reported.
    """
    texts = docs.select("doc_id", "text")
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found.append(_search(texts, [tuple(r) for r in own.collect()], min_score))
    return reduce(DataFrame.unionByName, found)
