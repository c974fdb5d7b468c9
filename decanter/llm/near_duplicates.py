"""Near-duplicate documents by a set similarity join over chosen paths.

Documents are sets of five-word shingles, and each set gets 128 minwise tokens.
Independent trees sort the sets into nodes: a set follows the value of its
token at the positions that a node has chosen, so two sets stay together as
often as they are alike. In each node all sets are compared with a few pivots,
small nodes are compared exhaustively, and large nodes whose sets are not yet
known to belong together branch again by further tokens. What is still large
after the last level is compared exhaustively too, in blocks.

Tokens only nominate pairs, and a bit sketch of each whole set rules out those
that differ too much. A link counts once the full shingle sets confirm it, and
groups are the connected components of the confirmed links. Because a
group needs no link between every two of its members, one of thousands of near
copies costs a few comparisons per copy. Exact copies are one set throughout.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.shingles import shingle_set, split_words
from decanter.operators.graph import connected_components
from decanter.session import stored

SIMILARITY_PERCENT = 75

# Minwise tokens per set. Two sets of similarity 0.75 share 96 of them on
# average, and fewer than 75 once in tens of thousands of times: such pairs
# need no look at their full sets. Those from 92 on are looked at first.
TOKENS = 128
MIN_SHARED = 75
LIKELY_SHARED = 92

# Sets of a node that all others are compared with.
PIVOTS = 4

# Independent trees. A pair of similarity 0.75 misses the first node of a tree
# in one of four cases, and those of all trees in one of a million.
TREES = 10

# Branching levels before what is left is compared exhaustively.
LEVELS = 4

# Sets that a node may have to be compared exhaustively before the last level.
SMALL_NODE = 64

# Sets per block of a larger node; two blocks, about half a megabyte, meet at a time.
BLOCK = 1024

# What stands for a set in comparisons: a byte of each token, and the parities of
# the numbers of shingles that fall on each of 1,024 places. A shingle that only
# one of two sets has changes one parity, so at least as many shingles differ
# as parities do.
PARITIES = 1024
_SKETCH = np.dtype([("tokens", np.uint8, TOKENS), ("parities", np.uint8, PARITIES // 8), ("size", "<u4")])

_PAIRS = "a bigint, b bigint, shared bigint"

_multipliers = np.random.default_rng(7).integers(0, 1 << 31, TOKENS, np.uint32) * np.uint32(2) + np.uint32(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``TOKENS`` permutations."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TOKENS, np.uint32(0xFFFFFFFF))
    for start in range(0, len(values), 4096):
        np.minimum(least, (values[None, start:start + 4096] * _multipliers[:, None]).min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low, high = [], []
        branches, sketches = np.zeros((batch.num_rows, TREES), np.uint32), np.zeros(batch.num_rows, _SKETCH)
        for i, text in enumerate(batch.column(1)):
            shingles = shingle_set(text.as_py())
            low.append(int(shingles.sum(dtype=np.uint64)))
            high.append(int((shingles * (shingles >> np.uint64(29))).sum(dtype=np.uint64)))
            tokens = minwise_tokens(shingles)
            branches[i] = tokens[:TREES]
            places = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES)
            sketches[i] = tokens.astype(np.uint8), np.packbits((places & 1).astype(bool)), len(shingles)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(sketches["size"].astype(np.int64)),
                pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, branches.size + 1, TREES, dtype=np.int32), branches.reshape(-1).view(np.int32)),
                pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
            ],
            ["doc_id", "n_shingles", "low", "high", "tokens", "sketch"],
        )


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [zlib.compress(b" ".join(split_words(t.as_py()))) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "packed"])


@lru_cache(maxsize=256)
def _packed_set(packed: bytes) -> np.ndarray:
    return shingle_set(zlib.decompress(packed).decode())


def _similar(percent: int):
    """Pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for packed_a, packed_b in zip(batch.column(2), batch.column(3)):
                a, b = _packed_set(packed_a.as_py()), _packed_set(packed_b.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                hits.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    return run


def _sketches(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), _SKETCH)


def _compared(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens the sets share, and whether they can be similar enough."""
    shared = (left["tokens"] == right["tokens"]).sum(axis=-1)
    differ = np.bitwise_count(left["parities"] ^ right["parities"]).sum(axis=-1, dtype=np.int64)
    total = left["size"].astype(np.int64) + right["size"]
    return shared, (shared >= MIN_SHARED) & ((100 + SIMILARITY_PERCENT) * differ <= (100 - SIMILARITY_PERCENT) * total)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members and those pivots of their node that share enough tokens with them."""
    for batch in batches:
        out = {"a": [], "b": [], "shared": []}
        ids, members = batch.column(0).to_numpy(), _sketches(batch.column(1).to_pylist())
        for column in batch.columns[2:]:
            pivots, others = column.field("id").to_numpy(), _sketches(column.field("sketch").to_pylist())
            shared, possible = _compared(members, others)
            hits = possible & (ids != pivots)
            out["a"].append(np.minimum(ids, pivots)[hits])
            out["b"].append(np.maximum(ids, pivots)[hits])
            out["shared"].append(shared[hits])
        yield pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in out.items()})


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of a node that share enough tokens and are not in one group.
    Where two blocks meet, only pairs across them."""
    for batch in batches:
        for across, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            members.sort(key=lambda m: m["own"])
            ids = np.array([m["id"] for m in members])
            groups = np.array([m["component"] for m in members])
            blocks = np.array([m["own"] for m in members])
            sketches = _sketches([m["sketch"] for m in members])
            a, b, agreed = [], [], []
            for i in range(len(ids) - 1):
                start = np.searchsorted(blocks, blocks[i], "right") if across else i + 1
                shared, possible = _compared(sketches[start:], sketches[i])
                hits = np.flatnonzero((groups[start:] != groups[i]) & possible)
                a += [ids[i]] * len(hits)
                b += ids[start + hits].tolist()
                agreed += shared[hits].tolist()
            if a:
                yield pa.RecordBatch.from_arrays([np.minimum(a, b), np.maximum(a, b), np.array(agreed)], ["a", "b", "shared"])


def _exhaustive_pairs(members: DataFrame) -> DataFrame:
    """Pairs within nodes. A node of more than ``BLOCK`` sets is dealt into
    blocks, and every two of its blocks meet in a row of their own."""
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("blocks", blocks).withColumn("own", F.expr("pmod(xxhash64(id, 5), blocks)"))
    whole = dealt.where("blocks = 1").withColumn("other", F.col("own"))
    split = dealt.where("blocks > 1").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return (
        whole.unionByName(split)
        .groupBy("node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list(F.struct("id", "component", "own", "sketch")).alias("members"))
        .select(F.expr("i != j").alias("across"), "members")
        .mapInArrow(_compare_nodes, _PAIRS)
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each set with the pivots of its node, if they share enough tokens."""
    pivots = members.groupBy("node").agg(*[
        F.min(F.struct(F.xxhash64("id", F.lit(i)).alias("order"), "id", "sketch")).alias(f"pivot_{i}") for i in range(PIVOTS)
    ])
    return members.join(pivots, "node").drop("node").mapInArrow(_alike, _PAIRS).distinct()


def _branched(members: DataFrame) -> DataFrame:
    """Members of the next level. A node chooses one position, and in one of
    three cases a second: a pair of similarity 0.75 then has one common child
    on average, and a less similar one fewer at every level."""
    positions = F.expr(
        f"if(pmod(xxhash64(node, 1), 3) = 0, "
        f"array_distinct(array(pmod(xxhash64(node, 2), {TOKENS}), pmod(xxhash64(node, 3), {TOKENS}))), "
        f"array(pmod(xxhash64(node, 2), {TOKENS})))"
    )
    return members.withColumn("at", F.explode(positions)).select(
        F.expr("xxhash64(node, at, substring(sketch, int(at) + 1, 1))").alias("node"), "id", "sketch"
    )


def _shared_nodes(members: DataFrame) -> DataFrame:
    return members.join(members.groupBy("node").count().where("count > 1").select("node"), "node", "left_semi")


def _confirmed(pairs: DataFrame, packed: DataFrame, percent: int) -> DataFrame:
    for name in ("a", "b"):
        pairs = pairs.join(packed.select(F.col("id").alias(name), F.col("packed").alias(f"of_{name}")), name)
    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(_similar(percent), "a bigint, b bigint").distinct()


class _Groups:
    """Confirmed links so far, and the groups that they form.

    Pairs that are likely to be links are confirmed at once. The others wait:
    by the end most of them are in one group anyway and need no look. Groups are
    searched over the new links only, between the groups known so far.
    """

    def __init__(self, texts: DataFrame, percent: int):
        self.texts, self.percent = texts, percent
        self.packed = self.links = self.waiting = self.components = None  # links: those not yet in groups

    def label(self, rows: DataFrame, name: str, label: str) -> DataFrame:
        """``rows`` with the group of the set in column ``name``, which may be the set alone."""
        if self.components is None:
            return rows.withColumn(label, F.col(name))
        own = self.components.select(F.col("node").alias(name), F.col("component").alias("_group"))
        return rows.join(own, name, "left").withColumn(label, F.coalesce("_group", name)).drop("_group")

    def _apart(self, pairs: DataFrame) -> DataFrame:
        return self.label(self.label(pairs, "a", "group_a"), "b", "group_b").where("group_a != group_b").select("a", "b")

    def _confirm(self, pairs: DataFrame) -> None:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        if self.packed is not None:
            needed = needed.join(self.packed.select("id"), "id", "left_anti")
        new = stored(
            self.texts.join(needed, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(
                _packed_texts, "id bigint, packed binary"
            ),
            "packed-texts",
        )
        self.packed = new if self.packed is None else self.packed.unionByName(new)
        found = stored(_confirmed(pairs, self.packed, self.percent), "links")
        if not found.isEmpty():
            self.links = found if self.links is None else self.links.unionByName(found)

    def search(self) -> None:
        """Joins groups by the links found since the last search."""
        if self.links is None:
            return
        between = self.label(self.label(self.links, "a", "group_a"), "b", "group_b").where("group_a != group_b")
        self.links = None
        joined = stored(connected_components(between.select("group_a", "group_b")), "groups")
        if self.components is not None:
            roots = joined.select(F.col("node").alias("component"), F.col("component").alias("_root"))
            moved = self.components.join(roots, "component", "left").select("node", F.coalesce("_root", "component").alias("component"))
            joined = stored(moved.unionByName(joined.join(self.components, "node", "left_anti")), "groups")
        self.components = joined

    def link(self, pairs: DataFrame) -> None:
        """Confirms likely pairs of ``a, b, shared`` and puts the others off."""
        pairs = stored(pairs.distinct(), "pairs")
        others = pairs.where(F.col("shared") < LIKELY_SHARED).select("a", "b")
        self.waiting = others if self.waiting is None else self.waiting.unionByName(others)
        likely = stored(self._apart(pairs.where(F.col("shared") >= LIKELY_SHARED)), "likely-pairs")
        if not likely.isEmpty():
            self._confirm(likely)

    def link_waiting(self) -> None:
        """Confirms those put off whose sets are still in different groups."""
        self.search()
        pairs = stored(self._apart(self.waiting.distinct()), "waiting-pairs")
        self.waiting = None
        if not pairs.isEmpty():
            self._confirm(pairs)
            self.search()


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The near-duplicate group of every document.

    Texts are lower-cased (A-Z) and split at ASCII white space; ``percent`` is
    the least share of common shingles among all of two documents. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` that
    can be reached over links) and ``kept`` (whether that is the document
    itself), one row per input row. Texts without words have no shingles and
    are linked with nothing. Rows that share a ``doc_id`` count as one
    document and so share their group; those without one have no
    ``component_id`` and are kept.
    """
    texts = docs.select("doc_id", "text")
    signatures = stored(
        texts.mapInArrow(
            _signatures,
            "doc_id bigint, n_shingles bigint, low bigint, high bigint, tokens array<int>, sketch binary",
        ),
        "signatures",
    )
    first = (
        signatures.where("n_shingles > 0 and doc_id is not null")
        .groupBy("low", "high").agg(F.min("doc_id").alias("id"))
    )
    sets = stored(
        signatures.join(first, ["low", "high"]).where("doc_id = id").select("id", "tokens", "sketch"), "sets"
    )
    first_nodes = _shared_nodes(
        sets.select("id", F.posexplode("tokens").alias("tree", "token"))
        .select(F.xxhash64("tree", "token").alias("node"), "id").distinct()
    )
    # Members carry their sketch from here on, so that no level has to look it up.
    members = stored(first_nodes.join(sets.select("id", "sketch"), "id").select("node", "id", "sketch"), "nodes")
    groups = _Groups(texts, percent)
    pairs = _pivot_pairs(members)
    for level in range(1, LEVELS + 1):
        groups.link(pairs)
        if level == LEVELS:  # what is left is compared exhaustively, so it should be little
            groups.link_waiting()
        groups.search()
        grouped = groups.label(members.select("node", "id"), "id", "component")
        open_nodes = (
            grouped.groupBy("node").agg(F.count("*").alias("size"), F.min("component").alias("x"), F.max("component").alias("y"))
            .where("x != y and size > 2").select("node", "size")
        )
        rest = stored(groups.label(members.join(open_nodes, "node"), "id", "component"), "open-nodes")
        large = F.lit(False) if level == LEVELS else F.col("size") > SMALL_NODE
        pairs = _exhaustive_pairs(rest.where(~large))
        if rest.where(large).isEmpty():
            break
        members = stored(_shared_nodes(_branched(rest.where(large))), "nodes")
        pairs = pairs.unionByName(_pivot_pairs(members))
    groups.link(pairs)
    groups.link_waiting()
    rows = signatures.select("doc_id", "n_shingles", "low", "high").join(first, ["low", "high"], "left")
    return (
        groups.label(rows, "id", "component")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
