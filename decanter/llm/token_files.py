"""Token ids of a corpus in searchable, compressed files.

The corpus is sorted by ``doc_id`` and cut into shards. A shard is one row of
a Parquet table: where each document starts, and a wavelet matrix of all token
ids, from which single tokens can be read, counted and located in place.
Spark's own committer writes the table, so any store that Spark can write to
will do, and a lost executor leaves no half-written shard behind.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.llm.bpe import encode_words, load_tokenizer, read_definition
from decanter.llm.packing import ragged_take
from decanter.llm.wavelet import WaveletMatrix

# Tokens per shard; a longer document is a shard of its own.
SHARD_TOKENS = 2_000_000

# Words whose ids a worker remembers between batches.
REMEMBERED_WORDS = 1_500_000

# New words that are handed to the tokenizer as one text.
JOINED_WORDS = 1_000

_SHARDS = (
    "part int, shard int, n_docs bigint, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class TextEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space.

    Such a tokenizer treats what stands between white space on its own, so
    every distinct word is encoded once and then looked up.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = load_tokenizer(definition)
        self.special = [t.content.encode().translate(_LOWER) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.places: defaultdict[bytes, int] = defaultdict()
        self.places.default_factory = self.places.__len__  # a new word gets the next place
        self.flat = np.zeros(0, np.uint16)
        self.starts = np.zeros(1, np.int64)

    def _encode_joined(self, words: list[str], pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_words``, for words that the tokenizer cuts into a known number of ``pieces``.

        One long text costs much less than many short ones.
        """
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), JOINED_WORDS):
            own, cuts = words[start:start + JOINED_WORDS], pieces[start:start + JOINED_WORDS]
            encoding = self.tokenizer.encode(" ".join(own), add_special_tokens=False)
            per_piece = np.bincount(np.array(encoding.word_ids, np.int64))
            if len(per_piece) == cuts.sum():
                ids.append(np.array(encoding.ids, np.uint32))
                counts.append(np.add.reduceat(per_piece, np.cumsum(cuts) - cuts))
            else:  # this tokenizer cuts words in another way
                found = encode_words(self.tokenizer, own)
                ids.append(found[0])
                counts.append(found[1])
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of the words that were given a place last."""
        # Letters are one piece, and a comma or full stop after them is another.
        pieces = np.fromiter(
            (1 if w.isalpha() else 2 if w[-1] in ",." and w[:-1].isalpha() else 0 for w in words), np.int64, len(words)
        )
        order = np.concatenate((np.flatnonzero(pieces), np.flatnonzero(pieces == 0)))
        n_plain = np.count_nonzero(pieces)
        plain = self._encode_joined([words[i] for i in order[:n_plain]], pieces[order[:n_plain]])
        other = encode_words(self.tokenizer, [words[i] for i in order[n_plain:]])
        starts = np.concatenate(([0], np.cumsum(np.concatenate((plain[1], other[1])))))
        ids, counts = ragged_take(np.concatenate((plain[0], other[0])), starts, np.argsort(order))
        self.flat = np.concatenate((self.flat, ids.astype(np.uint16)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.places) > self.remembered:
            self._forget()
        known, places = len(self.places), []
        for text in texts:
            lowered = text.encode().translate(_LOWER)
            # Lower-casing can turn other text into a special token; such texts are encoded whole, too.
            words = [] if any(s in lowered for s in self.special) else lowered.split()
            places.append(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
        if len(self.places) > known:
            self._learn([w.decode() for w in islice(reversed(self.places), len(self.places) - known)][::-1])
        return [
            ragged_take(self.flat, self.starts, own)[0] if len(own) or not text
            else np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint16)
            for text, own in zip(texts, places)
        ]


@lru_cache(maxsize=1)
def _text_encoder(definition: str) -> TextEncoder:
    """One per worker process, so that its words outlast a task."""
    return TextEncoder(definition)


def _shard(number: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    joined = np.concatenate(ids)
    return pa.RecordBatch.from_pydict({
        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
        "shard": pa.array([number], pa.int32()),
        "n_docs": pa.array([len(ids)], pa.int64()),
        "n_tokens": pa.array([len(joined)], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": pa.array([[len(i) for i in ids]], pa.list_(pa.int64())),
        "planes": pa.array([[p.tobytes() for p in WaveletMatrix.build(joined).planes]], pa.list_(pa.binary())),
    })


def _write_shards(definition: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _text_encoder(definition), np.array([end_id], np.uint16)
        doc_ids, ids, size, made = [], [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for doc_id, own in zip(rows.column(0).to_pylist(), encode(texts)):
                    doc_ids.append(doc_id)
                    ids.append(np.concatenate((own, end)))
                    size += len(own) + 1
                    if size >= shard_tokens:
                        yield _shard(made, doc_ids, ids)
                        doc_ids, ids, size, made = [], [], 0, made + 1
        if ids:
            yield _shard(made, doc_ids, ids)

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every text, append ``end_id`` and write the shards to ``path``.

    The tokenizer must lower-case its input, drop white space and have ids
    below 65,536. Documents lie in ascending ``doc_id`` order, nulls first and
    repeated ids by text; a null or empty text is its end id alone. Rows are
    sorted by range, so a source or id of any size spreads over tasks as its
    ids do.
    """
    definition = read_definition(tokenizer_path)
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_write_shards(definition, end_id, shard_tokens), _SHARDS)
        .write.option("compression", "zstd").parquet(path)
    )


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]])


def _read_shards(shards: DataFrame, rows_of, schema: str) -> DataFrame:
    """One batch of result rows per shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(rows_of(batch.slice(i, 1).to_pylist()[0]))

    return shards.mapInArrow(run, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids``, a binary value of little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(_SHARDS).parquet(path)

    def documents(row: dict) -> dict:
        ids = _matrix(row).values().astype("<u4")
        ends = np.cumsum(row["lengths"])
        return {
            "part": pa.array([row["part"]] * row["n_docs"], pa.int32()),
            "shard": pa.array([row["shard"]] * row["n_docs"], pa.int32()),
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "own_start": ends - row["lengths"],
            "n_tokens": pa.array(row["lengths"], pa.int64()),
            "ids": [p.tobytes() for p in np.split(ids, ends[:-1])],
        }

    rows = _read_shards(
        shards, documents, "part int, shard int, doc_id bigint, own_start bigint, n_tokens bigint, ids binary"
    )
    # One short row per shard: a few thousand for each terabyte of text.
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return rows.join(before, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("own_start")).alias("start"), "n_tokens", "ids"
    )


def count_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Per document that has the token: ``doc_id`` and ``occurrences``."""
    def documents(row: dict) -> dict:
        matrix, ends = _matrix(row), np.cumsum(row["lengths"])
        hits = np.bincount(np.searchsorted(ends, matrix.find(token_id), side="right"), minlength=len(ends))
        some = np.flatnonzero(hits)
        return {"doc_id": pa.array([row["doc_ids"][i] for i in some], pa.int64()), "occurrences": hits[some]}

    return _read_shards(spark.read.schema(_SHARDS).parquet(path), documents, "doc_id bigint, occurrences bigint")


def read_token(spark: SparkSession, path: str, doc_id: int, position: int) -> DataFrame:
    """The token at ``position`` of a document as ``doc_id, token_id``; no row if there is none."""
    shards = spark.read.schema(_SHARDS).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id)))

    def documents(row: dict) -> dict:
        ends = np.cumsum(row["lengths"])
        rows = [i for i, d in enumerate(row["doc_ids"]) if d == doc_id and 0 <= position < row["lengths"][i]]
        ids = [_matrix(row).access(int(ends[i]) - row["lengths"][i] + position) for i in rows]
        return {"doc_id": pa.array([doc_id] * len(rows), pa.int64()), "token_id": pa.array(ids, pa.int32())}

    return _read_shards(shards, documents, "doc_id bigint, token_id int")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the unsigned CRC-32 of its bytes."""
    return tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
