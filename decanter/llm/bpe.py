"""Byte-pair encoding by way of a table of distinct words.

Most of a corpus repeats words it has had before, and the merges within a word
depend on nothing outside it. So the corpus is cut into blocks of documents,
each block keeps its distinct words and, for every document, the places of its
words among them. Of each block only the words go on: each slice of the vocabulary
meets in one task, which encodes every distinct word once and sends the ids
back to the blocks that hold it. There they are put in order by position.

Texts are never shuffled, only places packed by block; a frequent word is one entry
per block, and no task holds more than a block or a slice of the vocabulary.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from decanter.llm.packing import byte_planes, from_byte_planes, pack, ragged_take, unpack

# Words per block: about 20 MB of text.
BLOCK_WORDS = 3_000_000

# Distinct words whose ids a task remembers; beyond that it forgets them all
# and encodes again those that return.
REMEMBERED_WORDS = 1_000_000

# Unicode white space, as regular-expression class contents.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Runs that byte-level pre-tokenizers never merge across: a word with the space
# before it, or white space up to the space that belongs to the next word.
_RUNS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordSplitter:
    """Cuts a text into pieces that can be encoded one by one."""

    def __init__(self, special: list[str]):
        self.special = sorted(special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def __call__(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return _RUNS.findall(text)
        words = []
        for i, part in enumerate(self._special.split(text)):
            words += [part] if i % 2 else _RUNS.findall(part)
        return words


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each word has."""
    ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for word in ids for i in word), np.uint32, int(counts.sum())), counts


_BLOCKS = "block bigint, doc_ids array<bigint>, n_words array<bigint>, places binary, words binary"


def _split_blocks(special: list[str], block_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordSplitter(special)
        made = 0

        def block(doc_ids, places, words):
            packed = pack(word=list(words))
            # Names the words too, so that places never meet ids of other words.
            name = blake2b(b"%d %d " % (TaskContext.get().partitionId(), made) + packed, digest_size=8).digest()
            return pa.RecordBatch.from_pydict({
                "block": pa.array([int.from_bytes(name, "little", signed=True)], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "n_words": pa.array([[len(p) for p in places]], pa.list_(pa.int64())),
                "places": [pack(**byte_planes(np.concatenate(places)))],
                "words": [packed],
            })

        doc_ids, places, size = [], [], 0
        words: defaultdict[str, int] = defaultdict()
        words.default_factory = words.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = split(text.as_py() or "")
                doc_ids.append(doc_id)
                places.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                size += len(found)
                if size >= block_words:
                    yield block(doc_ids, places, words)
                    made += 1
                    doc_ids, places, size = [], [], 0
                    words.clear()
        if doc_ids:
            yield block(doc_ids, places, words)
        # Idle workers would otherwise hold on to it during the next stages.
        pa.default_memory_pool().release_unused()

    return run


def _slice_words(slices: int):
    """One row per block and slice of the vocabulary that has words of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch.column("block").to_pylist(), batch.column("words")):
                words = unpack(payload.as_py()).column(0)
                hashed = np.fromiter((zlib.crc32(w.encode()) for w in words.to_pylist()), np.uint32, len(words)) % slices
                order = np.argsort(hashed, kind="stable")
                ends = np.cumsum(np.bincount(hashed, minlength=slices))
                for number, (start, end) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
                    if start < end:
                        own = order[start:end]
                        yield pa.RecordBatch.from_pydict({
                            "slice": pa.array([number], pa.int32()), "block": [block],
                            "words": [pack(word=words.take(pa.array(own)), **byte_planes(np.diff(own, prepend=0)))],
                        })

    return run


def _encode_slices(definition: str, remembered: int):
    """Ids for the words of every block, each distinct word encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        known: dict[str, bytes] = {}
        current = None
        for batch in batches:
            for number, block, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if number != current or len(known) > remembered:
                    known, current = {}, number
                data = unpack(payload)
                words = data.column(0).to_pylist()
                new = [w for w in words if w not in known]
                ids, counts = encode_words(tokenizer, new)
                joined, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
                known.update((w, joined[start:end]) for w, start, end in zip(new, [0, *ends], ends))
                found = [known[w] for w in words]
                yield pa.RecordBatch.from_pydict({
                    "block": [block],
                    "places": [pack(
                        count=np.fromiter(map(len, found), np.uint32, len(found)) // 4,
                        **{name: data.column(name) for name in data.schema.names[1:]},
                    )],
                    "ids": [pack(**byte_planes(np.frombuffer(b"".join(found), np.uint32)))],
                })
        pa.default_memory_pool().release_unused()

    return run


def _join_by_position(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
    """Per document of a block, the ids of its words in their order."""
    parts = [unpack(p.as_py()) for p in encoded.column("places")]
    empty = np.zeros(0, np.uint32)
    place = np.concatenate([np.cumsum(from_byte_planes(p)) for p in parts] or [empty])
    count = np.concatenate([p.column("count").to_numpy() for p in parts] or [empty]).astype(np.int64)
    flat = np.concatenate([from_byte_planes(unpack(i.as_py())) for i in encoded.column("ids")] or [empty])
    row_of = np.empty(len(place), np.int64)
    row_of[place.astype(np.int64)] = np.arange(len(place))
    starts = np.r_[0, np.cumsum(count)]
    del parts, place, count
    doc_ids, ends, joined = [], [0], bytearray()
    for row in blocks.select(["doc_ids", "n_words", "places"]).to_pylist():
        places = from_byte_planes(unpack(row["places"]))
        end = 0
        for doc_id, n in zip(row["doc_ids"], row["n_words"]):
            taken, _ = ragged_take(flat, starts, row_of[places[end:end + n]])
            end += n
            doc_ids.append(doc_id)
            joined += taken.astype("<u4").tobytes()
            ends.append(len(joined))
    pa.default_memory_pool().release_unused()
    ids = pa.BinaryArray.from_buffers(pa.binary(), len(doc_ids), [None, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(joined)])
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": ids})


def encode_documents(docs: DataFrame, tokenizer_path: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Token ids of every text, as the tokenizer gives them without adding special tokens.

    ``tokenizer_path`` names the definition of a byte-level BPE tokenizer,
    read once here; executors need no copy. Returns one row per input row:
    ``doc_id`` and ``ids``, a binary value of little-endian unsigned 32-bit
    integers. A null or empty text has no ids; repeated rows and null or
    repeated ``doc_id`` values are kept as they are.

    ``docs`` should be read from files, as tables are: work lost with an
    executor is then repeated on the same rows in the same order. Where the
    order changes, the job fails rather than mix up words.
    """
    definition = read_definition(tokenizer_path)
    special = [t.content for t in load_tokenizer(definition).get_added_tokens_decoder().values()]
    texts = docs.select("doc_id", "text")
    # Both uses below take whole rows, so Spark shuffles the blocks once for both.
    blocks = texts.mapInArrow(_split_blocks(special, block_words), _BLOCKS).repartition("block")
    # The vocabulary grows more slowly than the corpus, and so do its slices.
    slices = 16 + int(texts.rdd.getNumPartitions() ** 0.75)
    encoded = (
        blocks
        .mapInArrow(_slice_words(slices), "slice int, block bigint, words binary")
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_encode_slices(definition, REMEMBERED_WORDS), "block bigint, places binary, ids binary")
    )
    return (
        blocks.groupBy("block").cogroup(encoded.groupBy("block"))
        .applyInArrow(_join_by_position, "doc_id bigint, ids binary")
    )


def _pieces(definition: str) -> list[bytes]:
    """The bytes that each id stands for."""
    tokenizer = load_tokenizer(definition)
    # Byte-level vocabularies write each byte as one printable character:
    # itself where it is printable Latin-1, else the next one from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        known = all(c in byte_of for c in piece)
        pieces[i] = bytes(byte_of[c] for c in piece) if known else piece.encode()
    return pieces


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts from rows of ``doc_id`` and ``ids``, special tokens included.

    Joins each id with the bytes of its piece. That table has one entry per id
    of the tokenizer, so every task can hold it. Bytes that are no valid UTF-8
    become replacement characters, null ``ids`` an empty text. Returns
    ``doc_id``, ``ids`` and ``text``.
    """
    pieces = _pieces(read_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [
                    b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace")
                    for ids in rows.column(1)
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
