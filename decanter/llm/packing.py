"""Small helpers for columns that travel as compressed Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ZSTD = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))


def pack(**columns) -> bytes:
    """Equally long arrays as one compressed value."""
    batch = pa.record_batch({name: pa.array(values) for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=_ZSTD) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def byte_planes(values: np.ndarray) -> dict[str, np.ndarray]:
    """Integers below 2 ** 32 as four columns of bytes, which compress better."""
    return {f"byte_{i}": (values >> 8 * i).astype(np.uint8) for i in range(4)}


def from_byte_planes(batch: pa.RecordBatch) -> np.ndarray:
    """The integers whose bytes are the columns ``byte_0`` to ``byte_3``."""
    values = np.zeros(batch.num_rows, np.uint32)
    for i in range(4):
        values |= batch.column(f"byte_{i}").to_numpy().astype(np.uint32) << np.uint32(8 * i)
    return values


def ragged_take(flat: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate slices of ``flat``: row ``r`` is ``flat[starts[r]:starts[r + 1]]``.

    Returns the concatenation and the length of each slice taken.
    """
    begin = starts[rows]
    lengths = starts[rows + 1] - begin
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    index = np.repeat(begin - (ends - lengths), lengths)
    index += np.arange(total, dtype=index.dtype)
    return flat[index], lengths
