"""Wavelet matrix: a sequence of small integers as searchable bit-planes.

Plane 0 holds the highest bit of every value. For the next plane the values
are sorted stably by that bit, zeros first, and so on down to the lowest bit.
With the number of ones before each position ("rank") and the position of the
k-th one ("select"), a value can be read, counted and located by one step per
plane, without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

# Bits between stored rank counts.
_STEP = 512

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class WaveletMatrix:
    """Sequence of ``size`` integers below ``2 ** bits``, 16 bits at most."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size = size
        self.planes = planes  # packed bits, one array of bytes per plane
        self.ranks = [
            np.r_[0, np.cumsum(np.add.reduceat(_ONES[p], np.arange(0, len(p), _STEP // 8), dtype=np.int64))]
            if len(p) else np.zeros(1, np.int64)
            for p in planes
        ]
        self.zeros = [size - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, values: np.ndarray, bits: int = 16) -> WaveletMatrix:
        rest, planes = values.astype(np.uint16), []
        for bit in range(bits - 1, -1, -1):
            ones = (rest & (1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            rest = np.concatenate((rest[~ones], rest[ones]))
        return cls(len(values), planes)

    def _rank(self, plane: int, end: int) -> int:
        """Ones before position ``end``."""
        block, byte = end // _STEP, end // 8
        count = int(self.ranks[plane][block]) + int(_ONES[self.planes[plane][block * (_STEP // 8):byte]].sum())
        if end % 8:
            count += int(_ONES[self.planes[plane][byte] >> (8 - end % 8)])
        return count

    def _select(self, plane: int, one: bool, k: int) -> int:
        """Position of the ``k``-th (from 0) one or zero."""
        counts = self.ranks[plane]
        if not one:
            counts = np.minimum(np.arange(len(counts)) * _STEP, self.size) - counts
        block = int(np.searchsorted(counts, k, side="right")) - 1
        start = block * (_STEP // 8)
        bits = np.unpackbits(self.planes[plane][start:start + _STEP // 8])[:self.size - block * _STEP]
        return block * _STEP + int(np.flatnonzero(bits == one)[k - int(counts[block])])

    def access(self, position: int) -> int:
        """The value at ``position``."""
        value = 0
        for plane, packed in enumerate(self.planes):
            bit = int(packed[position // 8] >> (7 - position % 8)) & 1
            ones = self._rank(plane, position)
            position = self.zeros[plane] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences from ``start`` up to ``end`` lie below the last plane."""
        for plane in range(len(self.planes)):
            a, b = self._rank(plane, start), self._rank(plane, end)
            if value >> (len(self.planes) - 1 - plane) & 1:
                start, end = self.zeros[plane] + a, self.zeros[plane] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` from ``start`` up to ``end``."""
        low, high = self._range(value, start, self.size if end is None else end)
        return high - low

    def find(self, value: int) -> list[int]:
        """All positions of ``value``, ascending."""
        found = []
        for position in range(*self._range(value, 0, self.size)):
            for plane in range(len(self.planes) - 1, -1, -1):
                one = bool(value >> (len(self.planes) - 1 - plane) & 1)
                position = self._select(plane, one, position - self.zeros[plane] if one else position)
            found.append(position)
        return sorted(found)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        rest = np.zeros(self.size, np.uint16)
        for level, packed in enumerate(reversed(self.planes)):
            ones = np.unpackbits(packed, count=self.size).view(bool)
            zeros = self.zeros[len(self.planes) - 1 - level]
            above = np.empty_like(rest)
            above[~ones] = rest[:zeros]
            above[ones] = rest[zeros:] | (1 << level)
            rest = above
        return rest
