"""Five-word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
_BASE = int(_random.integers(0, 1 << 62)) * 4 + 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from 0 up to ``n``."""
    for i, base in enumerate((_BASE, _BASE_INVERSE)):
        while len(_powers[i]) <= n:
            step = np.uint64(pow(base, len(_powers[i]), 1 << 64))
            _powers[i] = np.concatenate((_powers[i], _powers[i] * step))
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the 64-bit input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cases A-Z and splits at ASCII white space."""
    return (text or "").encode().translate(_LOWER).split()


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; none if there are fewer.

    One rolling hash over the joined words: a run's hash is the difference of
    two prefix sums, whatever its length.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _powers_of_base(len(joined) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[joined] * up[:len(joined)], dtype=np.uint64)))
    spaces = np.flatnonzero(joined == 32)
    starts = np.concatenate((np.zeros(1, np.int64), spaces + 1))
    ends = np.concatenate((spaces, np.array([len(joined)])))
    first, last = starts[:len(words) - size + 1], ends[size - 1:]
    return mixed((sums[last] - sums[first]) * down[first])


def distinct(values: np.ndarray) -> np.ndarray:
    """Ascending, without repeats."""
    values = np.sort(values)
    return values[np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))]


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingles, ascending: with fewer than five words, all of them
    as one shingle; without words, none."""
    words = split_words(text)
    return distinct(window_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))
