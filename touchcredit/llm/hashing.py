"""64-bit hashes of the words of a text and of sliding windows of words, computed on whole arrays."""

from __future__ import annotations

import numpy as np

U = np.uint64
STEP = U(0x9E3779B97F4A7C15)
BACK = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


BYTE = mixed(np.arange(1, 257, dtype=U))
_powers = [np.ones(1, U), np.ones(1, U)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse, for texts of up to n bytes."""
    if len(_powers[0]) < n:
        n = 1 << (n - 1).bit_length()
        for k, base in enumerate((STEP, BACK)):
            row = np.full(n, base, U)
            row[0] = 1
            _powers[k] = np.cumprod(row, dtype=U)
    return _powers[0], _powers[1]


def run_hashes(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of each run of bytes outside ``gap``, a table of 256 flags."""
    edges = np.flatnonzero(np.diff(gap[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE[data] * up[:len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start]), start, end


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each run of bytes other than ASCII white space, in order."""
    return run_hashes(np.frombuffer(text, np.uint8), SPACE)[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` consecutive words; of all words as one if there are fewer."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, U)
    h = np.full(len(words) - size + 1, U(size))
    for k in range(size):
        h = h * STEP + words[k:len(words) - size + 1 + k]
    return mixed(h)


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each span of words, in time that does not depend on how long the spans are."""
    up, down = _powers_to(len(words) + 1)
    total = np.zeros(len(words) + 1, U)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start] + mixed((end - start).astype(U)))
