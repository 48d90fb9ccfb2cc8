"""Arrow and NumPy helpers for operators that read whole texts.

Tasks receive Arrow batches of rows. A batch may hold very long texts, so the
operators work on slices of about a megabyte. Words are runs of anything but
ASCII white space; their bounds and 64-bit hashes are found for a whole slice
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def slices(values: pa.Array, max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts of an Arrow string array as bytes (null: empty), about a megabyte at a time."""
    values = values.cast(pa.large_binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1 if len(ends) else []
    for a, b in zip([0, *cuts], [*cuts, len(ends)]):
        if b > a:
            yield [t or b"" for t in values.slice(a, b - a).to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for k, factor in enumerate((_BASE, inverse)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class Slice:
    """Texts of one slice as a byte array, with the words of each.

    ``doc_start``/``doc_end`` bound each text in ``data``; words
    ``first_word[d]`` up to ``first_word[d + 1]`` belong to text ``d``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.doc_end = np.cumsum(sizes + 1) - 1
        self.doc_start = self.doc_end - sizes
        space = WHITE_SPACE[self.data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edge = np.concatenate([[0], edge])
        self.word_start, self.word_end = edge[0::2], edge[1::2]
        self.first_word = np.append(np.searchsorted(self.word_start, self.doc_start), len(self.word_start))
        self._sums: np.ndarray | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rolling polynomial hash of data[start:end] for each pair of bounds."""
        power, inverse = _base_powers(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * power, out=self._sums[1:])
        span = (self._sums[end] - self._sums[start]) * inverse[np.minimum(start, len(self.data) - 1)]
        return mix(span)

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end)

    def word_doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.doc_start)), np.diff(self.first_word))


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; one entry for each start that has n words after it."""
    count = max(len(words) - n + 1, 0)
    h = np.zeros(count, np.uint64)
    for j in range(n):
        h = h * _STEP + words[j:j + count]
    return mix(h)
