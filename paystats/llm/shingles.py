"""Hashed word shingles of whole texts, computed for many texts at once with numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A shingle is
``width`` consecutive words; a text with fewer words is one shingle, a text without words has none.
Shingles are 64-bit hashes: two different ones are taken for equal with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed in slices of about this many bytes, which bounds the size of the numpy arrays.
SLICE_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20)
_STEP = np.uint64(0x9E3779B97F4A7C17)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any part of them serves as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Turns texts into arrays of shingle hashes."""

    def __init__(self, width: int = 5):
        if not 1 <= width <= len(_PLACE):
            raise ValueError(f"width must be 1 to {len(_PLACE)}")
        self.width = width
        self._up = self._down = np.ones(1, np.uint64)

    def _slices(self, texts: list[str | None]) -> Iterator[list[bytes]]:
        batch, size = [], 0
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass")
            if batch and size + len(raw) > SLICE_BYTES:
                yield batch
                batch, size = [], 0
            batch.append(raw)
            size += len(raw) + 1
        if batch:
            yield batch

    def runs(self, data: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of every run of bytes between those that ``apart``, a table of 256, marks.

        The last byte must be marked. Upper-case A-Z hash like lower-case.
        """
        if len(self._up) <= len(data):
            self._up, self._down = _powers(_STEP, len(data) + 1), _powers(_STEP_INVERSE, len(data) + 1)
        edge = np.flatnonzero(np.diff(apart[data], prepend=True))
        start, end = edge[::2], edge[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._up[:len(data)], out=total[1:])
        return mix((total[end] - total[start]) * self._down[start]), start, end

    def words(self, batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts, and the index of each text's first word (and the end)."""
        hashes, start, _ = self.runs(np.frombuffer(b"\n".join(batch) + b"\n", np.uint8), WHITE_SPACE)
        text_start = np.cumsum([0] + [len(raw) + 1 for raw in batch])
        return hashes, np.searchsorted(start, text_start)

    def sequences(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text, its shingles in text order, repeats included."""
        for batch in self._slices(texts):
            word, first = self.words(batch)
            n = max(0, len(word) - self.width + 1)
            run = np.zeros(n, np.uint64)
            for j in range(self.width):
                run += word[j:j + n] * _PLACE[j]
            run = mix(run)
            for lo, hi in zip(first[:-1], first[1:]):
                if hi - lo >= self.width:
                    yield run[lo:hi - self.width + 1]
                elif hi > lo:
                    yield mix((word[lo:hi] * _PLACE[:hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
                else:
                    yield run[:0]

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text, its distinct shingles in ascending order."""
        return map(np.unique, self.sequences(texts))
