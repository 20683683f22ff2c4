"""Splitting texts into words and hashing word windows, inside Arrow tasks.

Words are maximal runs of anything but space, tab, line feed, vertical tab,
form feed and carriage return, which is how ``bytes.split`` cuts UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 200_000


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The texts of a batch as UTF-8 bytes, one at a time; NULL reads as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, so that a task holds the results of few rows at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


class WordHashes(dict):
    """Remembers the 64-bit hash of each word; forgets all when it grows large."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; empty if too short."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= MULTIPLIER
        out += hashes[i:i + n]
    return mix(out)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Marks the ``n`` places that lie within ``size`` places of a start."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, n), -1)
    return np.cumsum(edges[:n]) > 0
