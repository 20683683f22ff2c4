"""How often hashed items occur in a whole corpus, as one small table.

Every task counts its items in the cells of a count-min sketch, the sketches are
added up slice by slice, and each cell keeps a level of two bits: 0 when it
was hit at most once, then up to 15, up to 255 and more hits.  An item has a cell
in each row of the sketch and its level is the least of them.  Items that share a
cell can only raise it, so an item at level 0 occurs once for certain.
Where only repeats matter, a level is one bit: 0 for at most one hit, else 1.
The table takes an eighth of a byte a cell for each bit of its levels; ``bits_for``
fits it to the corpus.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix

LEAST_BITS, MOST_BITS = 20, 30
SLICE = 1 << 16
LEVELS = np.array([2, 16, 256])
FLUSH = 1_000_000
JOINED = 64


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each hash in a row of the sketch; rows lie one after the other."""
    return ((mix(hashes + np.uint64(row)) if row else hashes) >> np.uint64(64 - bits)) + np.uint64(row << bits)


class Levels:
    """The merged table, as sent to every task."""

    def __init__(self, packed: np.ndarray, rows: int, bits: int, width: int = 2):
        self.packed, self.rows, self.bits, self.width = packed, rows, bits, width

    def of(self, hashes: np.ndarray) -> np.ndarray:
        found, per_byte = [], np.uint64(8 // self.width)
        for row in range(self.rows):
            byte, place = np.divmod(cells(hashes, row, self.bits), per_byte)
            found.append((self.packed[byte] >> place.astype(np.uint8) * np.uint8(self.width)) & np.uint8((1 << self.width) - 1))
        return np.minimum.reduce(found)


def _pack(places: np.ndarray) -> bytes:
    """Sorted places as steps, all low bytes before all high ones.  Steps are small,
    so the high bytes are mostly 0 and shrink to little in a shuffle."""
    steps = np.diff(places, prepend=np.uint16(0))
    return steps.astype(np.uint8).tobytes() + (steps >> np.uint16(8)).astype(np.uint8).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    low, high = np.frombuffer(packed, np.uint8).reshape(2, -1)
    return np.cumsum(low + (high.astype(np.uint16) << np.uint16(8)), dtype=np.uint16)


def _slices(hits: list[np.ndarray], rows: int, bits: int) -> pa.RecordBatch:
    hit = np.concatenate(hits)
    hits.clear()
    hit.sort()
    cuts = np.searchsorted(hit, np.arange(0, (rows << bits) + 1, SLICE, dtype=np.int64))
    full = np.flatnonzero(np.diff(cuts))
    places = (hit & np.uint32(SLICE - 1)).astype(np.uint16)
    return pa.record_batch({"slice": pa.array(full, pa.int32()),
                            "places": pa.array([_pack(places[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())})


def bits_for(rows: DataFrame, text: str = "text", item_bytes: int = 6, sketch_rows: int = 1) -> int:
    """Bits that give a corpus two to four cells in each row of the sketch for each item,
    if items take ``item_bytes`` of text.  So the share of items that meet another in their
    cell stays alike while a corpus grows, up to a table of 256 MB for all rows."""
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(max((2 * size // item_bytes).bit_length(), LEAST_BITS), MOST_BITS + 1 - sketch_rows.bit_length())


def corpus_levels(rows: DataFrame, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  bits: int, sketch_rows: int = 1, width: int = 2) -> Levels:
    """Count the hashed items that ``items`` finds in each batch of ``rows``.

    ``sketch_rows`` and ``bits`` fix the number of cells and so the size of the result;
    a corpus with many more items than cells is still never under-counted.  Levels have
    ``width`` bits, two or, to tell repeated items only, one.
    """
    flush = max(FLUSH, (1 << bits) >> 7)  # rows of slices grow no faster than the items

    def count(batches):
        held, n = [], 0
        for batch in batches:
            for found in items(batch):
                held += [cells(found, row, bits).astype(np.uint32) for row in range(sketch_rows)]  # half of the hashes' size
                n += len(found)
                if n >= flush:
                    yield _slices(held, sketch_rows, bits)
                    held, n = [], 0
        if n:
            yield _slices(held, sketch_rows, bits)

    def merge(batches):
        """Rows come sorted by slice, so only one slice is held at a time."""
        found = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        for k, rows in itertools.groupby(found, key=operator.itemgetter(0)):
            hits = np.zeros(SLICE, np.int64)
            for some in itertools.batched(rows, JOINED):
                places = np.concatenate([_unpack(p.as_py()) for _, p in some])
                hits += np.bincount(places, minlength=SLICE)
            level = np.searchsorted(LEVELS[:(1 << width) - 1], hits, side="right").astype(np.uint8).reshape(-1, 8 // width)
            packed = np.bitwise_or.reduce(level << np.arange(0, 8, width, dtype=np.uint8), axis=1)
            yield pa.record_batch({"slice": pa.array([k], pa.int32()), "levels": pa.array([packed.tobytes()])})

    merged = (rows.mapInArrow(count, "slice int, places binary").repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(merge, "slice int, levels binary"))
    size = SLICE * width // 8
    packed = np.zeros((sketch_rows << bits) * width // 8, np.uint8)
    for row in merged.collect():
        packed[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["levels"], np.uint8)
    return Levels(packed, sketch_rows, bits, width)
