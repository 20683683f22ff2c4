"""Packing tokenized documents into as few fixed-size sequences as possible.

Only lengths matter to a packing, and there are no more different lengths than
a sequence has places.  So the corpus is counted by length, a plan is made for
the counts by bin completion, and every piece looks up its place in the plan:

* The first incumbents are best fit, longest piece first, and a first descent that puts
  around the largest length left the filling that wastes least.  Both repeat a step for
  as many sequences as the counts allow, so the number of steps follows the number of
  lengths, not of pieces.
* While the shorter one is above the least number that the lengths can need, a branch
  and bound search repacks its emptiest sequences into one less.  It branches on the
  undominated fillings around the largest piece left, and gives up a branch once
  its fillings waste more than one sequence less allows.

The plan is the same size for a thousand documents as for a billion.  With up to
``SEARCHED`` pieces the search covers them all; it ends after ``TRIES`` fillings.
"""

from __future__ import annotations

import itertools
import os
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import checkpoint_root
from .words import texts

SEQUENCE = 4096
END_OF_TEXT = 1
TOKENIZER = "word_bpe_49k.json"
REMEMBERED_WORDS = 1_000_000
SEARCHED = 60
TRIES = 50_000


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    The tokenizer drops white space and case, and keeps a full stop or comma
    after a letter apart, so the ids of a text are those of its parts in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.words, self.parts = Tokenizer.from_file(path), {}, {}

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        words = text.split()
        new = {w for w in words if w not in self.words}
        if new:
            self.learn(new)
        ids = b"".join(map(self.words.__getitem__, words))
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.parts.clear()
        return ids

    def learn(self, words: set[bytes]) -> None:
        split = {}
        for w in words:
            low = w.lower()
            split[w] = (low[:-1], low[-1:]) if low[-1:] in (b".", b",") and low[-2:-1].isalpha() else (low, b"")
        new = list({part for parts in split.values() for part in parts if part not in self.parts})
        found = self.tokenizer.encode_batch_fast([part.decode() for part in new], add_special_tokens=False)
        self.parts.update((part, np.array(f.ids, "<u4").tobytes()) for part, f in zip(new, found))
        self.words.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in split.items())


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE) -> DataFrame:
    """``(key, piece, start, length, ids)``: token ids in pieces of at most ``size``.

    ``ids`` are little-endian unsigned 32-bit numbers.  Every document ends in
    ``END_OF_TEXT``, which is all there is of a NULL or blank text.  Documents
    that fit are one piece.
    """
    def cut(batches):
        encoder, end = word_encoder(tokenizer), np.uint32(END_OF_TEXT).tobytes()
        for batch in batches:
            out = []
            for doc, t in zip(batch.column(0).to_pylist(), texts(batch)):
                ids = encoder.encode(t) + end
                out += [(doc, at // (4 * size), at // 4, min(size, (len(ids) - at) // 4), ids[at:at + 4 * size])
                        for at in range(0, len(ids), 4 * size)]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*out), [batch.schema.field(0).type, pa.int32(), pa.int64(),
                                                                     pa.int64(), pa.binary()])],
                    ["key", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return (rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("key", key))


class Step(NamedTuple):
    """One filling: lengths in the order they lie, and how often it is used."""
    lengths: tuple[int, ...]
    times: int


def filling(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """The pieces that fill ``room`` best; ``sizes`` are the lengths left, ascending."""
    sums, full, steps = 1, (2 << room) - 1, []  # bit n: some of the pieces so far are n long together
    for size in reversed(sizes[:bisect_right(sizes, room)]):
        most, times = min(left[size], room // size), 1
        while most and not sums >> room:
            times = min(times, most)  # 1, 2, 4, ... and a rest make up any number of pieces
            steps.append((sums, size, times))
            sums |= sums << size * times & full
            most, times = most - times, 2 * times
        if sums >> room:
            break
    best, total = [], sums.bit_length() - 1
    for before, size, times in reversed(steps):
        if not before >> total & 1:
            best += [size] * times
            total -= size * times
    return best[::-1]


def descend(counts: dict[int, int], size: int) -> list[Step]:
    """Around the largest length left goes the filling that wastes least."""
    left, sizes, steps = dict(counts), sorted(counts), []
    while sizes:
        largest = sizes[-1]
        left[largest] -= 1
        lengths = [largest, *filling(size - largest, sizes, left)]
        left[largest] += 1
        each = Counter(lengths)
        times = min(left[s] // n for s, n in each.items())
        steps.append(Step(tuple(lengths), times))
        for s, n in each.items():
            left[s] -= n * times
            if not left[s]:
                sizes.remove(s)
    return steps


def best_fit(counts: dict[int, int], size: int) -> list[Step]:
    """Longest first, each piece goes where it leaves least room."""
    rooms: dict[int, Counter] = defaultdict(Counter)  # sequences by the room left in them
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in rooms if r >= length):
            fit = room // length
            for lengths, times in list(rooms[room].items()):
                for each, used in ((fit, min(times, left // fit)), (left % fit, 1)):
                    if each and used and each * used <= left and rooms[room][lengths]:
                        rooms[room][lengths] -= used
                        rooms[room - each * length][lengths + (length,) * each] += used
                        left -= each * used
            rooms[room] = +rooms[room]
            if not rooms[room]:
                del rooms[room]
        fit = size // length
        for each, used in ((fit, left // fit), (left % fit, 1)):
            if each and used:
                rooms[size - each * length][(length,) * each] += used
    return [Step(lengths, times) for held in rooms.values() for lengths, times in held.items()]


def least_sequences(counts: dict[int, int], size: int) -> int:
    """No packing needs fewer.  For any ``small``, pieces over half a sequence lie apart, and
    those of more than ``size - small`` have no room for others of ``small`` or more."""
    number = np.zeros(size + 1, np.int64)
    number[list(counts)] = list(counts.values())
    upto, tokens = np.cumsum(number), np.cumsum(number * np.arange(size + 1))
    small, half = np.arange(1, size // 2 + 1), size // 2
    apart = upto[size] - upto[half]
    room = (upto[size - small] - upto[half]) * size - (tokens[size - small] - tokens[half])
    return int((apart + np.maximum(0, -((room - (tokens[half] - tokens[small - 1])) // size))).max(initial=apart))


def dominated(chosen: list[int], others: list[int], room: int) -> bool:
    """Whether one of ``others`` could stand in for some of the ``chosen`` pieces, be
    no shorter than they are together, and fit in the ``room`` left."""
    single, several = 1, 0  # bit n: no piece or one, and several pieces, are n long together
    for length in chosen:
        several |= (several | single & ~1) << length
        single |= 1 << length
    return any(several >> max(x - room, 0) & (2 << min(x, room)) - 1 or
               single >> max(x - room, 0) & (1 << min(x, room)) - 1 for x in others)


def fillings(room: int, pieces: list[int], waste: int, tries: Iterator[int]) -> list[tuple[int, list[int]]]:
    """Undominated choices of ``pieces``, longest first, that leave at most ``waste`` of
    ``room``, with what they leave, least first."""
    found, after = [], [*itertools.accumulate(reversed(pieces), initial=0)][::-1]

    def choose(at, room, chosen, others):
        if room - after[at] > waste or next(tries, None) is None:
            return
        if at == len(pieces):
            if not dominated(chosen, others, room):
                found.append((room, chosen))
            return
        length = pieces[at]
        if length <= room:
            choose(at + 1, room - length, [*chosen, length], others)
        same = at
        while same < len(pieces) and pieces[same] == length:
            same += 1
        choose(same, room, chosen, [*others, length])

    choose(0, room, [], [])
    return sorted(found)


def search(pieces: list[int], sequences: int, size: int, tries: Iterator[int]) -> list[list[int]] | None:
    """``pieces``, longest first, in that many sequences; None if it finds no way."""
    failed: set[tuple] = set()

    def complete(pieces, sequences):
        waste = sequences * size - sum(pieces)
        if waste < 0 or (*pieces, -sequences) in failed:
            return None
        if not pieces:
            return []
        for _, chosen in fillings(size - pieces[0], pieces[1:], waste, tries):
            rest = complete(sorted((Counter(pieces[1:]) - Counter(chosen)).elements(), reverse=True), sequences - 1)
            if rest is not None:
                return [[pieces[0], *chosen], *rest]
        failed.add((*pieces, -sequences))
        return None

    return complete(pieces, sequences)


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[Step]:
    """Fillings that use up ``counts`` pieces of each length."""
    def sequences(steps):
        return sum(s.times for s in steps)

    best = min(descend(counts, size), best_fit(counts, size), key=sequences)
    tries = iter(range(TRIES))
    while sequences(best) > least_sequences(counts, size):
        kept, pieces, emptied = Counter({s.lengths: s.times for s in best}), [], 0
        for lengths in sorted(kept, key=sum):
            while kept[lengths] and len(pieces) + len(lengths) <= SEARCHED:
                pieces += lengths
                emptied += 1
                kept[lengths] -= 1
        found = search(sorted(pieces, reverse=True), emptied - 1, size, tries)
        if found is None:
            break
        best = [Step(lengths, times) for lengths, times in (+kept + Counter(map(tuple, found))).items()]
    return best


def places(steps: list[Step]) -> np.ndarray:
    """Rows ``(length, rank, sequence, each, offset)``: pieces of a length from
    a rank on fill sequences from ``sequence`` on, ``each`` to a sequence."""
    out, used, sequence = [], Counter(), 0
    for lengths, times in steps:
        offset = 0
        for length, each in Counter(lengths).items():
            out.append((length, used[length], sequence, each, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: str = "length", size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each one gets.

    Lengths are from 1 to ``size``.  Every sequence is filled from 0 without
    gaps.  Repeated rows each get a place; columns of the two names are replaced.
    """
    checkpoint_root(pieces.sparkSession)
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.checkpoint()  # sorting reads its input twice
    # Sorting puts the pieces of a length side by side in as many partitions as they need.
    rows = pieces.select(F.col(length).cast("long").alias("length"), F.struct(*own).alias("row"))
    rows = (rows.withColumn("spread", F.xxhash64("row")).sort("length", "spread")
            .select("length", "row", F.monotonically_increasing_id().alias("at")).checkpoint())
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = (rows.groupBy(part.alias("part"), "length")
              .agg(F.min(place).alias("first"), F.count("*").alias("n")).collect())
    rank, total = defaultdict(dict), Counter()  # no more entries than partitions and lengths
    for r in sorted(counts):
        rank[r.part][r.length] = total[r.length] - r.first
        total[r.length] += r.n
    sent = rows.sparkSession.sparkContext.broadcast((dict(rank), places(plan(total, size))))

    def put(batches):
        rank, table = sent.value
        begins = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, at = batch.column("length").to_numpy(), batch.column("at").to_numpy()
            shift = np.array([rank[p][n] for p, n in zip((at >> 33).tolist(), lengths.tolist())])
            ranks = (at & ((1 << 33) - 1)) + shift
            _, first, sequence, each, offset = table[np.searchsorted(begins, lengths << 44 | ranks, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sequence + (ranks - first) // each),
                 pa.array(offset + (ranks - first) % each * lengths)], ["row", "sequence_id", "offset"])

    schema = StructType([rows.schema["row"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return rows.mapInArrow(put, schema).select("row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its token ids, its sequence and its place
    there.  ``tokenizer`` defaults to the one in TOKENIZER_DIR."""
    return pack(document_pieces(docs, tokenizer))


def document_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    return token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of all documents in sequences of 4096 tokens, with a checksum of
    the token ids of every piece."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pack(document_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
