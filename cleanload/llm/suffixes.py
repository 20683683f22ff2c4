"""Removing every byte string of 200 bytes that occurs more than once.

Strings are compared as suffixes of the texts that hold them, sorted over the
whole corpus.  Sorting every suffix would move a corpus many times its size, so
suffixes are sorted from anchors only: the least hashed place among the first
bytes of a string.  Equal strings have their anchor at the same place.

1. A count-min sketch over what follows each anchor drops anchors that occur once.
2. Each task sorts the suffixes of its remaining anchors and sends them as
   front-coded runs: the length shared with the suffix before, then the rest.
3. Runs are merged by a loser tree.  It knows how much each suffix shares with the
   last one put out, so it only compares bytes beyond that.
4. Among merged neighbours, all strings around an anchor that occur again are found
   from the lengths that suffixes share and the hashes of the bytes before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ..sources.tables import checkpoint_root
from .counts import bits_for, corpus_levels
from .words import MULTIPLIER, mix, texts

LENGTH = 200
BEFORE = 100  # an anchor is at most this far into a string
KNOWN = 96  # bytes from an anchor on that are in every string around it
GRAM = 12
HELD = 50_000
ITEM_BYTES = 23  # half the text between two anchors, for twice the cells
RUNS_PER_PART = 4


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last)``: each anchor with the range of strings that it stands for."""
    strings = len(text) - LENGTH + 1
    if strings < 1:
        return (np.empty(0, np.int64),) * 3
    h = np.zeros(strings + BEFORE, np.uint64)
    for i in range(GRAM):
        h *= MULTIPLIER
        h += text[i:i + len(h)]
    low = mix(h) & np.uint64(0xFFFFFFFF << 32) | np.arange(len(h), dtype=np.uint64)  # the first one wins a tie
    width = 1
    while width <= BEFORE:
        step = min(width, BEFORE + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return place[first], first, np.append(first[1:], strings) - 1


def following(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the ``KNOWN`` bytes from each anchor on."""
    words = np.lib.stride_tricks.sliding_window_view(text, KNOWN)[at].view(np.uint64)
    h = np.zeros(len(at), np.uint64)
    for column in words.T:
        h = (h ^ column) * MULTIPLIER
        h ^= h >> np.uint64(29)
    return mix(h)


def sorted_runs(parts: int, held: list[tuple[np.ndarray, ...]]) -> Iterator[tuple]:
    """One front-coded run for each part, and known repeats.

    Contexts that a task holds several times are repeats for certain: one of
    them goes on and stands for all.
    """
    context, part, doc, at, most, least = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((most, least, context.view(f"S{LENGTH + BEFORE}")[:, 0], part))
    context, part, doc, at, most, least = (x[order] for x in (context, part, doc, at, most, least))
    new = np.ones(len(part), bool)
    new[1:] = ((context[1:] != context[:-1]).any(1) | (part[1:] != part[:-1]) | (most[1:] != most[:-1])
               | (least[1:] != least[:-1]))
    again = ~new | np.append(~new[1:], False)
    yield -1, b"", b"", b"", doc[again].tobytes(), np.array([at[again] - most[again], at[again] - least[again] + LENGTH]).T.tobytes()
    context, part, doc, at, most, least = (x[new] for x in (context, part, doc, at, most, least))
    cuts = np.searchsorted(part, np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        now = slice(cuts[p], cuts[p + 1])
        suffixes = context[now, :LENGTH]
        differs = suffixes[1:] != suffixes[:-1]
        shared = np.append(0, np.where(differs.any(1), differs.argmax(1), LENGTH))
        rest = suffixes[np.arange(LENGTH) >= shared[:, None]]
        yield (int(p), shared.astype(np.uint8).tobytes(), squeezed(rest), squeezed(context[now, LENGTH:]),
               doc[now].tobytes(), np.array([at[now], most[now], least[now]]).T.tobytes())


def squeezed(data: np.ndarray) -> bytes:
    return data.nbytes.to_bytes(8) + pa.compress(data.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), codec="zstd", asbytes=True)


def run_suffixes(shared: np.ndarray, rest: bytes) -> Iterator[tuple[int, bytes]]:
    """The suffixes of a run, each with the length shared with the one before."""
    suffix, at = b"", 0
    for n in shared.tolist():
        suffix = suffix[:n] + rest[at:at + LENGTH - n]
        at += LENGTH - n
        yield n, suffix


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """``(run, shared)`` in the order of all suffixes: where the next one comes
    from and the length it shares with the one before."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    suffix, shared = [b""] * size, [-1] * size  # -1: the run has ended
    for r, run in enumerate(runs):
        shared[r], suffix[r] = next(run, (-1, b""))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = shared[a], shared[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        p, q = suffix[a][x:], suffix[b][x:]
        if p <= q:
            winner, loser = a, b
        else:
            winner, loser = b, a
        differ = int.from_bytes(p) ^ int.from_bytes(q)
        shared[loser] = LENGTH - (differ.bit_length() + 7) // 8
        return winner, loser

    def first(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1)
    while shared[winner] >= 0:
        yield winner, shared[winner]
        shared[winner], suffix[winner] = next(runs[winner], (-1, b""))
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeats_around(shared: np.ndarray, before: np.ndarray, most: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in order, how far before its anchor the first and the last
    string start that occur again; -1 if none does."""
    powers = np.cumprod(np.full(BEFORE, MULTIPLIER))
    left = np.zeros(len(shared), np.uint64)
    far, near = np.full(len(shared), -1), np.full(len(shared), -1)
    for back in range(BEFORE + 1):
        if back:
            left = left + (before[:, -back].astype(np.uint64) + np.uint64(1)) * powers[back - 1]
        valid = np.flatnonzero((least <= back) & (back <= most))
        if len(valid) < 2:
            continue
        block = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        key = mix(left[valid] ^ mix(block[valid]))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        hit = valid[order[np.append(same, False) | np.append(False, same)]]
        far[hit] = back
        near[hit] = np.where(near[hit] < 0, back, near[hit])
    return far, near


def repeated_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(doc, start, end)``: bytes covered by strings that occur again."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    parts = RUNS_PER_PART * max(rows.rdd.getNumPartitions(), 8)

    def items(batch):
        for t in texts(batch):
            found = np.frombuffer(t, np.uint8)
            at = anchors(found)[0]
            yield following(found, at) if len(at) else at.astype(np.uint64)

    bits = bits_for(rows, item_bytes=ITEM_BYTES, sketch_rows=2)
    levels = docs.sparkSession.sparkContext.broadcast(corpus_levels(rows.select("text"), items, bits, sketch_rows=2, width=1))
    names = ["part", "shared", "rest", "before", "docs", "places"]

    def send(held):
        made = list(sorted_runs(parts, held))
        kinds = [pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*made), kinds)], names)

    def runs(batches):
        held, n = [], 0
        for batch in batches:
            for doc, t in zip(batch.column("doc").to_pylist(), texts(batch)):
                found = np.frombuffer(t, np.uint8)
                at, first, last = anchors(found)
                if len(at):
                    h = following(found, at)
                    some = levels.value.of(h) > 0
                    at, first, last, h = at[some], first[some], last[some], h[some]
                if not len(at):
                    continue
                around = np.zeros(len(found) + LENGTH + BEFORE, np.uint8)
                around[BEFORE:BEFORE + len(found)] = found
                view = np.lib.stride_tricks.sliding_window_view(around, LENGTH + BEFORE)[at]
                held.append((np.hstack([view[:, BEFORE:], view[:, :BEFORE]]), (h % np.uint64(parts)).astype(np.int32),
                             np.full(len(at), doc), at, at - first, at - last))
                n += len(at)
                if n >= HELD:
                    yield send(held)
                    held, n = [], 0
        if held:
            yield send(held)

    def spans(batches):
        """Rows come sorted by part, so a part is merged once the next begins."""
        part, held = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] < 0:
                    ends = np.frombuffer(row[5], np.int64).reshape(-1, 2)
                    yield found(np.frombuffer(row[4], np.int64), ends[:, 0], ends[:, 1])
                    continue
                if row[0] != part and held:
                    yield merge(held)
                    held = []
                part = row[0]
                held.append(row)
        if held:
            yield merge(held)

    def merge(held):
        shared = [np.frombuffer(r[1], np.uint8) for r in held]
        order = np.array(list(merged([run_suffixes(s, unsqueezed(r[2])) for s, r in zip(shared, held)])), np.int64)
        place = np.empty(len(order), np.int64)
        place[np.argsort(order[:, 0], kind="stable")] = np.arange(len(order))  # runs lie in a row, each in order
        before = np.frombuffer(b"".join(unsqueezed(r[3]) for r in held), np.uint8).reshape(-1, BEFORE)[place]
        doc = np.frombuffer(b"".join(r[4] for r in held), np.int64)[place]
        at, most, least = np.frombuffer(b"".join(r[5] for r in held), np.int64).reshape(-1, 3)[place].T
        far, near = repeats_around(order[:, 1], before, most, least)
        hit = far >= 0
        return found(doc[hit], (at - far)[hit], (at - near)[hit] + LENGTH)

    def found(doc, start, end):
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end)], ["doc", "start", "end"])

    return (rows.mapInArrow(runs, "part int, shared binary, rest binary, before binary, docs binary, places binary")
            .repartition(F.when(F.col("part") < 0, F.xxhash64("docs")).otherwise(F.col("part").cast("long")))
            .sortWithinPartitions("part").mapInArrow(spans, "doc long, start long, end long"))


def cut_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(row, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``row`` holds the columns named in ``keep``, all by default; ``kept`` are the
    UTF-8 bytes left.  A NULL text is empty.  Keys are unique integers; strings
    never reach over texts and are judged on the texts as given.
    """
    checkpoint_root(docs.sparkSession)
    spans = repeated_spans(docs, key, text).groupBy("doc").agg(
        F.collect_list(F.shiftleft("start", 32) + F.col("end")).alias("spans"))
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"))
    joined = rows.join(spans, "doc", "left").select("row", "text", "spans")

    def cut(batches):
        for batch in batches:
            out = []
            for t, spans in zip(texts(batch), batch.column("spans")):
                kept, runs = t, 0
                if spans.is_valid:
                    packed = np.sort(spans.values.to_numpy())
                    edges = np.zeros(len(t) + 1, np.int64)
                    np.add.at(edges, packed >> 32, 1)
                    np.add.at(edges, packed & 0xFFFFFFFF, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
                    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(t), len(t) - len(kept), runs, kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, kind) for c, kind in zip(zip(*out) if out else [()] * 4, kinds))],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, StructType(
        [joined.schema["row"], *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
         StructField("kept", BinaryType())]))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the bytes of its repeated strings and what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return cut_strings(docs, keep=["doc_id"]).select("row.doc_id", "n_bytes", "n_removed", "n_spans",
                                                     F.sha2("kept", 256).alias("kept_sha256"))
