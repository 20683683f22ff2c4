"""Removing passages that an earlier document already holds.

A window is 13 consecutive words of one document.  Each word covered by a
window that also starts in a document with a smaller key is removed.

1. Every task counts windows in a count-min sketch, and the merged sketch tells
   which windows may occur more than once.  It never misses one.  Windows are
   counted by the least hashed run of seven words inside them; neighbouring
   windows mostly share it, so one entry stands for several windows.
2. Only windows that may repeat are grouped, by 96 bits of hash.  Each task
   first settles the windows it holds several times itself, so a passage in
   millions of documents sends one row a task.
3. Documents receive their removed places and are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..sources.tables import checkpoint_root
from .counts import bits_for, corpus_levels
from .words import WordHashes, mix, portions, texts, windows

WINDOW = 13
INNER = 7
HELD = 500_000
REST = np.uint64(0xFFFFFFFF00000000)
ITEM_BYTES = 13  # half the text between two counted items, for twice the cells


def least_inner(hashes: np.ndarray) -> np.ndarray:
    """For each window the least hash of the runs of ``INNER`` words inside it."""
    inner, n = windows(hashes, INNER), len(hashes) - WINDOW + 1
    if n < 1:
        return inner[:0]
    low = inner[:n].copy()
    for i in range(1, WINDOW - INNER + 1):
        np.minimum(low, inner[i:i + n], out=low)
    return low


def _settle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One task's windows: those after its own smallest key are known repeats.

    ``at`` holds the place and, above its 32 bits, the rest of the hash: all that
    can't be compressed lies in few bytes of a row."""
    one, two, doc, place = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((place, doc, two, one))
    one, two, doc, place = one[order], two[order], doc[order], place[order]
    new = np.ones(len(one), bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    known = doc > doc[np.flatnonzero(new)[np.cumsum(new) - 1]]
    doc_known, place_known = doc[known], place[known]
    order = np.lexsort((place_known, doc_known))
    doc_known, place_known = doc_known[order], place_known[order]
    first = np.ones(len(order), bool)
    first[1:] = (doc_known[1:] != doc_known[:-1]) | (place_known[1:] != place_known[:-1] + 1)
    starts = np.flatnonzero(first)
    runs = np.diff(np.append(starts, len(order)))
    spread = mix(doc_known[starts].view(np.uint64))
    at = np.append(two[~known] | place[~known].astype(np.uint64), place_known[starts].astype(np.uint64))
    return _rows(np.append(one[~known], spread).view(np.int64), at.view(np.int64), np.append(doc[~known], doc_known[starts]),
                 np.append(np.zeros(len(one) - len(order), np.int64), runs))


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["one", "at", "doc", "known"])


def repeated_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(doc, place, length)``: runs of window starts that an earlier document has."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def items(batch):
        hashes = WordHashes()
        for t in texts(batch):
            low = least_inner(hashes.of(t.split()))
            yield low[np.append(True, low[1:] != low[:-1])] if len(low) else low

    bits = bits_for(rows, item_bytes=ITEM_BYTES, sketch_rows=2)
    levels = docs.sparkSession.sparkContext.broadcast(corpus_levels(rows.select("text"), items, bits, sketch_rows=2, width=1))

    def candidates(batches):
        hashes, held, n = WordHashes(), [], 0
        for batch in batches:
            for doc, t in zip(batch.column("doc").to_pylist(), texts(batch)):
                hashed = hashes.of(t.split())
                place = np.flatnonzero(levels.value.of(least_inner(hashed)))
                if len(place):
                    held.append((windows(hashed, WINDOW)[place], windows(mix(~hashed), WINDOW)[place] & REST,
                                 np.full(len(place), doc), place))
                    n += len(place)
                if n >= HELD:
                    yield _settle(held)
                    held, n = [], 0
        if held:
            yield _settle(held)

    def resolve(batches):
        """Rows come sorted, so the first of a window's rows has its smallest document."""
        last = None
        for batch in batches:
            one, at, doc, known = (c.to_numpy() for c in batch.columns)
            if not len(one):
                continue
            two, place = at >> 32, at & 0xFFFFFFFF
            new = np.ones(len(one), bool)
            new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
            least = doc[np.flatnonzero(new)[np.cumsum(new) - 1]].copy()
            if last and last[:2] == (one[0], two[0]):
                least[:np.append(np.flatnonzero(new)[1:], len(one))[0]] = last[2]
            last = (one[-1], two[-1], least[-1])
            hit = (known > 0) | (doc > least)
            yield pa.RecordBatch.from_arrays([pa.array(doc[hit]), pa.array(place[hit]),
                                              pa.array(np.maximum(known[hit], 1))], ["doc", "place", "length"])

    return (rows.mapInArrow(candidates, "one long, at long, doc long, known long")
            .repartition("one").sortWithinPartitions("one", F.shiftright("at", 32), "known", "doc")
            .mapInArrow(resolve, "doc long, place long, length long"))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                rejoin: bool = True) -> DataFrame:
    """``(row, n_words, n_removed, kept)`` for every row of ``docs``.

    ``row`` holds the columns named in ``keep``, all by default; ``kept`` is
    the words left, joined by one space.  A NULL text has no words.  Keys are
    unique integers; windows are judged on the texts as given.  Without ``rejoin``
    a text that loses no word is kept as it is.
    """
    checkpoint_root(docs.sparkSession)
    runs = repeated_windows(docs, key, text).groupBy("doc").agg(
        F.collect_list(F.shiftleft("place", 32) + F.col("length")).alias("runs"))
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"))
    joined = rows.join(runs, "doc", "left").select("row", "text", "runs")

    def cut(batches):
        for batch in portions(batches):
            out = []
            for t, given, runs in zip(texts(batch), batch.column("text").is_valid().to_pylist(), batch.column("runs")):
                words = t.split()
                n = kept = len(words)
                if runs.is_valid:
                    packed = runs.values.to_numpy()
                    gone = covered_runs(packed >> 32, packed & 0xFFFFFFFF, n)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                    kept = len(words)
                out.append((n, n - kept, b" ".join(words) if rejoin or kept < n else t if given else None))
            n, removed, left = zip(*out) if out else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, StructType([joined.schema["row"], StructField("n_words", LongType()),
                                              StructField("n_removed", LongType()), StructField("kept", StringType())]))


def covered_runs(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Marks the words covered by runs of window starts."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + lengths - 1 + WINDOW, n), -1)
    return np.cumsum(edges[:n]) > 0


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its repeated words and what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs, keep=["doc_id"]).select("row.doc_id", "n_words", "n_removed",
                                                     F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; other texts stay as
    they are, and documents of which nothing is left go."""
    others = [c for c in docs.columns if c != "text"]
    found = cut_repeats(docs, keep=others, rejoin=False).where("n_removed < n_words or n_removed = 0")
    return found.select(*[F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
