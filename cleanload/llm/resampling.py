"""Drawing the documents that look most like a target collection.

Every run of words falls into one of a fixed number of buckets by its checksum.
A bucket's gain says how much more often the target uses it than the documents do;
a document's weight is the mean gain of its runs.  Seeded Gumbel noise turns the
weights into a draw without replacement: the highest scores are taken.

Both passes over the texts work on whole Arrow columns.  A word is looked at once
for each batch, in the batch's dictionary; runs of words are pairs of indices.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import checkpoint_root

SEPARATORS = r"[\x00-/:-`{-\x7f]+"  # of lower-cased text
BATCH_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text each, so that
    what is built from them stays small.  A longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def word_runs(text: pa.Array, longest: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from one word to ``longest``: the row and the CRC-32 of every
    run of that many consecutive words, joined by one space.

    Only A-Z are lower-cased.  Words are runs of letters, digits and anything
    beyond ASCII.  A NULL text has none.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(text, "")), pattern=SEPARATORS)
    flat = pc.list_flatten(lists)
    filled = pc.not_equal(flat, "")
    row = pc.list_parent_indices(lists).filter(filled).to_numpy()
    coded = flat.filter(filled).dictionary_encode()
    word, names = coded.indices.to_numpy(), coded.dictionary.cast(pa.binary()).to_pylist()
    at, run = np.arange(len(word)), word
    sums = np.fromiter(map(zlib.crc32, names), np.uint32, len(names))
    yield row, sums.take(run)
    for more in range(1, longest):
        inside = at + more < len(word)
        at, run = at[inside], run[inside]
        inside = row[at] == row[at + more]
        at, run = at[inside], run[inside]
        pairs, run = np.unique(run.astype(np.int64) * len(names) + word[at + more], return_inverse=True)
        # A checksum can be carried on, so the shorter run's text isn't needed again.
        sums = np.fromiter((zlib.crc32(b" " + names[p % len(names)], int(sums[p // len(names)])) for p in pairs.tolist()),
                           np.uint32, len(pairs))
        yield row[at], sums.take(run)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket.  Each task adds
    up its own rows, so no more than ``buckets`` numbers leave it."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                for _, sums in word_runs(part.column("text"), longest):
                    total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = (texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, np.int64)
    for r in found:
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target uses a bucket,
    rounded down, with one added to every count."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """``(key, n_words, n_features, weight)``: the mean gain of each text's runs of
    words, rounded down; 0 for a text without words."""
    def mean(batches):
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                words, features, total = None, np.zeros(n, np.int64), np.zeros(n, np.int64)
                for row, sums in word_runs(part.column("text"), longest):
                    each = np.bincount(row, minlength=n)
                    words = each if words is None else words
                    features += each
                    # Runs lie in row order, so a row's gains are the difference of two running totals.
                    running = np.concatenate([[0], np.cumsum(gains.take(sums % len(gains)))])
                    ends = np.cumsum(each)
                    total += running[ends] - running[ends - each]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                    ["key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return (rows.mapInArrow(mean, f"key {kind}, n_words long, n_features long, weight long")
            .withColumnRenamed("key", key))


def noisy_score(key: str, weight: str, seed: int):
    """The weight with Gumbel noise drawn from a hash of the key, in thousandths."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.col(weight) + F.floor(-1000 * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, key: str = "doc_id", text: str = "text",
             longest: int = 1, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    ``percent`` of the rows with at least ``least_words`` words are drawn, rounded
    down, by highest score, ties to the smaller key; ``rank`` counts them from 1 and
    is NULL for all others.  Repeated rows are each weighed and drawn on their own.
    Long texts are taken whole.  An empty target makes frequent words weigh least.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    scored = weigh(docs, gains, key, text, longest).withColumn("score", noisy_score(key, "weight", seed))
    scored = scored.checkpoint()  # sorting reads its input twice
    short = F.col("n_words") < least_words
    placed = (scored.sort(short, F.desc("score"), key)
              .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    placed = placed.withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if(~short).alias("able")).collect()
    drawn = sum(p.able for p in parts) * percent // 100
    begins, seen = [], 0  # one row for each partition
    for p in sorted(parts):
        begins.append((p.part, seen))
        seen += p.n
    begins = docs.sparkSession.createDataFrame(begins, "part long, begin long")
    rank = F.col("begin") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.join(F.broadcast(begins), "part").withColumn("rank", F.when(rank <= drawn, rank))
            .drop("part", "at", "begin"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    docs, target = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, percent=10, seed=2024).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
