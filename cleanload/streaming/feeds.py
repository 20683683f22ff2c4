"""Reading the hourly feed files as streams, and running stream jobs.

Feeds land as Parquet files; a job reads them with Structured Streaming's
file source under the declared schema and keeps its progress in a checkpoint
folder: after a restart it resumes with the files it has not committed, so no
row is lost or read twice.  All files that have arrived are one batch, because
the order of files says nothing about when their rows were ingested.  Jobs run with the ``availableNow`` trigger -- process everything that
has arrived, then stop -- which suits scheduled incremental loads; the same
job runs continuously with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import SCHEMAS
from ..sources.tables import table_path


def feed_glob(root: str, name: str) -> str:
    """A glob that matches the feed's files.

    A feed may be one file or a folder of files; the file source needs a
    pattern or folder, so a single file is matched by a one-file glob.
    """
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_feed_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream the feed ``name`` under its declared schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(feed_glob(root, name))


def run_to_end(writer) -> dict | None:
    """Start a stream writer with the ``availableNow`` trigger, wait until
    everything that has arrived is processed, and return its last progress."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress


def for_each_batch(stream: DataFrame, checkpoint: str,
                   fn: Callable[[DataFrame, int], None]) -> dict | None:
    """Run ``fn(batch, epoch)`` over every micro-batch of ``stream``.

    ``fn`` must be idempotent per epoch: after a failure Spark replays the
    last epoch, so every commit made by ``fn`` is keyed by the epoch id.
    """
    return run_to_end(stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint))


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def first_versions(batch: DataFrame, key: str, ts: str = "ingested_at") -> DataFrame:
    """Rows of ``batch`` at the earliest ``ts`` of their key.

    The earliest instant per key is a hash aggregate joined back on
    ``(key, ts)``, which needs no sort and collapses a hot key map-side.
    """
    first = batch.groupBy(key).agg(F.min(ts).alias(ts))
    return batch.join(first, [key, ts], "left_semi")


def version_counts(rows: DataFrame, key: str, content: list[str]) -> DataFrame:
    """Per key: number of distinct contents among ``rows`` (NULL equals NULL)."""
    return (rows.groupBy(key, *[c for c in content if c != key]).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy(key).agg(F.count(F.lit(1)).alias("versions")))


def not_seen(rows: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Rows whose key is absent from the (large, growing) ``seen`` table.

    The seen keys are first narrowed to the keys of ``rows`` -- a semi join
    whose small side (one micro-batch's keys) adaptive execution broadcasts
    once it has measured it -- and ``rows`` are then anti-joined with that
    small result, so an epoch's cost follows the batch, not the history.
    """
    batch_keys = rows.select(key).where(F.col(key).isNotNull())
    hits = seen.select(key).where(F.col(key).isNotNull()).join(batch_keys, key, "left_semi")
    return rows.join(hits, key, "left_anti").select(*rows.columns)
