"""Continuous, insert-only loading of the customer and order feeds.

Each micro-batch of a feed is handled in three idempotent steps, every one a
commit keyed by the batch's epoch (see ``TableStore``):

1. classify -- the first version of every key not yet decided (not in the
   target, not quarantined, not pending) is classified and the result is
   written once; a replayed epoch reuses it;
2. log -- the rows to insert, cleansed, with the feed file of their first
   version, are committed to the job's insert log;
3. apply -- the insert log batch is committed to the reporting table, and the
   quarantined and pending rows to their tables.

The progress of the stream itself is kept in its checkpoint, so a restart
resumes at the first epoch Spark has not marked done, and a replayed epoch
finds its commits already made.  Orders whose customer does not exist yet
wait in a pending table and are released, by a further keyed commit, when a
later batch of either feed brings their customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleanse as C
from ..operators import load as L
from ..operators import profile as P
from ..operators.skew import hot_keys
from ..plans import migration as M
from ..sources.schemas import (CUSTOMER_COLUMNS, CUSTOMER_FEED, ORDER_COLUMNS, ORDER_FEED,
                               REPORTING_CUSTOMERS, REPORTING_ORDERS)
from ..sources.store import TableStore
from ..sources.tables import new_work_dir, read_table
from .feeds import first_versions, for_each_batch, not_seen, read_feed_stream

CUSTOMER_CLASSIFIED = "customer_feed_classified"
CUSTOMER_INSERTS = "customer_feed_inserts"
CUSTOMER_FEED_QUARANTINE = "customer_feed_quarantine"
ORDER_CLASSIFIED = "order_feed_classified"
ORDER_INSERTS = "order_feed_inserts"
ORDER_PENDING = "order_feed_pending"
ORDER_FEED_QUARANTINE = "order_feed_quarantine"

INSERT = "insert"
PENDING = "pending"

_OUTCOME = [T.StructField("outcome", T.StringType())]
_LOADED = [T.StructField("batch_file", T.StringType()), T.StructField("load_date", T.TimestampNTZType())]

FEED_SCHEMAS = {
    CUSTOMER_CLASSIFIED: T.StructType(list(CUSTOMER_FEED.fields) + _OUTCOME),
    CUSTOMER_INSERTS: T.StructType(list(REPORTING_CUSTOMERS.fields[:-1]) + _LOADED),
    CUSTOMER_FEED_QUARANTINE: T.StructType(list(CUSTOMER_FEED.fields) + _OUTCOME),
    ORDER_CLASSIFIED: T.StructType(list(ORDER_FEED.fields) + _OUTCOME),
    ORDER_INSERTS: T.StructType(list(REPORTING_ORDERS.fields[:-1]) + _LOADED),
    ORDER_PENDING: ORDER_FEED,
    ORDER_FEED_QUARANTINE: T.StructType(list(ORDER_FEED.fields) + _OUTCOME),
}


def open_feed_store(spark: SparkSession, work_dir: str, base_root: str | None) -> TableStore:
    """Reporting, quarantine and feed bookkeeping tables under ``work_dir``."""
    store = M.open_store(spark, work_dir, base_root)
    for name, schema in FEED_SCHEMAS.items():
        store.register(name, schema)
    return store


def _undecided_first_versions(batch: DataFrame, key: str, decided: list[DataFrame]) -> DataFrame:
    """First-version rows of keys that no earlier batch has decided.

    The result is read by several branches of the classification, so it is
    persisted for the epoch instead of being recomputed by each of them.
    """
    first = first_versions(batch.where(F.col(key).isNotNull()), key)
    seen = decided[0].select(key)
    for d in decided[1:]:
        seen = seen.unionByName(d.select(key))
    return not_seen(first, seen, key)


class _Epoch:
    """Frames persisted while one epoch is handled, released at its end."""

    def __init__(self):
        self.frames: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.frames.append(df.persist())
        return self.frames[-1]

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames.clear()


def _with_versions(first: DataFrame, key: str, content: list[str]) -> DataFrame:
    """Add ``_several``, whether the key's first-version rows differ (NULL equals NULL), and
    ``_copy``, which numbers them from 1 by feed file name.  Rows move once, by their key."""
    of_key, version = Window.partitionBy(key), F.struct(*content)
    return (first.withColumn("_copy", F.row_number().over(of_key.orderBy(F.asc_nulls_last("batch_file"))))
            .withColumn("_several", ~F.min(version).over(of_key).eqNullSafe(F.max(version).over(of_key))))


def classify_customer_batch(store: TableStore, batch: DataFrame, epoch: _Epoch) -> DataFrame:
    key = "customer_id"
    first = epoch.keep(_undecided_first_versions(batch, key, [
        store.read(M.CUSTOMERS), store.read(CUSTOMER_FEED_QUARANTINE)]))
    mapping = C.cleanse_customer_columns()
    wide = M._any(C.too_wide(mapping[c], w) for c, w in C.CUSTOMER_WIDTHS.items())
    classified = (_with_versions(first, key, CUSTOMER_COLUMNS)
                  .withColumn("outcome", F.when(F.col("_several"), F.lit(M.REASON_DUPLICATE))
                              .when(wide, F.lit(M.REASON_TOO_WIDE))
                              .otherwise(F.lit(INSERT))))
    decided = classified.where((F.col("outcome") != INSERT) | (F.col("_copy") == 1)).drop("_several", "_copy")
    null_keys = batch.where(F.col(key).isNull()).withColumn("outcome", F.lit(M.REASON_NULL_KEY))
    return decided.unionByName(null_keys)


def classify_order_batch(store: TableStore, batch: DataFrame, epoch: _Epoch) -> DataFrame:
    key = "order_id"
    first = epoch.keep(_undecided_first_versions(batch, key, [
        store.read(M.ORDERS), store.read(ORDER_FEED_QUARANTINE), store.read(ORDER_PENDING)]))
    rows = _with_versions(first, key, ORDER_COLUMNS).where(F.col("_several") | (F.col("_copy") == 1)).drop("_copy")
    decided = L.key_flag(rows, store.read(M.CUSTOMERS), "customer_id", "_has_customer", hot_keys(batch, "customer_id"))
    decided = decided.withColumn(
        "outcome", F.when(F.col("_several"), F.lit(M.REASON_DUPLICATE))
                    .when(F.col("_has_customer"), F.lit(INSERT))
                    .otherwise(F.lit(PENDING))).drop("_several", "_has_customer")
    null_keys = batch.where(F.col(key).isNull()).withColumn("outcome", F.lit(M.REASON_NULL_KEY))
    return decided.unionByName(null_keys)


def _classified(store: TableStore, table: str, tag: str, compute) -> DataFrame:
    """Classify an epoch once; a replayed epoch reads the committed result.
    Everything the classification persisted is released once it is written."""
    if not store.is_committed(table, tag):
        store.commit(table, compute(), tag)
    return store.read_batch(table, tag)


def _stamp(load_time: dt.datetime):
    return F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")


def _apply_inserts(store: TableStore, log_table: str, target: str, tag: str, rows_fn) -> None:
    """Commit insert rows to the job's log, then the same rows to the target."""
    if not store.is_committed(log_table, tag):
        store.commit(log_table, rows_fn(), tag)
    store.commit(target, store.read_batch(log_table, tag), tag)


def customer_epoch(store: TableStore, batch: DataFrame, epoch: int,
                   load_time: dt.datetime | None = None) -> None:
    """Handle one micro-batch of the customer feed."""
    tag = f"c{epoch:09d}"
    load_time = load_time or L.utc_now()
    frames = _Epoch()
    batch = frames.keep(batch)
    cls = _classified(store, CUSTOMER_CLASSIFIED, tag,
                      lambda: classify_customer_batch(store, batch, frames))
    frames.release()
    mapping = C.cleanse_customer_columns()
    _apply_inserts(store, CUSTOMER_INSERTS, M.CUSTOMERS, tag, lambda: (
        cls.where(F.col("outcome") == INSERT)
           .select(*[e.alias(c) for c, e in mapping.items()], "batch_file",
                   _stamp(load_time).alias("load_date"))))
    store.commit(CUSTOMER_FEED_QUARANTINE, cls.where(F.col("outcome") != INSERT), tag)
    release_pending_orders(store, f"r{tag}", load_time)


def _order_insert_rows(rows: DataFrame, load_time: dt.datetime) -> DataFrame:
    mapping = C.cleanse_order_columns()
    return rows.select(*[e.alias(c) for c, e in mapping.items()], "batch_file",
                       _stamp(load_time).alias("load_date"))


def order_epoch(store: TableStore, batch: DataFrame, epoch: int,
                load_time: dt.datetime | None = None) -> None:
    """Handle one micro-batch of the order feed."""
    tag = f"o{epoch:09d}"
    load_time = load_time or L.utc_now()
    frames = _Epoch()
    batch = frames.keep(batch)
    cls = _classified(store, ORDER_CLASSIFIED, tag, lambda: classify_order_batch(store, batch, frames))
    frames.release()
    _apply_inserts(store, ORDER_INSERTS, M.ORDERS, tag,
                   lambda: _order_insert_rows(cls.where(F.col("outcome") == INSERT), load_time))
    store.commit(ORDER_PENDING, cls.where(F.col("outcome") == PENDING).drop("outcome"), tag)
    store.commit(ORDER_FEED_QUARANTINE,
                 cls.where(~F.col("outcome").isin(INSERT, PENDING)), tag)
    release_pending_orders(store, f"r{tag}", load_time)


def release_pending_orders(store: TableStore, tag: str, load_time: dt.datetime) -> None:
    """Insert pending orders whose customer now exists in the target."""
    if not store.committed_batches(ORDER_PENDING):
        return
    def rows():
        ready = L.with_parent(waiting_orders(store), store.read(M.CUSTOMERS), "customer_id")
        return _order_insert_rows(ready, load_time)
    _apply_inserts(store, ORDER_INSERTS, M.ORDERS, tag, rows)


def run_customer_feed(store: TableStore, spark: SparkSession, root: str) -> None:
    stream = read_feed_stream(spark, root, "customer_feed")
    for_each_batch(stream, f"{store.work_dir}/_checkpoints/customer_feed",
                   lambda df, epoch: customer_epoch(store, df, epoch))


def run_order_feed(store: TableStore, spark: SparkSession, root: str) -> None:
    stream = read_feed_stream(spark, root, "order_feed")
    for_each_batch(stream, f"{store.work_dir}/_checkpoints/order_feed",
                   lambda df, epoch: order_epoch(store, df, epoch))


def incremental_customer_migration(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the customer feed into the reporting customers, insert-only;
    returns the inserted keys with the feed file of their first version."""
    store = open_feed_store(spark, work_dir or new_work_dir(spark, "incremental_customers"), root)
    run_customer_feed(store, spark, root)
    return store.read(CUSTOMER_INSERTS).drop("load_date")


def incremental_order_migration(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream both feeds; orders wait until their customer exists.  Returns
    the inserted orders with the feed file of their first version."""
    store = open_feed_store(spark, work_dir or new_work_dir(spark, "incremental_orders"), root)
    run_customer_feed(store, spark, root)
    run_order_feed(store, spark, root)
    return store.read(ORDER_INSERTS).drop("load_date")


def waiting_orders(store: TableStore) -> DataFrame:
    """Feed orders whose customer has not come yet, each in its first version."""
    return P.anti_join(store.read(ORDER_PENDING), store.read(ORDER_INSERTS), "order_id")


def feed_backlog_by_customer(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load both feeds, then count the orders that still wait, by the customer they
    wait for, with the oldest wait and whether the customer load refused that customer."""
    store = open_feed_store(spark, work_dir or new_work_dir(spark, "feed_backlog"), root)
    run_customer_feed(store, spark, root)
    run_order_feed(store, spark, root)
    backlog = waiting_orders(store).groupBy("customer_id").agg(
        F.count("*").alias("pending_orders"), F.min("ingested_at").alias("oldest_arrived_at"))
    latest = read_table(spark, root, "order_feed").agg(F.max("ingested_at").alias("latest"))
    refused = L.key_flag(backlog, read_table(spark, root, "customer_feed"), "customer_id", "customer_refused")
    waited = F.floor((F.unix_micros("latest") - F.unix_micros("oldest_arrived_at")) / 3_600_000_000)
    return refused.crossJoin(latest).select("customer_id", "pending_orders", "oldest_arrived_at",
                                            waited.cast("long").alias("waited_hours"), "customer_refused")
