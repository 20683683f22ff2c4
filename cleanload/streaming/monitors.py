"""Stream jobs that watch the incoming feeds.

* ``feed_redelivery_dedup`` -- a streaming aggregate over delivery contents
  (state in the checkpoint), emitted in update mode to a change log; the
  exactly-once view is the latest change per content.
* ``feed_quality_by_hour`` -- counts per hour of each batch, added up on
  reading, so a row that arrives late still counts in its hour.
* ``late_order_arrivals`` -- a filter; repeats are dropped on reading, however
  far apart they arrive.
* ``running_customer_totals`` and ``orders_waiting_for_customer`` -- stateful
  jobs whose state (first versions of orders, per-customer deltas, first
  arrivals of customers) is kept in committed tables, one keyed commit per
  epoch, so a replayed epoch adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleanse as C
from ..sources.schemas import ORDER_COLUMNS
from ..sources.store import TableStore
from ..sources.tables import new_work_dir, read_table
from .feeds import (first_versions, for_each_batch, not_seen, read_feed_stream, run_to_end,
                    utc_date, version_counts)

CONTENT = ORDER_COLUMNS


# -------------------------------------------------------- redelivery dedup

DEDUP_CHANGES = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_amount", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("first_ingested_at", T.TimestampType()),
    T.StructField("first_batch_file", T.StringType()),
    T.StructField("deliveries", T.LongType()),
])


def delivery_aggregate(feed: DataFrame) -> DataFrame:
    """Per distinct delivery content: first arrival, its file, and count."""
    return (feed.groupBy(*CONTENT)
                .agg(F.min(F.struct("ingested_at", "batch_file")).alias("_first"),
                     F.count(F.lit(1)).alias("deliveries"))
                .select(*CONTENT, F.col("_first.ingested_at").alias("first_ingested_at"),
                        F.col("_first.batch_file").alias("first_batch_file"), "deliveries"))


def latest_changes(changes: DataFrame, key: list[str]) -> DataFrame:
    """The last emitted version of every key of an update-mode change log."""
    cols = [c for c in changes.columns if c not in key and c != "epoch"]
    return (changes.groupBy(*key)
                   .agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_last"))
                   .select(*key, "_last.*"))


def feed_redelivery_dedup(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Exactly-once view of the order feed: one row per distinct content."""
    store = TableStore(spark, work_dir or new_work_dir(spark, "feed_redelivery_dedup"), None,
                       {"dedup_changes": DEDUP_CHANGES})
    agg = delivery_aggregate(read_feed_stream(spark, root, "order_feed"))

    def emit(batch, epoch):
        store.commit("dedup_changes", batch.withColumn("epoch", F.lit(epoch).cast("long")),
                     f"e{epoch:09d}")
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(emit)
               .option("checkpointLocation", f"{store.work_dir}/_checkpoints/dedup"))
    return latest_changes(store.read("dedup_changes"), CONTENT).select(
        *CONTENT, "first_ingested_at", "first_batch_file", "deliveries")


# ------------------------------------------------------------ hourly quality

QUALITY_COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()), *[
    T.StructField(c, T.LongType()) for c in ("total_rows", "null_order_ids", "null_customer_ids", "bad_dates",
                                             "bad_amounts", "bad_statuses", "late_rows")]])


def quality_counts(feed: DataFrame) -> DataFrame:
    """The quality counts of ``feed`` by UTC hour of arrival."""
    # Cleanse once in a projection; the aggregate then reads plain columns.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 3600) * 3600)
    rows = feed.select(hour.alias("window_start"), "order_id", "customer_id",
                       C.parse_date("order_date").alias("_date"),
                       C.parse_amount("order_amount").alias("_amount"),
                       C.standardize_status("order_status").alias("_status"),
                       utc_date("ingested_at").alias("_ingest_date"))
    return (rows.groupBy("window_start")
                .agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
                     F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
                     F.count_if(F.col("_date").isNull()).alias("bad_dates"),
                     F.count_if(F.col("_amount").isNull()).alias("bad_amounts"),
                     F.count_if(F.col("_status").isNull()).alias("bad_statuses"),
                     F.count_if(F.date_add("_date", 7) < F.col("_ingest_date")).alias("late_rows")))


def feed_quality_by_hour(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Hourly quality counts of the order feed by ingest hour."""
    store = TableStore(spark, work_dir or new_work_dir(spark, "feed_quality_by_hour"), None,
                       {"quality_counts": QUALITY_COUNTS})
    for_each_batch(read_feed_stream(spark, root, "order_feed"), f"{store.work_dir}/_checkpoints/quality",
                   lambda df, epoch: store.commit("quality_counts", quality_counts(df), f"e{epoch:09d}"))
    sums = [F.sum(f.name).alias(f.name) for f in QUALITY_COUNTS.fields[1:]]
    return store.read("quality_counts").groupBy("window_start").agg(*sums)


# ------------------------------------------------------------- late orders

def late_rows(feed: DataFrame, max_days: int) -> DataFrame:
    date = C.parse_date("order_date")
    days = F.datediff(utc_date("ingested_at"), date)
    return (feed.where(F.col("order_id").isNotNull())
                .select("order_id", date.alias("order_date"), "ingested_at",
                        days.cast("int").alias("days_late"))
                .where(F.col("order_date").isNotNull() & (F.col("days_late") > max_days)))


LATE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("days_late", T.IntegerType()),
])


def late_order_arrivals(spark: SparkSession, root: str, max_days: int = 7, work_dir: str | None = None) -> DataFrame:
    """Feed orders arriving more than ``max_days`` after their order date."""
    store = TableStore(spark, work_dir or new_work_dir(spark, "late_order_arrivals"), None, {"late_orders": LATE_ORDERS})
    for_each_batch(read_feed_stream(spark, root, "order_feed"), f"{store.work_dir}/_checkpoints/late",
                   lambda df, epoch: store.commit("late_orders", late_rows(df, max_days).distinct(), f"e{epoch:09d}"))
    return store.read("late_orders").distinct()


# ---------------------------------------------------- first-version state

CUSTOMER_DELTAS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("total_amount", T.DecimalType(20, 2)),
    T.StructField("last_order_at", T.TimestampType()),
])

ORDER_FIRSTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_amount", T.DecimalType(10, 2)),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("counted", T.BooleanType()),
])


def order_first_versions(store: TableStore, batch: DataFrame, epoch: int) -> None:
    """Record the first version of every order first seen in this epoch --
    counted when its first-instant rows agree, skipped when they differ --
    and the epoch's per-customer deltas (orders, spend, latest arrival)."""
    def rows():
        keyed = batch.where(F.col("order_id").isNotNull())
        first = not_seen(first_versions(keyed, "order_id"), store.read("order_firsts"), "order_id")
        versions = version_counts(first, "order_id", CONTENT)
        one = (first.join(versions, "order_id", "inner")
               .groupBy("order_id").agg(
                   F.first("customer_id").alias("customer_id"),
                   F.first(C.parse_amount("order_amount")).alias("order_amount"),
                   F.min("ingested_at").alias("ingested_at"),
                   (F.max("versions") == 1).alias("counted")))
        return one
    tag = f"e{epoch:09d}"
    store.commit("order_firsts", rows(), tag)
    # Per-customer state: this epoch's counted orders, summed per customer.
    counted = store.read_batch("order_firsts", tag).where(
        F.col("counted") & F.col("customer_id").isNotNull())
    store.commit("customer_deltas", counted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.max("ingested_at").alias("last_order_at")), tag)


def running_customer_totals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per-customer order counts and spend from the order feed, each order
    counted once by its first version."""
    store = TableStore(spark, work_dir or new_work_dir(spark, "running_customer_totals"), None,
                       {"order_firsts": ORDER_FIRSTS, "customer_deltas": CUSTOMER_DELTAS})
    for_each_batch(read_feed_stream(spark, root, "order_feed"),
                   f"{store.work_dir}/_checkpoints/firsts",
                   lambda df, epoch: order_first_versions(store, df, epoch))
    return (store.read("customer_deltas").groupBy("customer_id")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"),
                 F.max("last_order_at").alias("last_order_at")))


# ------------------------------------------------- orders waiting for customer

ORDER_ARRIVALS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_arrived_at", T.TimestampType()),
])
CUSTOMER_ARRIVALS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_arrived_at", T.TimestampType()),
])


def _record_order_arrivals(store: TableStore, batch: DataFrame, epoch: int) -> None:
    def rows():
        keyed = batch.where(F.col("order_id").isNotNull())
        first = not_seen(first_versions(keyed, "order_id"), store.read("order_arrivals"), "order_id")
        return first.select("order_id", "customer_id",
                            F.col("ingested_at").alias("order_arrived_at")).distinct()
    store.commit("order_arrivals", rows(), f"o{epoch:09d}")


def _record_customer_arrivals(store: TableStore, batch: DataFrame, epoch: int) -> None:
    def rows():
        keyed = batch.where(F.col("customer_id").isNotNull())
        firsts = keyed.groupBy("customer_id").agg(F.min("ingested_at").alias("customer_arrived_at"))
        return not_seen(firsts, store.read("customer_arrivals"), "customer_id")
    store.commit("customer_arrivals", rows(), f"c{epoch:09d}")


def waiting_orders(order_arrivals: DataFrame, customer_arrivals: DataFrame,
                   known_customers: DataFrame) -> DataFrame:
    """Match first order arrivals with first customer arrivals."""
    pairs = (order_arrivals.where(F.col("customer_id").isNotNull())
             .join(known_customers.select("customer_id"), "customer_id", "left_anti")
             .join(customer_arrivals, "customer_id", "left")
             .where(F.col("customer_arrived_at").isNull()
                    | (F.col("customer_arrived_at") > F.col("order_arrived_at"))))
    waited = F.floor((F.unix_micros("customer_arrived_at") - F.unix_micros("order_arrived_at"))
                     / F.lit(3_600_000_000)).cast("bigint")
    return pairs.select("order_id", "customer_id", "order_arrived_at", "customer_arrived_at",
                        waited.alias("waited_hours"))


def orders_waiting_for_customer(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Feed orders that arrived before their customer, and when it came.

    Both feeds are read as streams; each keeps the first arrival of every
    key as committed state, and the match joins the two states.
    """
    store = TableStore(spark, work_dir or new_work_dir(spark, "orders_waiting"), None,
                       {"order_arrivals": ORDER_ARRIVALS, "customer_arrivals": CUSTOMER_ARRIVALS})
    for_each_batch(read_feed_stream(spark, root, "customer_feed"),
                   f"{store.work_dir}/_checkpoints/customers",
                   lambda df, epoch: _record_customer_arrivals(store, df, epoch))
    for_each_batch(read_feed_stream(spark, root, "order_feed"),
                   f"{store.work_dir}/_checkpoints/orders",
                   lambda df, epoch: _record_order_arrivals(store, df, epoch))
    return waiting_orders(store.read("order_arrivals"), store.read("customer_arrivals"),
                          read_table(spark, root, "reporting_customers"))


# ------------------------------------------------------- order corrections

def feed_order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose content changed after first arrival in the feed."""
    feed = read_table(spark, root, "order_feed").where(F.col("order_id").isNotNull())
    per_content = (feed.groupBy(*CONTENT)
                   .agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")))
    per_order = (per_content.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("versions"),
                      F.min("_first").alias("first_ingested_at"),
                      F.max("_last").alias("last_ingested_at"))
                 .where(F.col("versions") >= 2))
    loaded = (read_table(spark, root, "reporting_orders").select("order_id").distinct()
              .withColumn("already_loaded", F.lit(True)))
    return (per_order.join(loaded, "order_id", "left")
            .select("order_id", "versions", "first_ingested_at", "last_ingested_at",
                    F.coalesce(F.col("already_loaded"), F.lit(False)).alias("already_loaded")))
