"""Moving to the reporting store for good.

A cutover loads the legacy extracts and both feeds into one lasting target, in
four separate runs that build on each other: legacy customers, feed customers,
legacy orders, feed orders.  A ledger in the target records each run when it is
done.  After a stop the next call goes on with the first run that isn't; once all
four are done, a further call starts over and loads what has arrived since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.layout import LaidOutStore
from ..sources.store import TableStore
from ..sources.tables import new_work_dir, read_table
from ..streaming import incremental as I
from . import migration as M
from . import reporting as R

LEDGER = "cutover_runs"
LEDGER_SCHEMA = T.StructType([
    T.StructField("pass", T.IntegerType()),
    T.StructField("run", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])
RUNS = ("legacy_customers", "feed_customers", "legacy_orders", "feed_orders")


def open_target(spark: SparkSession, root: str, work_dir: str) -> TableStore:
    """The target under ``work_dir``, which starts as the reporting tables in ``root``."""
    store = I.open_feed_store(spark, work_dir, root)
    store.register(LEDGER, LEDGER_SCHEMA)
    return store


def open_runs(store: TableStore) -> tuple[int, list[str]]:
    """The number of the pass under way, or of a new one, and the runs it still needs."""
    done = [(int(number), run) for number, run in (b.split("-") for b in store.committed_batches(LEDGER))]
    number = max((n for n, _ in done), default=1)
    left = [run for run in RUNS if (number, run) not in done]
    return (number, left) if left else (number + 1, list(RUNS))


def run_next(store: TableStore, spark: SparkSession, root: str) -> list[str]:
    """Make the next run of the cutover; returns the runs that the pass then needs.

    Each load commits its rows in one step and skips keys that the target has, so
    a run that stopped before the ledger knew of it is simply made again.
    """
    number, left = open_runs(store)
    if left[0] == "legacy_customers":
        M.audited(store, M.CUSTOMERS, lambda: M.load_customers_quarantine(store, M.Source.at(spark, root)))
    elif left[0] == "legacy_orders":
        M.audited(store, M.ORDERS, lambda: M.load_orders_quarantine(store, M.Source.at(spark, root)))
    elif left[0] == "feed_customers":
        I.run_customer_feed(store, spark, root)
    else:
        I.run_order_feed(store, spark, root)
        # Customers may have come by a legacy load since their orders began to wait.
        I.release_pending_orders(store, f"r{number:09d}", M.L.utc_now())
    row = (number, left[0], dt.datetime.now(dt.timezone.utc))
    store.commit(LEDGER, spark.createDataFrame([row], LEDGER_SCHEMA), f"{number:06d}-{left[0]}")
    return left[1:]


def with_origin(rows: DataFrame, key: str, earlier: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``loaded_by``: ``earlier`` or ``feed`` for keys in those tables, else ``legacy``."""
    origin = (earlier.select(key, F.lit("earlier").alias("origin"))
              .unionByName(feed.select(key, F.lit("feed").alias("origin"))))
    return rows.join(origin.hint("merge"), key, "left").withColumn("loaded_by", F.coalesce("origin", F.lit("legacy"))).drop("origin")


def legacy_cutover(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Make or finish a cutover into the target under ``work_dir`` (a fresh one by
    default): every customer, what loaded it, and its orders in the final target."""
    work_dir = work_dir or new_work_dir(spark, "cutover")
    while run_next(open_target(spark, root, work_dir), spark, root):
        pass
    store = open_target(spark, root, work_dir)
    customers = with_origin(store.read(M.CUSTOMERS).select("customer_id"), "customer_id",
                            read_table(spark, root, M.CUSTOMERS), store.read(I.CUSTOMER_INSERTS))
    totals = R.order_totals(store.read(M.ORDERS).select("customer_id", "order_amount"))
    return (customers.join(totals, "customer_id", "left")
            .select("customer_id", "loaded_by", *R.zero_filled("total_orders", "total_order_amount")))


def open_laid_out_target(spark: SparkSession, root: str, work_dir: str, buckets: int | None = None) -> LaidOutStore:
    """As ``open_target``, with the orders partitioned by status and bucketed by customer."""
    schemas = {**M.STORE_SCHEMAS, **I.FEED_SCHEMAS, LEDGER: LEDGER_SCHEMA}
    return LaidOutStore(spark, work_dir, root, schemas, M.ORDERS, "order_id", "order_status", "customer_id", buckets)


def load_into_layout(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Make a cutover whose orders go straight into the layout that reports read:
    for each status, the orders by what loaded them, and their customers."""
    work_dir = work_dir or new_work_dir(spark, "layout_cutover")
    while run_next(open_laid_out_target(spark, root, work_dir), spark, root):
        pass
    store = open_laid_out_target(spark, root, work_dir)
    orders = with_origin(store.read(M.ORDERS).select("order_id", "customer_id", "order_status"), "order_id",
                         read_table(spark, root, M.ORDERS), store.read(I.ORDER_INSERTS))
    return orders.groupBy("order_status").agg(
        *[F.count_if(F.col("loaded_by") == by).alias(name)
          for by, name in (("earlier", "earlier_orders"), ("legacy", "legacy_loaded"), ("feed", "feed_loaded"))],
        F.count_distinct("customer_id").alias("customers"))
