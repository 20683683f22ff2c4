"""Column profiles of every delivery, kept so that trends need no old data.

The legacy extract is delivery 0 of a table; each feed file adds one.  What a
delivery's rows say about a column is stored once, in a form that can be added up:
counts, and a sketch of the distinct values.  The history of a table is put together
from these few small rows, however large the deliveries were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleanse import is_blank
from ..sources.schemas import LEGACY_CUSTOMERS, LEGACY_ORDERS
from ..sources.store import TableStore
from ..sources.tables import new_work_dir, read_table
from .feeds import for_each_batch, read_feed_stream

PROFILES = "delivery_profiles"
STATUSES = "delivery_statuses"
LG_K = 15  # sketches of at most 2**15 buckets, a standard error of 0.6 %

_DELIVERY = [T.StructField("table_name", T.StringType()), T.StructField("batch_file", T.StringType())]
PROFILE_SCHEMAS = {
    PROFILES: T.StructType([*_DELIVERY, T.StructField("came_at", T.TimestampType()), T.StructField("column_name", T.StringType()),
                            T.StructField("n_rows", T.LongType()), T.StructField("nulls", T.LongType()),
                            T.StructField("blanks", T.LongType()), T.StructField("sketch", T.BinaryType())]),
    STATUSES: T.StructType([*_DELIVERY, T.StructField("order_status", T.StringType()), T.StructField("n_rows", T.LongType())]),
}
#: The extract and the feed of each table.
TABLES = {
    "customers": ("legacy_customers", "customer_feed", LEGACY_CUSTOMERS),
    "orders": ("legacy_orders", "order_feed", LEGACY_ORDERS),
}


def profile(rows: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Profile rows of deliveries: one row for each ``batch_file`` and column.  Rows
    without that column are delivery 0."""
    by = [c for c in ("batch_file",) if c in rows.columns]
    wide = []
    for f in schema.fields:
        text = isinstance(f.dataType, T.StringType)
        value = F.concat(F.lit("v"), F.col(f.name)) if text else F.col(f.name)  # a sketch skips empty strings
        wide.append(F.struct(F.lit(f.name).alias("column_name"), F.count("*").alias("n_rows"),
                             F.count_if(F.col(f.name).isNull()).alias("nulls"),
                             (F.count_if(is_blank(f.name)) if text else F.lit(0).cast("long")).alias("blanks"),
                             F.hll_sketch_agg(value, LG_K).alias("sketch")).alias(f.name))
    came = F.min("ingested_at") if by else F.lit(None).cast("timestamp")
    found = rows.groupBy(*by).agg(came.alias("came_at"), *wide) if by else rows.agg(came.alias("came_at"), *wide)
    file = F.col("batch_file") if by else F.lit(None).cast("string")
    return (found.select(F.lit(table).alias("table_name"), file.alias("batch_file"), "came_at",
                         F.explode(F.array(*[F.col(f"`{n}`") for n in schema.names])).alias("p"))
            .select("table_name", "batch_file", "came_at", "p.*"))


def status_counts(rows: DataFrame, table: str) -> DataFrame:
    """Rows for each delivery and raw order status."""
    file = F.col("batch_file") if "batch_file" in rows.columns else F.lit(None).cast("string")
    return (rows.groupBy(file.alias("batch_file"), "order_status").agg(F.count("*").alias("n_rows"))
            .withColumn("table_name", F.lit(table)))


def store_profiles(store: TableStore, rows: DataFrame, table: str, schema: T.StructType, batch: str) -> None:
    """Add what ``rows`` say; nothing if ``batch`` is stored already."""
    if "order_status" in rows.columns:
        store.commit(STATUSES, status_counts(rows, table), batch)
    store.commit(PROFILES, profile(rows, table, schema), batch)


def history(profiles: DataFrame) -> DataFrame:
    """The stored profiles in the order of delivery, with the distinct values so far.

    Files count from 1 by their first row's arrival, then by name.  Parts of one
    delivery that came apart are added up.
    """
    each = profiles.groupBy("table_name", "batch_file", "column_name").agg(
        F.min("came_at").alias("came_at"), F.sum("n_rows").alias("delivery_rows"), F.sum("nulls").alias("nulls"),
        F.sum("blanks").alias("blanks"), F.hll_union_agg("sketch").alias("sketch"))
    in_order = Window.partitionBy("table_name", "column_name").orderBy(
        F.col("batch_file").isNotNull(), "came_at", "batch_file")
    return each.select("table_name", (F.row_number().over(in_order) - 1).cast("long").alias("delivery"), "batch_file",
                       "column_name", "delivery_rows", "nulls", "blanks",
                       F.hll_sketch_estimate(F.hll_union_agg("sketch").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                       .cast("double").alias("distinct_so_far"))


def delivery_profile_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Profile what has not been profiled yet and return the whole history.

    Feed files are read as a stream whose progress stays under ``work_dir`` (a fresh
    folder by default), so a later run reads only new ones.
    """
    store = TableStore(spark, work_dir or new_work_dir(spark, "delivery_profiles"), schemas=PROFILE_SCHEMAS)
    for table, (extract, feed, schema) in TABLES.items():
        if not store.is_committed(PROFILES, f"{table}-extract"):
            store_profiles(store, read_table(spark, root, extract), table, schema, f"{table}-extract")
        for_each_batch(read_feed_stream(spark, root, feed), f"{store.work_dir}/_checkpoints/{feed}",
                       lambda rows, epoch: store_profiles(store, rows, table, schema, f"{table}-{epoch:09d}"))
    return history(store.read(PROFILES))
