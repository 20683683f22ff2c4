"""Checking the running feed loads against what they stored, file by file.

Nothing here reads the loads' own records: whether a row should be in the target
follows from the feeds alone, whether it is there from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleanse as C
from ..operators.load import key_flag
from ..operators.skew import hot_keys
from ..plans import migration as M
from ..sources.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS
from ..sources.tables import new_work_dir, read_table
from . import incremental as I

STATES = ["null_key", "loaded", "refused", "waiting", "missing"]
MISSING = "missing_feed_rows"
MISSING_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("batch_file", T.StringType()),
                               T.StructField("key_value", T.LongType()), T.StructField("n_rows", T.LongType())])


def first_contents(feed: DataFrame, content: list[str]) -> DataFrame:
    """Each key's content that arrived first, and ``contents``, how many did at that time.
    The key is the first column of ``content``."""
    key, values = content[0], content[1:]
    arrived = feed.where(F.col(key).isNotNull()).groupBy(*content).agg(F.min("ingested_at").alias("came"))
    at_once = arrived.groupBy(key, "came").agg(F.count("*").alias("contents"), F.first(F.struct(*values)).alias("content"))
    return (at_once.groupBy(key).agg(F.min_by(F.struct("contents", "content"), "came").alias("first"))
            .select(key, "first.content.*", "first.contents"))


def file_keys(feed: DataFrame, table: str, content: list[str], stored: DataFrame, refused: Column,
              customers: DataFrame | None = None) -> DataFrame:
    """``(table_name, batch_file, key_value, n_rows, state)``: what became of every key that a file delivered.

    ``refused`` judges a key's first content.  With ``customers``, keys whose customer is
    not among them wait.
    """
    key = content[0]
    keys = key_flag(first_contents(feed, content), stored, key, "loaded")
    state = F.when(F.col("loaded"), "loaded").when((F.col("contents") > 1) | refused, "refused")
    if customers is not None:
        keys = key_flag(keys, customers, "customer_id", "has_customer", hot_keys(feed, "customer_id"))
        state = state.when(~F.col("has_customer"), "waiting")
    delivered = feed.groupBy("batch_file", key).agg(F.count("*").alias("n_rows"))
    judged = delivered.where(F.col(key).isNotNull()).join(keys.select(key, state.otherwise("missing").alias("state")), key)
    return judged.unionByName(delivered.where(F.col(key).isNull()).withColumn("state", F.lit("null_key"))).select(
        F.lit(table).alias("table_name"), "batch_file", F.col(key).alias("key_value"), "n_rows", "state")


def check_feeds(customer_feed: DataFrame, order_feed: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``file_keys`` of both feeds against the stored ``customers`` and ``orders``."""
    mapping = C.cleanse_customer_columns()
    wide = M._any(C.too_wide(mapping[c], w) for c, w in C.CUSTOMER_WIDTHS.items())
    return file_keys(customer_feed, "customer_feed", CUSTOMER_COLUMNS, customers, wide).unionByName(
        file_keys(order_feed, "order_feed", ORDER_COLUMNS, orders, F.lit(False), customers))


def file_verdicts(keys: DataFrame) -> DataFrame:
    """Row counts by state for every file; a file with a missing row fails."""
    counts = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col("n_rows"))), F.lit(0)).alias(f"{s}_rows") for s in STATES]
    return (keys.groupBy("table_name", "batch_file").agg(F.sum("n_rows").alias("total_rows"), *counts)
            .withColumn("validation_status", F.when(F.col("missing_rows") > 0, "FAIL").otherwise("PASS")))


def validate_feed_loads(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load both feeds, then account for every row of every feed file.

    Missing keys are listed with their file in the table ``missing_feed_rows`` under
    ``work_dir`` (a fresh folder by default), one batch for each run.
    """
    store = I.open_feed_store(spark, work_dir or new_work_dir(spark, "feed_checks"), root)
    store.register(MISSING, MISSING_SCHEMA)
    I.run_customer_feed(store, spark, root)
    I.run_order_feed(store, spark, root)
    keys = check_feeds(read_table(spark, root, "customer_feed"), read_table(spark, root, "order_feed"),
                       store.read(M.CUSTOMERS), store.read(M.ORDERS))
    store.commit(MISSING, keys.where(F.col("state") == "missing"), M._new_run_id())
    return file_verdicts(keys)
