"""Changing stored rows on purpose: corrections from the feed and lost values.

Loads only insert.  The jobs here find the rows to change, and commit them
together with a list of the changes as one revision of the store (see
``TableStore.revise``), so a stop leaves the target either as it was or repaired.
A second run finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleanse as C
from ..operators import load as L
from ..operators.skew import hot_keys
from ..sources.schemas import ORDER_COLUMNS, ORDER_FEED, REPORTING_ORDERS
from ..sources.store import TableStore
from ..sources.tables import new_work_dir, read_table
from ..streaming import incremental as I
from . import migration as M

CORRECTIONS = "order_corrections"
REFUSED_CORRECTIONS = "refused_order_corrections"
RESTORED = "restored_values"

REPAIR_SCHEMAS = {
    CORRECTIONS: T.StructType([*REPORTING_ORDERS.fields[:-1], T.StructField("previous_status", T.StringType()),
                               T.StructField("corrected_at", T.TimestampType())]),
    REFUSED_CORRECTIONS: T.StructType([*ORDER_FEED.fields[:5], T.StructField("corrected_at", T.TimestampType()),
                                       T.StructField("reason", T.StringType())]),
    RESTORED: T.StructType([T.StructField("table_name", T.StringType()), T.StructField("key_value", T.LongType()),
                            T.StructField("column_name", T.StringType()), T.StructField("restored_value", T.StringType())]),
}


def open_repair_store(spark: SparkSession, work_dir: str, base_root: str | None) -> TableStore:
    """The target with its feed bookkeeping and the lists of changes."""
    store = I.open_feed_store(spark, work_dir, base_root)
    for name, schema in REPAIR_SCHEMAS.items():
        store.register(name, schema)
    return store


# ------------------------------------------------------------------ corrections

def latest_contents(feed: DataFrame, key: str, content: list[str]) -> DataFrame:
    """The content of every key that arrived last: ``key``, the content's columns,
    ``corrected_at`` and ``contents``, how many arrived at that very time.

    A content counts at its first arrival, so delivering an old one again is not
    a change.
    """
    arrived = (feed.where(F.col(key).isNotNull()).groupBy(*content)
               .agg(F.min("ingested_at").alias("corrected_at")))
    values = [c for c in content if c != key]
    last = arrived.groupBy(key, "corrected_at").agg(F.count("*").alias("contents"), F.first(F.struct(*values)).alias("content"))
    return (last.groupBy(key).agg(F.max_by(F.struct("corrected_at", "contents", "content"), "corrected_at").alias("last"))
            .select(key, "last.content.*", "last.corrected_at", "last.contents"))


def correct_orders(store: TableStore, feed: DataFrame) -> str:
    """Bring stored orders up to the feed's latest content; returns the revision.

    A correction is refused, with its reason, if another one came at the same time
    or if its customer is not in the target.  The load date of an order stays.
    """
    revision = M._new_run_id()
    stored = store.read(M.ORDERS)
    latest = latest_contents(feed, "order_id", ORDER_COLUMNS).join(stored.select("order_id"), "order_id", "left_semi")
    latest = L.key_flag(latest, store.read(M.CUSTOMERS), "customer_id", "has_customer", hot_keys(feed, "customer_id"))
    latest = latest.withColumn("reason", F.when(F.col("contents") > 1, M.REASON_SAME_TIME)
                               .when(~F.col("has_customer"), M.REASON_ORPHAN))
    usable = latest.where(F.col("reason").isNull())
    clean = usable.select(*[e.alias(c) for c, e in C.cleanse_order_columns().items()], "corrected_at")
    values = ORDER_COLUMNS[1:]
    old = stored.select("order_id", "load_date", F.struct(*values).alias("old"))
    changed = clean.join(old, "order_id").where(~F.struct(*values).eqNullSafe(F.col("old")))
    changed = changed.withColumn("previous_status", F.col("old.order_status"))
    # Written once: the order table and the list of changes must agree.
    scratch = f"{store.work_dir}/_scratch/{revision}"
    changed.drop("old").write.parquet(scratch)
    changed = store.spark.read.parquet(scratch)
    store.revise(revision, {M.ORDERS: ("order_id", changed)},
                 {CORRECTIONS: changed, REFUSED_CORRECTIONS: latest.where(F.col("reason").isNotNull())})
    store.discard(scratch)
    return revision


def apply_order_corrections(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load both feeds, then correct stored orders; returns the orders changed by this run."""
    store = open_repair_store(spark, work_dir or new_work_dir(spark, "order_corrections"), root)
    I.run_customer_feed(store, spark, root)
    I.run_order_feed(store, spark, root)
    return store.read_added(CORRECTIONS, correct_orders(store, read_table(spark, root, "order_feed")))


# ------------------------------------------------------------------ lost values

LOSABLE = {
    M.CUSTOMERS: ("customer_id", ["email", "phone", "city", "state", "created_date"]),
    M.ORDERS: ("order_id", ["order_date", "order_amount", "order_status"]),
}


def single_values(clean: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, each column's value if all its rows agree on one, NULLs aside, and
    it fits the column; else NULL."""
    def single(c: str) -> Column:
        value = F.when(F.min(c) == F.max(c), F.min(c))
        if c in C.CUSTOMER_WIDTHS:
            value = F.when(F.length(value) <= C.CUSTOMER_WIDTHS[c], value)
        return value.alias(f"found_{c}")
    return clean.groupBy(key).agg(*[single(c) for c in columns])


def lost_rows(stored: DataFrame, clean: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Stored rows with a NULL that the source can fill, and ``found_<column>`` for
    each value that is to be filled in."""
    holes = stored.where(M._any(F.col(c).isNull() for c in columns))
    found = holes.join(single_values(clean.join(holes.select(key), key, "left_semi"), key, columns), key)
    found = found.withColumns({f"found_{c}": F.when(F.col(c).isNull(), F.col(f"found_{c}")) for c in columns})
    return found.where(M._any(F.col(f"found_{c}").isNotNull() for c in columns))


def restore_values(store: TableStore, source: M.Source) -> str:
    """Fill NULLs of both reporting tables from the legacy extracts; returns the revision."""
    revision = M._new_run_id()
    scratch = f"{store.work_dir}/_scratch/{revision}"
    mappings = {M.CUSTOMERS: (source.customers, C.cleanse_customer_columns()), M.ORDERS: (source.orders, C.cleanse_order_columns())}
    changed, listed = {}, None
    for table, (key, columns) in LOSABLE.items():
        raw, mapping = mappings[table]
        clean = raw.select(*[mapping[c].alias(c) for c in [key, *columns]])
        lost_rows(store.read(table), clean, key, columns).write.parquet(f"{scratch}/{table}")
        rows = store.spark.read.parquet(f"{scratch}/{table}")
        changed[table] = key, rows.withColumns({c: F.coalesce(c, f"found_{c}") for c in columns})
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"found_{c}").cast("string").alias("restored_value"))
                                     for c in columns]))
        values = (rows.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), values.alias("v"))
                  .select("table_name", "key_value", "v.*").where(F.col("restored_value").isNotNull()))
        listed = listed.unionByName(values) if listed else values
    store.revise(revision, changed, {RESTORED: listed})
    store.discard(scratch)
    return revision


def restore_lost_values(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Refill stored values that are NULL although the legacy source gives one; returns
    every value that this run restored."""
    store = open_repair_store(spark, work_dir or new_work_dir(spark, "restore_values"), root)
    return store.read_added(RESTORED, restore_values(store, M.Source.at(spark, root)))
