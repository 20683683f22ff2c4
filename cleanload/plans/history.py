"""Every version of a customer's details, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleanse as C
from ..sources.schemas import CUSTOMER_COLUMNS, LEGACY_CUSTOMERS
from ..sources.store import TableStore
from ..sources.tables import new_work_dir, read_table
from . import migration as M

REFUSED_CONTENTS = "refused_customer_contents"
REFUSED_SCHEMA = T.StructType([*LEGACY_CUSTOMERS.fields, T.StructField("valid_from", T.TimestampType()),
                               T.StructField("reason", T.StringType())])


def feed_contents(feed: DataFrame) -> DataFrame:
    """Every distinct content of the feed with ``valid_from``, its first arrival, its
    cleansed values as ``clean_<column>``, and the ``reason`` why it can't be a version."""
    contents = feed.groupBy(*CUSTOMER_COLUMNS).agg(F.min("ingested_at").alias("valid_from"))
    mapping = C.cleanse_customer_columns()
    contents = contents.select("*", *[mapping[c].alias(f"clean_{c}") for c in CUSTOMER_COLUMNS[1:]])
    together = F.count("*").over(Window.partitionBy("customer_id", "valid_from"))
    wide = M._any(C.too_wide(f"clean_{c}", w) for c, w in C.CUSTOMER_WIDTHS.items())
    null = F.col("customer_id").isNull()
    # NULL keys are kept out of the window, where they would all meet in one task.
    return (contents.where(null).withColumn("reason", F.lit(M.REASON_NULL_KEY)).unionByName(
        contents.where(~null).withColumn("reason", F.when(together > 1, M.REASON_SAME_TIME).when(wide, M.REASON_TOO_WIDE))))


def version_chains(stored: DataFrame, contents: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``(key, version, values..., valid_from, valid_to)``.

    ``stored`` rows come first, valid since before anyone kept time (NULL).  A content
    that changes no value opens no version.  The versions of one key are gone through
    in order, by one task, which holds no more than two of them at a time.
    """
    rows = (stored.select(key, *values, F.lit(None).cast("timestamp").alias("valid_from"))
            .unionByName(contents.select(key, *values, "valid_from")))
    in_order = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    # What is the same as the row before is the same as the version before.
    same = F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(in_order))
    versions = rows.withColumn("same", same & (F.row_number().over(in_order) > 1)).where(~F.col("same"))
    return versions.select(key, F.row_number().over(in_order).cast("long").alias("version"), *values, "valid_from",
                           F.lead("valid_from").over(in_order).alias("valid_to"))


def customer_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """All versions of all customers: the stored values, then what the feed brought.

    Feed contents that can't be a version are written with their reason to the table
    ``refused_customer_contents`` under ``work_dir`` (a fresh folder by default).
    """
    store = TableStore(spark, work_dir or new_work_dir(spark, "customer_history"), schemas={REFUSED_CONTENTS: REFUSED_SCHEMA})
    contents = feed_contents(read_table(spark, root, "customer_feed"))
    store.commit(REFUSED_CONTENTS, contents.where(F.col("reason").isNotNull()), M._new_run_id())
    usable = contents.where(F.col("reason").isNull()).select(
        "customer_id", *[F.col(f"clean_{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]], "valid_from")
    return version_chains(read_table(spark, root, M.CUSTOMERS), usable, "customer_id", CUSTOMER_COLUMNS[1:])
