"""Creating the reporting store anew from the legacy extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.generations import Generation, current_sql
from ..sources.tables import new_work_dir
from . import migration as M
from . import reporting as R

DATABASE = "reporting"


def rebuild_store(spark: SparkSession, source: M.Source, store_root: str, database: str = DATABASE) -> Generation:
    """Replace both reporting tables, with their quarantine and audit tables, by
    what the legacy extracts give now, and publish the summary views.

    Everything is loaded into a new generation first, customers before orders.
    Readers keep the earlier tables until both new ones are complete.
    """
    store = Generation(spark, store_root, M.STORE_SCHEMAS)
    for table in M.STORE_SCHEMAS:
        store.create(table)
    M.run_loads(store, source)
    store.make_current()
    R.publish_shared_views(spark, *[current_sql(store_root, t, M.STORE_SCHEMAS[t]) for t in (M.CUSTOMERS, M.ORDERS)], database)
    return store


def rebuild_reporting_store(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the store under ``work_dir`` (a fresh folder by default) and return
    the order summary as any other session reads it."""
    rebuild_store(spark, M.Source.at(spark, root), work_dir or new_work_dir(spark, "reporting_store"))
    return spark.newSession().table(f"{DATABASE}.{R.ORDER_SUMMARY_VIEW}")
