"""Rebuilding the whole store: one switch for all tables, views that follow it."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cleanload.operators.load import LoadInterrupted
from cleanload.plans import migration as M
from cleanload.plans import rebuild as B
from cleanload.plans import reporting as R
from cleanload.sources.generations import Generation, current_generation
from cleanload.sources.schemas import LEGACY_CUSTOMERS, LEGACY_ORDERS

from conftest import tables_dir

DB = "rebuild_test"


def source(spark, names, orders):
    """Made-up customers, named by key, and orders of customer 1."""
    rows = [(i, n, "lee", None, None, None, None, None) for i, n in names.items()]
    return M.Source(spark.createDataFrame(rows, LEGACY_CUSTOMERS),
                    spark.createDataFrame([(o, 1, None, "5", "Pending") for o in orders], LEGACY_ORDERS))


def seen(spark, view):
    return sorted(tuple(r)[:3] for r in spark.newSession().table(f"{DB}.{view}").collect())


def test_a_rebuild_leaves_no_earlier_row_and_views_follow(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-")
    first = B.rebuild_store(spark, source(spark, {1: "ann", 2: "bob"}, [10, 11]), root, DB)
    assert seen(spark, R.ORDER_SUMMARY_VIEW) == [(10, 1, "Ann Lee"), (11, 1, "Ann Lee")]
    # A load into the current generation shows through.
    again = Generation(spark, root, M.STORE_SCHEMAS, current_generation(spark, root))
    assert again.generation == first.generation
    M.run_loads(again, source(spark, {3: "cy"}, [12]))
    assert [r[0] for r in seen(spark, R.ORDER_SUMMARY_VIEW)] == [10, 11, 12]
    before = seen(spark, R.ORDER_SUMMARY_VIEW), seen(spark, R.CUSTOMER_SUMMARY_VIEW)

    # A rebuild that stops after its customers are in changes nothing for readers.
    loads = M.run_loads
    with monkeypatch.context() as m:
        m.setattr(M, "run_loads", lambda store, src: loads(store, src, stop_at=f"{M.ORDERS}:staged"))
        with pytest.raises(LoadInterrupted):
            B.rebuild_store(spark, source(spark, {1: "eve"}, [20]), root, DB)
    assert (seen(spark, R.ORDER_SUMMARY_VIEW), seen(spark, R.CUSTOMER_SUMMARY_VIEW)) == before
    assert current_generation(spark, root) == first.generation

    B.rebuild_store(spark, source(spark, {1: "eve"}, [20]), root, DB)
    assert seen(spark, R.ORDER_SUMMARY_VIEW) == [(20, 1, "Eve Lee")]
    assert [r[0] for r in seen(spark, R.CUSTOMER_SUMMARY_VIEW)] == [1]


def test_views_read_only_the_current_generation(spark):
    root = tempfile.mkdtemp(prefix="store-")
    for _ in range(3):
        B.rebuild_store(spark, source(spark, {1: "ann"}, [10]), root, DB)
    files = spark.newSession().table(f"{DB}.{R.ORDER_SUMMARY_VIEW}")
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(generation" in plan
    assert files.count() == 1


def test_an_empty_source_gives_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = B.rebuild_store(spark, source(spark, {}, []), root, DB)
    assert seen(spark, R.ORDER_SUMMARY_VIEW) == [] and store.read(M.CUSTOMERS).count() == 0


def test_a_second_rebuild_gives_the_same_rows(spark):
    work = tempfile.mkdtemp(prefix="store-")
    once, twice = (sorted(map(tuple, B.rebuild_reporting_store(spark, tables_dir("sf0.001"), work).collect()), key=str)
                   for _ in range(2))
    assert once == twice and len(once) > 1000
    quarantined = Generation(spark, work, M.STORE_SCHEMAS, current_generation(spark, work)).read(M.ORDER_QUARANTINE)
    assert quarantined.where(F.col("reason").isNull()).count() == 0 < quarantined.count()
