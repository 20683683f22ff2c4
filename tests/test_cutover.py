"""The cutover's runs: after a stop, and made again."""

import tempfile
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from cleanload.plans import cutover as K
from cleanload.plans import migration as M
from cleanload.streaming import incremental as I

from conftest import tables_dir


def stop(*args, **kwargs):
    raise InterruptedError


@pytest.mark.parametrize("where,what", [(M, "record_audit"), (I, "release_pending_orders")])
def test_a_stopped_cutover_goes_on_and_repeats_nothing(spark, monkeypatch, where, what):
    root, work = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="cutover-")
    with monkeypatch.context() as m:
        m.setattr(where, what, stop)  # a load stops after its rows are committed
        with pytest.raises(Exception):
            K.legacy_cutover(spark, root, work)
    store = K.open_target(spark, root, work)
    assert K.open_runs(store)[1][0] == ("legacy_customers" if where is M else "feed_customers")
    want = sorted(map(tuple, K.legacy_cutover(spark, root).collect()))
    assert sorted(map(tuple, K.legacy_cutover(spark, root, work).collect())) == want
    assert K.open_runs(store) == (2, list(K.RUNS))
    quarantined = store.read(M.ORDER_QUARANTINE).count()
    assert sorted(map(tuple, K.legacy_cutover(spark, root, work).collect())) == want
    assert K.open_runs(store) == (3, list(K.RUNS)) and store.read(M.ORDER_QUARANTINE).count() == quarantined > 0
    assert {r[1] for r in want} == {"earlier", "legacy", "feed"}


def test_orders_keep_their_layout_through_every_run(spark, monkeypatch):
    root, work = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="layout-")
    store = K.open_laid_out_target(spark, root, work, buckets=4)
    with monkeypatch.context() as m:  # a stop after the rows are in place, before the batch counts as done
        mkdirs = store.fs.mkdirs
        m.setattr(type(store.fs), "mkdirs", lambda self, path: stop() if "reporting_orders/batch=" in path else mkdirs(path))
        with pytest.raises(InterruptedError):
            K.load_into_layout(spark, root, work)
    spark.sql(f"DROP TABLE {store.table}")  # as in a session with a new catalog
    got = K.load_into_layout(spark, root, work).collect()
    assert sum(r.earlier_orders + r.legacy_loaded + r.feed_loaded for r in got) == store.read(M.ORDERS).count()
    plain = tempfile.mkdtemp(prefix="plain-")
    K.legacy_cutover(spark, root, plain)
    columns = ["order_id", "customer_id", "order_date", "order_amount", "order_status"]
    stored, want = (s.read(M.ORDERS).select(columns) for s in (store, K.open_target(spark, root, plain)))
    assert sorted(map(str, stored.collect())) == sorted(map(str, want.collect()))
    assert sorted(map(str, K.load_into_layout(spark, root, work).collect())) == sorted(map(str, got))
    # One status is read from its partition alone, and a join by customer moves no order.
    pending = store.with_value("Pending")
    assert pending.count() == stored.where("order_status = 'Pending'").count()
    files = {r[0] for r in pending.select(F.input_file_name()).distinct().collect()}
    assert files and all("order_status_partition==Pending" in unquote(unquote(f)) for f in files)
    assert "PartitionFilters: [isnotnull(order_status_partition" in pending._jdf.queryExecution().executedPlan().toString()
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = store.read(M.ORDERS).join(store.read(M.CUSTOMERS).select("customer_id", "state"), "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
