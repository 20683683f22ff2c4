"""Feed jobs restarted between file arrivals give the one-shot result."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cleanload.sources.tables import table_path
from cleanload.streaming import incremental as I
from cleanload.streaming import monitors as MON

from conftest import tables_dir

STATIC = ["legacy_customers", "legacy_orders", "reporting_customers", "reporting_orders"]


def feed_root(spark, source_root, parts):
    """A copy of the tables whose feeds are folders receiving files over time."""
    root = tempfile.mkdtemp(prefix="feeds-")
    for t in STATIC:
        shutil.copy(table_path(source_root, t), table_path(root, t))
    batches = {}
    for feed in ("customer_feed", "order_feed"):
        df = spark.read.parquet(table_path(source_root, feed))
        files = sorted(r.batch_file for r in df.select("batch_file").distinct().collect())
        step = -(-len(files) // parts)
        batches[feed] = [(df.where(F.col("batch_file").isin(files[i:i + step])))
                         for i in range(0, len(files), step)]
        os.makedirs(table_path(root, feed))
    return root, batches


def deliver(root, batches, feed, i):
    out = tempfile.mkdtemp(prefix="part-")
    batches[feed][i].coalesce(1).write.mode("overwrite").parquet(out)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(out, f), os.path.join(table_path(root, feed), f"{i:04d}-{f}"))


def test_incremental_loads_survive_restarts(spark):
    source = tables_dir("sf0.001")
    root, batches = feed_root(spark, source, parts=3)
    store = I.open_feed_store(spark, tempfile.mkdtemp(prefix="inc-"), root)
    for i in range(len(batches["order_feed"])):
        if i < len(batches["customer_feed"]):
            deliver(root, batches, "customer_feed", i)
        deliver(root, batches, "order_feed", i)
        I.run_customer_feed(store, spark, root)   # each run is a restart of the job
        I.run_order_feed(store, spark, root)
    I.run_customer_feed(store, spark, root)
    I.run_order_feed(store, spark, root)
    got_c = sorted(map(tuple, store.read(I.CUSTOMER_INSERTS).drop("load_date").collect()))
    got_o = sorted(map(tuple, store.read(I.ORDER_INSERTS).drop("load_date").collect()))
    want_c = sorted(map(tuple, I.incremental_customer_migration(spark, source).collect()))
    want_o = sorted(map(tuple, I.incremental_order_migration(spark, source).collect()))
    assert got_c == want_c
    assert got_o == want_o
    assert store.read(I.ORDER_INSERTS).groupBy("order_id").count().where("count > 1").count() == 0


def test_replayed_epoch_commits_nothing_twice(spark):
    source = tables_dir("sf0.001")
    store = I.open_feed_store(spark, tempfile.mkdtemp(prefix="inc-"), source)
    batch = spark.read.schema(I.CUSTOMER_FEED).parquet(table_path(source, "customer_feed"))
    I.customer_epoch(store, batch, 0)
    before = store.read(I.CUSTOMER_INSERTS).count(), store.read(I.CUSTOMER_FEED_QUARANTINE).count()
    I.customer_epoch(store, batch, 0)
    assert (store.read(I.CUSTOMER_INSERTS).count(),
            store.read(I.CUSTOMER_FEED_QUARANTINE).count()) == before


@pytest.mark.parametrize("job", [MON.running_customer_totals, MON.orders_waiting_for_customer])
def test_state_jobs_restarted_match_one_shot(spark, job):
    source = tables_dir("sf0.001")
    root, batches = feed_root(spark, source, parts=3)
    for i in range(len(batches["order_feed"])):
        if i < len(batches["customer_feed"]):
            deliver(root, batches, "customer_feed", i)
        deliver(root, batches, "order_feed", i)
    want = sorted(map(tuple, job(spark, source).collect()))
    got = sorted(map(tuple, job(spark, root).collect()))
    assert got == want


@pytest.mark.parametrize("job", [
    MON.late_order_arrivals, MON.feed_quality_by_hour, MON.running_customer_totals, MON.orders_waiting_for_customer,
    MON.feed_redelivery_dedup, I.incremental_customer_migration, I.incremental_order_migration])
def test_results_do_not_depend_on_the_order_of_files(spark, job):
    source = tables_dir("sf0.001")
    root, batches = feed_root(spark, source, parts=3)
    for feed in batches:
        parts = spark.read.parquet(table_path(source, feed)).repartition(3, F.xxhash64("ingested_at"))
        parts.write.mode("overwrite").parquet(table_path(root, feed))
    assert sorted(map(str, job(spark, root).collect())) == sorted(map(str, job(spark, source).collect()))


def test_loads_and_feed_jobs_go_on_in_their_folder(spark):
    from cleanload.plans import migration as M
    root, work = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="target-")
    assert M.migrate_customers_quarantine(spark, root, work_dir=work).first().migrated_count > 0
    assert M.migrate_customers_quarantine(spark, root, work_dir=work).first().migrated_count == 0
    alone = M.migrate_orders_quarantine(spark, root).first()
    after = M.migrate_orders_quarantine(spark, root, work_dir=work).first()
    assert after.migrated_count > alone.migrated_count
    quality = tempfile.mkdtemp(prefix="feed-")
    once = sorted(map(tuple, MON.feed_quality_by_hour(spark, root, work_dir=quality).collect()))
    assert once == sorted(map(tuple, MON.feed_quality_by_hour(spark, root, work_dir=quality).collect()))
