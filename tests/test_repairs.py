"""Corrections and repairs of stored rows: one commit, only touched files, no second change."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cleanload.plans import migration as M
from cleanload.plans import repairs as R
from cleanload.plans import reporting
from cleanload.sources.schemas import LEGACY_CUSTOMERS, LEGACY_ORDERS, REPORTING_CUSTOMERS, REPORTING_ORDERS
from cleanload.sources.store import FILE

from conftest import tables_dir


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [R.apply_order_corrections, R.restore_lost_values])
def test_the_target_holds_the_changes_and_nothing_else_moved(spark, job):
    root, work = tables_dir("sf0.01"), tempfile.mkdtemp(prefix="repair-")
    changes = job(spark, root, work)
    listed = changes.count()
    assert listed > 10
    store = R.open_repair_store(spark, work, root)
    for table, key in ((M.CUSTOMERS, "customer_id"), (M.ORDERS, "order_id")):
        now, base = store.read(table), spark.read.parquet(f"{root}/{table}.parquet")
        assert now.count() == now.select(key).distinct().count() and base.join(now, key, "left_anti").count() == 0
        before = base.select(key, F.to_json(F.struct(*base.columns)).alias("a"))
        moved = now.select(key, F.to_json(F.struct(*base.columns)).alias("b")).join(before, key).where("a != b")
        if job is R.restore_lost_values:
            keys = changes.where(F.col("table_name") == table).select(F.col("key_value").alias(key))
        else:
            keys = changes.select(key) if key == "order_id" else changes.select("customer_id").limit(0)
        assert moved.join(keys, key, "left_anti").count() == 0
        if job is R.restore_lost_values:
            assert moved.count() == keys.distinct().count()
    assert job(spark, root, work).count() == 0


def small_store(spark):
    """Made-up stored rows in two batches, with lost values in one of them."""
    store = R.open_repair_store(spark, tempfile.mkdtemp(prefix="repair-"), None)
    now = M.L.utc_now()
    for batch, email in (("a", None), ("b", "b@mail.com")):
        i = ord(batch)
        store.commit(M.CUSTOMERS, spark.createDataFrame([(i, "A", "B", email, None, None, None, None, now)], REPORTING_CUSTOMERS), batch)
        store.commit(M.ORDERS, spark.createDataFrame([(i, i, None, None, email and "Pending", now)], REPORTING_ORDERS), batch)
    source = M.Source(spark.createDataFrame([(97, None, None, " X@mail.com", None, None, None, None)] * 2
                                            + [(97, None, None, None, "5551234567", "c" * 51, None, "2020-01-02"),
                                               (97, None, None, None, None, None, None, "2020-01-03")], LEGACY_CUSTOMERS),
                      spark.createDataFrame([(97, 1, None, "$7", "shipped")], LEGACY_ORDERS))
    return store, source


def test_only_files_with_changed_rows_are_written_anew(spark):
    store, source = small_store(spark)
    before = {r.customer_id: r[FILE] for r in store.read_files(M.CUSTOMERS).collect()}
    revision = R.restore_values(store, source)
    after = {r.customer_id: r[FILE] for r in store.read_files(M.CUSTOMERS).collect()}
    assert before[98] == after[98] and before[97] != after[97] and len(after) == 2
    restored = {(r.table_name, r.column_name): r.restored_value for r in store.read_added(R.RESTORED, revision).collect()}
    assert restored == {(M.CUSTOMERS, "email"): "x@mail.com", (M.CUSTOMERS, "phone"): "(555) 123-4567",
                        (M.ORDERS, "order_amount"): "7.00", (M.ORDERS, "order_status"): "Shipped"}
    reporting.publish_views(spark, store.sources_sql(M.CUSTOMERS), store.sources_sql(M.ORDERS)).collect()
    assert sorted(r.email for r in spark.table(reporting.CUSTOMER_SUMMARY_VIEW).collect()) == ["b@mail.com", "x@mail.com"]


def test_a_stop_leaves_no_half_repaired_table(spark, monkeypatch):
    store, source = small_store(spark)
    before = rows(store.read(M.CUSTOMERS)), rows(store.read(M.ORDERS))

    def stop(src, dst):
        raise InterruptedError
    with monkeypatch.context() as m:
        m.setattr(store.fs, "rename", stop)
        with pytest.raises(InterruptedError):
            R.restore_values(store, source)
    assert (rows(store.read(M.CUSTOMERS)), rows(store.read(M.ORDERS))) == before
    R.restore_values(store, source)
    assert rows(store.read(M.CUSTOMERS)) != before[0] and rows(store.read(M.ORDERS)) != before[1]


def test_unusable_corrections_are_set_aside(spark):
    store, _ = small_store(spark)
    at = [f"2024-01-0{d} 00:00:00" for d in range(1, 6)]
    feed = spark.createDataFrame([
        (97, 97, None, "1", "pending", at[0]), (97, 97, None, "2", "shipped", at[1]), (97, 97, None, "1", "pending", at[2]),
        (98, 98, None, "1", "pending", at[0]), (98, 5, None, "1", "pending", at[1]), (None, 98, None, "1", None, at[1]),
        (99, 98, None, "1", None, at[1])],
        "order_id long, customer_id long, order_date string, order_amount string, order_status string, ingested_at string")
    feed = feed.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    revision = R.correct_orders(store, feed)
    change, = store.read_added(R.CORRECTIONS, revision).collect()
    assert (change.order_id, str(change.order_amount), change.order_status, change.previous_status) == (97, "2.00", "Shipped", None)
    assert [(r.order_id, r.reason) for r in store.read(R.REFUSED_CORRECTIONS).collect()] == [(98, M.REASON_ORPHAN)]
    twice = feed.where("order_id = 98").withColumn("customer_id", F.lit(98).cast("long")).withColumn("ingested_at", F.current_timestamp())
    twice = twice.unionByName(twice.withColumn("order_amount", F.lit("3")))
    R.correct_orders(store, twice)
    assert M.REASON_SAME_TIME in {r.reason for r in store.read(R.REFUSED_CORRECTIONS).collect()}


def test_history_sets_unusable_contents_aside(spark):
    from cleanload.plans import history
    day = ["2024-01-01 00:00:00", "2024-01-02 00:00:00"]
    feed = spark.createDataFrame([(1, "a", day[0]), (1, "b", day[0]), (1, "a", day[1]), (2, "c" * 51, day[0]), (2, "d", day[0 + 1]),
                                  (None, "e", day[0])], "customer_id long, first_name string, ingested_at string")
    feed = feed.select("customer_id", "first_name", *[F.lit(None).cast("string").alias(c) for c in LEGACY_CUSTOMERS.names[2:]],
                       F.to_timestamp("ingested_at").alias("ingested_at"))
    got = sorted((r.customer_id or 0, r.first_name[0], r.reason or "") for r in history.feed_contents(feed).collect())
    assert got == [(0, "e", M.REASON_NULL_KEY), (1, "a", M.REASON_SAME_TIME), (1, "b", M.REASON_SAME_TIME),
                   (2, "c", M.REASON_TOO_WIDE), (2, "d", "")]
