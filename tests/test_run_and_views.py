"""The full migration run and the live reporting views."""

import tempfile

from cleanload.plans import migration as M
from cleanload.plans import reporting as R
from cleanload.sources.schemas import LEGACY_CUSTOMERS, LEGACY_ORDERS

# Made-up clean rows: every customer and order can load.
CLEAN_CUSTOMERS = [
    (1, "ann", "lee", "ann@mail.com", "5551230001", "Oslo", "OS", "2023-01-01"),
    (2, "bob", "ray", "bob@mail.com", "5551230002", "Rome", "RM", "2023-01-02"),
]
CLEAN_ORDERS = [
    (10, 1, "2023-02-01", "10.00", "Completed"),
    (11, 2, "2023-02-02", "20.00", "Shipped"),
]


def run(spark, customers, orders):
    store = M.open_store(spark, tempfile.mkdtemp(prefix="run-"), None)
    source = M.Source(spark.createDataFrame(customers, LEGACY_CUSTOMERS),
                      spark.createDataFrame(orders, LEGACY_ORDERS))
    return store, M.run_migration_job(store, source, spark)


def test_clean_run_passes_and_publishes_live_views(spark):
    spark.catalog.dropTempView(R.CUSTOMER_SUMMARY_VIEW)
    store, out = run(spark, CLEAN_CUSTOMERS, CLEAN_ORDERS)
    assert out == {"customers_migrated": 2, "orders_migrated": 2, "customers_rejected": 0,
                   "orders_rejected": 0, "validation_status": "PASS", "views_published": True}
    assert spark.table(R.CUSTOMER_SUMMARY_VIEW).count() == 2
    summary = {r.customer_id: r for r in spark.table(R.CUSTOMER_SUMMARY_VIEW).collect()}
    assert str(summary[1].total_order_amount) == "10.00" and summary[1].customer_name == "Ann Lee"
    # A later load shows through the published views without publishing again.
    more = M.Source(spark.createDataFrame([(3, "cy", "dow", None, None, None, None, None)],
                                          LEGACY_CUSTOMERS),
                    spark.createDataFrame([(12, 3, None, "5", "Pending")], LEGACY_ORDERS))
    M.run_loads(store, more)
    assert spark.table(R.CUSTOMER_SUMMARY_VIEW).count() == 3
    assert spark.table(R.ORDER_SUMMARY_VIEW).count() == 3


def test_unexplained_gap_fails_and_publishes_nothing(spark):
    spark.catalog.dropTempView(R.CUSTOMER_SUMMARY_VIEW)
    # A too-wide city is quarantined, which the verdict does not accept.
    customers = CLEAN_CUSTOMERS + [(4, "dee", "fox", None, None, "c" * 60, None, None)]
    _, out = run(spark, customers, CLEAN_ORDERS)
    assert out["validation_status"] == "FAIL" and out["views_published"] is False
    assert out["customers_migrated"] == 2 and out["customers_rejected"] == 1
    assert not spark.catalog.tableExists(R.CUSTOMER_SUMMARY_VIEW)


def test_orphan_order_is_an_expected_rejection(spark):
    orders = CLEAN_ORDERS + [(13, 99, "2023-02-03", "1.00", "Completed"),
                             (14, None, "2023-02-03", "1.00", "Completed")]
    _, out = run(spark, CLEAN_CUSTOMERS, orders)
    assert out["validation_status"] == "PASS" and out["orders_rejected"] == 2
