"""Properties of the loads on small built tables and on the smallest scale."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cleanload.operators.load import LoadInterrupted
from cleanload.plans import migration as M
from cleanload.sources.schemas import LEGACY_CUSTOMERS, LEGACY_ORDERS

from conftest import tables_dir

T0 = dt.datetime(2024, 1, 5, 12, 0, 0)

# Made-up customers for the tests, with padded, cased, missing and odd values.
CUSTOMERS = [
    (1, "john", " SMITH ", " John@Mail.COM ", "555-123-4567", "new york", "ny", "2023-01-15"),
    (2, " Jane", "doe", "jane@mail.com", "(555) 234-5678", "", "Texas", "01/20/2023"),
    (3, "ann", "", None, "+1 5553456789", None, None, "15-feb-2023"),
    (4, None, "brown", "bad.mail.com", "5554567890", "Chicago", "x", "2023-02-30"),
]
ORDERS = [
    (101, 1, "2023-06-01", "$1,200.50", "completed"),
    (102, 2, "06/02/2023", "85", " PENDING "),
    (103, 99, "2023-06-03", "10.00", "Shipped"),
    (104, None, "2023-06-04", "10.00", "Shipped"),
    (105, 3, "n/a", "N/A", "canceled"),
]


def make_store(spark, customers=CUSTOMERS, orders=ORDERS):
    store = M.open_store(spark, tempfile.mkdtemp(prefix="store-"), None)
    source = M.Source(spark.createDataFrame(customers, LEGACY_CUSTOMERS),
                      spark.createDataFrame(orders, LEGACY_ORDERS))
    return store, source


def target_rows(store, table):
    return sorted(tuple(r) for r in store.read(table).drop("load_date").collect())


def test_customer_load_then_rerun_appends_nothing(spark):
    store, source = make_store(spark)
    first = M.load_customers(store, source, load_time=T0)
    assert (first.status, first.migrated_count, first.rejected_count) == (0, 4, 0)
    rows = {r.customer_id: r for r in store.read(M.CUSTOMERS).collect()}
    assert rows[1].first_name == "John" and rows[1].last_name == "Smith"
    assert rows[1].email == "john@mail.com" and rows[1].city == "New york"
    assert rows[2].state == "TE" and rows[2].city is None and rows[2].phone == "(555) 234-5678"
    assert rows[3].last_name == "Unknown" and rows[3].phone is None
    assert rows[4].first_name == "Unknown" and rows[4].created_date is None
    assert rows[1].load_date == T0
    again = M.load_customers(store, source)
    assert (again.status, again.migrated_count, again.target_count) == (0, 0, 4)
    assert again.rejected_count == 4


def test_changed_source_row_never_updates_target(spark):
    store, source = make_store(spark)
    M.load_customers(store, source, load_time=T0)
    before = target_rows(store, M.CUSTOMERS)
    changed = list(CUSTOMERS)
    changed[0] = (1, "johnny", "smith", "other@mail.com", None, None, None, None)
    _, source2 = make_store(spark, customers=changed)
    M.load_customers(store, source2)
    assert target_rows(store, M.CUSTOMERS) == before


def test_duplicate_new_key_fails_and_writes_nothing(spark):
    store, source = make_store(spark, customers=CUSTOMERS + [CUSTOMERS[0]])
    result = M.load_customers(store, source)
    assert result.status == 1 and "duplicate key" in result.error
    assert result.migrated_count == 0 and store.read(M.CUSTOMERS).count() == 0


def test_too_wide_value_fails_the_script_load(spark):
    wide = CUSTOMERS + [(5, "x" * 51, "y", None, None, None, None, None)]
    store, source = make_store(spark, customers=wide)
    result = M.load_customers(store, source)
    assert result.status == 1 and "too wide" in result.error
    assert store.read(M.CUSTOMERS).count() == 0


def test_strict_load_fails_on_null_name_and_keeps_blank(spark):
    store, source = make_store(spark)
    result = M.load_customers(store, source, strict_names=True)
    assert result.status == 1 and "required" in result.error
    assert store.read(M.CUSTOMERS).count() == 0
    assert result.migrated_count == 0 and result.rejected_count == 4
    ok = [c for c in CUSTOMERS if c[1] is not None and c[2] is not None]
    store2, source2 = make_store(spark, customers=ok)
    result2 = M.load_customers(store2, source2, strict_names=True)
    assert result2.status == 0
    names = {r.customer_id: r.last_name for r in store2.read(M.CUSTOMERS).collect()}
    assert names[3] == ""


def test_order_load_skips_orphans_and_counts_cumulatively(spark):
    store, source = make_store(spark)
    M.load_customers(store, source)
    result = M.load_orders(store, source)
    assert result.status == 0
    assert (result.source_count, result.target_count, result.migrated_count,
            result.rejected_count) == (5, 3, 3, 2)
    rows = {r.order_id: r for r in store.read(M.ORDERS).collect()}
    assert str(rows[101].order_amount) == "1200.50" and rows[101].order_status == "Completed"
    assert rows[102].order_date == dt.date(2023, 6, 2) and rows[102].order_status == "Pending"
    assert rows[105].order_date is None and rows[105].order_amount is None
    assert rows[105].order_status is None
    rerun = M.load_orders(store, source)
    assert rerun.migrated_count == 3 and store.read(M.ORDERS).count() == 3


def test_duplicate_new_order_fails_the_order_load(spark):
    orders = ORDERS + [(101, 1, "2023-06-01", "9.99", "Completed")]
    store, source = make_store(spark, orders=orders)
    M.load_customers(store, source)
    result = M.load_orders(store, source)
    assert result.status == 1 and store.read(M.ORDERS).count() == 0


def test_quarantine_loads_set_aside_and_load_the_rest(spark):
    customers = CUSTOMERS + [CUSTOMERS[1], (4, "other", "person", None, None, None, None, None),
                             (6, "w" * 60, "x", None, None, None, None, None)]
    orders = ORDERS + [ORDERS[0], (102, 2, "06/02/2023", "86", "Shipped")]
    store, source = make_store(spark, customers, orders)
    c = M.load_customers_quarantine(store, source, load_time=T0)
    assert (c.source_count, c.migrated_count, c.extra["quarantined_count"]) == (7, 3, 3)
    assert sorted(r.customer_id for r in store.read(M.CUSTOMERS).collect()) == [1, 2, 3]
    o = M.load_orders_quarantine(store, source, load_time=T0)
    assert o.extra["orphan_count"] == 2 and o.extra["duplicate_key_count"] == 2
    assert sorted(r.order_id for r in store.read(M.ORDERS).collect()) == [101, 105]
    q_before = store.read(M.CUSTOMER_QUARANTINE).count()
    c2 = M.load_customers_quarantine(store, source)
    assert c2.migrated_count == 0 and store.read(M.CUSTOMER_QUARANTINE).count() == q_before


def test_outcomes_account_for_every_row(spark):
    root = tables_dir("sf0.01")
    outcomes = M.source_row_outcomes(spark, root).collect()
    totals = {}
    for r in outcomes:
        totals[r.table_name] = totals.get(r.table_name, 0) + r.row_count
    src = M.Source.at(spark, root)
    assert totals == {"legacy_customers": src.customers.count(), "legacy_orders": src.orders.count()}
    store = M.open_store(spark, tempfile.mkdtemp(prefix="store-"), root)
    c = M.load_customers_quarantine(store, src)
    appended = {r.table_name: r.row_count for r in outcomes if r.outcome == "appended"}
    assert appended["legacy_customers"] == c.migrated_count
    rejected = M.rejected_customer_rows(spark, root).count()
    assert rejected == c.rejected_count


def final_state(store):
    return (target_rows(store, M.CUSTOMERS), target_rows(store, M.ORDERS),
            sorted(tuple(r) for r in store.read(M.CUSTOMER_QUARANTINE).drop("run_id").collect()),
            sorted(tuple(r) for r in store.read(M.ORDER_QUARANTINE).drop("run_id").collect()))


@pytest.fixture(scope="module")
def uninterrupted(spark):
    root = tables_dir("sf0.001")
    store = M.open_store(spark, tempfile.mkdtemp(prefix="store-"), root)
    M.run_loads(store, M.Source.at(spark, root), load_time=T0)
    return final_state(store)


@pytest.mark.parametrize("stop_at", M.STOP_POINTS)
def test_resume_after_stop_gives_uninterrupted_result(spark, uninterrupted, stop_at):
    root = tables_dir("sf0.001")
    store = M.open_store(spark, tempfile.mkdtemp(prefix="store-"), root)
    source = M.Source.at(spark, root)
    with pytest.raises(LoadInterrupted):
        M.run_loads(store, source, stop_at=stop_at, load_time=T0)
    M.run_loads(store, source, load_time=T0)
    assert final_state(store) == uninterrupted
    keys = store.read(M.ORDERS).groupBy("order_id").count().where(F.col("count") > 1).count()
    assert keys == 0


def test_audit_rows_written_per_run(spark):
    root = tables_dir("sf0.001")
    store = M.open_store(spark, tempfile.mkdtemp(prefix="store-"), root)
    c, o = M.run_loads(store, M.Source.at(spark, root))
    audit = {r.table_name: r for r in store.read(M.AUDIT).collect()}
    assert audit["reporting_customers"].migrated_count == c.migrated_count
    assert audit["reporting_orders"].source_count == o.source_count
    assert audit["reporting_customers"].finished_at <= audit["reporting_orders"].started_at
    assert all(r.status == 0 for r in audit.values())


def test_failed_run_still_writes_its_audit_row(spark):
    store, source = make_store(spark)

    def broken():
        raise RuntimeError("made-up failure for the test")
    with pytest.raises(RuntimeError):
        M.audited(store, M.CUSTOMERS, broken)
    M.audited(store, M.CUSTOMERS, lambda: M.load_customers_quarantine(store, source))
    rows = sorted(store.read(M.AUDIT).collect(), key=lambda r: r.started_at)
    assert [r.status for r in rows] == [1, 0]
    assert rows[0].run_id != rows[1].run_id


def test_quarantine_review_lists_every_set_aside_row(spark):
    root = tables_dir("sf0.001")
    review = M.quarantine_review(spark, root).collect()
    store = M.open_store(spark, tempfile.mkdtemp(prefix="store-"), root)
    c, o = M.run_loads(store, M.Source.at(spark, root))
    per_table = {}
    for r in review:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + 1
    assert per_table.get("reporting_customers", 0) == c.extra["quarantined_count"]
    assert per_table.get("reporting_orders", 0) == o.extra["quarantined_count"]
    assert {r.reason for r in review} <= {"orphan", "duplicate key", "too wide"}
    assert all(not r.key_in_target for r in review)
