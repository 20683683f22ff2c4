"""Feed files accounted for from what is stored, with rows made up for the test."""

import datetime as dt

from cleanload.sources.schemas import CUSTOMER_FEED, ORDER_FEED
from cleanload.streaming import checks

DAY = dt.datetime(2024, 1, 1)


def feed(spark, schema, rows):
    """Rows ``(key, second column, file, day)``, other columns NULL."""
    made = [{schema.names[0]: k, schema.names[1]: v, "batch_file": f, "ingested_at": DAY + dt.timedelta(d)} for k, v, f, d in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in made], schema)


def test_every_row_counts_once_and_lost_keys_fail_their_files(spark):
    customers = feed(spark, CUSTOMER_FEED, [
        (1, "A", "a", 0), (1, "A", "b", 1), (1, "changed", "b", 1),  # loaded, redelivered, corrected
        (2, "B", "a", 0), (2, "C", "a", 0),                          # two contents at once
        (3, "x" * 51, "a", 0), (None, "N", "a", 0), (None, "N", "a", 0),
        (4, "D", "b", 1), (4, "D", "c", 2)])                         # deleted from the target
    orders = feed(spark, ORDER_FEED, [
        (10, 1, "a", 0), (10, 4, "b", 1), (11, 4, "a", 0), (12, None, "a", 0), (13, 1, "b", 1), (14, 4, "b", 0), (14, 1, "c", 2),
        (15, 1, "c", 2), (15, 2, "c", 2), (None, 1, "c", 2)])
    stored = spark.createDataFrame([(1,)], "customer_id long"), spark.createDataFrame([(10,)], "order_id long")
    keys = checks.check_feeds(customers, orders, *stored)
    assert {tuple(r) for r in checks.file_verdicts(keys).collect()} == {
        ("customer_feed", "a", 6, 2, 1, 3, 0, 0, "PASS"), ("customer_feed", "b", 3, 0, 2, 0, 0, 1, "FAIL"),
        ("customer_feed", "c", 1, 0, 0, 0, 0, 1, "FAIL"),
        ("order_feed", "a", 3, 0, 1, 0, 2, 0, "PASS"), ("order_feed", "b", 3, 0, 1, 0, 1, 1, "FAIL"),
        ("order_feed", "c", 4, 1, 0, 2, 1, 0, "PASS")}
    lost = keys.where("state = 'missing'").select("table_name", "batch_file", "key_value", "n_rows").collect()
    assert {tuple(r) for r in lost} == {("customer_feed", "b", 4, 1), ("customer_feed", "c", 4, 1), ("order_feed", "b", 13, 1)}
    assert checks.file_verdicts(checks.check_feeds(customers.limit(0), orders.limit(0), *stored)).count() == 0
