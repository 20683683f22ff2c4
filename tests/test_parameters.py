"""Query parameters change results the way their descriptions say."""

from collections import Counter

from pyspark.sql import functions as F

from cleanload.functions import cleanse as C
from cleanload.plans import assessment
from cleanload.streaming import monitors

from conftest import tables_dir


def test_status_distribution_ignoring_case(spark):
    root = tables_dir("odd")
    raw = [r.order_status for r in spark.read.parquet(f"{root}/legacy_orders.parquet")
           .select("order_status").collect()]
    want = Counter(None if s is None else s.lower() for s in raw)
    got = {r.order_status: r.status_count
           for r in assessment.status_distribution(spark, root, ignore_case=True).collect()}
    assert got == dict(want)
    exact = {r.order_status: r.status_count for r in assessment.status_distribution(spark, root).collect()}
    assert exact == dict(Counter(raw))


def test_late_arrivals_threshold(spark):
    root = tables_dir("sf0.01")
    feed = spark.read.parquet(f"{root}/order_feed.parquet").where("order_id is not null")
    days = F.datediff(F.to_date(F.col("ingested_at")), C.parse_date("order_date"))
    for max_days in (7, 30):
        want = (feed.where(days > max_days)
                .select("order_id", C.parse_date("order_date").alias("d"), "ingested_at").distinct().count())
        got = monitors.late_order_arrivals(spark, root, max_days=max_days).count()
        assert got == want
