"""Reporting over the typed tables: customer and order summaries and views.

Aggregations run on orders *before* joining customers (valid because the
customer key is unique), so the join sees one row per customer instead of one
per order, and a hot customer collapses in map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as P
from ..operators.skew import hot_keys, salted_join
from ..sources.schemas import SCHEMAS
from ..sources.tables import table_path
from .assessment import DUPLICATE_COLUMNS
from .retail import (cleansed_orders, legacy_customers, legacy_orders, reporting_customers,
                     reporting_orders)

AMOUNT_TOTAL = "decimal(20,2)"
AMOUNT_AVERAGE = "decimal(16,6)"


def full_name(first="first_name", last="last_name"):
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def order_totals(orders: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer: order rows, sum and mean of the non-NULL amounts."""
    return orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_amount").alias("total_order_amount"),
        F.avg("order_amount").alias("average_order_amount"))


def zero_filled(*names: str) -> list:
    """Columns of ``order_totals`` (all by default), 0 for a customer without orders."""
    types = {"total_orders": "bigint", "total_order_amount": AMOUNT_TOTAL, "average_order_amount": AMOUNT_AVERAGE}
    return [F.coalesce(F.col(n).cast(types[n]), F.lit(0)).cast(types[n]).alias(n) for n in names or types]


def summarize_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer, customers without orders included with zeros."""
    totals = order_totals(orders.select("customer_id", "order_amount"))
    return (customers.join(totals, "customer_id", "left")
            .select("customer_id", full_name().alias("customer_name"), "email", "phone", "city",
                    "state", *zero_filled()))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per reporting customer: order count, total, average."""
    return summarize_customers(reporting_customers(spark, root), reporting_orders(spark, root))


def summarize_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's full name; orders without a customer
    are left out (inner join)."""
    names = customers.select("customer_id", full_name().alias("customer_name"))
    return (salted_join(orders, names, "customer_id", "inner", hot_keys(orders, "customer_id"))
            .select("order_id", "customer_id", "customer_name", "order_date", "order_amount",
                    "order_status"))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each reporting order with its customer's full name."""
    return summarize_orders(reporting_orders(spark, root), reporting_customers(spark, root))


def legacy_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per legacy customer from the cleansed raw tables, writing nothing.

    Identical repeated order rows count once; orphan orders are dropped by a
    semi join to the customer keys; customers without orders get zeros.
    """
    customers = legacy_customers(spark, root).select("customer_id").distinct()
    orders = cleansed_orders(legacy_orders(spark, root).distinct())
    # Totals per customer first; the left join from the customer keys then
    # drops the totals of orphan keys, so no order row meets a join.
    totals = order_totals(orders.select("customer_id", "order_amount"))
    return (customers.join(totals, "customer_id", "left")
            .select("customer_id", *zero_filled()))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Reporting customers that have no reporting orders at all."""
    ordering = reporting_orders(spark, root).select("customer_id").distinct()
    return (reporting_customers(spark, root)
            .join(ordering, "customer_id", "left_anti")
            .select("customer_id", full_name().alias("customer_name"), "created_date"))


def duplicate_groups_with_spend(spark: SparkSession, root: str) -> DataFrame:
    """Likely duplicate people under several keys, with loads and spend.

    Distinct (group, key) pairs are formed first, so a group's rows are
    spread by key before any per-group work; orders are totalled per key
    before they meet the groups.
    """
    norm = [P.normalize_text(c).alias(f"{c}_normalized") for c in DUPLICATE_COLUMNS]
    gcols = [f"{c}_normalized" for c in DUPLICATE_COLUMNS]
    pairs = legacy_customers(spark, root).select(*norm, "customer_id").distinct()
    loaded = (reporting_customers(spark, root).select("customer_id").distinct()
              .withColumn("_loaded", F.lit(1)))
    totals = (reporting_orders(spark, root).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_amount").alias("_amount")))
    enriched = pairs.join(loaded, "customer_id", "left").join(totals, "customer_id", "left")
    return (enriched.groupBy(*gcols)
            .agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
                 F.count(F.lit(1)).alias("_ids"),
                 F.count("_loaded").alias("loaded_customers"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
                 F.coalesce(F.sum("_amount"), F.lit(0)).cast(AMOUNT_TOTAL).alias("total_order_amount"))
            .where(F.col("_ids") >= 2)
            .drop("_ids"))


def monthly_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders, spend and distinct customers per month and status."""
    return (reporting_orders(spark, root)
            .groupBy(F.trunc("order_date", "month").alias("order_month"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_amount"), F.lit(0)).cast(AMOUNT_TOTAL).alias("total_amount"),
                 F.count_distinct("customer_id").alias("customers")))


def state_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and spend per customer state (NULL state included)."""
    totals = (reporting_orders(spark, root).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("order_amount").alias("_amount")))
    return (reporting_customers(spark, root).select("customer_id", "state")
            .join(totals, "customer_id", "left")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
                 F.coalesce(F.sum("_amount"), F.lit(0)).cast(AMOUNT_TOTAL).alias("total_amount")))


CUSTOMER_SUMMARY_VIEW = "vw_customer_summary"
ORDER_SUMMARY_VIEW = "vw_order_summary"

# View bodies over two relations named {customers} and {orders}; kept as SQL
# text so a view is re-resolved (and its files re-listed) on every read.
CUSTOMER_SUMMARY_BODY = """
SELECT c.customer_id,
       concat(c.first_name, ' ', c.last_name) AS customer_name,
       c.email, c.phone, c.city, c.state,
       CAST(coalesce(o.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(o.total_order_amount, 0) AS DECIMAL(20,2)) AS total_order_amount,
       CAST(coalesce(CAST(o.average_order_amount AS DECIMAL(16,6)), 0) AS DECIMAL(16,6))
         AS average_order_amount
FROM ({customers}) c
LEFT JOIN (SELECT customer_id, count(1) AS total_orders,
                  sum(order_amount) AS total_order_amount,
                  avg(order_amount) AS average_order_amount
           FROM ({orders}) GROUP BY customer_id) o
  ON o.customer_id = c.customer_id
"""

ORDER_SUMMARY_BODY = """
SELECT o.order_id, o.customer_id,
       concat(c.first_name, ' ', c.last_name) AS customer_name,
       o.order_date, o.order_amount, o.order_status
FROM ({orders}) o
JOIN ({customers}) c ON c.customer_id = o.customer_id
"""


def publish_views(spark: SparkSession, customers_sql: str, orders_sql: str) -> DataFrame:
    """Publish the two summaries as named temporary views, replacing earlier
    ones, and return the row count each view gives right after publishing.

    The views are SQL definitions over the tables' sources, not copies, so
    rows appended to the tables later show through on the next read.
    """
    for view, body in ((CUSTOMER_SUMMARY_VIEW, CUSTOMER_SUMMARY_BODY),
                       (ORDER_SUMMARY_VIEW, ORDER_SUMMARY_BODY)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS "
                  + body.format(customers=customers_sql, orders=orders_sql))
    counts = [P.row_count(spark.table(v), "row_count").select(F.lit(v).alias("view_name"), "row_count")
              for v in (CUSTOMER_SUMMARY_VIEW, ORDER_SUMMARY_VIEW)]
    return counts[0].unionByName(counts[1])


def publish_shared_views(spark: SparkSession, customers_sql: str, orders_sql: str, database: str) -> None:
    """Publish the two summaries in ``database`` of the session's catalog, replacing
    earlier ones, for every session that uses the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for view, body in ((CUSTOMER_SUMMARY_VIEW, CUSTOMER_SUMMARY_BODY),
                       (ORDER_SUMMARY_VIEW, ORDER_SUMMARY_BODY)):
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{view} AS "
                  + body.format(customers=customers_sql, orders=orders_sql))


def publish_reporting_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the customer and order summary views over the reporting tables."""
    def src(name):
        cols = ", ".join(f"`{f.name}`" for f in SCHEMAS[name].fields)
        return f"SELECT {cols} FROM parquet.`{table_path(root, name)}`"
    return publish_views(spark, src("reporting_customers"), src("reporting_orders"))


def layout_reporting_orders(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Rewrite the reporting orders partitioned by status and bucketed by
    customer; report rows and customers per status read back from the copy."""
    from ..sources.layout import bucket_count, write_layout
    from ..sources.tables import new_work_dir
    source = table_path(root, "reporting_orders")
    n = buckets or bucket_count(spark, [source])
    table = write_layout(reporting_orders(spark, root), f"{new_work_dir(spark, 'layout')}/orders",
                         "order_status", "customer_id", n)
    return (spark.table(table).groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("customer_id").alias("customers")))
