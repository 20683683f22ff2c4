"""Declared schemas and column rules of the source and reporting tables.

Schemas are fixed and declared, never inferred: raw extracts are read as text
so that no value is lost or coerced before the cleansing rules see it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LEGACY_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_date", T.StringType()),
])

LEGACY_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_amount", T.StringType()),
    T.StructField("order_status", T.StringType()),
])

REPORTING_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("load_date", T.TimestampNTZType()),
])

REPORTING_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_amount", T.DecimalType(10, 2)),
    T.StructField("order_status", T.StringType()),
    T.StructField("load_date", T.TimestampNTZType()),
])

_FEED_COLUMNS = [
    T.StructField("batch_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
]

CUSTOMER_FEED = T.StructType(list(LEGACY_CUSTOMERS.fields) + _FEED_COLUMNS)
ORDER_FEED = T.StructType(list(LEGACY_ORDERS.fields) + _FEED_COLUMNS)

DUPLICATE_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("customer_id_a", T.LongType()),
    T.StructField("customer_id_b", T.LongType()),
    T.StructField("same_person", T.BooleanType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampNTZType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("source_count", T.LongType()),
    T.StructField("migrated_count", T.LongType()),
    T.StructField("rejected_count", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "legacy_customers": LEGACY_CUSTOMERS,
    "legacy_orders": LEGACY_ORDERS,
    "reporting_customers": REPORTING_CUSTOMERS,
    "reporting_orders": REPORTING_ORDERS,
    "customer_feed": CUSTOMER_FEED,
    "order_feed": ORDER_FEED,
    "duplicate_reviews": DUPLICATE_REVIEWS,
    "load_runs": LOAD_RUNS,
}

CUSTOMER_COLUMNS = [f.name for f in LEGACY_CUSTOMERS.fields]
ORDER_COLUMNS = [f.name for f in LEGACY_ORDERS.fields]


@dataclass(frozen=True)
class TableRules:
    """Declared rules of a typed target table: its key, required columns,
    text widths and foreign keys (column -> (parent table, parent column))."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMER_RULES = TableRules(
    name="reporting_customers",
    schema=REPORTING_CUSTOMERS,
    key="customer_id",
    required=("customer_id", "first_name", "last_name", "load_date"),
    widths={"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "city": 50, "state": 2},
)

ORDER_RULES = TableRules(
    name="reporting_orders",
    schema=REPORTING_ORDERS,
    key="order_id",
    required=("order_id", "customer_id", "load_date"),
    widths={"order_status": 20},
    foreign_keys={"customer_id": ("reporting_customers", "customer_id")},
)
