"""Post-load reconciliation of the legacy extracts with the reporting tables.

Every check reads the stored reporting tables as they are, so it also
verifies loads it did not run.  None of them writes anything.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..operators import constraints as K
from ..operators import profile as P
from ..operators import reconcile as R
from ..operators.skew import hot_keys, salted_join
from ..sources.schemas import CUSTOMER_COLUMNS, CUSTOMER_RULES, ORDER_COLUMNS, ORDER_RULES
from .retail import legacy_customers, legacy_orders, reporting_customers, reporting_orders


class Tables:
    """The four tables a reconciliation reads; by default from one root."""

    def __init__(self, spark: SparkSession, root: str | None = None, *, legacy_customers_df=None,
                 legacy_orders_df=None, reporting_customers_df=None, reporting_orders_df=None):
        self.legacy_customers = (legacy_customers_df if legacy_customers_df is not None
                                 else legacy_customers(spark, root))
        self.legacy_orders = (legacy_orders_df if legacy_orders_df is not None
                              else legacy_orders(spark, root))
        self.reporting_customers = (reporting_customers_df if reporting_customers_df is not None
                                    else reporting_customers(spark, root))
        self.reporting_orders = (reporting_orders_df if reporting_orders_df is not None
                                 else reporting_orders(spark, root))

    @cached_property
    def hot_customers(self) -> list:
        """Customers with a large share of the legacy orders, found once."""
        return hot_keys(self.legacy_orders, "customer_id")


# ---------------------------------------------------------------- key checks

def find_missing_customers(t: Tables) -> DataFrame:
    return R.missing_rows(t.legacy_customers, t.reporting_customers, "customer_id",
                          ["customer_id", "first_name", "last_name"])


def missing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Raw customers with a key absent from the reporting customers."""
    return find_missing_customers(Tables(spark, root))


def find_missing_orders(t: Tables) -> DataFrame:
    gaps = R.missing_rows(t.legacy_orders, t.reporting_orders, "order_id",
                          ["order_id", "customer_id"])
    return P.semi_join(gaps, t.reporting_customers, "customer_id", t.hot_customers)


def missing_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders missing from the target although their customer is there."""
    return find_missing_orders(Tables(spark, root))


def find_target_orphans(t: Tables) -> DataFrame:
    return P.anti_join_keep_nulls(t.legacy_orders.select("order_id", "customer_id"),
                                  t.reporting_customers, "customer_id", t.hot_customers)


def target_orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders whose customer is NULL or not a reporting customer."""
    return find_target_orphans(Tables(spark, root))


# --------------------------------------------------------------- lost values

def lost_order_dates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.lost_values(t.legacy_orders, t.reporting_orders, "order_id", "order_date",
                         "source_order_date", "target_order_date")


def lost_created_dates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.lost_values(t.legacy_customers, t.reporting_customers, "customer_id", "created_date",
                         "source_created_date", "target_created_date")


def lost_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.lost_values(t.legacy_orders, t.reporting_orders, "order_id", "order_amount",
                         "source_order_amount", "target_order_amount")


def lost_emails(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.lost_values(t.legacy_customers, t.reporting_customers, "customer_id", "email",
                         "source_email", "target_email")


def lost_phones(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.lost_values(t.legacy_customers, t.reporting_customers, "customer_id", "phone",
                         "source_phone", "target_phone")


# -------------------------------------------------------------------- counts

def _counts(t: Tables) -> DataFrame:
    return (P.row_count(t.legacy_customers, "source_customers")
            .crossJoin(P.row_count(t.reporting_customers, "target_customers"))
            .crossJoin(P.row_count(t.legacy_orders, "source_orders"))
            .crossJoin(P.row_count(t.reporting_orders, "target_orders")))


def validation_summary(t: Tables, expected_customer_gap: int = 0,
                       expected_order_gap: int = 1) -> DataFrame:
    c = _counts(t)
    rejected_c = F.col("source_customers") - F.col("target_customers")
    rejected_o = F.col("source_orders") - F.col("target_orders")
    return c.select(
        "source_customers", "target_customers", "source_orders", "target_orders",
        rejected_c.alias("rejected_customers"), rejected_o.alias("rejected_orders"),
        F.when((rejected_c == expected_customer_gap) & (rejected_o == expected_order_gap),
               F.lit("PASS")).otherwise(F.lit("FAIL")).alias("validation_status"))


def validate_migration(spark: SparkSession, root: str, expected_customer_gap: int = 0,
                       expected_order_gap: int = 1) -> DataFrame:
    """Row-count reconciliation with a PASS rule on the expected gaps."""
    return validation_summary(Tables(spark, root), expected_customer_gap, expected_order_gap)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source count, target count and their difference, per table."""
    t = Tables(spark, root)

    def one(name, src, tgt):
        return (P.row_count(src, "source_count").crossJoin(P.row_count(tgt, "target_count"))
                .select(F.lit(name).alias("table_name"), "source_count", "target_count",
                        (F.col("source_count") - F.col("target_count")).alias("difference")))
    return one("customers", t.legacy_customers, t.reporting_customers).unionByName(
        one("orders", t.legacy_orders, t.reporting_orders))


def checked_rows(source: DataFrame, target: DataFrame, key: str, cols, losable=()) -> DataFrame:
    """Every distinct source row with its ``copies`` and what the target says of it:
    ``missing`` (its key is not there), ``conflict`` (its key has other rows as well)
    and ``lost``, a struct of the ``losable`` columns that are NULL there."""
    stored = target.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.struct(F.lit(True).alias("_there"), *[F.bool_or(F.col(c).isNull()).alias(c) for c in losable]).alias("lost"))
    rows = K.versions_per_key(source.join(stored.hint("merge"), key, "left"), [*cols, "lost"], key)
    return rows.withColumns({"missing": F.col(key).isNotNull() & F.col("lost").isNull(),
                             "conflict": F.coalesce(F.col("versions") > 1, F.lit(False))})


def checked_customers(t: Tables) -> DataFrame:
    return checked_rows(t.legacy_customers, t.reporting_customers, "customer_id", CUSTOMER_COLUMNS,
                        ["created_date", "email", "phone"])


def checked_orders(t: Tables) -> DataFrame:
    """As ``checked_rows``, with ``orphan``: the target lacks the order's customer."""
    rows = checked_rows(t.legacy_orders, t.reporting_orders, "order_id", ORDER_COLUMNS, ["order_date", "order_amount"])
    parents = t.reporting_customers.select("customer_id").distinct().withColumn("_parent", F.lit(True))
    return (salted_join(rows, parents, "customer_id", "left", t.hot_customers)
            .withColumn("orphan", F.col("_parent").isNull()))


def verdict(t: Tables) -> DataFrame:
    """The documented PASS rule: no source row missing without an expected
    rejection (NULL key, conflicting duplicate key, or orphan order)."""
    def rows(condition, name):
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0)).alias(name)
    unexplained = F.col("missing") & ~F.col("conflict")
    return (checked_customers(t).agg(rows(unexplained, "missing_customers"))
            .crossJoin(checked_orders(t).agg(rows(unexplained & ~F.col("orphan"), "missing_orders"),
                                             rows(F.col("orphan"), "orphan_orders")))
            .select("missing_customers", "missing_orders", "orphan_orders",
                    F.when((F.col("missing_customers") == 0) & (F.col("missing_orders") == 0),
                           F.lit("PASS")).otherwise(F.lit("FAIL")).alias("validation_status")))


def validation_verdict(spark: SparkSession, root: str) -> DataFrame:
    return verdict(Tables(spark, root))


def cumulative_counts(src: DataFrame, tgt: DataFrame, key: str, name: str) -> DataFrame:
    """Source rows whose non-NULL key is in the target count as migrated.

    One left join of the source to the target's distinct keys (the distinct
    aggregate already partitions the keys for the join) and one aggregate.
    """
    hits = tgt.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    per_source = src.select(key).join(hits, key, "left").agg(
        F.count(F.lit(1)).alias("source_count"),
        F.count_if(F.col("_hit").isNotNull()).alias("migrated_count"))
    return (per_source.crossJoin(P.row_count(tgt, "target_count"))
            .select(F.lit(name).alias("table_name"), "source_count", "target_count",
                    "migrated_count",
                    (F.col("source_count") - F.col("migrated_count")).alias("rejected_count")))


def cumulative_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative migrated and rejected counts per table."""
    t = Tables(spark, root)
    return cumulative_counts(t.legacy_customers, t.reporting_customers, "customer_id",
                             "customers").unionByName(
        cumulative_counts(t.legacy_orders, t.reporting_orders, "order_id", "orders"))


# ------------------------------------------------------------ target checks

def integrity_audit(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every violation of the declared target rules, one row each."""
    def per_table(df, rules, widths):
        key = rules.key
        dup = (K.duplicate_keys(df, key)
               .select(F.col(key).alias("key_value"), F.lit(key).alias("column_name"),
                       F.lit("duplicate key").alias("rule")))
        cols = K.column_violations(df, key, rules.required, widths).select(
            F.col(key).alias("key_value"), "column_name", "rule")
        return dup.unionByName(cols).select(F.lit(rules.name).alias("table_name"), "*")
    parent = (K.foreign_key_violations(orders.select("order_id", "customer_id"), customers,
                                       "customer_id", hot=hot_keys(orders, "customer_id"))
              .select(F.lit(ORDER_RULES.name).alias("table_name"),
                      F.col("order_id").alias("key_value"), F.lit("customer_id").alias("column_name"),
                      F.lit("missing parent").alias("rule")))
    return (per_table(customers, CUSTOMER_RULES, CUSTOMER_RULES.widths)
            .unionByName(per_table(orders, ORDER_RULES, ORDER_RULES.widths))
            .unionByName(parent))


def target_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Re-check the stored reporting tables against their declared rules."""
    t = Tables(spark, root)
    return integrity_audit(t.reporting_customers, t.reporting_orders)


def customer_value_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Stored customer values that differ from the re-cleansed source."""
    t = Tables(spark, root)
    src = R.unique_rows(t.legacy_customers, "customer_id")
    m = C.cleanse_customer_columns()
    expected = src.select("customer_id",
                          *[F.col(c).alias(f"src_{c}") for c in CUSTOMER_COLUMNS[1:]],
                          *[m[c].alias(f"exp_{c}") for c in CUSTOMER_COLUMNS[1:]])
    stored = t.reporting_customers.select(
        "customer_id", *[F.col(c).alias(f"tgt_{c}") for c in CUSTOMER_COLUMNS[1:]])

    def text(c, prefix):
        col = F.col(f"{prefix}_{c}")
        return C.date_text(col) if c == "created_date" else col
    columns = {c: (F.col(f"src_{c}"), text(c, "exp"), text(c, "tgt")) for c in CUSTOMER_COLUMNS[1:]}
    return R.value_mismatches(expected, stored, "customer_id", columns)


def order_value_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Stored order values that differ from the re-cleansed source."""
    t = Tables(spark, root)
    src = R.unique_rows(t.legacy_orders, "order_id")
    m = C.cleanse_order_columns()
    cols = ORDER_COLUMNS[1:]
    expected = src.select("order_id", *[F.col(c).alias(f"src_{c}") for c in cols],
                          *[m[c].alias(f"exp_{c}") for c in cols])
    stored = t.reporting_orders.select("order_id", *[F.col(c).alias(f"tgt_{c}") for c in cols])

    def text(c, prefix):
        col = F.col(f"{prefix}_{c}")
        if c == "order_date":
            return C.date_text(col)
        if c in ("order_amount", "customer_id"):
            return col.cast("string")
        return col
    columns = {c: (F.col(f"src_{c}").cast("string"), text(c, "exp"), text(c, "tgt")) for c in cols}
    return R.value_mismatches(expected, stored, "order_id", columns)


def findings(t: Tables) -> DataFrame:
    """Every missing, orphan and lost-value finding as one list, from one pass over
    each source table."""
    def listed(rows, table, key, checks):
        found = F.array_compact(F.array(*[
            F.when(condition, F.struct(F.lit(name).alias("check_name"), value.cast("string").alias("source_value"),
                                       explained.cast("boolean").alias("explained")))
            for name, condition, value, explained in checks]))
        return (K.expand_copies(rows, "copies").select(F.col(key).alias("key_value"), F.explode(found).alias("f"))
                .select("f.check_name", F.lit(table).alias("table_name"), "key_value", "f.source_value", "f.explained"))

    def lost(name, column):
        return name, F.coalesce(F.col(f"lost.{column}"), F.lit(False)) & F.col(column).isNotNull(), F.col(column), F.lit(None)
    return listed(checked_customers(t), "legacy_customers", "customer_id", [
        ("missing_customers", F.col("missing"), F.lit(None), F.col("conflict")),
        lost("lost_created_dates", "created_date"), lost("lost_emails", "email"), lost("lost_phones", "phone"),
    ]).unionByName(listed(checked_orders(t), "legacy_orders", "order_id", [
        ("missing_orders", F.col("missing") & ~F.col("orphan"), F.col("customer_id"), F.col("conflict")),
        ("target_orphan_orders", F.col("orphan"), F.col("customer_id"), F.lit(True)),
        lost("lost_order_dates", "order_date"), lost("lost_amounts", "order_amount")]))


def full_validation(t: Tables) -> dict[str, DataFrame]:
    """The validation in one piece: its ``summary`` row and all ``findings``."""
    return {"summary": validation_summary(t), "findings": findings(t)}


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every finding of the post-load validation, for investigating a FAIL."""
    return full_validation(Tables(spark, root))["findings"]
