"""Profiling the raw legacy extracts before migration (read-only).

These jobs size the cleanup: how many values are missing, blank, malformed,
duplicated or orphaned, and what the cleansing rules would make of them.
None of them writes anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..functions.sql import register_functions
from ..operators import constraints as K
from ..operators import profile as P
from ..operators.skew import hot_keys
from ..sources.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS
from .retail import (cleansed_customers, cleansed_orders, legacy_customers, legacy_orders,
                     reporting_customers, reporting_orders)

CUSTOMER_TEXT_COLUMNS = ["first_name", "last_name", "email", "phone", "city", "state", "created_date"]
ORDER_PROFILED_COLUMNS = ["customer_id", "order_date", "order_amount", "order_status"]
BLANK_CUSTOMER_COLUMNS = ["first_name", "last_name", "email", "phone", "city", "state"]
DUPLICATE_COLUMNS = ["first_name", "last_name", "email"]

# Phone shapes, tested in this order; '_' in a pattern matches any character.
PHONE_SHAPES = (
    ("(___) ___-____", "Format: (555) 123-4567"),
    ("___-___-____", "Format: 555-123-4567"),
    ("___.___.____", "Format: 555.123.4567"),
)
PHONE_NULL_LABEL = "NULL"
PHONE_DIGITS_LABEL = "Format: Digits only"
PHONE_OTHER_LABEL = "Format: Other/Unrecognized"


def cleanse_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every raw customer row cleansed as a load would write it, repeats kept."""
    return cleansed_customers(legacy_customers(spark, root))


def cleanse_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every raw order row cleansed as a load would write it, repeats kept."""
    return cleansed_orders(legacy_orders(spark, root))


def sql_cleanser_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL cleansers and apply them to the raw customers in SQL."""
    register_functions(spark)
    legacy_customers(spark, root).createOrReplaceTempView("legacy_customers")
    return spark.sql("""
        SELECT customer_id,
               proper_case(first_name) AS first_name_proper,
               proper_case(last_name) AS last_name_proper,
               format_phone(phone) AS phone_formatted
        FROM legacy_customers""")


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both raw extracts, one row."""
    return P.row_count(legacy_customers(spark, root), "total_customers").crossJoin(
        P.row_count(legacy_orders(spark, root), "total_orders"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per profiled column of both raw tables, one row."""
    return P.null_profile(legacy_customers(spark, root), CUSTOMER_TEXT_COLUMNS).crossJoin(
        P.null_profile(legacy_orders(spark, root), ORDER_PROFILED_COLUMNS))


def blank_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blank (non-NULL, empty after trimming spaces) counts, one row."""
    return P.blank_profile(legacy_customers(spark, root), BLANK_CUSTOMER_COLUMNS).crossJoin(
        P.blank_profile(legacy_orders(spark, root), ["order_status"]))


def duplicate_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of raw customer rows with equal normalised names and email."""
    return P.duplicate_groups(legacy_customers(spark, root), DUPLICATE_COLUMNS)


def invalid_emails(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows whose email is missing, blank or malformed."""
    return P.failing_rows(legacy_customers(spark, root), C.email_looks_valid("email"),
                          ["customer_id", "email"])


def phone_format_label(col: str = "phone"):
    shapes = [(F.col(col).isNull(), PHONE_NULL_LABEL)]
    shapes += [(F.col(col).like(p), label) for p, label in PHONE_SHAPES]
    shapes += [(~F.col(col).rlike("[^0-9]"), PHONE_DIGITS_LABEL)]
    return P.classify(col, shapes, PHONE_OTHER_LABEL)


def phone_formats(spark: SparkSession, root: str) -> DataFrame:
    """Every raw phone with its length and first matching format label."""
    return (legacy_customers(spark, root)
            .select("customer_id", "phone",
                    F.length(F.rtrim("phone")).cast("int").alias("phone_length"),
                    phone_format_label("phone").alias("phone_format")))


def phone_format_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows per phone format label."""
    return (legacy_customers(spark, root)
            .groupBy(phone_format_label("phone").alias("phone_format"))
            .agg(F.count(F.lit(1)).alias("phone_count")))


def invalid_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Raw amounts that do not convert as written (no symbol stripping)."""
    return P.unconvertible(legacy_orders(spark, root), "order_id", "order_amount",
                           C.parse_amount_as_written)


def invalid_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw order dates that are present but do not parse."""
    return P.unconvertible(legacy_orders(spark, root), "order_id", "order_date", C.parse_date)


def invalid_created_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer created dates that are present but do not parse."""
    return P.unconvertible(legacy_customers(spark, root), "customer_id", "created_date",
                           C.parse_date)


def _doubtful(raw: DataFrame, table: str, key: str, columns: dict) -> DataFrame:
    """Different raw values whose conversion, given with its doubt for each column, may be wrong."""
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("source_value"),
                 F.when(doubt, clean.cast("string")).alias("cleansed_value")) for c, (clean, doubt) in columns.items()]))
    return (raw.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), values.alias("v"))
            .select("table_name", "key_value", "v.*").where(F.col("cleansed_value").isNotNull()).distinct())


def doubtful_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that cleansing turns into a valid but possibly wrong value: states cut to two
    letters, decimal commas read as group separators, and dates that may have the day first."""
    def date(c):
        return C.parse_date(c), C.other_day_first_date(c).isNotNull()
    return _doubtful(legacy_customers(spark, root), "legacy_customers", "customer_id", {
        "state": (C.clean_state("state"), F.length(C.trim_spaces("state")) > 2),
        "created_date": date("created_date"),
    }).unionByName(_doubtful(legacy_orders(spark, root), "legacy_orders", "order_id", {
        "order_amount": (C.parse_amount("order_amount"), C.misplaced_comma("order_amount")),
        "order_date": date("order_date"),
    }))


def source_orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders whose customer is NULL or not a raw customer."""
    orders = legacy_orders(spark, root).select("order_id", "customer_id")
    return P.anti_join_keep_nulls(orders, legacy_customers(spark, root), "customer_id", hot_keys(orders, "customer_id"))


def orphan_orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Raw orphan orders grouped by the missing customer key."""
    return (source_orphan_orders(spark, root)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orphan_rows"),
                 F.count_distinct("order_id").alias("distinct_orders")))


def status_distribution(spark: SparkSession, root: str, ignore_case: bool = False) -> DataFrame:
    """Rows per raw order status exactly as written, NULL included."""
    return P.value_distribution(legacy_orders(spark, root), "order_status", "status_count",
                                ignore_case=ignore_case)


def status_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each raw status value, the standard status it maps to, and its rows.

    The mapping is applied after grouping, to one row per distinct value.
    """
    return (legacy_orders(spark, root)
            .groupBy("order_status").agg(F.count(F.lit(1)).alias("row_count"))
            .select("order_status", C.standardize_status("order_status").alias("cleansed_status"),
                    "row_count"))


def date_text_formats(spark: SparkSession, root: str) -> DataFrame:
    """Text shapes of raw dates and whether each value parses, with counts."""
    def shapes(df, table, col):
        return df.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                         C.date_shape(col).alias("shape"),
                         C.parse_date(col).isNotNull().alias("parses"))
    both = shapes(legacy_orders(spark, root), "legacy_orders", "order_date").unionByName(
        shapes(legacy_customers(spark, root), "legacy_customers", "created_date"))
    return (both.groupBy("table_name", "column_name", "shape", "parses")
                .agg(F.count(F.lit(1)).alias("row_count")))


def _impact_counts(raw_col: str, clean_col: str) -> dict:
    raw, clean = F.col(raw_col), F.col(clean_col)
    return {
        "total_rows": F.lit(True),
        "null_in": raw.isNull(),
        "unchanged": raw.isNotNull() & clean.isNotNull() & (raw == clean),
        "changed": raw.isNotNull() & clean.isNotNull() & (raw != clean),
        "nulled": raw.isNotNull() & clean.isNull(),
        "filled": raw.isNull() & clean.isNotNull(),
    }


def _impact(df: DataFrame, table: str, cols: dict) -> DataFrame:
    """One scan of ``df``: every column is cleansed once in a projection, the
    impact counts of all columns are one aggregate, then one row per column."""
    cleansed = df.select(*cols.keys(), *[e.alias(f"{c}__clean") for c, e in cols.items()])
    aggs = []
    for col in cols:
        for metric, pred in _impact_counts(col, f"{col}__clean").items():
            aggs.append(F.count_if(pred).alias(f"{col}__{metric}"))
    wide = cleansed.agg(*aggs)
    metrics = list(_impact_counts("x", "y").keys())
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     *[F.col(f"{col}__{m}").alias(m) for m in metrics]) for col in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def cleansing_impact(spark: SparkSession, root: str) -> DataFrame:
    """What cleansing does to each column: unchanged, changed, nulled, filled."""
    cm = C.cleanse_customer_columns()
    om = C.cleanse_order_columns()
    customers = _impact(legacy_customers(spark, root), "legacy_customers", {
        "first_name": cm["first_name"], "last_name": cm["last_name"], "email": cm["email"],
        "phone": cm["phone"], "city": cm["city"], "state": cm["state"],
        "created_date": C.date_text(cm["created_date"]),
    })
    orders = _impact(legacy_orders(spark, root), "legacy_orders", {
        "order_date": C.date_text(om["order_date"]),
        "order_amount": C.amount_text(om["order_amount"]),
        "order_status": om["order_status"],
    })
    return customers.unionByName(orders)


def target_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per nullable column of the stored reporting tables."""
    return P.null_profile(reporting_customers(spark, root),
                          ["email", "phone", "city", "state", "created_date"]).crossJoin(
        P.null_profile(reporting_orders(spark, root), ["order_date", "order_amount", "order_status"]))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw keys that would break the reporting primary keys."""
    def per_table(df, name, key, cols):
        return K.key_violations(df, key, cols).select(F.lit(name).alias("table_name"), "*")
    return per_table(legacy_customers(spark, root), "legacy_customers", "customer_id",
                     CUSTOMER_COLUMNS).unionByName(
        per_table(legacy_orders(spark, root), "legacy_orders", "order_id", ORDER_COLUMNS))


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Required-name and width violations of the cleansed raw customers."""
    cleansed = cleansed_customers(legacy_customers(spark, root), strict_names=True)
    return K.column_violations(cleansed, "customer_id", ["first_name", "last_name"],
                               C.CUSTOMER_WIDTHS)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders whose non-NULL customer is not a reporting customer."""
    orders = legacy_orders(spark, root).select("order_id", "customer_id")
    return K.foreign_key_violations(orders, reporting_customers(spark, root), "customer_id",
                                    hot=hot_keys(orders, "customer_id"))


@dataclass
class LegacyAssessment:
    """All result sets of the pre-migration assessment, lazily evaluated."""

    scorecard: DataFrame
    nulls: DataFrame
    blanks: DataFrame
    duplicates: DataFrame
    invalid_emails: DataFrame
    phone_formats: DataFrame
    invalid_amounts: DataFrame
    invalid_order_dates: DataFrame
    invalid_created_dates: DataFrame
    orphans: DataFrame
    statuses: DataFrame


def quality_scorecard(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One-row data quality scorecard.

    Counts of one table are fused into one aggregate; the four one-row frames
    are then joined (a product of single rows, never of tables).
    """
    cust = customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(~C.email_looks_valid("email")).alias("invalid_emails"),
        F.count_if(F.col("created_date").isNotNull() & C.parse_date("created_date").isNull())
         .alias("invalid_created_dates"))
    ords = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_amount").isNotNull()
                   & C.parse_amount_as_written("order_amount").isNull()).alias("invalid_order_amounts"),
        F.count_if(F.col("order_date").isNotNull() & C.parse_date("order_date").isNull())
         .alias("invalid_order_dates"))
    groups = P.duplicate_groups(customers, DUPLICATE_COLUMNS).agg(
        F.count(F.lit(1)).alias("duplicate_customer_groups"))
    # Orders are counted per customer first, so the anti join sees one row
    # per customer key, however many orders a key holds.
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    orphans = (P.anti_join_keep_nulls(per_customer, customers, "customer_id")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_orders")))
    return (cust.crossJoin(ords).crossJoin(groups).crossJoin(orphans)
                .select("total_customers", "total_orders", "duplicate_customer_groups",
                        "invalid_emails", "invalid_order_amounts", "invalid_order_dates",
                        "invalid_created_dates", "orphan_orders"))


def assess_legacy(spark: SparkSession, root: str) -> LegacyAssessment:
    """Every assessment result set over the raw tables, read as text."""
    return LegacyAssessment(
        scorecard=quality_scorecard(legacy_customers(spark, root), legacy_orders(spark, root)),
        nulls=null_profile(spark, root),
        blanks=blank_profile(spark, root),
        duplicates=duplicate_customer_groups(spark, root),
        invalid_emails=invalid_emails(spark, root),
        phone_formats=phone_formats(spark, root),
        invalid_amounts=invalid_amounts(spark, root),
        invalid_order_dates=invalid_order_dates(spark, root),
        invalid_created_dates=invalid_created_dates(spark, root),
        orphans=source_orphan_orders(spark, root),
        statuses=status_distribution(spark, root),
    )


def legacy_assessment(spark: SparkSession, root: str) -> DataFrame:
    """The one-row data quality scorecard of the raw tables."""
    return assess_legacy(spark, root).scorecard


def approx_distinct_profile(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct values of every raw column, one scan per table."""
    from ..operators.approx import approx_distinct
    return approx_distinct(legacy_customers(spark, root), "legacy_customers", CUSTOMER_COLUMNS,
                           lg_k).unionByName(
        approx_distinct(legacy_orders(spark, root), "legacy_orders", ORDER_COLUMNS, lg_k))


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per status."""
    from ..operators.approx import approx_quantiles
    return approx_quantiles(reporting_orders(spark, root), "order_status", "order_amount",
                            [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)


def approx_top_customers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The customers holding the most raw orders: hot keys before joins."""
    from ..operators.approx import top_keys
    return top_keys(legacy_orders(spark, root), "customer_id", k, "approx_orders")
