"""Bindings of the generic operators to the customer and order tables.

Every query function in ``cleanload.plans`` takes ``(spark, root)``, where
``root`` is the folder holding the tables as ``<name>.parquet``, and returns a
lazy DataFrame.  This module holds what they share: the raw and reporting
readers and the cleansed projections of the raw extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.cleanse import apply_mapping, cleanse_customer_columns, cleanse_order_columns
from ..sources.tables import read_table


def legacy_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_customers")


def legacy_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_orders")


def reporting_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reporting_customers")


def reporting_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reporting_orders")


def cleansed_customers(raw: DataFrame, strict_names: bool = False) -> DataFrame:
    """Raw customer rows with every column cleansed, one projection."""
    return apply_mapping(raw, cleanse_customer_columns(strict_names))


def cleansed_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows with every column cleansed, one projection."""
    return apply_mapping(raw, cleanse_order_columns())
