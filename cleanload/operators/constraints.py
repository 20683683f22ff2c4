"""Constraint checks run before (and after) a write.

Parquet tables enforce neither primary keys nor NOT NULL, so the declared
rules of a target are checked as DataFrame jobs: key uniqueness, required
columns, text widths and foreign keys.  Every check returns offending rows
(never a Python list), so a check over billions of rows stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .profile import anti_join
from ..functions.cleanse import too_wide

COPIES_AT_ONCE = 10_000


def row_versions(df: DataFrame, cols: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Distinct whole rows with their multiplicity (NULL equals NULL).

    Grouping on every column spreads a hot key's rows over many shuffle
    partitions, so this step is skew-safe.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def expand_copies(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times (no row is emitted for 0), numbered from 0
    in ``copy``.  No array is longer than ``COPIES_AT_ONCE`` or the number of them."""
    at_once = F.lit(COPIES_AT_ONCE)
    runs = df.where(F.col(count) > 0).withColumn("_run", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col(count) - 1) / at_once))))
    last = F.least(at_once, F.col(count) - F.col("_run") * at_once) - 1
    return (runs.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
                .withColumn("copy", F.col("copy") + F.col("_run") * at_once).drop("_run"))


def versions_per_key(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """``row_versions`` with ``versions``, how many different rows share the key;
    NULL for rows without a key.

    Rows that a join on the key has just brought together are not shuffled again:
    look keys up in other tables first, then count versions.
    """
    versions = F.count(F.lit(1)).over(Window.partitionBy(key))
    return row_versions(df, cols).withColumn("versions", F.when(F.col(key).isNotNull(), versions))


def key_violations(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Key values that are NULL or on more than one row.

    Returns ``key_value, row_count, versions, kind`` where ``versions`` is the
    number of distinct whole rows under the key and ``kind`` is ``null key``,
    ``exact repeat`` (one version) or ``conflict``.
    """
    per_key = (row_versions(df, cols)
               .groupBy(key)
               .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions")))
    return (per_key
            .where(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(
                F.col(key).alias("key_value"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("versions").cast("bigint").alias("versions"),
                F.when(F.col(key).isNull(), F.lit("null key"))
                 .when(F.col("versions") == 1, F.lit("exact repeat"))
                 .otherwise(F.lit("conflict")).alias("kind")))


def violation_array(checks: Sequence[tuple[Column, str, str]]) -> Column:
    """Array of ``(column_name, rule)`` structs for the checks that fail."""
    return F.array_compact(F.array(*[
        F.when(failed, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for failed, col, rule in checks
    ]))


def column_checks(required: Sequence[str], widths: dict[str, int]) -> list[tuple[Column, str, str]]:
    """The ``required`` and ``too wide`` checks of a table, in column order."""
    checks = [(F.col(c).isNull(), c, "required") for c in required]
    checks += [(too_wide(c, w), c, "too wide") for c, w in widths.items()]
    return checks


def column_violations(df: DataFrame, key: str, required: Sequence[str],
                      widths: dict[str, int]) -> DataFrame:
    """One row per failed column rule: ``key, column_name, rule``.

    All rules of a row are evaluated in one projection and exploded, so the
    check is a single narrow pass with no shuffle.
    """
    return (df.select(F.col(key), F.explode(violation_array(column_checks(required, widths))).alias("v"))
              .select(key, "v.column_name", "v.rule"))


def foreign_key_violations(child: DataFrame, parent: DataFrame, on: str,
                           parent_on: str | None = None, hot: Sequence | None = None) -> DataFrame:
    """Child rows whose non-NULL ``on`` has no parent row."""
    parent_keys = parent.select(F.col(parent_on or on).alias(on))
    return anti_join(child, parent_keys, on, hot)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row, with their row count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1))
