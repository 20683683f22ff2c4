"""Read-only profiling operators over raw tables.

Each operator takes column names, knows nothing about retail, and returns a
lazy DataFrame.  Counting operators fuse every count of one table into a
single aggregate (one scan, map-side partial aggregation, a one-row result);
listing operators are filters or anti joins that never gather offending rows
on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleanse import is_blank, trim_spaces
from .skew import salted_join


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_where(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row with ``count_if(predicate)`` per output column, in one scan."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def null_profile(df: DataFrame, cols: Sequence[str], prefix: str = "null_") -> DataFrame:
    """Count SQL NULLs per column; ``''`` or words like ``'n/a'`` are not NULL."""
    return count_where(df, {f"{prefix}{c}": F.col(c).isNull() for c in cols})


def blank_profile(df: DataFrame, cols: Sequence[str], prefix: str = "blank_") -> DataFrame:
    """Count values that are non-NULL and empty after trimming spaces."""
    return count_where(df, {f"{prefix}{c}": is_blank(c) for c in cols})


def normalize_text(c) -> Column:
    """Grouping form of a text value: trimmed of spaces and lower-cased."""
    return F.lower(trim_spaces(c))


def duplicate_groups(df: DataFrame, cols: Sequence[str], suffix: str = "_normalized",
                     count_name: str = "duplicate_count") -> DataFrame:
    """Groups of rows sharing the normalised values of ``cols`` (NULL matches
    NULL), keeping groups of more than one row.  Detects only, never merges."""
    keys = [normalize_text(c).alias(f"{c}{suffix}") for c in cols]
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def failing_rows(df: DataFrame, passes: Column, cols: Sequence[str]) -> DataFrame:
    """Rows for which ``passes`` is not true (false or NULL), projected."""
    return df.where(~F.coalesce(passes, F.lit(False))).select(*cols)


def unconvertible(df: DataFrame, key: str, col: str, parser: Callable[[str], Column]) -> DataFrame:
    """Rows whose value is present but does not convert under ``parser``."""
    return df.where(F.col(col).isNotNull() & parser(col).isNull()).select(key, col)


def classify(col: str, shapes: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label with the first ``(test, label)`` whose test is true."""
    out = None
    for test, label in shapes:
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(F.lit(default))


def value_distribution(df: DataFrame, col: str, count_name: str,
                       ignore_case: bool = False) -> DataFrame:
    """Rows per distinct value, NULL included, most frequent first."""
    value = F.lower(F.col(col)) if ignore_case else F.col(col)
    return (df.groupBy(value.alias(col))
              .agg(F.count(F.lit(1)).alias(count_name))
              .orderBy(F.desc(count_name), F.asc_nulls_first(col)))


def _key_join(child: DataFrame, keys: DataFrame, on: str, how: str, hot: Sequence | None) -> DataFrame:
    """Without ``hot``, the rows left stay partitioned by ``on``.  Keys of whole tables are
    never broadcast (see ``skew``)."""
    keys = keys.select(on).where(F.col(on).isNotNull())
    if hot is not None:
        return salted_join(child, keys, on, how, hot)
    return child.join(keys.hint("merge"), on, how).select(*child.columns)


def anti_join_keep_nulls(child: DataFrame, parent_keys: DataFrame, on: str, hot: Sequence = ()) -> DataFrame:
    """Child rows whose ``on`` is NULL or equals no parent key, in one pass.

    ``hot`` are keys that hold a large share of the child's rows (see
    ``skew.hot_keys``); their rows and those without a key are spread over tasks.
    """
    return _key_join(child, parent_keys, on, "left_anti", hot)


def semi_join(child: DataFrame, parent_keys: DataFrame, on: str, hot: Sequence | None = None) -> DataFrame:
    """Child rows whose non-NULL ``on`` equals some parent key."""
    return _key_join(child.where(F.col(on).isNotNull()), parent_keys, on, "left_semi", hot)


def anti_join(child: DataFrame, parent_keys: DataFrame, on: str, hot: Sequence | None = None) -> DataFrame:
    """Child rows whose non-NULL ``on`` equals no parent key (NULLs dropped)."""
    return _key_join(child.where(F.col(on).isNotNull()), parent_keys, on, "left_anti", hot)
