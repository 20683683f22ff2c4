"""Reconciling a source table with its loaded target (read-only).

These checks read the *stored* target and share no code with the cleansing
rules: an independent check is the point.  They are joins on keys; filters on
one side are pushed below each join by Catalyst, so only candidate rows are
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .profile import anti_join


def missing_rows(src: DataFrame, tgt: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Source rows with a non-NULL key absent from the target."""
    return anti_join(src.select(*cols), tgt, key)


def lost_values(src: DataFrame, tgt: DataFrame, key: str, col: str,
                src_name: str, tgt_name: str) -> DataFrame:
    """Pairs of source and target rows of one key where the source value is
    present (blank included) and the target value is NULL."""
    s = src.where(F.col(col).isNotNull()).select(key, F.col(col).alias(src_name))
    t = tgt.where(F.col(col).isNull()).select(key, F.col(col).alias(tgt_name))
    return s.join(t, key, "inner").select(key, src_name, tgt_name)


def value_mismatches(expected: DataFrame, stored: DataFrame, key: str,
                     columns: dict[str, tuple[Column, Column, Column]]) -> DataFrame:
    """Per key and column, rows where the expected text differs from the
    stored text (NULL equals NULL).

    ``expected`` and ``stored`` must each hold one row per key; ``columns``
    maps a column name to ``(source text, expected text, stored text)``
    expressions over the joined row.
    """
    joined = expected.join(stored, key, "inner")
    cells = F.array_compact(F.array(*[
        F.when(~exp.eqNullSafe(got), F.struct(
            F.lit(name).alias("column_name"), src.alias("source_value"),
            exp.alias("expected_value"), got.alias("target_value")))
        for name, (src, exp, got) in columns.items()
    ]))
    return (joined.select(key, F.explode(cells).alias("m"))
                  .select(key, "m.column_name", "m.source_value", "m.expected_value",
                          "m.target_value"))


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs on exactly one row.

    Grouping on the key keeps one row per key without a sort: ``first`` of a
    single-row group is that row, and map-side partial aggregation collapses
    a hot key before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.first(c, ignorenulls=False).alias(c) for c in others])
              .where(F.col("_rows") == 1)
              .drop("_rows"))

