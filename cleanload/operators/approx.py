"""Approximate profiling for very large extracts.

All three operators are single aggregations with mergeable partial states
(HyperLogLog++ registers, quantile summaries, partial counts), so each table
is scanned once, nothing but small sketches crosses the shuffle, and a hot
group is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, table: str, cols: Sequence[str],
                    lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL values per column, one row per column.

    Each column is summarised by a HyperLogLog sketch with ``2**lg_k``
    buckets (relative standard error about ``1.04 / 2**(lg_k/2)``, 0.4% at
    the default, so estimates stay well within 2%).  A sketch is one binary
    aggregation buffer, merged across tasks; only sketches are shuffled.
    """
    def sketched(c):
        # The sketch skips empty strings; a fixed prefix keeps values
        # one-to-one and makes '' count as the distinct value it is.
        if dict(df.dtypes)[c] == "string":
            return F.concat(F.lit("v"), F.col(c))
        return F.col(c)
    wide = df.agg(*[F.hll_sketch_agg(sketched(c), lg_k).alias(c) for c in cols])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.hll_sketch_estimate(F.col(c)).cast("double").alias("approx_distinct"))
            for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    The rank error of ``percentile_approx`` is at most ``1 / accuracy`` of
    the group's rows.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    return (df.where(F.col(value).isNotNull())
              .groupBy(group)
              .agg(F.count(F.lit(1)).alias("amount_rows"), q.alias("_q"))
              .select(group, "amount_rows",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]))


def top_keys(df: DataFrame, key: str, k: int, count_name: str) -> DataFrame:
    """The ``k`` keys holding the most rows, ranked.

    Counting is an aggregate with map-side combining, so a hot key costs no
    more than any other; the top ``k`` are taken per partition before a
    single small merge.  Counts are exact, which is within any error bound.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).cast("double").alias(count_name)))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(key)))
    return top.select(key, count_name, rank.cast("int").alias("rank"))
