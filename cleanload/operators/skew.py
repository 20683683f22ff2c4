"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of a table would make one task do a third of the work.  ``salted_join``
takes the hot keys, spreads each one's child rows over ``salts`` sub-keys and repeats
the matching parent rows once per sub-key.  NULL keys, which match nothing, are
spread as well.  Cold keys join exactly as before (salt 0).  Every child row still
meets every parent row of its key, so inner, left, semi and anti joins keep their
meaning.

The parent is never broadcast: the size of compressed files says little about the
memory that a table of millions of keys takes on the driver and in every executor.

``hot_keys`` finds the keys above ``fraction`` of the rows by one count over the raw
key column.  At most ``1 / fraction`` keys can qualify, so they are few by
construction; found once, they serve every join of a query as plain values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 0.01
DEFAULT_SALTS = 64


def hot_keys(df: DataFrame, key: str, fraction: float = DEFAULT_HOT_FRACTION) -> list:
    """Non-NULL keys holding more than ``fraction`` of the non-NULL-key rows.

    Counting is a map-side combined aggregate; the result has at most
    ``1 / fraction`` values.  With many shuffle partitions the fraction falls to one
    partition's share, since a key above that share outgrows its task.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(fraction, 1 / partitions) if partitions > 1 / DEFAULT_HOT_FRACTION else fraction
    rows = df.select(key).where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return [r[0] for r in counts.crossJoin(total).where(F.col("_n") > F.col("_total") * F.lit(fraction)).collect()]


def salted_join(child: DataFrame, parent: DataFrame, on: str, how: str, hot: Sequence,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """``child.join(parent, on, how)`` with the ``hot`` keys of ``child`` salted.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  The output
    has the columns the plain join would have.
    """
    salt_col = "_salt"
    is_hot = F.col(on).isin(list(hot)) if hot else F.lit(False)
    c = child.withColumn(salt_col, F.when(is_hot | F.col(on).isNull(), F.pmod(F.xxhash64(*child.columns), F.lit(salts)))
                                    .otherwise(F.lit(0)).cast("int"))
    p = parent.withColumn(salt_col, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                                               .otherwise(F.array(F.lit(0)))) if hot else F.lit(0))
    joined = c.join(p.hint("merge"), [on, salt_col], how).drop(salt_col)
    if how in ("left_semi", "left_anti"):
        return joined.select(*child.columns)
    return joined.select(on, *[x for x in child.columns if x != on],
                         *[x for x in parent.columns if x != on])
