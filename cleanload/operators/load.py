"""Generic building blocks of insert-only loads.

A load selects the source rows whose key is not yet in the target, cleanses
them, checks them against the target's rules and appends them in one commit.
Rows are never updated, so a rerun appends nothing.  The blocks here know
nothing about retail; ``cleanload.plans.migration`` binds them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .profile import anti_join, semi_join
from .skew import salted_join


class LoadInterrupted(RuntimeError):
    """Raised at a requested stop point, to exercise resuming a load."""


@dataclass
class LoadResult:
    """Outcome of one load run."""

    table: str
    status: int = 0
    error: str | None = None
    source_count: int = 0
    target_count: int = 0
    migrated_count: int = 0
    rejected_count: int = 0
    extra: dict = field(default_factory=dict)
    run_id: str = ""
    started_at: dt.datetime | None = None
    finished_at: dt.datetime | None = None

    def as_dict(self) -> dict:
        d = asdict(self)
        d.update(d.pop("extra"))
        return d


def new_rows(src: DataFrame, tgt: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is non-NULL and absent from the target."""
    return anti_join(src, tgt, key)


def with_parent(df: DataFrame, parent: DataFrame, on: str, hot: Sequence | None = None) -> DataFrame:
    """Rows whose non-NULL ``on`` exists in the parent."""
    return semi_join(df, parent, on, hot)


def key_flag(df: DataFrame, keys: DataFrame, on: str, flag: str,
             hot: Sequence | None = None) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``on`` is among ``keys``.

    The key side is de-duplicated first (its aggregate already partitions the
    keys for the join), so the left join never multiplies rows.  Rows of ``hot``
    keys and without a key are spread over tasks unless ``hot`` is None.
    """
    k = (keys.select(on).where(F.col(on).isNotNull()).distinct()
         .withColumn(flag, F.lit(True)))
    joined = salted_join(df, k, on, "left", hot) if hot is not None else df.join(k.hint("merge"), on, "left")
    return joined.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def utc_now() -> dt.datetime:
    """Current UTC time without zone, the load stamp of the reporting tables."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
