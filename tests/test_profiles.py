"""The history of column profiles, exact counts and close estimates, delivery by delivery."""

import os
import tempfile
from cleanload.streaming import profiles as P

from conftest import tables_dir


def plain(spark, root):
    """The same history from plain Python sets."""
    out = {}
    for table, (extract, feed, schema) in P.TABLES.items():
        rows = [(None, None, r) for r in spark.read.parquet(f"{root}/{extract}.parquet").select(*schema.names).collect()]
        for r in spark.read.parquet(f"{root}/{feed}.parquet").select("ingested_at", "batch_file", *schema.names).collect():
            rows.append((r.ingested_at, r.batch_file, r[2:]))
        first = {}
        for at, file, _ in rows:
            if file is not None:
                first[file] = min(first.get(file, at), at)
        number = {f: i for i, f in enumerate(sorted(first, key=lambda f: (first[f], f)), 1)} | {None: 0}
        files = {n: f for f, n in number.items()}
        by = {n: [] for n in files}
        for _, file, r in rows:
            by[number[file]].append(r)
        for i, column in enumerate(schema.names):
            seen = set()
            for n in sorted(by):
                values = [r[i] for r in by[n]]
                seen |= {v for v in values if v is not None}
                out[table, n, column] = (files[n], len(values), sum(v is None for v in values),
                                         sum(isinstance(v, str) and not v.strip(" ") for v in values), len(seen))
    return out


def test_history_equals_plain_counts(spark):
    root = tables_dir("odd")
    got = {(r.table_name, r.delivery, r.column_name): tuple(r)[2:3] + tuple(r)[4:] for r in P.delivery_profile_history(spark, root).collect()}
    want = plain(spark, root)
    assert {k: v[:4] for k, v in got.items()} == {k: v[:4] for k, v in want.items()}
    assert all(abs(v[4] - want[k][4]) <= 0.05 * want[k][4] for k, v in got.items())


def test_an_empty_extract_is_delivery_0(spark):
    rows = P.history(P.profile(spark.createDataFrame([], P.LEGACY_ORDERS), "orders", P.LEGACY_ORDERS)).collect()
    assert [(r.delivery, r.batch_file, r.delivery_rows, r.nulls, r.blanks, r.distinct_so_far) for r in rows] == [(0, None, 0, 0, 0, 0)] * 5
