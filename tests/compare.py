"""Order-insensitive comparison of query results with DuckDB results."""

import datetime as dt
import decimal

import duckdb

from cleanload.sources.tables import table_path

TABLES = ["legacy_customers", "legacy_orders", "reporting_customers", "reporting_orders",
          "customer_feed", "order_feed", "duplicate_reviews", "load_runs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def rows_of_spark(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(a, b, limit=5):
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
