"""Every query with a SQL statement of what it returns is compared with
DuckDB on the same tables, cell by cell."""

import pytest

from cleanload.catalog import QUERIES
from cleanload.plans.oracle import ORACLE_SQL

from compare import diff, duck, rows_of_duck, rows_of_spark
from conftest import tables_dir

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, scale):
    root = tables_dir(scale)
    got = QUERIES[name](spark, root) if name in QUERIES else None
    assert got is not None, f"{name} is not registered"
    want_rows = rows_of_duck(duck(root), ORACLE_SQL[name])
    got_rows = rows_of_spark(got)
    only_spark, only_sql = diff(got_rows, want_rows)
    assert not only_spark and not only_sql, (
        f"{name}: {len(got_rows)} rows against {len(want_rows)}; "
        f"only in Spark {only_spark}; only in SQL {only_sql}")
