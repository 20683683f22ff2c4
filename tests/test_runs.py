"""Load run history and the complete validation report."""

import pytest

from cleanload.plans import runs, validation

from compare import diff, duck, rows_of_duck, rows_of_spark
from conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_run_history_matches_sql(spark, scale):
    root = tables_dir(scale)
    got = rows_of_spark(runs.load_run_history(spark, root))
    assert diff(got, rows_of_duck(duck(root), runs.LOAD_RUN_HISTORY_SQL)) == ([], [])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_holds_every_finding(spark, scale):
    root = tables_dir(scale)
    found = {(r.check_name, r.explained): r["count"] for r in
             validation.validation_report(spark, root).groupBy("check_name", "explained").count().collect()}
    for check in ("missing_customers", "missing_orders", "target_orphan_orders", "lost_created_dates", "lost_order_dates",
                  "lost_amounts", "lost_emails", "lost_phones"):
        assert sum(n for (c, _), n in found.items() if c == check) == getattr(validation, check)(spark, root).count()
    verdict = validation.validation_verdict(spark, root).first()
    assert sum(n for (_, e), n in found.items() if e is False) == verdict.missing_customers + verdict.missing_orders
