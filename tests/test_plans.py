"""Physical plans of the read-only queries: no Python evaluation, and no
product of tables (only of one-row aggregates)."""

import re

import pytest

from cleanload.catalog import QUERIES
from cleanload.plans import assessment, entity, reporting, validation
from cleanload.streaming import incremental

from conftest import tables_dir

READ_ONLY = sorted(name for name, fn in QUERIES.items()
                   if fn.__module__ in (assessment.__name__, validation.__name__, reporting.__name__)
                   and name not in ("publish_reporting_views", "layout_reporting_orders",
                                    "sql_cleanser_functions"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_table_products(spark, name):
    plan = plan_of(QUERIES[name](spark, tables_dir("sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan
    for m in re.finditer(r"BroadcastNestedLoopJoin[^\n]*", plan):
        assert "Cross" in m.group(0) or "Inner" in m.group(0)


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(validation.lost_emails(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(email), IsNotNull(customer_id)]" in plan
    assert "PushedFilters: [IsNull(email), IsNotNull(customer_id)]" in plan
    assert "ReadSchema: struct<customer_id:bigint,email:string>" in plan


def test_match_model_scores_without_python(spark):
    plan = plan_of(entity.duplicate_match_model(spark, tables_dir("sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)


@pytest.mark.parametrize("name", [
    "rejected_order_rows", "source_row_outcomes", "validation_report", "validation_verdict", "missing_orders",
    "source_orphan_orders", "target_orphan_orders", "order_summary", "foreign_key_violations", "orphan_orders_by_customer"])
def test_orders_are_read_once(spark, name):
    df = QUERIES[name](spark, tables_dir("sf0.01"))
    df.collect()
    plan = plan_of(df).split("== Initial Plan ==")[0]  # as it ran, with shared shuffles
    table = "reporting_orders" if name == "order_summary" else "legacy_orders"
    assert len(re.findall(rf"FileScan [^\n]*/{table}.parquet", plan)) == 1


def test_versions_of_a_key_are_counted_where_a_join_left_the_rows(spark):
    from cleanload.operators.constraints import versions_per_key
    from cleanload.operators.profile import anti_join
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "d")], "k long, v string")
    found = versions_per_key(anti_join(rows, spark.range(3, 9).withColumnRenamed("id", "k"), "k"), ["k", "v"], "k")
    assert plan_of(found).count("Exchange hashpartitioning") == 2  # one for each side of the join
    assert sorted(map(tuple, found.collect())) == [(1, "a", 2, 2), (1, "b", 1, 2), (2, "c", 1, 1)]


def test_feed_versions_are_told_apart_in_one_move_by_key(spark):
    rows = [(1, "a", "f2"), (1, "a", "f1"), (2, None, "f1"), (2, "b", "f1"), (3, None, None), (3, None, "f3"), (4, "c", "f1")]
    first = spark.createDataFrame(rows, "order_id long, order_status string, batch_file string")
    told = incremental._with_versions(first, "order_id", ["order_id", "order_status"])
    assert plan_of(told).count("Exchange") == 1
    assert {r.order_id for r in told.where("_several").collect()} == {2}
    kept = {(r.order_id, r.batch_file) for r in told.where("_copy = 1 AND NOT _several").collect()}
    assert kept == {(1, "f1"), (3, "f3"), (4, "f1")}
