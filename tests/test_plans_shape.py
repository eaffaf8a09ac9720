"""Physical plans stay on the JVM and never pair rows blindly.

Every job's plan is checked for Python UDF evaluation (row-at-a-time or
Arrow batches) and for Cartesian products or nested-loop joins.
"""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from tillroll import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_udf_or_cross_join(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not [word for word in FORBIDDEN if word in text], text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.revenue_per_user(spark, small_dir))
    assert "shipping_address" not in text
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,order_date:timestamp_ntz,total_amount" in text


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.top_users_by_country(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_back_filled_totals_shuffle_each_table_once(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.backfill_order_totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(order_id") == plan.count("Exchange") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name, tables", [("product_sales", 2), ("monthly_category_sales", 2), ("revenue_by_category", 1)])
def test_lines_are_shuffled_once_into_a_fixed_number_of_tasks(spark, small_dir, name, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_NUM") == tables
        assert "Exchange hashpartitioning(order_item_id" not in plan and "Exchange hashpartitioning(order_id" in plan
        assert not [row for row in plan.splitlines() if "hashpartitioning(order_id" in row and "REPARTITION_BY_NUM" not in row]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
