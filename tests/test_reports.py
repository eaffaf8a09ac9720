"""Health report, analytics batch and SQL over views on the hand-written shop."""

from __future__ import annotations

import json

import golden
from tillroll import schemas
from tillroll.plans import analytics_run, report


def test_health_report_rows(spark):
    shop = golden.tables(spark)
    got = {(r.section, r.item, r.metric): r.value for r in report.health_report(spark, shop).collect()}
    assert got[("dataset", schemas.USERS, "rows")] == "5"
    assert got[("dataset", schemas.ORDERS, "columns")] == "7"
    assert got[("dataset", schemas.ORDERS, "sample_columns")] == "order_id, user_id, order_date, status, payment_method"
    assert got[("table", schemas.ORDER_ITEMS, "row_count")] == "7"
    assert got[("kpi", "revenue_per_user", "row_1")] == "1 | Ada Stone | 2 | 230.01"
    assert got[("kpi", "revenue_per_user", "row_5")] == "5 | Eli Novak | 0 | "
    assert got[("kpi", "top_products", "row_4")] == "4 | Hand Cream | beauty | 2 | 20.00"
    assert ("kpi", "top_products", "row_5") not in got
    assert len(got) == 5 * 3 + 5 + 5 + 4


def test_health_report_skips_missing_tables(spark):
    shop = golden.tables(spark)
    del shop[schemas.ORDERS]
    got = {(r.section, r.item, r.metric) for r in report.health_report(spark, shop).collect()}
    assert not any(item == schemas.ORDERS for _, item, _ in got)
    assert not any(item == "revenue_per_user" for _, item, _ in got)
    assert ("kpi", "top_products", "row_1") in got


def test_profile_skips_missing_and_counts_repeats(spark):
    rows = dict(golden.ROWS)
    rows[schemas.USERS] = golden.USERS + golden.USERS[:2]
    shop = golden.tables(spark, rows)
    del shop[schemas.PAYMENTS]
    got = {r.dataset: (r.rows, r.columns) for r in report.profile_datasets(spark, shop).collect()}
    assert got == {
        schemas.USERS: (7, 8), schemas.PRODUCTS: (5, 6), schemas.ORDERS: (6, 7), schemas.ORDER_ITEMS: (7, 6),
    }


def test_run_analytics_keeps_the_fixed_order(spark):
    results = analytics_run.run_analytics(golden.tables(spark))
    assert list(results) == ["revenue_per_user", "top_products", "monthly_sales", "payment_mix"]
    stacked = analytics_run.stack_results(results).orderBy("query_order", "position").collect()
    assert [r.query_order for r in stacked] == [1] * 5 + [2] * 4 + [3] * 3 + [4] * 4
    first_month = json.loads([r.row for r in stacked if r.query == "monthly_sales"][0])
    assert first_month == {"order_month": "2024-12", "total_orders": 1, "revenue": 220.0, "avg_order_value": 220.0}
    assert analytics_run.warn_if_empty(analytics_run.stack_results(results), results) == []


def test_run_sql_over_views(spark):
    shop = golden.tables(spark)
    got = analytics_run.run_sql(
        spark, shop, "SELECT status, count(*) AS n FROM shop_orders GROUP BY status ORDER BY status"
    ).collect()
    assert [(r.status, r.n) for r in got] == [("cancelled", 1), ("delivered", 2), ("pending", 2), ("shipped", 1)]
    status = analytics_run.run_sql(spark, shop, analytics_run.STATUS_REVENUE_SQL).collect()
    assert status[0].status == "delivered" and float(status[0].revenue) == 240.0
    twice = shop | {"shop_orders": shop["shop_orders"].unionByName(shop["shop_orders"])}
    assert analytics_run.run_sql(spark, twice, analytics_run.STATUS_REVENUE_SQL).collect() == status


def test_headline_statements_equal_the_dataframe_queries(spark, small_dir, tmp_path):
    from compare import normalized_rows, spark_rows
    from tillroll.sources.tables import read_tables

    tables = read_tables(spark, small_dir)
    paths = {}
    for name, text in analytics_run.HEADLINE_STATEMENTS.items():
        path = tmp_path / f"{name}.sql"
        path.write_text(text, encoding="utf-8")
        paths[name] = str(path)
    statements = analytics_run.read_statements(spark, paths)
    by_sql = analytics_run.run_sql_batch(spark, tables, statements)
    by_frames = analytics_run.run_analytics(tables)
    assert list(by_sql) == list(by_frames)
    for name in by_sql:
        assert by_sql[name].columns == by_frames[name].columns
        assert normalized_rows(spark_rows(by_sql[name])) == normalized_rows(spark_rows(by_frames[name]))


def test_missing_statement_file_raises(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        analytics_run.read_statements(spark, {"gone": str(tmp_path / "gone.sql")})
