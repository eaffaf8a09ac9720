"""Running the business queries as a batch, and SQL text over the tables.

``run_analytics`` returns the four headline results in their fixed order;
``run_sql`` registers the tables as temporary views and runs caller SQL in
Spark's dialect, so Catalyst plans it like any DataFrame query.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import analytics

log = logging.getLogger(__name__)

# The headline queries, in the order they are run and reported.
ANALYTICS_ORDER = ("revenue_per_user", "top_products", "monthly_sales", "payment_mix")


def run_analytics(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four headline results over the loaded tables, keyed by name, in order."""
    return {
        "revenue_per_user": analytics.revenue_per_user(tables[schemas.USERS], tables[schemas.ORDERS]),
        "top_products": analytics.top_products(tables[schemas.PRODUCTS], tables[schemas.ORDER_ITEMS]),
        "monthly_sales": analytics.monthly_sales(tables[schemas.ORDERS]),
        "payment_mix": analytics.payment_mix(tables[schemas.PAYMENTS]),
    }


def sort_keys(name: str, columns: list[str]) -> list:
    """The order each headline result is reported in."""
    keys = {
        "revenue_per_user": [F.desc_nulls_last("total_revenue"), F.asc("user_id")],
        "top_products": [F.desc_nulls_last("revenue_generated"), F.asc("product_id")],
        "monthly_sales": [F.asc("order_month")],
        "payment_mix": [F.desc_nulls_last("total_amount"), F.asc("payment_method")],
    }
    return keys.get(name, columns)


def stack_results(results: dict[str, DataFrame]) -> DataFrame:
    """One row per result row: (query_order, query, position, row as JSON).

    The results are small (top-k lists and one row per month or method), so
    numbering each with a window over the whole result is cheap.
    """
    frames = []
    for order, (name, df) in enumerate(results.items(), start=1):
        window = Window.orderBy(*sort_keys(name, df.columns))
        frames.append(
            df.select(
                F.lit(order).alias("query_order"),
                F.lit(name).alias("query"),
                F.row_number().over(window).alias("position"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def warn_if_empty(stacked: DataFrame, names: Iterable[str]) -> list[str]:
    """Log a warning for each of ``names`` without rows in ``stack_results`` (an empty result is not an error)."""
    present = {row["query"] for row in stacked.select("query").distinct().collect()}
    empty = [name for name in names if name not in present]
    for name in empty:
        log.warning("query %s returned no rows", name)
    return empty


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql_text: str) -> DataFrame:
    """Register ``tables`` as views under their names and run ``sql_text``."""
    register_views(tables)
    return spark.sql(sql_text)


# A caller-style question in Spark SQL: orders and revenue per normalized status; repeated rows count once.
STATUS_REVENUE_SQL = """
SELECT lower(trim(o.status)) AS status, count(DISTINCT o.order_id) AS orders,
       sum(o.total_amount) AS revenue, count(DISTINCT o.user_id) AS buyers
FROM (SELECT DISTINCT order_id, user_id, status, total_amount FROM shop_orders) o
GROUP BY lower(trim(o.status))
ORDER BY revenue DESC NULLS LAST, status
"""


# The four headline questions as Spark SQL over the table views, in run order.
# Repeated rows count once; ties break on the key, so results are stable.
HEADLINE_STATEMENTS = {
    "revenue_per_user": """
WITH o AS (SELECT DISTINCT order_id, user_id, total_amount FROM shop_orders WHERE user_id IS NOT NULL),
     per_user AS (SELECT user_id, count(*) AS orders, sum(total_amount) AS revenue FROM o GROUP BY user_id),
     names AS (SELECT user_id, min(concat(first_name, ' ', last_name)) AS user_name
               FROM shop_users WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT n.user_id, n.user_name, coalesce(p.orders, 0) AS total_orders,
       CAST(p.revenue AS DECIMAL(28,2)) AS total_revenue
FROM names n LEFT JOIN per_user p ON p.user_id = n.user_id
ORDER BY total_revenue DESC NULLS LAST, n.user_id
LIMIT 20
""",
    "top_products": """
WITH i AS (SELECT DISTINCT order_item_id, product_id, quantity, line_total FROM shop_order_items),
     s AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue FROM i GROUP BY product_id)
SELECT p.product_id, p.name, p.category, s.units AS units_sold,
       CAST(s.revenue AS DECIMAL(28,2)) AS revenue_generated
FROM s JOIN shop_products p ON p.product_id = s.product_id
ORDER BY revenue_generated DESC NULLS LAST, p.product_id
LIMIT 15
""",
    "monthly_sales": """
WITH m AS (SELECT date_format(order_date, 'yyyy-MM') AS order_month, count(*) AS total_orders,
                  sum(total_amount) AS revenue
           FROM (SELECT DISTINCT order_id, order_date, total_amount FROM shop_orders)
           GROUP BY date_format(order_date, 'yyyy-MM'))
SELECT order_month, total_orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(round(try_divide(revenue, CAST(total_orders AS DECIMAL(20,0))), 2) AS DECIMAL(38,2)) AS avg_order_value
FROM m ORDER BY order_month
""",
    "payment_mix": """
SELECT payment_method, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT payment_id, payment_method, amount FROM shop_payments)
GROUP BY payment_method
ORDER BY total_amount DESC NULLS LAST, payment_method
""",
}


def run_sql_batch(spark: SparkSession, tables: dict[str, DataFrame], statements: dict[str, str]) -> dict[str, DataFrame]:
    """Run named SQL statements over the table views, in the given order."""
    register_views(tables)
    return {name: spark.sql(text) for name, text in statements.items()}


def read_statements(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    """Read named UTF-8 SQL files (any Hadoop file system); a missing file raises."""
    return {
        name: spark.read.text(path, wholetext=True).first()[0] for name, path in paths.items()
    }
