"""Business queries over the shop tables.

Every query takes the raw exported tables as DataFrames and returns a lazy
DataFrame. Exact repeated rows count once. Revenue is gross booked value:
cancelled orders and failed or refunded payments count unless a query says
otherwise; callers who want net figures filter the inputs.

Each query aggregates its largest input before joining it to a smaller one,
so joins see one row per key instead of one row per order or line. Sorted
results break ties on a unique key, so the order does not depend on
partitioning. The ``*_SQL`` constants state each result in DuckDB SQL over
views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import (
    SUM_MONEY,
    average_money,
    full_name,
    month_key,
    normalized,
)
from tillroll.operators.common import top_k_per_group, unique_rows, unique_rows_by

LOYALTY_RANK = {"bronze": 1, "silver": 2, "gold": 3, "platinum": 4}


# ---------------------------------------------------------------------------
# Per-user and per-product roll-ups used by several queries
# ---------------------------------------------------------------------------


def orders_per_user(orders: DataFrame) -> DataFrame:
    """(user_id, orders, revenue, first_order, last_order) over distinct orders.

    Rows sharing an order_id are copies in the export, so after removing
    repeats each row is one order.
    """
    return (
        unique_rows(orders, "order_id", "user_id", "total_amount", "order_date")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def sales_per_product(items: DataFrame) -> DataFrame:
    """(product_id, units, revenue) over distinct order lines."""
    return (
        unique_rows(items, "order_item_id", "product_id", "quantity", "line_total")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    )


def user_ids(users: DataFrame) -> DataFrame:
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct()


# ---------------------------------------------------------------------------
# The four headline queries
# ---------------------------------------------------------------------------


def revenue_per_user(users: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` users by summed order total, with their order count.

    Users without orders stay in with count 0 and null revenue, and sort after
    every user with revenue; ties go to the smaller user_id.
    """
    names = (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(full_name("first_name", "last_name")).alias("user_name"))
    )
    per_user = orders_per_user(orders).select("user_id", "orders", "revenue")
    return (
        names.join(per_user, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.col("revenue").cast(SUM_MONEY).alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("user_id"))
        .limit(n)
    )


REVENUE_PER_USER_SQL = """
WITH u AS (SELECT user_id, min(first_name || ' ' || last_name) AS user_name FROM shop_users
           WHERE user_id IS NOT NULL GROUP BY user_id),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT u.user_id, u.user_name,
       count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM u LEFT JOIN o ON o.user_id = u.user_id
GROUP BY u.user_id, u.user_name
ORDER BY total_revenue DESC NULLS LAST, u.user_id
LIMIT 20
"""


def top_products(products: DataFrame, items: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` sold products by line revenue (not units), ties by product_id."""
    return (
        sales_per_product(items)
        .join(products.select("product_id", "name", "category"), "product_id")
        .select(
            "product_id",
            "name",
            "category",
            F.col("units").cast("bigint").alias("units_sold"),
            F.col("revenue").cast(SUM_MONEY).alias("revenue_generated"),
        )
        .orderBy(F.desc_nulls_last("revenue_generated"), F.asc("product_id"))
        .limit(n)
    )


TOP_PRODUCTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT p.product_id, p.name, p.category,
       sum(i.quantity) AS units_sold,
       CAST(sum(i.line_total) AS DECIMAL(28,2)) AS revenue_generated
FROM shop_products p JOIN i ON i.product_id = p.product_id
GROUP BY p.product_id, p.name, p.category
ORDER BY revenue_generated DESC NULLS LAST, p.product_id
LIMIT 15
"""


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per calendar month, ascending."""
    return (
        unique_rows(orders, "order_id", "order_date", "total_amount")
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue"))
        .select(
            "order_month",
            "total_orders",
            F.col("revenue").cast(SUM_MONEY).alias("revenue"),
            average_money("revenue", "total_orders").alias("avg_order_value"),
        )
        .orderBy("order_month")
    )


MONTHLY_SALES_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders,
         sum(total_amount) AS revenue,
         sum(CAST(round(total_amount * 100) AS HUGEINT)) AS cents
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1)
SELECT order_month, total_orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(CASE WHEN cents IS NULL THEN NULL
                 WHEN cents >= 0 THEN ((2 * cents + total_orders) // (2 * total_orders)) / 100
                 ELSE -((2 * (-cents) + total_orders) // (2 * total_orders)) / 100 END
            AS DECIMAL(38,2)) AS avg_order_value
FROM m ORDER BY order_month
"""


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payment count and amount per method text as stored, largest amount first."""
    return (
        unique_rows(payments, "payment_id", "payment_method", "amount")
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount").cast(SUM_MONEY).alias("total_amount"),
        )
        .orderBy(F.desc_nulls_last("total_amount"), F.asc("payment_method"))
    )


PAYMENT_MIX_SQL = """
SELECT payment_method, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT * FROM shop_payments)
GROUP BY payment_method
ORDER BY total_amount DESC NULLS LAST, payment_method
"""


# ---------------------------------------------------------------------------
# Customer queries
# ---------------------------------------------------------------------------


def _user_attribute_join(attr: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    """Roll per-user order figures up to ``key`` of the one-row-per-user ``attr``."""
    per_user = orders_per_user(orders).select("user_id", "orders", "revenue")
    return (
        attr.join(per_user, "user_id", "left")
        .groupBy(key)
        .agg(
            F.count("*").alias("users"),
            F.count("orders").alias("buyers"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        )
    )


def signup_cohorts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month: users, users who ever ordered, their orders and revenue.

    A user's cohort is the month of its earliest known signup date; users
    without one form the null cohort.
    """
    cohort = (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(month_key(F.min("signup_date")).alias("signup_month"))
    )
    return _user_attribute_join(cohort, orders, "signup_month").orderBy(F.asc_nulls_first("signup_month"))


SIGNUP_COHORTS_SQL = """
WITH c AS (SELECT user_id, strftime(min(signup_date), '%Y-%m') AS signup_month
           FROM shop_users GROUP BY user_id),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT c.signup_month, count(DISTINCT c.user_id) AS users,
       count(DISTINCT o.user_id) AS buyers, count(DISTINCT o.order_id) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
FROM c LEFT JOIN o ON o.user_id = c.user_id
GROUP BY c.signup_month
"""


def highest_tier(users: DataFrame) -> DataFrame:
    """(user_id, loyalty_status): each user's highest normalized tier across its rows.

    Bronze < silver < gold < platinum; other spellings rank below bronze.
    """
    tier = normalized("loyalty_status")
    rank = F.coalesce(
        *[F.when(tier == F.lit(name), F.lit(r)) for name, r in LOYALTY_RANK.items()], F.lit(0)
    )
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.when(tier.isNotNull(), F.struct(rank.alias("r"), tier.alias("t")))).alias("best"))
        .select("user_id", F.col("best.t").alias("loyalty_status"))
    )


def revenue_by_loyalty(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users, buyers, orders and revenue per loyalty tier, each user in its highest one."""
    return _user_attribute_join(highest_tier(users), orders, "loyalty_status").orderBy(F.asc_nulls_first("loyalty_status"))


REVENUE_BY_LOYALTY_SQL = """
WITH t AS (
  SELECT user_id, lower(trim(loyalty_status)) AS tier,
         CASE lower(trim(loyalty_status)) WHEN 'bronze' THEN 1 WHEN 'silver' THEN 2
              WHEN 'gold' THEN 3 WHEN 'platinum' THEN 4 ELSE 0 END AS r
  FROM shop_users),
 b AS (SELECT user_id, arg_max(tier, r * 1000000 + 0) FILTER (WHERE tier IS NOT NULL) AS loyalty_status
       FROM t GROUP BY user_id),
 o AS (SELECT DISTINCT * FROM shop_orders)
SELECT b.loyalty_status, count(DISTINCT b.user_id) AS users, count(DISTINCT o.user_id) AS buyers,
       count(DISTINCT o.order_id) AS orders, CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
FROM b LEFT JOIN o ON o.user_id = b.user_id
GROUP BY b.loyalty_status
"""


def revenue_by_country(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers, orders and order revenue per trimmed user country.

    A user whose rows name several countries counts under each of them.
    """
    countries = (
        users.where(F.col("user_id").isNotNull())
        .select("user_id", F.trim("country").alias("country"))
        .distinct()
    )
    per_user = orders_per_user(orders).select("user_id", "orders", "revenue")
    return (
        countries.join(per_user, "user_id")
        .groupBy("country")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("country"))
    )


REVENUE_BY_COUNTRY_SQL = """
WITH c AS (SELECT DISTINCT user_id, trim(country) AS country FROM shop_users),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT c.country, count(DISTINCT o.user_id) AS buyers, count(DISTINCT o.order_id) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(28,2)) AS revenue
FROM c JOIN o ON o.user_id = c.user_id
GROUP BY c.country
"""


def user_order_summary(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every user's orders, revenue, lines, distinct products and first/last order."""
    order_user = unique_rows(orders, "order_id", "user_id").where(F.col("user_id").isNotNull())
    line_counts = (
        unique_rows(items, "order_id", "order_item_id", "product_id")
        .join(order_user, "order_id")
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_item_id").alias("lines"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    return (
        user_ids(users)
        .join(orders_per_user(orders), "user_id", "left")
        .join(line_counts, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.col("revenue").cast(SUM_MONEY).alias("revenue"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
            "first_order",
            "last_order",
        )
    )


USER_ORDER_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
     o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM shop_order_items),
     ou AS (SELECT u.user_id, count(DISTINCT o.order_id) AS orders, sum(o.total_amount) AS revenue,
                   min(o.order_date) AS first_order, max(o.order_date) AS last_order
            FROM u LEFT JOIN o ON o.user_id = u.user_id GROUP BY u.user_id),
     ol AS (SELECT o.user_id, count(DISTINCT i.order_item_id) AS lines,
                   count(DISTINCT i.product_id) AS products
            FROM o JOIN i ON i.order_id = o.order_id GROUP BY o.user_id)
SELECT ou.user_id, ou.orders, CAST(ou.revenue AS DECIMAL(28,2)) AS revenue,
       coalesce(ol.lines, 0) AS lines, coalesce(ol.products, 0) AS products,
       ou.first_order, ou.last_order
FROM ou LEFT JOIN ol ON ol.user_id = ou.user_id
"""


def top_users_by_country(users: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` users with the highest order revenue in each country.

    A user's country is the trimmed country all its rows agree on; users
    whose rows disagree, or hold no country, are left out.
    """
    country = F.trim("country")
    home = (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(country).alias("country"),
            F.max(country).alias("_max"),
            F.count_if(country.isNull()).alias("_nulls"),
        )
        .where((F.col("_nulls") == 0) & (F.col("country") == F.col("_max")))
        .select("user_id", "country")
    )
    ranked = home.join(
        orders_per_user(orders).where(F.col("revenue").isNotNull()).select("user_id", "orders", "revenue"),
        "user_id",
    )
    return top_k_per_group(ranked, ["country"], [F.desc("revenue"), F.asc("user_id")], k).select(
        "country",
        "rank",
        "user_id",
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
    )


TOP_USERS_BY_COUNTRY_SQL = """
WITH h AS (SELECT user_id, min(trim(country)) AS country FROM shop_users GROUP BY user_id
           HAVING count(*) FILTER (WHERE country IS NULL) = 0
              AND min(trim(country)) = max(trim(country))),
     o AS (SELECT DISTINCT * FROM shop_orders),
     r AS (SELECT h.country, h.user_id, sum(o.total_amount) AS revenue, count(DISTINCT o.order_id) AS orders
           FROM h JOIN o ON o.user_id = h.user_id GROUP BY h.country, h.user_id
           HAVING sum(o.total_amount) IS NOT NULL),
     k AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, user_id) AS rank FROM r)
SELECT country, CAST(rank AS INTEGER) AS rank, user_id, CAST(revenue AS DECIMAL(28,2)) AS revenue, orders
FROM k WHERE rank <= 3
"""


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Per month: distinct buyers, and those who had ordered in an earlier month.

    Each user's months are gathered once (a user has at most one entry per
    calendar month, so the list is bounded by the calendar span).
    """
    months = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set(month_key("order_date"))).alias("months"))
        .select(F.posexplode("months").alias("pos", "order_month"))
    )
    return (
        months.groupBy("order_month")
        .agg(F.count("*").alias("buyers"), F.count_if(F.col("pos") > 0).alias("returning"))
        .select(
            "order_month",
            "buyers",
            "returning",
            (F.col("buyers") - F.col("returning")).alias("new_buyers"),
        )
        .orderBy("order_month")
    )


REPEAT_BUYERS_SQL = """
WITH um AS (SELECT DISTINCT user_id, strftime(order_date, '%Y-%m') AS m FROM shop_orders
            WHERE user_id IS NOT NULL),
     f AS (SELECT user_id, min(m) AS first_m FROM um GROUP BY user_id)
SELECT um.m AS order_month, count(*) AS buyers, count(*) FILTER (WHERE um.m > f.first_m) AS returning,
       count(*) FILTER (WHERE um.m = f.first_m) AS new_buyers
FROM um JOIN f USING (user_id) GROUP BY um.m
"""


# ---------------------------------------------------------------------------
# Product queries
# ---------------------------------------------------------------------------


def product_sales(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every catalog product's units, revenue, orders and distinct buyers.

    Distinct counts are planned by Spark in two steps (first by product and
    value, then by product), so a best seller is spread over many tasks.
    """
    order_user = unique_rows_by(orders, "order_id", "order_id", "user_id")
    lines = unique_rows_by(items, "order_id", "order_item_id", "order_id", "product_id", "quantity", "line_total")
    sold = (
        lines.join(order_user, "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    return (
        products.select("product_id")
        .distinct()
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
            F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        )
    )


PRODUCT_SALES_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
     o AS (SELECT DISTINCT order_id, user_id FROM shop_orders)
SELECT p.product_id, coalesce(sum(i.quantity), 0) AS units,
       CAST(coalesce(sum(i.line_total), 0) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT i.order_id) AS orders, count(DISTINCT o.user_id) AS buyers
FROM shop_products p LEFT JOIN i ON i.product_id = p.product_id
LEFT JOIN o ON o.order_id = i.order_id
GROUP BY p.product_id
"""


def top_products_by_category(products: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by line revenue within each category."""
    ranked = sales_per_product(items).join(products.select("product_id", "category"), "product_id")
    return top_k_per_group(
        ranked, ["category"], [F.desc_nulls_last("revenue"), F.asc("product_id")], k
    ).select(
        "category",
        "rank",
        "product_id",
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
    )


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
     s AS (SELECT p.category, p.product_id, sum(i.line_total) AS revenue, sum(i.quantity) AS units
           FROM i JOIN shop_products p ON p.product_id = i.product_id GROUP BY p.category, p.product_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank
           FROM s)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(28,2)) AS revenue, units
FROM r WHERE rank <= 5
"""


def revenue_by_category(products: DataFrame, items: DataFrame) -> DataFrame:
    """Units, line revenue and distinct orders per category, largest revenue first."""
    lines = unique_rows_by(items, "order_id", "order_item_id", "order_id", "product_id", "quantity", "line_total")
    return (
        lines.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_total").cast(SUM_MONEY).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc("category"))
    )


REVENUE_BY_CATEGORY_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT p.category, sum(i.quantity) AS units, CAST(sum(i.line_total) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT i.order_id) AS orders
FROM i JOIN shop_products p ON p.product_id = i.product_id
GROUP BY p.category
ORDER BY revenue DESC NULLS LAST, p.category
"""


def monthly_category_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, line revenue and distinct orders per order month and category."""
    order_month = unique_rows_by(orders, "order_id", "order_id", "order_date").select(
        "order_id", month_key("order_date").alias("order_month")
    )
    lines = unique_rows_by(items, "order_id", "order_item_id", "order_id", "product_id", "quantity", "line_total")
    return (
        lines.join(products.select("product_id", "category"), "product_id")
        .join(order_month, "order_id")
        .groupBy("order_month", "category")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_total").cast(SUM_MONEY).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy("order_month", "category")
    )


MONTHLY_CATEGORY_SALES_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
     o AS (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS order_month FROM shop_orders)
SELECT o.order_month, p.category, sum(i.quantity) AS units,
       CAST(sum(i.line_total) AS DECIMAL(28,2)) AS revenue, count(DISTINCT i.order_id) AS orders
FROM i JOIN shop_products p ON p.product_id = i.product_id JOIN o ON o.order_id = i.order_id
GROUP BY o.order_month, p.category
"""


def product_pairs(items: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together in the most orders.

    Each order contributes each pair of its distinct products once. Pair
    counts are combined map-side before the shuffle, and the final top-k
    keeps only ``k`` rows per task.
    """
    basket = items.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders"))
        .orderBy(F.desc("orders"), "product_a", "product_b")
        .limit(k)
    )


PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 100
"""


def oversold_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products whose units sold exceed the stock on record (sales never reduce stock)."""
    return (
        sales_per_product(items)
        .join(products.select("product_id", "stock_qty"), "product_id")
        .where(F.col("units") > F.col("stock_qty"))
        .select(
            "product_id",
            "stock_qty",
            F.col("units").cast("bigint").alias("units_sold"),
            (F.col("units") - F.col("stock_qty")).cast("bigint").alias("excess"),
        )
    )


OVERSOLD_PRODUCTS_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM shop_order_items)
           GROUP BY product_id)
SELECT p.product_id, p.stock_qty, s.units AS units_sold, s.units - p.stock_qty AS excess
FROM s JOIN shop_products p ON p.product_id = s.product_id WHERE s.units > p.stock_qty
"""


# ---------------------------------------------------------------------------
# Time series and mixes
# ---------------------------------------------------------------------------


def daily_sales(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buyers per calendar day of order_date."""
    return (
        unique_rows(orders, "order_id", "order_date", "total_amount", "user_id")
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").cast(SUM_MONEY).alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .orderBy("order_day")
    )


DAILY_SALES_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
"""


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue, the change from the previous month and the running total.

    Every calendar month between the first and last month with orders gets a
    row. The month series has one row per month, so its window runs on a
    small table, not on the orders.
    """
    monthly = (
        unique_rows(orders, "order_id", "order_date", "total_amount")
        .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month_start"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    ordered = Window.orderBy("month_start")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each month also stands for the months without orders up to the next one.
    last = F.coalesce(F.add_months(F.lead("month_start").over(ordered), -1), "month_start")
    filled = (
        monthly.where(F.col("month_start").isNotNull())
        .withColumn("last", last)
        .withColumn("month", F.explode(F.sequence("month_start", "last", F.expr("INTERVAL 1 MONTH"))))
        .select(
            F.col("month").alias("month_start"),
            F.when(F.col("month") == F.col("month_start"), F.col("revenue")).alias("revenue"),
        )
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY))
    )
    return filled.select(
        month_key("month_start").alias("order_month"),
        "revenue",
        F.lag("revenue").over(ordered).cast(SUM_MONEY).alias("previous"),
        (F.col("revenue") - F.lag("revenue").over(ordered)).cast(T.DecimalType(29, 2)).alias("change"),
        F.sum("revenue").over(running).cast(T.DecimalType(38, 2)).alias("running_revenue"),
    ).orderBy("order_month")


MONTHLY_GROWTH_SQL = """
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS ms, sum(total_amount) AS revenue
           FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1),
     cal AS (SELECT unnest(generate_series((SELECT min(ms) FROM m), (SELECT max(ms) FROM m),
                                           INTERVAL 1 MONTH))::DATE AS ms),
     f AS (SELECT cal.ms, CAST(coalesce(m.revenue, 0) AS DECIMAL(28,2)) AS revenue
           FROM cal LEFT JOIN m ON m.ms = cal.ms)
SELECT strftime(ms, '%Y-%m') AS order_month, revenue,
       lag(revenue) OVER (ORDER BY ms) AS previous,
       CAST(revenue - lag(revenue) OVER (ORDER BY ms) AS DECIMAL(29,2)) AS change,
       CAST(sum(revenue) OVER (ORDER BY ms) AS DECIMAL(38,2)) AS running_revenue
FROM f
"""


STATUSES = ("pending", "shipped", "delivered", "cancelled")


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Per month: orders in each normalized status, other statuses, cancelled share."""
    status = normalized("status")
    counts = [F.count_if(status == F.lit(s)).alias(s) for s in STATUSES]
    known = status.isin(*STATUSES)
    return (
        unique_rows(orders, "order_id", "order_date", "status")
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            *counts,
            F.count_if(F.coalesce(~known, F.lit(True))).alias("other"),
        )
        .withColumn("cancelled_share", F.col("cancelled").cast("double") / F.col("orders"))
        .orderBy("order_month")
    )


MONTHLY_STATUS_MIX_SQL = """
WITH o AS (SELECT strftime(order_date, '%Y-%m') AS order_month, lower(trim(status)) AS s
           FROM (SELECT DISTINCT * FROM shop_orders))
SELECT order_month, count(*) AS orders,
       count(*) FILTER (WHERE s = 'pending') AS pending,
       count(*) FILTER (WHERE s = 'shipped') AS shipped,
       count(*) FILTER (WHERE s = 'delivered') AS delivered,
       count(*) FILTER (WHERE s = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('pending','shipped','delivered','cancelled')) AS other,
       (count(*) FILTER (WHERE s = 'cancelled'))::DOUBLE / count(*) AS cancelled_share
FROM o GROUP BY order_month
"""


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Order count, order value and share of all orders per normalized status.

    The share's denominator is a window over the grouped result, one row per
    status, so it adds no pass over the orders.
    """
    grouped = (
        unique_rows(orders, "order_id", "status", "total_amount")
        .groupBy(normalized("status").alias("status"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").cast(SUM_MONEY).alias("amount"))
    )
    return grouped.withColumn(
        "share", F.col("orders").cast("double") / F.sum("orders").over(Window.partitionBy())
    ).orderBy(F.desc("orders"), F.asc_nulls_first("status"))


ORDER_STATUS_MIX_SQL = """
SELECT lower(trim(status)) AS status, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
"""


def payment_status_mix(payments: DataFrame) -> DataFrame:
    """Payment count and amount per normalized method and status."""
    return (
        unique_rows(payments, "payment_id", "payment_method", "payment_status", "amount")
        .groupBy(
            normalized("payment_method").alias("payment_method"),
            normalized("payment_status").alias("payment_status"),
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").cast(SUM_MONEY).alias("amount"))
        .orderBy("payment_method", "payment_status")
    )


PAYMENT_STATUS_MIX_SQL = """
SELECT lower(trim(payment_method)) AS payment_method, lower(trim(payment_status)) AS payment_status,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1, 2
"""


def monthly_payment_mix(payments: DataFrame) -> DataFrame:
    """Payment count and amount per month of payment and normalized method."""
    return (
        unique_rows(payments, "payment_id", "payment_date", "payment_method", "amount")
        .groupBy(
            month_key("payment_date").alias("payment_month"),
            normalized("payment_method").alias("payment_method"),
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").cast(SUM_MONEY).alias("amount"))
        .orderBy("payment_month", "payment_method")
    )


MONTHLY_PAYMENT_MIX_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS payment_month, lower(trim(payment_method)) AS payment_method,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1, 2
"""


def payment_latency(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Minutes from order to payment per stored payment method."""
    from tillroll.functions.columns import minutes_between

    order_time = unique_rows(orders, "order_id", "order_date")
    timed = (
        unique_rows(payments, "payment_id", "order_id", "payment_method", "payment_date")
        .join(order_time, "order_id")
        .select("payment_method", minutes_between("order_date", "payment_date").alias("minutes"))
    )
    return (
        timed.groupBy("payment_method")
        .agg(
            F.count("*").alias("payments"),
            F.avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
            F.count_if(F.col("minutes") > 1440).alias("over_one_day"),
        )
        .orderBy("payment_method")
    )


PAYMENT_LATENCY_SQL = """
WITH p AS (SELECT * FROM (SELECT DISTINCT * FROM shop_payments) p
           JOIN (SELECT DISTINCT order_id, order_date FROM shop_orders) o USING (order_id)),
     m AS (SELECT payment_method, (epoch_us(payment_date) - epoch_us(order_date)) / 60000000.0 AS minutes FROM p)
SELECT payment_method, count(*) AS payments, avg(minutes)::DOUBLE AS avg_minutes,
       max(minutes)::DOUBLE AS max_minutes, count(*) FILTER (WHERE minutes > 1440) AS over_one_day
FROM m GROUP BY payment_method
"""


def basket_size_stats(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... lines, with their summed units."""
    per_order = (
        unique_rows(items, "order_item_id", "order_id", "quantity")
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    return (
        orders.select("order_id")
        .distinct()
        .join(per_order, "order_id", "left")
        .groupBy(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        )
        .orderBy("lines")
    )


BASKET_SIZE_STATS_SQL = """
WITH i AS (SELECT order_id, count(DISTINCT order_item_id) AS lines, sum(quantity) AS units
           FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id),
     o AS (SELECT DISTINCT order_id FROM shop_orders)
SELECT coalesce(i.lines, 0) AS lines, count(*) AS orders, coalesce(sum(i.units), 0) AS units
FROM o LEFT JOIN i USING (order_id) GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Retention and payment outcomes
# ---------------------------------------------------------------------------


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each signup cohort that orders in each later month.

    A user's cohort is the month of its earliest known signup date. For
    every cohort and month offset from 0 on, active_users counts the cohort's
    users with an order in that month. Orders dated before the signup month
    (the exports do not enforce the order) are left out.
    """
    cohort = (
        users.where(F.col("user_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("user_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_start"))
    )
    sizes = cohort.groupBy("cohort_start").agg(F.count("*").alias("cohort_users"))
    active_months = orders.select(
        "user_id", F.trunc(F.to_date("order_date"), "month").alias("month_start")
    ).distinct()
    offset = F.months_between("month_start", "cohort_start").cast("int")
    active = (
        active_months.join(cohort, "user_id")
        .select("cohort_start", offset.alias("months_since_signup"))
        .where(F.col("months_since_signup") >= 0)
        .groupBy("cohort_start", "months_since_signup")
        .agg(F.count("*").alias("active_users"))
    )
    return (
        active.join(sizes, "cohort_start")
        .select(
            month_key("cohort_start").alias("signup_month"),
            "months_since_signup",
            "cohort_users",
            "active_users",
            (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        )
        .orderBy("signup_month", "months_since_signup")
    )


COHORT_RETENTION_SQL = """
WITH c AS (SELECT user_id, date_trunc('month', min(signup_date)) AS cs FROM shop_users
           WHERE user_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY user_id),
     s AS (SELECT cs, count(*) AS cohort_users FROM c GROUP BY cs),
     a AS (SELECT DISTINCT o.user_id, date_trunc('month', o.order_date) AS ms FROM shop_orders o),
     x AS (SELECT c.cs, CAST(date_diff('month', c.cs, a.ms) AS INTEGER) AS k, count(*) AS active_users
           FROM a JOIN c USING (user_id) WHERE a.ms >= c.cs GROUP BY 1, 2)
SELECT strftime(x.cs, '%Y-%m') AS signup_month, x.k AS months_since_signup, s.cohort_users, x.active_users,
       x.active_users::DOUBLE / s.cohort_users AS retention
FROM x JOIN s USING (cs)
"""


def payment_outcome_rates(payments: DataFrame) -> DataFrame:
    """Per month of payment and normalized method: attempts, failures, refunds and their rates."""
    status = normalized("payment_status")
    return (
        unique_rows(payments, "payment_id", "payment_date", "payment_method", "payment_status")
        .groupBy(
            month_key("payment_date").alias("payment_month"),
            normalized("payment_method").alias("payment_method"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == F.lit("failed")).alias("failed"),
            F.count_if(status == F.lit("refunded")).alias("refunded"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("attempts"))
        .withColumn("refund_rate", F.col("refunded") / F.col("attempts"))
        .orderBy("payment_month", "payment_method")
    )


PAYMENT_OUTCOME_RATES_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS payment_month, lower(trim(payment_method)) AS payment_method,
       count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(payment_status)) = 'failed') AS failed,
       count(*) FILTER (WHERE lower(trim(payment_status)) = 'refunded') AS refunded,
       (count(*) FILTER (WHERE lower(trim(payment_status)) = 'failed'))::DOUBLE / count(*) AS failure_rate,
       (count(*) FILTER (WHERE lower(trim(payment_status)) = 'refunded'))::DOUBLE / count(*) AS refund_rate
FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Customer segments by recency, frequency and monetary value
# ---------------------------------------------------------------------------

RFM_QUANTILES = [0.2, 0.4, 0.6, 0.8]


def _score(column: str, cutoffs: list[float], higher_is_better: bool = True):
    """1..5 by the quintile ``column`` falls in; 5 is best."""
    score = F.lit(1)
    for c in cutoffs:
        score = score + F.when(F.col(column) > F.lit(c), 1).otherwise(0)
    return score if higher_is_better else F.lit(6) - score


def rfm_segments(orders: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Score every buyer 1..5 on recency, frequency and spend, and name a segment.

    Recency is days from the buyer's last order to the latest order in the
    data. Quintile cutoffs come from ``approxQuantile`` (a distributed sketch;
    only the twelve cutoffs reach the Spark driver). Segments: champions
    (recent, frequent, high spend), at_risk (frequent once, not recent), loyal
    (frequent), new (recent, one order), hibernating (neither recent nor
    frequent), regular otherwise.
    """
    per_user = orders_per_user(orders)
    latest = unique_rows(orders, "order_id", "order_date").agg(F.max("order_date")).first()[0]
    metrics = per_user.select(
        "user_id",
        F.date_diff(F.lit(latest).cast("date"), F.to_date("last_order")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("monetary"),
    )
    cutoffs = metrics.select(
        F.col("recency_days").cast("double"), F.col("frequency").cast("double"), F.col("monetary").cast("double")
    ).approxQuantile(["recency_days", "frequency", "monetary"], RFM_QUANTILES, relative_error)
    scored = metrics.select(
        "*",
        _score("recency_days", cutoffs[0], higher_is_better=False).alias("r_score"),
        _score("frequency", cutoffs[1]).alias("f_score"),
        _score("monetary", cutoffs[2]).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when(f >= 4, "loyal")
        .when((r >= 4) & (F.col("frequency") == 1), "new")
        .when((r <= 2) & (f <= 2), "hibernating")
        .otherwise("regular")
    )
    return scored.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        r.cast("int").alias("r_score"),
        f.cast("int").alias("f_score"),
        m.cast("int").alias("m_score"),
        segment.alias("segment"),
    )
