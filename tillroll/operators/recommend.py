"""Products to recommend to each buyer, judged by what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import top_k_per_group, unique_rows


def _baskets(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, user_id, product_id): each product of an order once; product and order must exist."""
    catalog = products.select("product_id").where("product_id IS NOT NULL").distinct()
    lines = unique_rows(items, "order_id", "product_id").join(catalog, "product_id", "left_semi")
    return lines.join(unique_rows(orders, "order_id", "user_id"), "order_id").select("order_id", "user_id", "product_id")


def companions(baskets: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others found in the most orders with it: product_id, companion, together.

    A pair is counted once per order and then turned round, so only half of
    the pairs are shuffled. At most ``k`` rows a product are left.
    """
    a = baskets.select("order_id", F.col("product_id").alias("a"))
    b = baskets.select("order_id", F.col("product_id").alias("b"))
    counts = a.join(b, "order_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("together"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion"))))
    pairs = counts.select(both.alias("pair"), "together").select("pair.*", "together")
    return top_k_per_group(pairs, ["product_id"], [F.desc("together"), F.asc("companion")], k, "_rank").drop("_rank")


def recommend_products(
    products: DataFrame, orders: DataFrame, items: DataFrame, n: int = 5, per_product: int = 10
) -> DataFrame:
    """The ``n`` best products each buyer has not bought: user_id, position, product_id and score.

    The score of a product adds up the orders it shares with each of the
    buyer's purchases, over the ``per_product`` closest companions of each.
    Ties go to the smaller product_id. The companions are a small table (a few
    rows for each product of the catalog), so Spark broadcasts it once it has
    measured it, and a best seller's buyers stay spread over all tasks; a
    larger one is joined by shuffle with skewed products split.
    """
    baskets = _baskets(products, orders, items)
    bought = baskets.where("user_id IS NOT NULL").select("user_id", "product_id").distinct()
    scores = (
        bought.join(companions(baskets, per_product), "product_id")
        .groupBy("user_id", F.col("companion").alias("product_id"))
        .agg(F.sum("together").alias("score"))
        .join(bought, ["user_id", "product_id"], "left_anti")
    )
    best = top_k_per_group(scores, ["user_id"], [F.desc("score"), F.asc("product_id")], n, "position")
    return best.select("user_id", F.col("position").cast("bigint").alias("position"), "product_id", "score")


RECOMMEND_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM shop_order_items
           WHERE order_id IN (SELECT order_id FROM shop_orders)
             AND product_id IN (SELECT product_id FROM shop_products)),
     t AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS n
           FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
     c AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY p ORDER BY n DESC, q) <= 10),
     bought AS (SELECT DISTINCT o.user_id, l.product_id AS p
                FROM l JOIN shop_orders o ON o.order_id = l.order_id WHERE o.user_id IS NOT NULL),
     s AS (SELECT b.user_id, c.q, sum(c.n) AS score FROM bought b JOIN c ON c.p = b.p
           WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = b.user_id AND x.p = c.q) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, q) AS position FROM s)
SELECT user_id, position, q AS product_id, CAST(score AS BIGINT) AS score FROM r WHERE position <= 5
"""
