"""Approximate aggregates for sizes where exact ones cost too much.

Distinct buyers use a Theta sketch: each task keeps at most 2^k hashes per
group and the sketches merge after the shuffle, so memory per group is fixed
however many buyers there are. Below 2^k distinct values a Theta sketch
keeps every hash, so small months are counted exactly. Quantiles use
``percentile_approx``, whose answers are actual values of the column with
a rank error of at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_key
from tillroll.operators.common import unique_rows

# 2^14 hashes per sketch: exact below 16,384 buyers, about 0.8% relative
# standard error above, so 5% is more than six standard errors away.
THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers(orders: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Per month: estimated distinct buyers and the exact count of distinct order rows."""
    with_user = unique_rows(orders, "order_id", "user_id", "order_date").where(F.col("user_id").isNotNull())
    return (
        with_user.groupBy(month_key("order_date").alias("order_month"))
        .agg(
            F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries)).cast("bigint").alias("buyers_estimate"),
            F.count("*").alias("orders"),
        )
        .orderBy("order_month")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: order count and approximate median, 90th and 99th percentile of total_amount."""
    valued = unique_rows(orders, "order_id", "order_date", "total_amount").where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        valued.groupBy(month_key("order_date").alias("order_month"))
        .agg(F.count("*").alias("orders"), q.alias("_q"))
        .select(
            "order_month",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy("order_month")
    )


def heavy_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all distinct order lines.

    Per-product line counts are combined map-side, so the shuffle carries
    one partial count per product per task; that is as small as a
    heavy-hitter sketch would be, and exact, so the counts are reported as
    they are.
    """
    lines = unique_rows(items, "order_item_id", "product_id")
    counts = lines.groupBy("product_id").agg(F.count("*").alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate")).scalar()
    return (
        counts.select("product_id", "lines_estimate", (F.col("lines_estimate") / total).alias("share"))
        .where(F.col("share") >= min_share)
        .orderBy(F.desc("lines_estimate"), "product_id")
    )
