"""The payment-failure model: it learns a planted signal and stays calibrated."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll.operators import model
from tillroll.sources.tables import read_table


def test_learns_a_planted_signal(spark):
    # Made-up attempts: cash on delivery fails three times in four, other methods one in twenty.
    start = dt.datetime(2025, 1, 1)
    orders, payments = [], []
    for i in range(1, 4001):
        method = ["card", "upi", "cod", "net_banking"][i % 4]
        fails = (i // 4) % 4 != 0 if method == "cod" else (i // 4) % 20 == 0
        when = start + dt.timedelta(hours=i)
        orders.append((i, 1 + i % 50, when))
        payments.append((i, i, method, 100.0 + i % 37, "failed" if fails else "completed",
                         when + dt.timedelta(minutes=30)))
    orders_df = spark.createDataFrame(orders, "order_id bigint, user_id bigint, order_date timestamp_ntz")
    payments_df = spark.createDataFrame(
        payments,
        "payment_id bigint, order_id bigint, payment_method string, amount double, payment_status string, "
        "payment_date timestamp_ntz",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    users_df = spark.createDataFrame([(u, "gold") for u in range(1, 51)], "user_id bigint, loyalty_status string")
    scores, auc = model.payment_failure_model(orders_df, payments_df, users_df)
    assert auc > 0.8
    by_method = {
        r["m"]: r["p"]
        for r in scores.join(payments_df.select("payment_id", F.col("payment_method").alias("m")), "payment_id")
        .groupBy("m")
        .agg(F.avg("failure_probability").alias("p"))
        .collect()
    }
    assert by_method["cod"] > 0.5 > by_method["card"]


def test_calibrated_on_held_out_attempts(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores, auc = model.payment_failure_model(
        read_table(spark, source, "shop_orders"),
        read_table(spark, source, "shop_payments"),
        read_table(spark, source, "shop_users"),
    )
    held_out = scores.where(F.col("split") == "test").agg(
        F.avg("failure_probability").alias("predicted"), F.avg(F.col("failed").cast("double")).alias("actual")
    ).first()
    assert abs(held_out.predicted - held_out.actual) < 0.03
    assert 0.4 < auc <= 1.0
    assert scores.count() == read_table(spark, source, "shop_payments").select("payment_id").distinct().count()


def test_a_users_tier_is_the_highest(spark, small_dir):
    users = spark.createDataFrame([(1, "silver"), (1, " Platinum"), (2, "gold"), (2, "silver")], "user_id bigint, loyalty_status string")
    orders, payments = (read_table(spark, small_dir, name) for name in ("shop_orders", "shop_payments"))
    orders = orders.withColumn("user_id", F.col("order_id") % 2 + 1)
    tiers = model.attempt_features(orders, payments, users).select("tier").distinct().collect()
    assert {r.tier for r in tiers} - {"unknown"} == {"platinum", "gold"}
