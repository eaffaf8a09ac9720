"""Hot keys: one order or one group holding most rows still spreads over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.common import ordered_ranges, top_k_per_group


def _lines(spark):
    # Made-up lines: order 7 holds 9,000 of 10,000 lines; the rest are spread out.
    hot = spark.range(0, 9000).select(F.lit(7).cast("bigint").alias("order_id"), F.col("id").alias("order_item_id"))
    rest = spark.range(9000, 10000).select((F.col("id") % 500).alias("order_id"), F.col("id").alias("order_item_id"))
    return hot.unionByName(rest)


def test_hot_key_is_split_across_ranges(spark):
    tagged = ordered_ranges(_lines(spark), ["order_id", "order_item_id"], 8)
    sizes = [r["n"] for r in tagged.groupBy("_bucket").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) > 4
    assert max(sizes) < 5000


def test_top_k_in_a_hot_group(spark):
    # Made-up scores: group 'a' holds nearly every row.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 4990, "a").otherwise("b").alias("g"), F.col("id").alias("key"),
        ((F.col("id") * 37) % 101).alias("score"),
    )
    got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("key")], 3).orderBy("g", "rank").collect()
    a = sorted(((-(i * 37 % 101), i) for i in range(4990)))[:3]
    assert [(r.g, r.rank, r.key) for r in got if r.g == "a"] == [("a", n + 1, k) for n, (_, k) in enumerate(a)]
    assert [r.rank for r in got if r.g == "b"] == [1, 2, 3]
