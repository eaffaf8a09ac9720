"""Recommendations, the sales mart, and the way from generated files to an analysis."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import golden
from compare import normalized_rows, spark_rows
from tillroll import __main__ as command_line
from tillroll import schemas
from tillroll.operators import recommend
from tillroll.plans import workflow
from tillroll.session import new_work_dir
from tillroll.sources.tables import Warehouse


def test_recommendations_match_a_plain_count(spark):
    draw = random.Random(5)
    # Product 1 is in every second order, and user 1 places a third of them.
    baskets = {k: {draw.randint(1, 30) for _ in range(4)} | ({1} if k % 2 else set()) for k in range(300)}
    buyers = {k: None if k % 40 == 0 else 1 if k % 3 == 0 else draw.randint(2, 40) for k in baskets}
    together, bought = defaultdict(Counter), defaultdict(set)
    for k, basket in baskets.items():
        basket -= {30}  # not in the catalog
        for p in basket:
            together[p].update(basket - {p})
            if buyers[k]:
                bought[buyers[k]].add(p)
    want = set()
    for user, own in bought.items():
        score = Counter()
        for p in own:
            for q, n in sorted(together[p].items(), key=lambda x: (-x[1], x[0]))[:10]:
                score[q] += n if q not in own else 0
        best = sorted((-n, q) for q, n in score.items() if n)[:5]
        want |= {(user, k, q, -n) for k, (n, q) in enumerate(best, 1)}
    products = spark.createDataFrame([(p,) for p in range(1, 30)], "product_id bigint")
    orders = spark.createDataFrame(list(buyers.items()) * 2, "order_id bigint, user_id bigint")
    lines = [(k, p) for k, basket in baskets.items() for p in basket | {30}] + [(999, 1), (999, 2)]
    items = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    assert {tuple(r) for r in recommend.recommend_products(products, orders, items).collect()} == want


def test_workflow_keeps_its_laws(spark):
    run = new_work_dir(spark, "test-workflow")
    found = workflow.run_workflow(spark, f"{run}/csv", f"{run}/warehouse", users=150, products=30, orders=400, seed=9)
    results = defaultdict(list)
    for r in found.orderBy("query_order", "position").collect():
        results[r["query"]].append(json.loads(r["row"], parse_float=Decimal))
    assert list(results) == ["revenue_per_user", "top_products", "monthly_sales", "payment_mix"]
    assert [len(results[q]) for q in ("revenue_per_user", "top_products")] == [20, 15]
    assert sum(r["total_orders"] for r in results["monthly_sales"]) == 400
    assert sum(r["payment_count"] for r in results["payment_mix"]) == 400
    assert sum(r["revenue"] for r in results["monthly_sales"]) == sum(r["total_amount"] for r in results["payment_mix"])
    # A later job finds the tables, and a second run with the same seed gives the same analysis.
    assert Warehouse(spark, f"{run}/warehouse").read(schemas.ORDERS).count() == 400
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = workflow.run_workflow(spark, f"{run}/csv2", f"{run}/warehouse", users=150, products=30, orders=400, seed=9)
        assert normalized_rows(spark_rows(again)) == normalized_rows(spark_rows(found))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_the_steps_run_from_the_command_line(spark, capsys, tmp_path):
    csv, tables = new_work_dir(spark, "test-cli-csv"), new_work_dir(spark, "test-cli-tables")
    question = tmp_path / "orders_by_status.sql"
    question.write_text("SELECT count(*) AS how_many FROM shop_orders")
    for argv in (
        ["generate", csv, "--users", "30", "--products", "12", "--orders", "57"],
        ["load", csv, tables],
        ["analyze", tables],
        ["sql", tables, str(question)],
    ):
        assert command_line.main(argv) == 0
    told = capsys.readouterr().out
    assert "payment_mix" in told and "orders_by_status" in told and "57" in told
