"""Approximate aggregates within their bounds; account groups against union-find."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from compare import duck_views
from tillroll import jobs
from tillroll.operators import identity


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_buyers_within_five_percent(spark, source):
    con = duck_views(source)
    exact = dict(
        con.execute(
            "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT user_id) FROM shop_orders "
            "WHERE user_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    orders = dict(
        con.execute(
            "SELECT strftime(order_date, '%Y-%m'), count(*) FROM (SELECT DISTINCT * FROM shop_orders) "
            "WHERE user_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["order_month"]: r for r in jobs.approx_distinct_buyers(spark, source).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        est = got[month]["buyers_estimate"]
        assert got[month]["orders"] == orders[month]
        if n < 100:
            assert est == n
        assert abs(est - n) <= 0.05 * n


def test_quantiles_are_order_totals_near_their_rank(spark, source):
    con = duck_views(source)
    frame = con.execute(
        "SELECT strftime(order_date, '%Y-%m') AS m, total_amount FROM (SELECT DISTINCT * FROM shop_orders) "
        "WHERE total_amount IS NOT NULL"
    ).df()
    got = {r["order_month"]: r for r in jobs.approx_order_value_quantiles(spark, source).collect()}
    for month, group in frame.groupby("m"):
        values = sorted(float(v) for v in group.total_amount)
        n = len(values)
        row = got[month]
        assert row["orders"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = float(row[name])
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_products_bounds(spark, source):
    con = duck_views(source)
    counts = dict(
        con.execute("SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1").fetchall()
    )
    n = sum(counts.values())
    got = {r["product_id"]: r for r in jobs.heavy_products(spark, source).collect()}
    for product, c in counts.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.005 * n:
            assert product not in got
    for product, row in got.items():
        assert abs(row["lines_estimate"] - counts[product]) <= 0.001 * n
        assert abs(row["share"] - row["lines_estimate"] / n) < 1e-9


def _union_find_groups(users: pd.DataFrame):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for row in users.itertuples():
        if pd.isna(row.user_id):
            continue
        uid = int(row.user_id)
        find(uid)
        keys = []
        if isinstance(row.email, str):
            keys.append(("e", row.email.strip().lower()))
        if isinstance(row.phone, str):
            keys.append(("p", row.phone))
        for key in keys:
            if key in owner:
                union(owner[key], uid)
            else:
                owner[key] = uid
    groups = {}
    for uid in parent:
        groups.setdefault(find(uid), []).append(uid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_identity_groups_match_union_find(spark, source):
    users = pd.read_parquet(os.path.join(source, "shop_users.parquet"))
    want = _union_find_groups(users)
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in jobs.user_identity_groups(spark, source).collect()}
    assert got == want


def test_identity_groups_follow_chains(spark):
    # Made-up accounts: 1-2 share an email (case and blanks differ), 2-3 a phone, 4 stands alone.
    users = spark.createDataFrame(
        [
            (3, "c@x.test", "555-1"),
            (1, " A@x.test", None),
            (2, "a@x.test ", "555-1"),
            (4, "d@x.test", "555-9"),
            (5, None, None),
        ],
        "user_id bigint, email string, phone string",
    )
    from tillroll.operators.identity import user_identity_groups

    got = sorted(tuple(r) for r in user_identity_groups(users).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_long_chains_settle(spark):
    # Made-up accounts in random order, each sharing a phone with the next.
    order = list(range(1, 301))
    random.Random(3).shuffle(order)
    rows = [(user, None, f"555-{k}") for k, user in enumerate(order)] + [(user, None, f"555-{k + 1}") for k, user in enumerate(order[:-1])]
    users = spark.createDataFrame(rows, "user_id bigint, email string, phone string")
    assert {tuple(r) for r in identity.user_identity_groups(users).collect()} == {(user, 1, 300) for user in order}


def test_rfm_segments_scores_and_labels(spark, source):
    from pyspark.sql import functions as F

    con = duck_views(source)
    exact = dict(
        con.execute(
            "SELECT user_id, count(*) FROM (SELECT DISTINCT order_id, user_id FROM shop_orders) "
            "WHERE user_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = jobs.rfm_segments(spark, source)
    rows = got.collect()
    assert {r.user_id: r.frequency for r in rows} == exact
    for r in rows:
        assert all(1 <= s <= 5 for s in (r.r_score, r.f_score, r.m_score))
        assert r.recency_days >= 0
        if r.segment == "champions":
            assert min(r.r_score, r.f_score, r.m_score) >= 4
        if r.r_score <= 2 and r.f_score >= 3:
            assert r.segment == "at_risk"
        if r.segment == "new":
            assert r.frequency == 1 and r.r_score >= 4
    # Recency scores follow recency: a more recent buyer never scores lower.
    ordered = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(ordered, ordered[1:]))
    spend = got.groupBy("m_score").agg(F.count("*").alias("n")).collect()
    assert len(spend) == 5 and all(abs(s.n / len(rows) - 0.2) < 0.05 for s in spend)
