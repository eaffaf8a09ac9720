"""The headline queries and the checks on a hand-written shop with known answers."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

import golden
from tillroll import schemas
from tillroll.operators import analytics, quality


@pytest.fixture()
def shop(spark):
    return golden.tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_per_user(shop):
    got = rows(analytics.revenue_per_user(shop[schemas.USERS], shop[schemas.ORDERS]))
    assert got == [
        (1, "Ada Stone", 2, D("230.01")),
        (2, "Ben Reyes", 2, D("230.01")),
        (3, "Ada Stone", 1, D("20.00")),
        (4, "Dee Okoro", 1, D("0.00")),
        (5, "Eli Novak", 0, None),
    ]
    assert rows(analytics.revenue_per_user(shop[schemas.USERS], shop[schemas.ORDERS], n=1)) == [
        (1, "Ada Stone", 2, D("230.01"))
    ]


def test_top_products_drops_unsold(shop):
    assert rows(analytics.top_products(shop[schemas.PRODUCTS], shop[schemas.ORDER_ITEMS])) == [
        (1, "Desk Lamp", "home", 4, D("400.00")),
        (2, "Trail Cap", "sports", 2, D("40.00")),
        (3, "Pocket Atlas", "books", 2, D("20.02")),
        (4, "Hand Cream", "beauty", 2, D("20.00")),
    ]


def test_top_products_ranks_by_revenue_not_units(spark):
    changed = dict(golden.ROWS)
    changed[schemas.ORDER_ITEMS] = [r if r[0] != 7 else (7, 5, 4, 3, D("10.00"), D("30.00"))
                                    for r in golden.ORDER_ITEMS]
    shop = golden.tables(spark, changed)
    order = [r[0] for r in rows(analytics.top_products(shop[schemas.PRODUCTS], shop[schemas.ORDER_ITEMS]))]
    assert order == [1, 2, 4, 3]


def test_monthly_sales_half_cent_and_gaps(shop):
    assert rows(analytics.monthly_sales(shop[schemas.ORDERS])) == [
        ("2024-12", 1, D("220.00"), D("220.00")),
        ("2025-01", 2, D("210.01"), D("105.01")),
        ("2025-03", 3, D("50.01"), D("16.67")),
    ]


def test_payment_mix_counts_every_status(shop):
    assert rows(analytics.payment_mix(shop[schemas.PAYMENTS])) == [
        ("card", 2, D("420.00")),
        ("cod", 1, D("30.01")),
        ("upi", 2, D("30.01")),
        ("net_banking", 1, D("0.00")),
    ]


def test_only_headers_give_empty_results(spark):
    empty = {name: [] for name in schemas.TABLES}
    empty[schemas.USERS] = golden.USERS
    empty[schemas.PRODUCTS] = golden.PRODUCTS
    shop = golden.tables(spark, empty)
    got = rows(analytics.revenue_per_user(shop[schemas.USERS], shop[schemas.ORDERS]))
    assert [(r[0], r[2], r[3]) for r in got] == [(i, 0, None) for i in range(1, 6)]
    assert analytics.top_products(shop[schemas.PRODUCTS], shop[schemas.ORDER_ITEMS]).isEmpty()
    assert analytics.monthly_sales(shop[schemas.ORDERS]).isEmpty()
    assert analytics.payment_mix(shop[schemas.PAYMENTS]).isEmpty()


def test_clean_shop_passes_every_check(shop):
    assert quality.check_primary_key(shop).isEmpty()
    assert quality.check_unique(shop).isEmpty()
    assert quality.check_foreign_key(shop).isEmpty()
    assert {r[2] for r in rows(quality.check_not_null(shop))} == {0}
    assert quality.check_not_null(shop).count() == 23
    assert quality.check_refund_rule(shop[schemas.ORDERS], shop[schemas.PAYMENTS]).isEmpty()


def _with(spark, table, change):
    changed = dict(golden.ROWS)
    changed[table] = change(list(golden.ROWS[table]))
    return golden.tables(spark, changed)


def test_each_bad_input_gives_its_violation(spark):
    shop = _with(spark, schemas.USERS, lambda r: [(1, None, *r[0][2:])] + r[1:])
    nulls = {(t, c): n for t, c, n in rows(quality.check_not_null(shop))}
    assert nulls[(schemas.USERS, "first_name")] == 1 and sum(nulls.values()) == 1

    shop = _with(spark, schemas.PRODUCTS, lambda r: r + [r[4]])
    assert rows(quality.check_primary_key(shop)) == [(schemas.PRODUCTS, 5, 2)]

    shop = _with(spark, schemas.USERS, lambda r: r[:4] + [(None, *r[4][1:])])
    assert rows(quality.check_primary_key(shop)) == [(schemas.USERS, None, 1)]

    shop = _with(spark, schemas.USERS, lambda r: r[:2] + [(3, "Ada", "Stone", "ada@example.com", *r[2][4:])] + r[3:])
    assert rows(quality.check_unique(shop)) == [(schemas.USERS, "email", "ada@example.com", 2)]
    shop = _with(spark, schemas.USERS, lambda r: r[:2] + [(3, "Ada", "Stone", "ADA@example.com", *r[2][4:])] + r[3:])
    assert quality.check_unique(shop).isEmpty()

    shop = _with(spark, schemas.PAYMENTS, lambda r: [r[0], (*r[1][:6], "PAY0000001")] + r[2:])
    assert rows(quality.check_unique(shop)) == [(schemas.PAYMENTS, "transaction_id", "PAY0000001", 2)]

    shop = _with(spark, schemas.ORDER_ITEMS, lambda r: r[:6] + [(7, 5, 99, *r[6][3:])])
    assert rows(quality.check_foreign_key(shop)) == [("order_items.product_id", 7, 99, 1)]
    shop = _with(spark, schemas.ORDERS, lambda r: [(1, 99, *r[0][2:])] + r[1:])
    assert rows(quality.check_foreign_key(shop)) == [("orders.user_id", 1, 99, 1)]


def test_refund_rule_judges_latest_payment(spark):
    shop = _with(spark, schemas.PAYMENTS, lambda r: r[:2] + [(*r[2][:4], "completed", *r[2][5:])] + r[3:])
    assert rows(quality.check_refund_rule(shop[schemas.ORDERS], shop[schemas.PAYMENTS])) == [(3, 3, "completed")]


def test_user_exported_twice_counts_once(spark):
    # User 2 appears again with a changed profile (next tier, email trimmed), as re-exports do.
    changed = dict(golden.ROWS)
    again = (2, "Ben", "Reyes", "ben@example.com", "+1-555-0101x12", golden.day("2024-06-01"), "silver", "Trinidad & Tobago")
    changed[schemas.USERS] = golden.USERS + [again]
    shop = golden.tables(spark, changed)
    got = rows(analytics.revenue_per_user(shop[schemas.USERS], shop[schemas.ORDERS]))
    assert got[1] == (2, "Ben Reyes", 2, D("230.01"))
    tiers = {r.loyalty_status: (r.users, r.orders) for r in analytics.revenue_by_loyalty(
        shop[schemas.USERS], shop[schemas.ORDERS]).collect()}
    # User 2's highest tier is now silver, so no user is left in bronze.
    assert "bronze" not in tiers and tiers["silver"] == (2, 3)
