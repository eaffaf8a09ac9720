"""Merged accounts against a plain grouping of the same tables, and CSV folders of bounded files."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tillroll import jobs, schemas
from tillroll.operators import accounts
from tillroll.sources.tables import read_table

TIERS = [None, "bronze", "silver", "gold", "platinum"]


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def expected_profiles(users, orders, person):
    """The same profiles from rows in memory; ``person`` maps a user_id to its person_id."""
    rows = defaultdict(list)
    for u in users:
        rows[person[u["user_id"]]].append(u)
    placed = defaultdict(set)
    for o in orders:
        if o["user_id"] in person:
            placed[person[o["user_id"]]].add((o["order_id"], o["total_amount"]))
    for key, group in rows.items():
        def first(column, clean=lambda v: v):
            return min(((u["user_id"], clean(u[column])) for u in group if u[column] is not None), default=(0, None))[1]

        amounts = [a for _, a in placed[key] if a is not None]
        tiers = [(u["loyalty_status"] or "").strip(" ").lower() for u in group]
        yield (
            key,
            len({u["user_id"] for u in group}),
            first("first_name"),
            first("last_name"),
            first("email", lambda v: v.strip(" ").lower()),
            first("phone"),
            first("country", lambda v: v.strip(" ")),
            min((u["signup_date"] for u in group if u["signup_date"]), default=None),
            TIERS[max(TIERS.index(t) if t in TIERS else 0 for t in tiers)],
            len(placed[key]),
            sum(amounts) if amounts else None,
        )


def test_profiles_match_a_plain_grouping(spark, source):
    users, orders = (read_table(spark, source, name) for name in (schemas.USERS, schemas.ORDERS))
    grouped = {r["user_id"]: r["group_id"] for r in jobs.user_identity_groups(spark, source).collect()}
    ids = [r["user_id"] for r in users.select("user_id").distinct().collect()]
    want = expected_profiles(users.collect(), orders.collect(), {k: grouped.get(k, k) for k in ids})
    found = jobs.merge_accounts(spark, source).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert sum(r["accounts"] for r in found) == len(ids)


def test_orders_move_to_the_person(spark):
    persons = spark.createDataFrame([(1, 1), (2, 1)], "user_id bigint, person_id bigint")
    orders = spark.createDataFrame([(10, 2), (11, 1), (12, None), (13, 99)], "order_id bigint, user_id bigint")
    moved = accounts.reassign_orders(orders, persons)
    assert sorted(map(tuple, moved.collect())) == [(10, 1), (11, 1), (12, None), (13, 99)]
