"""Laws of the generated tables: keys, uniqueness, ranges, weights, reproducibility."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import jobs
from tillroll.sources.tables import read_table

AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0)


def _shares(df, column):
    total = df.count()
    return {r[column]: r["count"] / total for r in df.groupBy(column).count().collect()}


def test_payments_job_copies_stored_totals(spark, small_dir):
    orders = read_table(spark, small_dir, "shop_orders")
    totals = {r.order_id: r.total_amount for r in orders.collect()}
    assert all(r.amount == totals[r.order_id] for r in jobs.gen_payments(spark, small_dir).collect())
