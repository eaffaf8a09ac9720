"""Streams over a landing folder: stop, restart, replayed batches, repeats far apart."""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from compare import normalized_rows, spark_rows
from tillroll import schemas
from tillroll.operators import analytics
from tillroll.session import new_work_dir
from tillroll.streaming import queries, sink
from tillroll.streaming.sink import VersionedTable


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_monthly_sales_survives_a_restart_and_counts_repeats_once(spark):
    orders = golden.tables(spark)[schemas.ORDERS]
    landing = new_work_dir(spark, "test-landing")
    checkpoint = new_work_dir(spark, "test-ckpt")
    table = VersionedTable(spark, new_work_dir(spark, "test-monthly"))

    def run():
        stream = queries.table_stream(spark, landing, schemas.ORDERS)
        queries.start_complete_table(queries.monthly_sales_stream(stream), table, checkpoint).awaitTermination()

    _land(orders.where("order_id <= 3"), landing)
    run()
    # The second wave repeats order 1 long after it first arrived.
    _land(orders.where("order_id > 3 OR order_id = 1"), landing)
    run()
    got = queries.finish_monthly_sales(table.read())
    want = analytics.monthly_sales(orders)
    assert normalized_rows(spark_rows(got)) == normalized_rows(spark_rows(want))


def test_user_revenue_upserts_by_user(spark):
    orders = golden.tables(spark)[schemas.ORDERS]
    landing = new_work_dir(spark, "test-landing")
    checkpoint = new_work_dir(spark, "test-ckpt")
    table = VersionedTable(spark, new_work_dir(spark, "test-users"))
    for wave in ("order_id IN (1, 3)", "order_id IN (2, 4, 5, 6)"):
        _land(orders.where(wave), landing)
        stream = queries.table_stream(spark, landing, schemas.ORDERS)
        queries.start_upsert_table(queries.user_revenue_stream(stream), ["user_id"], table, checkpoint).awaitTermination()
    got = sorted((r.user_id, r.orders, float(r.revenue)) for r in table.read().collect())
    assert got == [(1, 2, 230.01), (2, 2, 230.01), (3, 1, 20.0), (4, 1, 0.0)]


def test_replayed_version_replaces_itself(spark):
    table = VersionedTable(spark, new_work_dir(spark, "test-versions"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    table.upsert(first, ["k"], 0)
    update = spark.createDataFrame([(2, "c"), (3, "d")], "k bigint, v string")
    table.upsert(update, ["k"], 1)
    table.upsert(update, ["k"], 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert table.versions() == [0, 1]


def test_hourly_counts_drop_rows_after_their_hour_closed(spark):
    # Made-up orders: the third arrives in a later batch, two hours after its hour closed.
    rows = [
        (1, 1, golden.ts("2025-01-01 10:05:00"), "pending", "card", None, golden.D("1.00")),
        (2, 1, golden.ts("2025-01-01 14:30:00"), "pending", "card", None, golden.D("1.00")),
        (3, 1, golden.ts("2025-01-01 10:45:00"), "pending", "card", None, golden.D("1.00")),
        (4, 1, golden.ts("2025-01-01 14:40:00"), "pending", "card", None, golden.D("1.00")),
    ]
    orders = spark.createDataFrame(rows, schemas.SCHEMAS[schemas.ORDERS])
    landing = new_work_dir(spark, "test-landing")
    checkpoint = new_work_dir(spark, "test-ckpt")
    table = VersionedTable(spark, new_work_dir(spark, "test-hourly"))
    for wave in ("order_id IN (1, 2)", "order_id IN (3, 4)"):
        _land(orders.where(wave), landing)
        stream = queries.table_stream(spark, landing, schemas.ORDERS)
        queries.start_upsert_table(
            queries.hourly_orders_stream(stream, "1 hour"), ["hour_start"], table, checkpoint
        ).awaitTermination()
    got = {r.hour_start.hour: r.orders for r in table.read().collect()}
    assert got == {10: 1, 14: 2}


def test_unmarked_version_is_ignored(spark):
    table = VersionedTable(spark, new_work_dir(spark, "test-unmarked"))
    table.write(spark.createDataFrame([(1, "a")], "k bigint, v string"), 0)
    # A batch that stopped before its marker leaves a folder readers must skip.
    spark.createDataFrame([(9, "z")], "k bigint, v string").write.parquet(f"{table.root}/v-{1:012d}-0-0")
    assert table.versions() == [0]
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


def test_upserts_write_changed_rows_only_and_fold_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(sink, "FOLD_EVERY", 3)
    table = VersionedTable(spark, new_work_dir(spark, "test-changes"))
    want, written = {}, []
    for version in range(7):
        rows = [(k, f"{k}/{version}") for k in (range(20) if version == 0 else range(version, version + 2))]
        want.update(dict(rows))
        table.upsert(spark.createDataFrame(rows, "k bigint, v string"), ["k"], version)
        newest = table._stored()[version].name
        written.append(spark.read.parquet(f"{table.root}/{newest}").count())
        assert dict(tuple(r) for r in table.read().collect()) == want
    assert written == [20, 2, 2, 20, 2, 2, 20]
    # Earlier versions can still be read.
    assert dict(tuple(r) for r in table.read(1).collect())[1] == "1/1"


def test_upserts_continue_a_table_that_was_written_whole(spark):
    table = VersionedTable(spark, new_work_dir(spark, "test-continued"))
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), 0)
    for version in (1, 2):
        table.upsert(spark.createDataFrame([(2, f"c{version}")], "k bigint, v string"), ["k"], version)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c2")]


@pytest.mark.parametrize("payments_first", [False, True])
def test_unpaid_orders_do_not_depend_on_arrival_order(spark, payments_first):
    # Made-up orders and payments: paid at once, at the last moment, too late, never, twice, and of an unknown order.
    minute = dt.timedelta(minutes=1)
    noon = golden.ts("2025-05-01 12:00:00")
    orders = [(k, 7, noon, "pending", "card", None, golden.D("5.00")) for k in range(1, 7)]
    delays = [(1, 0), (2, 240), (3, 241), (3, 900), (5, 500), (5, 60), (6, -1), (99, 10)]
    payments = [(k, o, "card", golden.D("5.00"), "failed", noon + d * minute, f"T{k}") for k, (o, d) in enumerate(delays)]
    waves = [([], payments[::2]), (orders[:4], payments[1::2]), (orders[3:], payments[:1])]
    if not payments_first:
        waves = waves[::-1]
    landing = {t: new_work_dir(spark, f"test-{t}") for t in (schemas.ORDERS, schemas.PAYMENTS)}
    checkpoint = new_work_dir(spark, "test-ckpt")
    table = VersionedTable(spark, new_work_dir(spark, "test-unpaid"))
    for wave in waves:
        for name, rows in zip(landing, wave):
            _land(spark.createDataFrame(rows, schemas.SCHEMAS[name]), landing[name])
        streams = [queries.table_stream(spark, landing[name], name) for name in landing]
        queries.start_upsert_table(queries.order_payments_stream(*streams), ["order_id"], table, checkpoint).awaitTermination()
    found = {r["order_id"]: r["late_payment_date"] for r in queries.unpaid_orders(table.read()).collect()}
    assert found == {3: noon + 241 * minute, 4: None, 6: None}
    # At four o'clock all of them can still be paid; a minute later their time is over.
    assert queries.unpaid_orders(table.read(), noon + 240 * minute).count() == 0
    assert queries.unpaid_orders(table.read(), noon + 241 * minute).count() == 3
