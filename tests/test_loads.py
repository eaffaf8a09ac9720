"""Loads: full refresh, all-or-nothing reload, quarantine, cascade delete, CSV round trip."""

from __future__ import annotations

import os
from decimal import Decimal as D

from pyspark.sql import functions as F

import golden
from tillroll import schemas
from tillroll.plans import ingest
from tillroll.session import new_work_dir
from tillroll.sources.tables import Warehouse


def _counts(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_rebuild_twice_gives_same_tables(spark):
    root = new_work_dir(spark, "test-rebuild")
    shop = golden.tables(spark)
    first = _counts(ingest.rebuild_tables(spark, shop, root))
    second = _counts(ingest.rebuild_tables(spark, shop, root))
    assert first == second == {
        schemas.USERS: (5,), schemas.PRODUCTS: (5,), schemas.ORDERS: (6,),
        schemas.ORDER_ITEMS: (7,), schemas.PAYMENTS: (6,),
    }
    stored = Warehouse(spark, root).read(schemas.ORDERS)
    assert stored.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.SCHEMAS[schemas.ORDERS].fields]


def test_rebuild_of_empty_inputs_keeps_typed_tables(spark):
    root = new_work_dir(spark, "test-rebuild-empty")
    shop = golden.tables(spark, {name: [] for name in schemas.TABLES})
    assert set(_counts(ingest.rebuild_tables(spark, shop, root)).values()) == {(0,)}
    assert Warehouse(spark, root).read(schemas.PAYMENTS).schema == schemas.SCHEMAS[schemas.PAYMENTS]


def test_valid_reload_stores_everything(spark):
    root = new_work_dir(spark, "test-ingest")
    result = _counts(ingest.ingest_dataset(spark, golden.tables(spark), root))
    assert result[schemas.ORDERS] == (6, 0, 6)
    assert spark.table(schemas.ORDER_ITEMS).count() == 7


def test_failed_reload_keeps_previous_tables(spark):
    root = new_work_dir(spark, "test-ingest-fail")
    ingest.ingest_dataset(spark, golden.tables(spark), root)
    bad = dict(golden.ROWS)
    bad[schemas.ORDER_ITEMS] = golden.ORDER_ITEMS + [golden.ORDER_ITEMS[0]]
    result = _counts(ingest.ingest_dataset(spark, golden.tables(spark, bad), root))
    assert result[schemas.ORDER_ITEMS] == (8, 2, 0)
    assert all(v[2] == 0 for v in result.values())
    assert Warehouse(spark, root).read(schemas.ORDER_ITEMS).count() == 7


def test_quarantine_keeps_passing_rows_parents_first(spark):
    root = new_work_dir(spark, "test-quarantine")
    bad = dict(golden.ROWS)
    # User 2 loses its email, so orders 3 and 4 lose their parent, and their lines and payments follow.
    bad[schemas.USERS] = [golden.USERS[0], (2, "Ben", "Reyes", None, *golden.USERS[1][4:]), *golden.USERS[2:]]
    bad[schemas.ORDERS] = golden.ORDERS + [golden.ORDERS[0]]
    result = _counts(ingest.ingest_quarantine(spark, golden.tables(spark, bad), root))
    assert result[schemas.USERS] == (5, 5, 4, 1)
    assert result[schemas.ORDERS] == (7, 6, 4, 2)
    assert result[schemas.ORDER_ITEMS] == (7, 7, 4, 3)
    assert result[schemas.PAYMENTS] == (6, 6, 4, 2)
    warehouse = Warehouse(spark, root)
    quarantine = spark.read.parquet(f"{warehouse.current()}/_quarantine")
    reasons = {r["table_name"]: r["reasons"] for r in quarantine.where("table_name = 'shop_users'").collect()}
    assert reasons == {schemas.USERS: ["null_email"]}


def test_cascade_delete_outcomes(spark):
    root = new_work_dir(spark, "test-cascade")
    shop = golden.tables(spark)
    shop[schemas.PAYMENTS] = shop[schemas.PAYMENTS].where("payment_id <> 1")
    request = spark.createDataFrame([(1,), (2,), (99,), (1,)], "order_id bigint")
    got = sorted(tuple(r) for r in ingest.cascade_delete(spark, request, shop, root).collect())
    assert got == [(1, "deleted", 2), (2, "blocked", 0), (99, "absent", 0)]
    warehouse = Warehouse(spark, root)
    assert sorted(r.order_id for r in warehouse.read(schemas.ORDERS).collect()) == [2, 3, 4, 5, 6]
    assert sorted(r.order_item_id for r in warehouse.read(schemas.ORDER_ITEMS).collect()) == [3, 4, 5, 6, 7]


def test_empty_cascade_request_changes_nothing(spark):
    root = new_work_dir(spark, "test-cascade-empty")
    request = spark.createDataFrame([], "order_id bigint")
    assert ingest.cascade_delete(spark, request, golden.tables(spark), root).isEmpty()
    assert Warehouse(spark, root).current() is None


def test_unmarked_and_superseded_batches_are_not_read(spark):
    root = new_work_dir(spark, "test-batches")
    warehouse = Warehouse(spark, root)
    warehouse.refresh(golden.tables(spark))
    extra = golden.tables(spark)[schemas.ORDERS].where("order_id = 1").withColumn("order_id", F.lit(100).cast("bigint"))
    # A crash after writing data but before the marker leaves an unmarked folder behind.
    extra.write.parquet(f"{warehouse.current()}/{schemas.ORDERS}/batch=add-crashed--0-0")
    assert warehouse.read(schemas.ORDERS).count() == 6
    warehouse.append(schemas.ORDERS, extra, "retry")
    warehouse.append(schemas.ORDERS, extra, "retry")
    assert warehouse.read(schemas.ORDERS).count() == 7
    assert warehouse.read(schemas.ORDERS, exclude_batch="retry").count() == 6


def test_checks_leave_the_rows_where_they_are(spark):
    # Made-up users without a repeated email: the set to join is empty, however large the table looks.
    users = spark.range(20_000).selectExpr("id AS user_id", "'a' AS first_name", "'b' AS last_name", "concat('u', id) AS email")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        flagged = ingest.flag_rows(schemas.USERS, users, {}, {"email": ingest._repeated_values(users, "email")})
        assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
