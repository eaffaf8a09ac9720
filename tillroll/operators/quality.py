"""Data-quality checks: the declared constraints and business rules as queries.

Spark does not enforce keys, uniqueness, NOT NULL or references on Parquet
tables, so each constraint is a query that returns its violations. An empty
result means the constraint holds. Each check reads only the columns it
needs, and every key check is one aggregation (one shuffle on the key, with
map-side combining, so a hot key sends one partial count per task).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.columns import SUM_MONEY, normalized, normalized_unicode
from tillroll.operators.common import unique_rows


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of each required column (zero counts included), in declared order."""
    frames = []
    for table in schemas.TABLES:
        cols = schemas.REQUIRED[table]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], list(cols), "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(frames)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t in schemas.TABLES
    for c in schemas.REQUIRED[t]
)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, and one row per table for null keys."""
    frames = []
    for table in schemas.TABLES:
        key = schemas.PRIMARY_KEYS[table]
        counts = tables[table].groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("row_count"))
        frames.append(
            counts.where((F.col("row_count") > 1) | F.col("key_value").isNull()).select(
                F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"), "row_count"
            )
        )
    return _union(frames)


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} GROUP BY {k} "
    f"HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in schemas.PRIMARY_KEYS.items()
)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact text values repeated in a unique column; nulls never collide."""
    frames = []
    for table, cols in schemas.UNIQUE.items():
        for column in cols:
            counts = (
                tables[table]
                .where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("value"))
                .agg(F.count("*").alias("row_count"))
                .where(F.col("row_count") > 1)
            )
            frames.append(
                counts.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col("value").cast("string"),
                    "row_count",
                )
            )
    return _union(frames)


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, cols in schemas.UNIQUE.items()
    for c in cols
)


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference names no parent key.

    The anti join ships only the parent's key column; Spark broadcasts it
    when its measured size is small and shuffles both sides otherwise.
    """
    frames = []
    for fk in schemas.FOREIGN_KEYS:
        parent = tables[fk.parent].select(F.col(fk.parent_key).alias("_ref")).where(F.col("_ref").isNotNull())
        child = tables[fk.child].select(
            F.col(fk.child_key).alias("child_key"), F.col(fk.column).alias("_ref")
        ).where(F.col("_ref").isNotNull())
        orphans = child.join(parent.distinct(), "_ref", "left_anti")
        frames.append(
            orphans.groupBy("child_key")
            .agg(F.min("_ref").alias("missing_value"), F.count("*").alias("row_count"))
            .select(
                F.lit(fk.name).alias("relationship"),
                F.col("child_key").cast("bigint"),
                F.col("missing_value").cast("bigint"),
                "row_count",
            )
        )
    return _union(frames)


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{fk.name}' AS relationship, c.{fk.child_key} AS child_key, min(c.{fk.column}) AS missing_value, "
    f"count(*) AS row_count FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column}) GROUP BY c.{fk.child_key}"
    for fk in schemas.FOREIGN_KEYS
)


def check_refund_rule(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Cancelled orders whose latest payment is not refunded.

    The latest payment is found with one aggregate per order (largest
    payment_date, then largest payment_id), not a sort of each order's
    attempts.
    """
    cancelled = (
        orders.where(normalized("status") == F.lit("cancelled")).select("order_id").distinct()
    )
    latest = payments.groupBy("order_id").agg(
        F.max(F.struct("payment_date", "payment_id", "payment_status")).alias("last")
    )
    return (
        latest.join(cancelled, "order_id", "left_semi")
        .select(
            "order_id",
            F.col("last.payment_id").alias("payment_id"),
            F.col("last.payment_status").alias("payment_status"),
        )
        .where(F.coalesce(normalized("payment_status") != F.lit("refunded"), F.lit(True)))
    )


CHECK_REFUND_RULE_SQL = """
WITH c AS (SELECT DISTINCT order_id FROM shop_orders WHERE lower(trim(status)) = 'cancelled'),
     p AS (SELECT DISTINCT * FROM shop_payments),
     r AS (SELECT p.*, row_number() OVER (PARTITION BY order_id ORDER BY payment_date DESC, payment_id DESC,
                                          payment_status DESC) AS rn
           FROM p WHERE order_id IN (SELECT order_id FROM c))
SELECT order_id, payment_id, payment_status FROM r
WHERE rn = 1 AND (lower(trim(payment_status)) <> 'refunded' OR payment_status IS NULL)
"""


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, rows after collapsing exact repeats, repeat groups."""
    frames = []
    for table, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count("*").alias("distinct_rows"),
                F.count_if(F.col("_n") > 1).alias("repeat_groups"),
            ).select(F.lit(table).alias("table_name"), "total_rows", "distinct_rows", "repeat_groups")
        )
    return _union(frames)


UPLOAD_LINES_COLUMNS = ("file_id", "file_name", "received_at", "line_no", "line")

REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, coalesce(sum(n), 0) AS total_rows, count(*) AS distinct_rows, "
    f"count(*) FILTER (WHERE n > 1) AS repeat_groups "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(cols)})"
    for t, cols in [(t, schemas.column_names(t)) for t in schemas.TABLES] + [("upload_lines", UPLOAD_LINES_COLUMNS)]
)


def duplicate_emails_normalized(users: DataFrame) -> DataFrame:
    """Emails held by two or more users once case and surrounding blanks are ignored.

    Counting comes first and only emails held by several users gather their
    user_ids, so the lists built are the reported ones.
    """
    pairs = (
        users.where(F.col("email").isNotNull() & F.col("user_id").isNotNull())
        .select(normalized_unicode("email").alias("email_norm"), "user_id")
        .distinct()
    )
    shared = (
        pairs.groupBy("email_norm").agg(F.count("*").alias("user_count")).where(F.col("user_count") > 1)
    )
    return (
        pairs.join(shared.select("email_norm"), "email_norm", "left_semi")
        .groupBy("email_norm")
        .agg(
            F.count("*").alias("user_count"),
            F.array_sort(F.collect_list("user_id")).alias("user_ids"),
        )
    )


DUPLICATE_EMAILS_NORMALIZED_SQL = """
WITH e AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, user_id
           FROM shop_users WHERE email IS NOT NULL AND user_id IS NOT NULL)
SELECT email_norm, count(*) AS user_count, list_sort(list(user_id)) AS user_ids
FROM e GROUP BY email_norm HAVING count(*) > 1
"""


def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is null or differs from the sum of their lines."""
    lines = (
        unique_rows(items, "order_item_id", "order_id", "line_total")
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("lines_total"), F.count("*").alias("line_count"))
    )
    joined = unique_rows(orders, "order_id", "total_amount").join(lines, "order_id", "left")
    lines_total = F.coalesce("lines_total", F.lit(0)).cast(SUM_MONEY)
    return joined.select(
        "order_id",
        "total_amount",
        lines_total.alias("lines_total"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        (F.col("total_amount") - lines_total).cast(T.DecimalType(29, 2)).alias("difference"),
    ).where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total")))


ORDER_TOTAL_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
     l AS (SELECT order_id, sum(line_total) AS s, count(DISTINCT order_item_id) AS n
           FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(coalesce(l.s, 0) AS DECIMAL(28,2)) AS lines_total,
       coalesce(l.n, 0) AS line_count, CAST(o.total_amount - coalesce(l.s, 0) AS DECIMAL(29,2)) AS difference
FROM o LEFT JOIN l USING (order_id)
WHERE o.total_amount IS NULL OR o.total_amount <> coalesce(l.s, 0)
"""


def reprice_lines(items: DataFrame) -> DataFrame:
    """Each distinct line's recomputed total (unit price x quantity) and whether it matches."""
    computed = F.round(F.col("unit_price") * F.col("quantity"), 2).cast(SUM_MONEY)
    return (
        unique_rows(items, "order_item_id", "unit_price", "quantity", "line_total")
        .select("order_item_id", "line_total", computed.alias("computed_total"))
        .withColumn("matches", F.col("computed_total") == F.col("line_total"))
    )


REPRICE_LINES_SQL = """
SELECT order_item_id, line_total, CAST(round(unit_price * quantity, 2) AS DECIMAL(28,2)) AS computed_total,
       CAST(round(unit_price * quantity, 2) AS DECIMAL(28,2)) = line_total AS matches
FROM (SELECT DISTINCT * FROM shop_order_items)
"""


def price_drift(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines charged at a unit price other than the product's catalog price."""
    catalog = products.select("product_id", F.col("price").alias("catalog_price"))
    return (
        unique_rows(items, "order_item_id", "product_id", "unit_price")
        .join(catalog, "product_id")
        .where(F.col("unit_price") != F.col("catalog_price"))
        .select(
            "order_item_id",
            "product_id",
            "unit_price",
            "catalog_price",
            (F.col("unit_price") - F.col("catalog_price")).cast(T.DecimalType(19, 2)).alias("drift"),
        )
    )


PRICE_DRIFT_SQL = """
SELECT i.order_item_id, i.product_id, i.unit_price, p.price AS catalog_price,
       CAST(i.unit_price - p.price AS DECIMAL(19,2)) AS drift
FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_products p USING (product_id)
WHERE i.unit_price <> p.price
"""


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order with its payments and name the first issue found.

    Payments join their order once (one shuffle on order_id) and the per-order
    aggregate reuses that partitioning.
    """
    order_side = unique_rows(orders, "order_id", "total_amount", "payment_method").select(
        "order_id", "total_amount", normalized("payment_method").alias("order_method")
    )
    pays = unique_rows(payments, "payment_id", "order_id", "amount", "payment_method", "payment_status").select(
        "order_id",
        "payment_id",
        "amount",
        normalized("payment_method").alias("pay_method"),
        normalized("payment_status").alias("pay_status"),
    )
    per_order = (
        order_side.join(pays, "order_id", "left")
        .groupBy("order_id")
        .agg(
            F.count_distinct("payment_id").alias("payment_count"),
            F.sum(F.when(F.col("pay_status") == F.lit("completed"), F.col("amount"))).alias("paid_amount"),
            F.max(F.coalesce(F.col("amount") == F.col("total_amount"), F.lit(False))).alias("amount_ok"),
            F.max(F.coalesce(F.col("pay_method") == F.col("order_method"), F.lit(False))).alias("method_ok"),
        )
    )
    issue = (
        F.when(F.col("payment_count") == 0, "no_payment")
        .when(~F.col("amount_ok"), "amount_mismatch")
        .when(~F.col("method_ok"), "method_mismatch")
        .when(F.col("payment_count") > 1, "multiple_attempts")
        .otherwise("ok")
    )
    return per_order.select(
        "order_id",
        "payment_count",
        F.col("paid_amount").cast(SUM_MONEY).alias("paid_amount"),
        issue.alias("issue"),
    )


PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     p AS (SELECT DISTINCT * FROM shop_payments),
     j AS (SELECT o.order_id,
                  count(DISTINCT p.payment_id) AS payment_count,
                  sum(p.amount) FILTER (WHERE lower(trim(p.payment_status)) = 'completed') AS paid_amount,
                  coalesce(bool_or(p.amount = o.total_amount), false) AS amount_ok,
                  coalesce(bool_or(lower(trim(p.payment_method)) = lower(trim(o.payment_method))), false) AS method_ok
           FROM o LEFT JOIN p ON p.order_id = o.order_id GROUP BY o.order_id)
SELECT order_id, payment_count, CAST(paid_amount AS DECIMAL(28,2)) AS paid_amount,
       CASE WHEN payment_count = 0 THEN 'no_payment' WHEN NOT amount_ok THEN 'amount_mismatch'
            WHEN NOT method_ok THEN 'method_mismatch' WHEN payment_count > 1 THEN 'multiple_attempts'
            ELSE 'ok' END AS issue
FROM j
"""
