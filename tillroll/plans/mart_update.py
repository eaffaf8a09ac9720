"""Bring stored tables and the sales mart up to date with uploaded records.

Unlike the append of whole files, every record is judged on its own. Only
orders that an accepted record touches are computed again, and only months
whose lines change are written again: each update is a new version of those
months, and readers take every month's newest version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.sales_mart import MART_SCHEMA, sales_mart
from tillroll.session import checkpoint_root, path_exists
from tillroll.sources import uploads
from tillroll.sources.tables import Warehouse

_COLUMNS = [part.split()[0] for part in MART_SCHEMA.split(", ")]
# So many order ids take about 100 MB in every executor. More are joined by a shuffle of the tables.
_BROADCAST_ORDERS = 4_000_000


class StoredMart:
    """The sales mart under ``root``: lines by version and month, and which months each version replaces.

    A version counts once its list of months is written, which is the last
    step, so a stopped update leaves the earlier lines in use. Nothing is
    overwritten. One update may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> dict[str | None, int]:
        """The newest version of every month, null for lines without an order."""
        if not path_exists(self.spark, f"{self.root}/versions"):
            return {}
        stored = self.spark.read.schema("order_month string, version int").parquet(f"{self.root}/versions")
        return {r["order_month"]: r["version"] for r in stored.groupBy("order_month").agg(F.max("version").alias("version")).collect()}

    def read(self) -> DataFrame:
        """The current lines; a condition on order_month leaves the other months' files unread."""
        newest = [F.lit(x) for month, version in self.versions().items() for x in (month or "", version)]
        lines = self.spark.read.schema(f"{MART_SCHEMA}, version int").parquet(f"{self.root}/lines")
        month = F.coalesce("order_month", F.lit(""))
        return lines.where(F.col("version") == F.element_at(F.create_map(*newest), month)).select(*_COLUMNS)

    def replace(self, lines: DataFrame, months: list[str | None] | None = None) -> None:
        """Make ``lines`` the content of ``months`` (default: the months they have); a month without lines ends up empty."""
        version = max(self.versions().values(), default=0) + 1
        # A stopped attempt may have left files under this number; they must not come back with it.
        while path_exists(self.spark, f"{self.root}/lines/version={version}"):
            version += 1
        folder = f"{self.root}/lines/version={version}"
        lines.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(folder)
        if months is None:
            found = self.spark.read.schema(MART_SCHEMA).parquet(folder).select("order_month").distinct()
        else:
            found = self.spark.createDataFrame([(m,) for m in months], "order_month string")
        found.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")


def _rivals(records: DataFrame, stored: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Values of ``key`` that a stored row holds, or records that differ in any column, with the reason to refuse them."""
    row = F.struct(*columns)
    own = records.groupBy(key).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    taken = stored.select(key).join(own.select(key), key, "left_semi").distinct().withColumn("taken", F.lit(True))
    reason = F.when(F.col("taken"), "stored_key").when(~F.col("low").eqNullSafe(F.col("high")), "conflicting_key")
    return own.join(taken, key, "left").select(key, reason.alias(f"bad_{key}")).where(F.col(f"bad_{key}").isNotNull())


def judge_records(upload_lines: DataFrame, stored: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows to add to each table, and every refused record (file_id, line_no, target, reason).

    Records with equal values are one row, however often they are sent. A
    record is refused if it does not parse; if its key, email or
    transaction_id is in a stored row or in a record with other values; or if
    a row it refers to is neither stored nor accepted. Parents are judged
    before their children, so the order of files and records is irrelevant.
    """
    checkpoint_root(upload_lines.sparkSession)
    parsed = uploads.parsed_records(upload_lines)
    refused = [uploads.record_quarantine(upload_lines, parsed)]
    accepted: dict[str, DataFrame] = {}
    for target, table in uploads.TARGETS.items():
        columns = schemas.column_names(table)
        typed = uploads.typed_records(parsed, target)
        records = typed.where(uploads.record_reason(typed).isNull()).select("file_id", "line_no", *columns)
        judged, reasons = records, []
        for key in (schemas.PRIMARY_KEYS[table], *schemas.UNIQUE.get(table, ())):
            judged = judged.join(_rivals(records, stored[table], key, columns), key, "left")
            reasons.append(F.col(f"bad_{key}"))
        for ref in (fk for fk in schemas.FOREIGN_KEYS if fk.child == table):
            parents = stored[ref.parent].select(ref.parent_key)
            if ref.parent in accepted:
                parents = parents.unionByName(accepted[ref.parent].select(ref.parent_key))
            known = parents.withColumnRenamed(ref.parent_key, ref.column).join(records.select(ref.column), ref.column, "left_semi")
            judged = judged.join(known.distinct().withColumn(f"has_{ref.column}", F.lit(True)), ref.column, "left")
            reasons.append(F.when(F.col(f"has_{ref.column}").isNull(), f"unknown_{ref.column}"))
        judged = judged.select("file_id", "line_no", *columns, F.coalesce(*reasons).alias("reason")).checkpoint()
        accepted[table] = judged.where("reason IS NULL").select(*columns).distinct()
        refused.append(judged.where("reason IS NOT NULL").select("file_id", "line_no", F.lit(target).alias("target"), "reason"))
    return accepted, reduce(DataFrame.unionByName, refused)


def _touched_orders(accepted: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """order_id of every order whose lines in the mart may differ after ``accepted`` is added."""
    direct = [accepted[t].select("order_id") for t in (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.PAYMENTS)]
    of_users = orders.join(accepted[schemas.USERS].select("user_id"), "user_id", "left_semi").select("order_id")
    return reduce(DataFrame.unionByName, direct, of_users).distinct()


def _lines_of(touched: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The mart's lines of some orders, computed from the rows that belong to them."""
    some = dict(tables)
    for table in (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.PAYMENTS):
        some[table] = tables[table].join(touched, "order_id", "left_semi")
    some[schemas.USERS] = tables[schemas.USERS].join(some[schemas.ORDERS].select("user_id"), "user_id", "left_semi")
    return sales_mart(some)


def update_sales_mart(
    spark: SparkSession, upload_lines: DataFrame, warehouse: Warehouse, mart: StoredMart, refused_path: str, batch_name: str
) -> DataFrame:
    """Add the valid uploaded records to ``warehouse`` and bring ``mart`` up to date.

    Returns one row per order_month of the mart: its lines and revenue, those
    that this update added, and how many earlier lines it changed. Refused
    records are written to the new folder ``refused_path``. After a stop, run
    it again with the same ``batch_name``: the batch replaces its own earlier
    attempt. Under another name the same uploads are refused as stored.
    """
    stored = {t: warehouse.read(t, exclude_batch=batch_name) for t in schemas.TABLES}
    accepted, refused = judge_records(upload_lines, stored)
    refused.write.parquet(refused_path)
    for table, rows in accepted.items():
        warehouse.append(table, rows, batch_name)

    tables = warehouse.read_all()
    touched = _touched_orders(accepted, tables[schemas.ORDERS]).checkpoint()
    if touched.count() <= _BROADCAST_ORDERS:
        touched = F.broadcast(touched)
    before = mart.read()
    now = F.struct(*_COLUMNS)
    old = before.join(touched, "order_id", "left_semi").select("order_item_id", now.alias("old"))
    lines = _lines_of(touched, tables).join(old, "order_item_id", "left").select(*_COLUMNS, "old")
    lines = lines.withColumn("differs", ~now.eqNullSafe(F.col("old"))).checkpoint()
    differing = lines.where("differs")
    months = differing.select("order_month").union(differing.where("old IS NOT NULL").select("old.order_month")).distinct()
    changed = [r["order_month"] for r in months.collect()]
    if changed:
        within = F.col("order_month").isin([m for m in changed if m is not None])
        within = F.coalesce(within, F.lit(None in changed))
        rest = before.where(within).join(touched, "order_id", "left_anti")
        mart.replace(rest.select(*_COLUMNS).unionByName(lines.where(within).select(*_COLUMNS)), changed)

    added = F.col("old").isNull()
    news = differing.groupBy("order_month").agg(
        F.count_if(added).alias("lines_added"),
        F.sum(F.when(added, F.col("line_total"))).alias("revenue_added"),
        F.count_if(~added).alias("lines_changed"),
    )
    totals = mart.read().groupBy("order_month").agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    return totals.join(news.withColumnRenamed("order_month", "month"), F.col("order_month").eqNullSafe(F.col("month")), "left").select(
        "order_month",
        "lines",
        "revenue",
        F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
        F.coalesce("revenue_added", F.lit(0)).cast("decimal(28,2)").alias("revenue_added"),
        F.coalesce("lines_changed", F.lit(0)).cast("bigint").alias("lines_changed"),
    )
