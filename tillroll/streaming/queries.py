"""Streaming versions of the sales figures and the upload append.

Each ``*_stream`` function takes a streaming DataFrame (any source: files
landing in a folder, a message bus) and returns the streaming result; each
``start_*`` function attaches it to a :class:`VersionedTable` through
``foreachBatch`` with a checkpoint folder, so a stopped query resumes from
its last committed batch and a replayed batch rewrites its own version.

Repeated rows count once wherever they arrive. Rows sharing an order_id
(payment_id) are copies of one another in the shop's exports, so the
de-duplication state holds only that key, not whole rows. State lives in
the state store configured for the session (``tillroll.session`` sets
RocksDB, which keeps it on local disk and checkpoints it with each batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.functions.columns import SUM_MONEY, average_money, month_key
from tillroll.streaming.sink import VersionedTable


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of ``table`` landing in ``folder``, read as a stream in arrival order."""
    return (
        spark.readStream.schema(schemas.SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(df: DataFrame, mode: str, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# Monthly sales and payment mix: small complete results
# ---------------------------------------------------------------------------


def monthly_sales_stream(orders: DataFrame) -> DataFrame:
    """Running order count and revenue per month over distinct orders."""
    return (
        orders.dropDuplicates(["order_id"])
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(F.count("*").alias("total_orders"), F.sum("total_amount").alias("revenue"))
    )


def finish_monthly_sales(table: DataFrame) -> DataFrame:
    """The stored running totals with the average order value, by month."""
    return table.select(
        "order_month",
        "total_orders",
        F.col("revenue").cast(SUM_MONEY).alias("revenue"),
        average_money("revenue", "total_orders").alias("avg_order_value"),
    ).orderBy("order_month")


def payment_mix_stream(payments: DataFrame) -> DataFrame:
    """Running payment count and amount per stored payment method."""
    return (
        payments.dropDuplicates(["payment_id"])
        .groupBy("payment_method")
        .agg(F.count("*").alias("payment_count"), F.sum("amount").cast(SUM_MONEY).alias("total_amount"))
    )


def start_complete_table(
    result: DataFrame, table: VersionedTable, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` equal to the whole aggregate after every micro-batch."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return _start(result, "complete", handler, checkpoint_dir, available_now)


# ---------------------------------------------------------------------------
# Per-user revenue: an upserted table
# ---------------------------------------------------------------------------


def user_revenue_stream(orders: DataFrame) -> DataFrame:
    """Running orders, revenue and latest order time per user (null users skipped)."""
    return (
        orders.dropDuplicates(["order_id"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").cast(SUM_MONEY).alias("revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def start_upsert_table(
    result: DataFrame, keys: list[str], table: VersionedTable, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert the rows each micro-batch changed into ``table`` by ``keys``."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, keys, batch_id)

    return _start(result, "update", handler, checkpoint_dir, available_now)


# ---------------------------------------------------------------------------
# Hourly order counts with a lateness allowance
# ---------------------------------------------------------------------------


def hourly_orders_stream(orders: DataFrame, allowance: str = "2 hours") -> DataFrame:
    """Orders per hour of order_date; an hour closes once the stream's latest
    order time passes its end by ``allowance``, and rows for closed hours are
    dropped. The order ids seen are kept for open hours only."""
    return (
        orders.withColumn("event_time", F.col("order_date").cast("timestamp"))
        .withWatermark("event_time", allowance)
        .withColumn("window", F.window("event_time", "1 hour"))
        .dropDuplicates(["order_id", "window"])
        .groupBy("window")
        .agg(F.count("*").alias("orders"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
            "orders",
        )
    )


# ---------------------------------------------------------------------------
# Orders without a payment in time: two streams, one state per order
# ---------------------------------------------------------------------------


def order_payments_stream(orders: DataFrame, payments: DataFrame, minutes: int = 240) -> DataFrame:
    """Whether each order was paid within ``minutes``, judged anew whenever an order or payment arrives.

    Either may come first and however late: the state of an order is its own
    data and the times of its payments, and is never dropped. Both streams
    meet in one aggregate, so a repeated row changes nothing. Returns order_id,
    user_id, order_date, total_amount, paid, and late_payment_date, the first
    payment after the time allowed; order_date is null until the order arrives.
    """
    order = F.struct("order_date", "user_id", "total_amount")
    events = orders.select("order_id", order.alias("placed"), F.lit(None).cast("timestamp_ntz").alias("payment_date"))
    events = events.unionByName(payments.select("order_id", "payment_date"), allowMissingColumns=True)
    known = events.groupBy("order_id").agg(F.max("placed").alias("placed"), F.collect_set("payment_date").alias("dates"))
    deadline = F.timestamp_add("MINUTE", F.lit(minutes), F.col("placed.order_date"))
    return known.select(
        "order_id",
        "placed.user_id",
        "placed.order_date",
        "placed.total_amount",
        F.exists("dates", lambda d: (d >= F.col("placed.order_date")) & (d <= deadline)).alias("paid"),
        F.array_min(F.filter("dates", lambda d: d > deadline)).alias("late_payment_date"),
    )


def unpaid_orders(table: DataFrame, as_of=None, minutes: int = 240) -> DataFrame:
    """The orders of a stored ``order_payments_stream`` that no payment followed in time.

    While the streams run, ``as_of`` (a time, such as the newest one seen)
    leaves out orders that can still be paid in time. Without it both streams
    are taken as ended.
    """
    unpaid = table.where("order_date IS NOT NULL AND NOT paid")
    if as_of is not None:
        unpaid = unpaid.where(F.timestamp_add("MINUTE", F.lit(minutes), F.col("order_date")) < F.lit(as_of).cast("timestamp_ntz"))
    return unpaid.select("order_id", "user_id", "order_date", "total_amount", "late_payment_date")


# ---------------------------------------------------------------------------
# Upload append as a stream
# ---------------------------------------------------------------------------


def start_upload_append(
    spark: SparkSession,
    upload_lines: DataFrame,
    warehouse,
    outcome_log: VersionedTable,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each micro-batch of uploaded files to the warehouse, file by file.

    A micro-batch holds whole files (each landing file carries complete
    uploads). Its outcomes are upserted into ``outcome_log`` by file_id and
    its loaded records go to batch folders named by the batch id, so a
    replayed batch replaces its own rows and log entries.
    """
    from tillroll.plans.uploads_append import append_uploads

    def handler(batch: DataFrame, batch_id: int) -> None:
        outcomes = append_uploads(spark, batch, warehouse, f"stream-{batch_id:012d}")
        outcome_log.upsert(outcomes, ["file_id"], batch_id)

    return _start(upload_lines, "append", handler, checkpoint_dir, available_now)
