"""Dataset health report: table profiles, row counts and KPI previews.

Each section is a small DataFrame; ``health_report`` stacks them as
(section, item, metric, value) text rows so one action produces the whole
report. Tables that are missing are skipped, not treated as errors.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import analytics


log = logging.getLogger(__name__)


def _union(frames: list[DataFrame]) -> DataFrame | None:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


PROFILE_SCHEMA = "dataset string, rows bigint, columns bigint, sample_columns string"


def profile_datasets(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and first five column names of each given table."""
    frames = [
        df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("dataset"),
            "rows",
            F.lit(len(df.columns)).cast("bigint").alias("columns"),
            F.lit(", ".join(df.columns[:5])).alias("sample_columns"),
        )
        for name, df in tables.items()
    ]
    return _union(frames) or spark.createDataFrame([], PROFILE_SCHEMA)


def read_csv_folders(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """CSV files or folders with a header, by name; missing ones are skipped with a warning.

    Only the header is interpreted (every column is read as text), which is
    all a profile needs; counting rows still reads every record, with quoted
    fields allowed to span lines.
    """
    from tillroll.session import path_exists
    from tillroll.sources.csv_files import READ_OPTIONS

    found = {}
    for name, path in paths.items():
        if not path_exists(spark, path):
            log.warning("no CSV data for %s at %s; skipped", name, path)
            continue
        options = {k: v for k, v in READ_OPTIONS.items() if k != "mode"}
        found[name] = spark.read.options(**options).csv(path)
    return found


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each given table, all rows included; 0 for an empty table."""
    frames = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return _union(frames) or spark.createDataFrame([], "table_name string, row_count bigint")


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in schemas.TABLES
)

PROFILE_DATASETS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, count(*) AS rows, {len(schemas.SCHEMAS[t].fields)} AS columns, "
    f"'{', '.join(schemas.column_names(t)[:5])}' AS sample_columns FROM {t}"
    for t in schemas.TABLES
)


def _ranked(df: DataFrame, order_cols) -> DataFrame:
    # The inputs are top-k results of at most a few rows, so a global window is cheap.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def kpi_preview(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The first ``n`` rows of revenue_per_user and top_products in one result."""
    frames = []
    if schemas.USERS in tables and schemas.ORDERS in tables:
        users = _ranked(
            analytics.revenue_per_user(tables[schemas.USERS], tables[schemas.ORDERS], n),
            [F.desc_nulls_last("total_revenue"), F.asc("user_id")],
        )
        frames.append(
            users.select(
                F.lit("revenue_per_user").alias("query"),
                "rank",
                F.col("user_id").alias("id"),
                F.col("user_name").alias("label"),
                F.col("total_orders").alias("count"),
                F.col("total_revenue").alias("amount"),
            )
        )
    if schemas.PRODUCTS in tables and schemas.ORDER_ITEMS in tables:
        products = _ranked(
            analytics.top_products(tables[schemas.PRODUCTS], tables[schemas.ORDER_ITEMS], n),
            [F.desc_nulls_last("revenue_generated"), F.asc("product_id")],
        )
        frames.append(
            products.select(
                F.lit("top_products").alias("query"),
                "rank",
                F.col("product_id").alias("id"),
                F.col("name").alias("label"),
                F.col("units_sold").alias("count"),
                F.col("revenue_generated").alias("amount"),
            )
        )
    return _union(frames)


KPI_PREVIEW_SQL = f"""
WITH r AS ({analytics.REVENUE_PER_USER_SQL.replace('LIMIT 20', 'LIMIT 10')}),
     p AS ({analytics.TOP_PRODUCTS_SQL.replace('LIMIT 15', 'LIMIT 10')})
SELECT 'revenue_per_user' AS query,
       CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id AS id, user_name AS label, total_orders AS count, total_revenue AS amount FROM r
UNION ALL
SELECT 'top_products', CAST(row_number() OVER (ORDER BY revenue_generated DESC NULLS LAST, product_id) AS INTEGER),
       product_id, name, units_sold, revenue_generated FROM p
"""


def _as_text(c: str):
    """A field as text for the report; null becomes empty."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def health_report(spark: SparkSession, tables: dict[str, DataFrame], preview_rows: int = 10) -> DataFrame:
    """Profiles, row counts and KPI previews stacked as (section, item, metric, value)."""
    frames = []
    profile = profile_datasets(spark, tables)
    frames.append(
        profile.select(
            F.lit("dataset").alias("section"),
            F.col("dataset").alias("item"),
            F.explode(
                F.array(
                    F.struct(F.lit("rows").alias("m"), F.col("rows").cast("string").alias("v")),
                    F.struct(F.lit("columns").alias("m"), F.col("columns").cast("string").alias("v")),
                    F.struct(F.lit("sample_columns").alias("m"), F.col("sample_columns").alias("v")),
                )
            ).alias("mv"),
        ).select("section", "item", F.col("mv.m").alias("metric"), F.col("mv.v").alias("value"))
    )
    counts = table_counts(spark, tables)
    frames.append(
        counts.select(
            F.lit("table").alias("section"),
            F.col("table_name").alias("item"),
            F.lit("row_count").alias("metric"),
            F.col("row_count").cast("string").alias("value"),
        )
    )
    previews = []
    if schemas.USERS in tables and schemas.ORDERS in tables:
        previews.append(
            (
                "revenue_per_user",
                analytics.revenue_per_user(tables[schemas.USERS], tables[schemas.ORDERS], preview_rows),
                [F.desc_nulls_last("total_revenue"), F.asc("user_id")],
            )
        )
    if schemas.PRODUCTS in tables and schemas.ORDER_ITEMS in tables:
        previews.append(
            (
                "top_products",
                analytics.top_products(tables[schemas.PRODUCTS], tables[schemas.ORDER_ITEMS], preview_rows),
                [F.desc_nulls_last("revenue_generated"), F.asc("product_id")],
            )
        )
    for name, df, order in previews:
        fields = [_as_text(c) for c in df.columns]
        frames.append(
            _ranked(df, order).select(
                F.lit("kpi").alias("section"),
                F.lit(name).alias("item"),
                F.concat(F.lit("row_"), F.col("rank").cast("string")).alias("metric"),
                F.concat_ws(" | ", *fields).alias("value"),
            )
        )
    return _union(frames)
