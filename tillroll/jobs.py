"""Ready-to-run jobs: each reads the exported shop tables from a folder and
returns the result of one query as a lazy DataFrame.

Every function here takes ``(spark, source_dir)`` where ``source_dir`` holds
``shop_users.parquet``, ``shop_orders.parquet`` and the other exports. Jobs
that write (loads, exports, streams) write under the session's shared
checkpoint folder, in a new sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import accounts, analytics, approx, generate, identity, model, quality, recommend, transforms
from tillroll.plans import analytics_run, ingest, mart_update, report, sales_mart as mart, uploads_append, workflow
from tillroll.session import checkpoint_root, new_work_dir
from tillroll.sources import csv_files, uploads
from tillroll.sources.tables import Warehouse, read_table, table_exists


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def revenue_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 users by summed order total, with their order count."""
    return analytics.revenue_per_user(_t(spark, source_dir, schemas.USERS), _t(spark, source_dir, schemas.ORDERS))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 15 products by line revenue, with units sold."""
    return analytics.top_products(
        _t(spark, source_dir, schemas.PRODUCTS), _t(spark, source_dir, schemas.ORDER_ITEMS)
    )


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average order value per calendar month."""
    return analytics.monthly_sales(_t(spark, source_dir, schemas.ORDERS))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count and amount per stored payment method, all statuses."""
    return analytics.payment_mix(_t(spark, source_dir, schemas.PAYMENTS))


def signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: users, buyers, their orders and revenue."""
    return analytics.signup_cohorts(_t(spark, source_dir, schemas.USERS), _t(spark, source_dir, schemas.ORDERS))


def revenue_by_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, buyers, orders and revenue per loyalty tier (each user's highest tier)."""
    return analytics.revenue_by_loyalty(
        _t(spark, source_dir, schemas.USERS), _t(spark, source_dir, schemas.ORDERS)
    )


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, orders and order revenue per trimmed user country."""
    return analytics.revenue_by_country(
        _t(spark, source_dir, schemas.USERS), _t(spark, source_dir, schemas.ORDERS)
    )


def user_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's orders, revenue, lines, products and first and last order."""
    return analytics.user_order_summary(
        _t(spark, source_dir, schemas.USERS),
        _t(spark, source_dir, schemas.ORDERS),
        _t(spark, source_dir, schemas.ORDER_ITEMS),
    )


def top_users_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three users with the highest order revenue in each country."""
    return analytics.top_users_by_country(
        _t(spark, source_dir, schemas.USERS), _t(spark, source_dir, schemas.ORDERS)
    )


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: buyers and those who had ordered in an earlier month."""
    return analytics.repeat_buyers(_t(spark, source_dir, schemas.ORDERS))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog product's units, revenue, orders and buyers, zeros for unsold ones."""
    return analytics.product_sales(
        _t(spark, source_dir, schemas.PRODUCTS),
        _t(spark, source_dir, schemas.ORDER_ITEMS),
        _t(spark, source_dir, schemas.ORDERS),
    )


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products by line revenue in each category."""
    return analytics.top_products_by_category(
        _t(spark, source_dir, schemas.PRODUCTS), _t(spark, source_dir, schemas.ORDER_ITEMS)
    )


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, line revenue and orders per product category."""
    return analytics.revenue_by_category(
        _t(spark, source_dir, schemas.PRODUCTS), _t(spark, source_dir, schemas.ORDER_ITEMS)
    )


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, line revenue and orders per order month and category."""
    return analytics.monthly_category_sales(
        _t(spark, source_dir, schemas.ORDERS),
        _t(spark, source_dir, schemas.ORDER_ITEMS),
        _t(spark, source_dir, schemas.PRODUCTS),
    )


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 product pairs bought together in the most orders."""
    return analytics.product_pairs(_t(spark, source_dir, schemas.ORDER_ITEMS))


def oversold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose units sold exceed their stock on record."""
    return analytics.oversold_products(
        _t(spark, source_dir, schemas.PRODUCTS), _t(spark, source_dir, schemas.ORDER_ITEMS)
    )


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and distinct buyers per calendar day."""
    return analytics.daily_sales(_t(spark, source_dir, schemas.ORDERS))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue for every calendar month, its change and running total."""
    return analytics.monthly_growth(_t(spark, source_dir, schemas.ORDERS))


def monthly_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: orders in each normalized status and the cancelled share."""
    return analytics.monthly_status_mix(_t(spark, source_dir, schemas.ORDERS))


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count, value and share per normalized status."""
    return analytics.order_status_mix(_t(spark, source_dir, schemas.ORDERS))


def payment_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count and amount per normalized method and status."""
    return analytics.payment_status_mix(_t(spark, source_dir, schemas.PAYMENTS))


def monthly_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count and amount per payment month and normalized method."""
    return analytics.monthly_payment_mix(_t(spark, source_dir, schemas.PAYMENTS))


def payment_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from order to payment per payment method."""
    return analytics.payment_latency(_t(spark, source_dir, schemas.ORDERS), _t(spark, source_dir, schemas.PAYMENTS))


def basket_size_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have 0, 1, 2, ... lines, with their units."""
    return analytics.basket_size_stats(
        _t(spark, source_dir, schemas.ORDERS), _t(spark, source_dir, schemas.ORDER_ITEMS)
    )


# ---------------------------------------------------------------------------
# Data quality and row rewrites
# ---------------------------------------------------------------------------


def _shop(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, source_dir, name) for name in schemas.TABLES}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of each of the 23 required columns."""
    return quality.check_not_null(_shop(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values that are null or held by more than one row, per table."""
    return quality.check_primary_key(_shop(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of users.email and payments.transaction_id."""
    return quality.check_unique(_shop(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose reference names no parent row, on four relationships."""
    return quality.check_foreign_key(_shop(spark, source_dir))


def check_refund_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled orders whose latest payment is not refunded."""
    return quality.check_refund_rule(_t(spark, source_dir, schemas.ORDERS), _t(spark, source_dir, schemas.PAYMENTS))


def repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated rows per table."""
    tables = _shop(spark, source_dir)
    tables["upload_lines"] = _t(spark, source_dir, "upload_lines")
    return quality.repeated_rows(tables)


def duplicate_emails_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails shared by different users once case and blanks are ignored."""
    return quality.duplicate_emails_normalized(_t(spark, source_dir, schemas.USERS))


def order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    return quality.order_total_mismatch(
        _t(spark, source_dir, schemas.ORDERS), _t(spark, source_dir, schemas.ORDER_ITEMS)
    )


def reprice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's recomputed total and whether it matches the stored one."""
    return quality.reprice_lines(_t(spark, source_dir, schemas.ORDER_ITEMS))


def price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines charged at a price other than the catalog price."""
    return quality.price_drift(_t(spark, source_dir, schemas.ORDER_ITEMS), _t(spark, source_dir, schemas.PRODUCTS))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order compared with its payments, with the first issue found."""
    return quality.payment_reconciliation(
        _t(spark, source_dir, schemas.ORDERS), _t(spark, source_dir, schemas.PAYMENTS)
    )


def backfill_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its total rewritten as the sum of its lines."""
    return transforms.backfill_order_totals(
        _t(spark, source_dir, schemas.ORDERS), _t(spark, source_dir, schemas.ORDER_ITEMS)
    )


def flatten_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-line shipping address of every order."""
    return transforms.flatten_address(_t(spark, source_dir, schemas.ORDERS))


def dense_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines renumbered 1..N without gaps, order by order."""
    return transforms.dense_ids(_t(spark, source_dir, schemas.ORDER_ITEMS))


def late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated more than a day before an order that arrived earlier."""
    return transforms.late_orders(_t(spark, source_dir, schemas.ORDERS))


# ---------------------------------------------------------------------------
# Reports, batch runs and loads
# ---------------------------------------------------------------------------


def _existing_shop(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The shop tables present in ``source_dir``; missing ones are skipped."""
    return {
        name: _t(spark, source_dir, name) for name in schemas.TABLES if table_exists(spark, source_dir, name)
    }


def profile_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and first five column names of each present table."""
    return report.profile_datasets(spark, _existing_shop(spark, source_dir))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the five tables."""
    return report.table_counts(spark, _shop(spark, source_dir))


def kpi_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten rows of the revenue-per-user and top-products results."""
    return report.kpi_preview(_existing_shop(spark, source_dir))


def health_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles, row counts and KPI previews stacked as one report."""
    return report.health_report(spark, _existing_shop(spark, source_dir))


def run_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four headline results in their fixed order, stacked."""
    checkpoint_root(spark)
    results = analytics_run.run_analytics(_shop(spark, source_dir))
    stacked = analytics_run.stack_results(results).checkpoint(eager=True)
    analytics_run.warn_if_empty(stacked, results)
    return stacked


def sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A status revenue question in Spark SQL over the five table views."""
    return analytics_run.run_sql(spark, _shop(spark, source_dir), analytics_run.STATUS_REVENUE_SQL)


def rebuild_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of a new warehouse with typed copies; stored row counts."""
    return ingest.rebuild_tables(spark, _shop(spark, source_dir), new_work_dir(spark, "warehouse"))


def ingest_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-or-nothing reload under the declared constraints; per-table counts."""
    return ingest.ingest_dataset(spark, _shop(spark, source_dir), new_work_dir(spark, "warehouse"))


def ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load of the passing rows, quarantine of the rest; per-table counts."""
    return ingest.ingest_quarantine(spark, _shop(spark, source_dir), new_work_dir(spark, "warehouse"))


def csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders written as a CSV folder and read back."""
    folder = csv_files.write_csv(_t(spark, source_dir, schemas.ORDERS), new_work_dir(spark, "orders-csv"))
    return csv_files.read_csv(spark, folder, schemas.SCHEMAS[schemas.ORDERS])


# ---------------------------------------------------------------------------
# Uploaded CSV files
# ---------------------------------------------------------------------------


def _uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "upload_lines")


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order rows from the uploaded order CSV files."""
    return uploads.scan_target(_uploads(spark, source_dir), "orders")


def upload_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per uploaded file: header problems, records, bad records, re-sends."""
    return uploads.file_audit(_uploads(spark, source_dir))


def upload_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined records; the parseable ones are written per target as typed rows."""
    lines = _uploads(spark, source_dir)
    out = new_work_dir(spark, "upload-records")
    records = uploads.parsed_records(lines)
    quarantine = uploads.record_quarantine(lines, records)
    for target, df in uploads.all_typed_records(lines, records).items():
        clean = df.where(uploads.record_reason(df).isNull())
        clean.select("file_id", "line_no", *schemas.column_names(uploads.TARGETS[target])).write.parquet(
            f"{out}/{target}"
        )
    quarantine.write.parquet(f"{out}/_quarantine")
    return spark.read.parquet(f"{out}/_quarantine")


def append_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exported tables into a new warehouse, then append the uploaded files."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    warehouse.refresh(_shop(spark, source_dir))
    return uploads_append.append_uploads(spark, _uploads(spark, source_dir), warehouse, "uploads")


# ---------------------------------------------------------------------------
# Table generation, sized like the given tables
# ---------------------------------------------------------------------------


def _distinct_count(df: DataFrame, column: str) -> int:
    return df.select(column).where(df[column].isNotNull()).distinct().count()


def gen_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many stand-in users as the users table has distinct ids."""
    return generate.gen_users(spark, _distinct_count(_t(spark, source_dir, schemas.USERS), "user_id"))


def gen_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many stand-in products as the catalog has."""
    return generate.gen_products(spark, _distinct_count(_t(spark, source_dir, schemas.PRODUCTS), "product_id"))


def gen_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many orders as the orders table has, for the users table's users."""
    return generate.gen_orders(
        spark,
        _t(spark, source_dir, schemas.USERS),
        _distinct_count(_t(spark, source_dir, schemas.ORDERS), "order_id"),
    )


def gen_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines for every order of the orders table, from the catalog's products."""
    return generate.gen_order_items(
        spark, _t(spark, source_dir, schemas.ORDERS), _t(spark, source_dir, schemas.PRODUCTS)
    )


def gen_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One payment per order of the orders table, with the order's total as its amount."""
    return generate.gen_payments(_t(spark, source_dir, schemas.ORDERS))


def generate_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full synthetic data set as large as the given tables, written as CSV folders."""
    counts = {
        name: _distinct_count(_t(spark, source_dir, name), schemas.PRIMARY_KEYS[name])
        for name in (schemas.USERS, schemas.PRODUCTS, schemas.ORDERS)
    }
    return generate.generate_dataset(
        spark,
        new_work_dir(spark, "generated"),
        users=counts[schemas.USERS],
        products=counts[schemas.PRODUCTS],
        orders=counts[schemas.ORDERS],
    )


# ---------------------------------------------------------------------------
# Approximate aggregates and account groups
# ---------------------------------------------------------------------------


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month (Theta sketch) and exact orders."""
    return approx.approx_distinct_buyers(_t(spark, source_dir, schemas.ORDERS))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month."""
    return approx.approx_order_value_quantiles(_t(spark, source_dir, schemas.ORDERS))


def heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of all order lines, with their line counts."""
    return approx.heavy_products(_t(spark, source_dir, schemas.ORDER_ITEMS))


def user_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts grouped by shared normalized emails or phones, chains included."""
    return identity.user_identity_groups(_t(spark, source_dir, schemas.USERS))


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure probability of every payment attempt, from a model fitted on the earlier attempts."""
    scores, _ = model.payment_failure_model(
        _t(spark, source_dir, schemas.ORDERS),
        _t(spark, source_dir, schemas.PAYMENTS),
        _t(spark, source_dir, schemas.USERS),
    )
    return scores


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup cohort ordering in each later month."""
    return analytics.cohort_retention(_t(spark, source_dir, schemas.USERS), _t(spark, source_dir, schemas.ORDERS))


def payment_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure and refund rates per payment month and method."""
    return analytics.payment_outcome_rates(_t(spark, source_dir, schemas.PAYMENTS))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers scored on recency, frequency and spend, with a segment name."""
    return analytics.rfm_segments(_t(spark, source_dir, schemas.ORDERS))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products for each buyer that go with what they bought."""
    return recommend.recommend_products(
        _t(spark, source_dir, schemas.PRODUCTS),
        _t(spark, source_dir, schemas.ORDERS),
        _t(spark, source_dir, schemas.ORDER_ITEMS),
    )


def merge_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per person; the reassigned orders and the account map are written beside it."""
    users, orders = _t(spark, source_dir, schemas.USERS), _t(spark, source_dir, schemas.ORDERS)
    out = new_work_dir(spark, "merged-accounts")
    accounts.person_ids(users).write.parquet(f"{out}/persons")
    persons = spark.read.parquet(f"{out}/persons")
    accounts.reassign_orders(orders, persons).write.parquet(f"{out}/orders")
    return accounts.merge_accounts(users, orders, persons)


# ---------------------------------------------------------------------------
# The sales mart and the whole workflow
# ---------------------------------------------------------------------------


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per order line, stored by month and read back."""
    path = new_work_dir(spark, "sales-mart")
    mart.write_sales_mart(mart.sales_mart(_shop(spark, source_dir)), path)
    return mart.read_sales_mart(spark, path)


def update_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the exported tables and their mart, then add the uploaded records to both; one row per month."""
    run = new_work_dir(spark, "mart-update")
    warehouse, stored = Warehouse(spark, f"{run}/warehouse"), mart_update.StoredMart(spark, f"{run}/mart")
    warehouse.refresh(_shop(spark, source_dir))
    stored.replace(mart.sales_mart(warehouse.read_all()))
    return mart_update.update_sales_mart(spark, _uploads(spark, source_dir), warehouse, stored, f"{run}/refused", "uploads")


def shop_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate a data set as large as the given one, load its CSV files and analyze the loaded tables."""
    users, products, orders = (
        _distinct_count(_t(spark, source_dir, name), schemas.PRIMARY_KEYS[name])
        for name in (schemas.USERS, schemas.PRODUCTS, schemas.ORDERS)
    )
    run = new_work_dir(spark, "workflow")
    return workflow.run_workflow(spark, f"{run}/csv", f"{run}/warehouse", users, products, orders)
