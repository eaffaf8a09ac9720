"""The whole workflow over files: generate a data set, load its CSV folders, analyze the loaded tables.

Each step only needs the folder that the step before it wrote, so they can
also run as jobs of their own (see the command line in ``tillroll.__main__``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators.generate import DEFAULT_SEED, generate_dataset
from tillroll.plans.analytics_run import run_analytics, stack_results, warn_if_empty
from tillroll.plans.ingest import ingest_dataset
from tillroll.sources.csv_files import read_csv
from tillroll.sources.tables import Warehouse

log = logging.getLogger(__name__)


def csv_tables(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """The five tables of a generated or exported data set: ``users``, ``products``, ... below ``csv_dir``."""
    root = csv_dir.rstrip("/")
    return {name: read_csv(spark, f"{root}/{name.removeprefix('shop_')}", schemas.SCHEMAS[name]) for name in schemas.TABLES}


def load_csv_dataset(spark: SparkSession, csv_dir: str, warehouse_root: str) -> DataFrame:
    """Load the CSV folders below ``csv_dir`` into the warehouse, all five tables or none.

    Returns the rows of each CSV folder, those that break a constraint, and
    those loaded. A refused load raises, with the tables at fault, and leaves
    earlier tables in place.
    """
    report = ingest_dataset(spark, csv_tables(spark, csv_dir), warehouse_root)
    counts = report.collect()
    for row in counts:
        log.info("%s: %d rows in CSV, %d loaded", row["table_name"], row["source_rows"], row["loaded_rows"])
    refused = {row["table_name"]: row["violating_rows"] for row in counts if row["violating_rows"]}
    if refused:
        raise ValueError(f"rows that break the tables' constraints: {refused}")
    return report


def analyze_warehouse(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The headline queries over the warehouse's current tables, stacked in their fixed order."""
    results = run_analytics(Warehouse(spark, warehouse_root).read_all())
    stacked = stack_results(results)
    warn_if_empty(stacked, results)
    return stacked


def run_workflow(
    spark: SparkSession,
    csv_dir: str,
    warehouse_root: str,
    users: int,
    products: int,
    orders: int,
    seed: int = DEFAULT_SEED,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Generate into ``csv_dir``, load from there into ``warehouse_root``, and return the analysis of what was loaded."""
    max_lines = min(5, products)
    generate_dataset(spark, csv_dir, users, products, orders, max_lines, seed, as_of)
    load_csv_dataset(spark, csv_dir, warehouse_root)
    return analyze_warehouse(spark, warehouse_root)
