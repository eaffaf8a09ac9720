"""Loading the five shop tables into a warehouse.

* ``rebuild_tables`` - full refresh with typed copies, no checks.
* ``ingest_dataset`` - full reload under the declared constraints, all or
  nothing: the tables are stored once, checked as stored, and become current
  only if all rows pass; a failed load leaves the previous tables in use.
* ``ingest_quarantine`` - keeps the rows that pass, parents first, and puts
  every other row in a quarantine table with all its reasons.
* ``cascade_delete`` - deletes orders with their lines unless a payment
  still refers to them.

Row-level checks are joins against sets of offending values (duplicate keys,
duplicate unique values, references without a parent). A set is computed from
its own column and kept, so Spark knows its size: a small one is broadcast and
the rows stay where they are; a large one is joined by a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.common import unique_rows_by
from tillroll.session import new_work_dir
from tillroll.sources.tables import Warehouse, conform


# ---------------------------------------------------------------------------
# Full refresh
# ---------------------------------------------------------------------------


def rebuild_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Replace the stored tables with typed copies of ``tables``; no checks.

    Returns (table_name, row_count) as stored, read back from the new tables.
    """
    warehouse = Warehouse(spark, warehouse_root)
    typed = {name: conform(tables[name], name) for name in schemas.TABLES}
    warehouse.refresh(typed)
    warehouse.register_views()
    return stored_counts(spark, warehouse)


def stored_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    frames = [
        warehouse.read(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in schemas.TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Row-level constraint flags
# ---------------------------------------------------------------------------


def _flag_not_null(table: str) -> list[tuple[str, Column]]:
    key = schemas.PRIMARY_KEYS[table]
    flags = [("null_key", F.col(key).isNull())]
    flags += [(f"null_{c}", F.col(c).isNull()) for c in schemas.REQUIRED[table]]
    return flags


def _repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row (repeats included)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col(column).alias(f"_dup_{column}"))
    )


def _measured(values: DataFrame) -> DataFrame:
    """Keep a set of values where it was computed, so that joins are planned by its real size."""
    kept = values.persist()
    kept.count()
    return kept


def flag_rows(
    table: str,
    df: DataFrame,
    parents: dict[str, DataFrame],
    key_sets: dict[str, DataFrame],
) -> DataFrame:
    """Add ``_reasons``: the names of every constraint the row breaks.

    ``key_sets`` maps a column to the set of its offending values (a
    one-column DataFrame); ``parents`` maps a parent table to the rows a
    reference may point at.
    """
    tagged = df
    flags = _flag_not_null(table)
    for column, values in key_sets.items():
        marker = f"_hit_{column}"
        bad = _measured(values)
        tagged = tagged.join(
            bad.withColumn(marker, F.lit(True)), tagged[column] == bad[f"_dup_{column}"], "left"
        ).drop(f"_dup_{column}")
        reason = "duplicate_key" if column == schemas.PRIMARY_KEYS[table] else f"duplicate_{column}"
        flags.append((reason, F.col(marker).isNotNull()))
    for fk in schemas.FOREIGN_KEYS:
        if fk.child != table:
            continue
        marker = f"_stray_{fk.column}"
        references = df.select(F.col(fk.column).alias(marker)).where(F.col(marker).isNotNull()).distinct()
        keys = parents[fk.parent].select(F.col(fk.parent_key).alias(marker))
        stray = _measured(references.join(keys, marker, "left_anti"))
        tagged = tagged.join(stray, tagged[fk.column] == stray[marker], "left")
        flags.append((f"missing_{fk.parent}", F.col(marker).isNotNull()))
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]), lambda x: x.isNotNull()
    )
    return tagged.withColumn("_reasons", reasons).select(*df.columns, "_reasons")


# ---------------------------------------------------------------------------
# All-or-nothing reload
# ---------------------------------------------------------------------------


def validate_for_reload(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, every row with its broken constraints (empty list when clean).

    Repeats are counted as separate rows, so an exactly repeated row breaks
    the key constraint. References are checked against the parent as given.
    """
    flagged = {}
    for table in schemas.TABLES:
        df = tables[table]
        key_sets = {schemas.PRIMARY_KEYS[table]: _repeated_values(df, schemas.PRIMARY_KEYS[table])}
        for column in schemas.UNIQUE.get(table, ()):
            key_sets[column] = _repeated_values(df, column)
        flagged[table] = flag_rows(table, df, tables, key_sets)
    return flagged


def ingest_dataset(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Store all five tables and make them current if every row passes, or none of them.

    The source is read to store it and to count it. Returns (table_name, source_rows, violating_rows,
    loaded_rows). Loaded counts are read back from the stored tables and
    compared with the source counts; a mismatch raises.
    """
    warehouse = Warehouse(spark, warehouse_root)
    snap = warehouse.begin()
    stored = {name: warehouse.store(snap, name, tables[name]) for name in schemas.TABLES}
    source_rows = {name: tables[name].count() for name in schemas.TABLES}
    summary_frames = [
        df.agg(
            F.count("*").alias("stored_rows"),
            F.count_if(F.size("_reasons") > 0).alias("violating_rows"),
        ).select(F.lit(name).alias("table_name"), "stored_rows", "violating_rows")
        for name, df in validate_for_reload(stored).items()
    ]
    summary = {r["table_name"]: r for r in reduce(lambda a, b: a.unionByName(b), summary_frames).collect()}
    mismatched = [t for t in schemas.TABLES if summary[t]["stored_rows"] != source_rows[t]]
    if mismatched:
        raise RuntimeError(f"stored row counts differ from the source for {mismatched}")
    valid = all(r["violating_rows"] == 0 for r in summary.values())
    if valid:
        warehouse.commit(snap)
        warehouse.register_views()
    loaded = {t: summary[t]["stored_rows"] if valid else 0 for t in schemas.TABLES}
    rows = [
        (t, source_rows[t], summary[t]["violating_rows"], loaded[t]) for t in schemas.TABLES
    ]
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, violating_rows bigint, loaded_rows bigint"
    )


# ---------------------------------------------------------------------------
# Load what passes, quarantine the rest
# ---------------------------------------------------------------------------


def ingest_quarantine(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Store the rows that pass the constraints and quarantine the others.

    Exact repeats collapse first. Tables are checked parents first, and a
    reference must point at a loaded parent row. Each table's distinct rows are
    shuffled and stored once, and all checks read only the columns they need.
    Returns (table_name, source_rows, distinct_rows, loaded_rows,
    quarantined_rows); the quarantine table holds (table_name, row as JSON,
    reasons).
    """
    work = new_work_dir(spark, "distinct-rows")
    warehouse = Warehouse(spark, warehouse_root)
    snap = warehouse.begin()
    distinct: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for table in schemas.TABLES:
        key = schemas.PRIMARY_KEYS[table]
        shared = F.col(key).isNotNull() & (F.count("*").over(Window.partitionBy(key)) > 1)
        unique_rows_by(conform(tables[table], table), key).withColumn("_shared", shared).write.parquet(f"{work}/{table}")
        stored = spark.read.parquet(f"{work}/{table}")
        distinct[table] = stored.drop("_shared")
        key_sets = {key: stored.where("_shared").select(F.col(key).alias(f"_dup_{key}")).distinct()}
        for column in schemas.UNIQUE.get(table, ()):
            key_sets[column] = _repeated_values(distinct[table], column)
        flagged = flag_rows(table, distinct[table], loaded, key_sets)
        loaded[table] = warehouse.store(snap, table, flagged.where(F.size("_reasons") == 0))
        flagged.where(F.size("_reasons") > 0).select(
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*distinct[table].columns)).alias("row"),
            F.col("_reasons").alias("reasons"),
        ).write.mode("append").parquet(f"{snap}/_quarantine")
    warehouse.commit(snap)
    warehouse.register_views()

    def counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
        each = [df.agg(F.count("*").alias(column)).select(F.lit(name).alias("table_name"), column) for name, df in frames.items()]
        return reduce(DataFrame.unionByName, each)

    refused = spark.read.parquet(f"{snap}/_quarantine").groupBy("table_name").agg(F.count("*").alias("refused"))
    return (
        counts({name: tables[name] for name in schemas.TABLES}, "source_rows")
        .join(counts(distinct, "distinct_rows"), "table_name")
        .join(counts(loaded, "loaded_rows"), "table_name")
        .join(refused, "table_name", "left")
        .select("table_name", "source_rows", "distinct_rows", "loaded_rows", F.coalesce("refused", F.lit(0)).cast("bigint").alias("quarantined_rows"))
    )


# ---------------------------------------------------------------------------
# Cascade delete
# ---------------------------------------------------------------------------


def cascade_outcomes(requested: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per requested order id: 'absent', 'blocked' (a payment refers to it) or
    'deleted', with the number of line rows removed for a deleted order."""
    ids = requested.select(F.col("order_id").cast("bigint")).where(F.col("order_id").isNotNull()).distinct()
    # Each table is narrowed to the requested ids first; a small request is
    # broadcast into these semi joins instead of shuffling whole tables.
    present = orders.select("order_id").join(ids, "order_id", "left_semi").distinct().withColumn("_present", F.lit(True))
    paid = payments.select("order_id").join(ids, "order_id", "left_semi").distinct().withColumn("_paid", F.lit(True))
    lines = items.select("order_id").join(ids, "order_id", "left_semi").groupBy("order_id").agg(
        F.count("*").alias("_lines")
    )
    outcome = (
        F.when(F.col("_present").isNull(), "absent").when(F.col("_paid").isNotNull(), "blocked").otherwise("deleted")
    )
    return (
        ids.join(present, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            outcome.alias("outcome"),
            F.when(outcome == "deleted", F.coalesce("_lines", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
                "lines_removed"
            ),
        )
    )


def cascade_delete(
    spark: SparkSession,
    requested: DataFrame,
    tables: dict[str, DataFrame],
    warehouse_root: str,
) -> DataFrame:
    """Delete the requested orders and their lines, refusing orders with a payment.

    The outcomes are checkpointed once, then the new orders and order_items
    tables (old rows minus the deleted orders' rows) are stored as a new
    snapshot together with the unchanged users, products and payments. An
    empty request changes nothing.
    """
    outcomes = cascade_outcomes(
        requested, tables[schemas.ORDERS], tables[schemas.ORDER_ITEMS], tables[schemas.PAYMENTS]
    ).checkpoint(eager=True)
    deleted = outcomes.where(F.col("outcome") == "deleted").select("order_id")
    if not deleted.isEmpty():
        new_tables = dict(tables)
        new_tables[schemas.ORDERS] = tables[schemas.ORDERS].join(deleted, "order_id", "left_anti")
        new_tables[schemas.ORDER_ITEMS] = tables[schemas.ORDER_ITEMS].join(deleted, "order_id", "left_anti")
        Warehouse(spark, warehouse_root).refresh(new_tables)
    return outcomes


# ---------------------------------------------------------------------------
# The two loads' summaries stated in DuckDB SQL over views named like the tables
# ---------------------------------------------------------------------------


def _bad_row_sql(table: str, source: str, parents: dict[str, str]) -> str:
    """A SQL condition true for rows of ``source`` that break a constraint of ``table``."""
    key = schemas.PRIMARY_KEYS[table]
    parts = [f"{key} IS NULL"] + [f"{c} IS NULL" for c in schemas.REQUIRED[table]]
    parts.append(f"{key} IN (SELECT {key} FROM {source} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    for column in schemas.UNIQUE.get(table, ()):
        parts.append(
            f"{column} IN (SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
        )
    for fk in schemas.FOREIGN_KEYS:
        if fk.child == table:
            parts.append(
                f"({fk.column} IS NOT NULL AND {fk.column} NOT IN "
                f"(SELECT {fk.parent_key} FROM {parents[fk.parent]} WHERE {fk.parent_key} IS NOT NULL))"
            )
    return " OR ".join(f"({p})" for p in parts)


INGEST_DATASET_SQL = (
    "WITH s AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS source_rows, "
        f"count(*) FILTER (WHERE {_bad_row_sql(t, t, {p: p for p in schemas.TABLES})}) AS violating_rows FROM {t}"
        for t in schemas.TABLES
    )
    + ") SELECT table_name, source_rows, violating_rows, "
    "CASE WHEN sum(violating_rows) OVER () = 0 THEN source_rows ELSE 0 END AS loaded_rows FROM s"
)

_QUARANTINE_CTES = ", ".join(
    [f"d_{t} AS (SELECT DISTINCT * FROM {t})" for t in schemas.TABLES]
    + [
        f"ok_{t} AS (SELECT * FROM d_{t} WHERE NOT coalesce("
        f"{_bad_row_sql(t, f'd_{t}', {p: f'ok_{p}' for p in schemas.TABLES})}, false))"
        for t in schemas.TABLES
    ]
)

INGEST_QUARANTINE_SQL = f"WITH {_QUARANTINE_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS source_rows, "
    f"(SELECT count(*) FROM d_{t}) AS distinct_rows, (SELECT count(*) FROM ok_{t}) AS loaded_rows, "
    f"(SELECT count(*) FROM d_{t}) - (SELECT count(*) FROM ok_{t}) AS quarantined_rows"
    for t in schemas.TABLES
)
