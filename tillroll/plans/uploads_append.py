"""Appending uploaded CSV files to the stored tables, whole file or nothing.

Files are taken in file_id order. A file is rejected when its header is bad,
a record has the wrong field count, a value does not parse, a required field
is empty, a key or unique value repeats inside the file or collides with the
stored tables or an earlier *loaded* file, or a reference names a parent
that is neither stored nor in an earlier loaded file.

Whether a file loads depends on which earlier files loaded, which is
sequential by nature. Instead of a driver loop over files, outcomes are
resolved set-based in rounds: each round aggregates, per key, the earliest
loaded file and the earliest still-possible file that hold it, and decides
every file whose earlier dependencies are decided. The earliest undecided
file is always decidable, so rounds are bounded by the longest chain of
dependent files, not by the number of files. No step pairs files with each
other; every step is an aggregation or a join on a key.
"""

from __future__ import annotations

import logging
import time
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sources import uploads

# How parent tables are referred to from upload targets.
PARENT_TARGET = {schemas.USERS: "users", schemas.ORDERS: "orders"}

LOADED, REJECTED, UNDECIDED = "loaded", "rejected", "undecided"

log = logging.getLogger(__name__)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _file_keys(typed: dict[str, DataFrame]) -> DataFrame:
    """(file_id, target, kind, value): every key and unique value in every file."""
    frames = []
    for target, df in typed.items():
        table = uploads.TARGETS[target]
        for kind in (schemas.PRIMARY_KEYS[table], *schemas.UNIQUE.get(table, ())):
            frames.append(
                df.where(F.col(kind).isNotNull()).select(
                    "file_id",
                    F.lit(target).alias("target"),
                    F.lit(kind).alias("kind"),
                    F.col(kind).cast("string").alias("value"),
                )
            )
    return _union(frames)


def _stored_collisions(keys: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """(target, kind, value) of uploaded keys and unique values already stored.

    Each stored key column is narrowed by a semi join with the uploaded
    values of that kind, so only matching values move; the uploaded side is
    small next to the stored tables and is broadcast when its size allows.
    """
    frames = []
    for target, table in uploads.TARGETS.items():
        for kind in (schemas.PRIMARY_KEYS[table], *schemas.UNIQUE.get(table, ())):
            uploaded = keys.where((F.col("target") == F.lit(target)) & (F.col("kind") == F.lit(kind))).select("value")
            frames.append(
                stored[table]
                .select(F.col(kind).cast("string").alias("value"))
                .join(uploaded, "value", "left_semi")
                .select(F.lit(target).alias("target"), F.lit(kind).alias("kind"), "value")
            )
    return _union(frames).distinct()


def _file_needs(typed: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """(file_id, parent, value): references that no stored parent row satisfies.

    ``parent`` is the upload target that could provide the key; references
    to tables that cannot be uploaded (products) must be stored already, so
    unresolved ones get the parent '' that no file provides. Stored parent
    keys are narrowed to the referenced values before they are compared.
    """
    frames = []
    for target, df in typed.items():
        table = uploads.TARGETS[target]
        for fk in schemas.FOREIGN_KEYS:
            if fk.child != table:
                continue
            refs = df.where(F.col(fk.column).isNotNull()).select("file_id", F.col(fk.column).alias("_ref")).distinct()
            found = (
                stored[fk.parent]
                .select(F.col(fk.parent_key).alias("_ref"))
                .join(refs.select("_ref").distinct(), "_ref", "left_semi")
                .distinct()
            )
            frames.append(
                refs.join(found, "_ref", "left_anti").select(
                    "file_id",
                    F.lit(PARENT_TARGET.get(fk.parent, "")).alias("parent"),
                    F.col("_ref").cast("string").alias("value"),
                )
            )
    return _union(frames)


def standalone_failures(
    files: DataFrame, typed: dict[str, DataFrame], keys: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """file_ids that fail on their own, whatever other files do."""
    record_problems = _union(
        [
            df.where(F.col("bad_header") | F.col("bad_field_count") | F.col("bad_value") | F.col("null_required"))
            .select("file_id")
            for df in typed.values()
        ]
    )
    unknown_target = files.where(F.col("bad_header") | ~F.col("target").isin(*uploads.TARGETS)).select("file_id")
    repeated_inside = (
        keys.groupBy("file_id", "kind", "value").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("file_id")
    )
    collides_with_stored = keys.join(stored_keys, ["target", "kind", "value"], "left_semi").select("file_id")
    return _union([record_problems, unknown_target, repeated_inside, collides_with_stored]).distinct()


def contested_keys(file_keys: DataFrame) -> DataFrame:
    """The rows of ``file_keys`` (one per file and key) whose key more than one file holds."""
    shared = file_keys.groupBy("target", "kind", "value").agg(F.count("*").alias("_files")).where("_files > 1")
    return file_keys.join(shared, ["target", "kind", "value"], "left_semi").select(*file_keys.columns)


def resolve_outcomes(
    spark: SparkSession,
    files: DataFrame,
    keys: DataFrame,
    needs: DataFrame,
    failed: DataFrame,
) -> DataFrame:
    """(file_id, status) with every file loaded or rejected.

    Each round decides at least the earliest undecided file, so the rounds end.
    Rounds only read keys that several files hold and parents that some file
    needs; the others are looked at once, before the first round.

    Keys here are de-duplicated per file, so repeats inside a file were
    already judged by the stand-alone checks.
    """
    status = (
        files.select("file_id")
        .join(failed.withColumn("_failed", F.lit(True)), "file_id", "left")
        .select("file_id", F.when(F.col("_failed"), F.lit(REJECTED)).otherwise(F.lit(UNDECIDED)).alias("status"))
        .checkpoint(eager=True)
    )
    file_keys = keys.select("file_id", "target", "kind", "value").distinct().checkpoint(eager=True)
    parent_kinds = reduce(
        lambda a, b: a | b,
        [
            (F.col("target") == F.lit(t)) & (F.col("kind") == F.lit(schemas.PRIMARY_KEYS[uploads.TARGETS[t]]))
            for t in PARENT_TARGET.values()
        ],
    )
    file_needs = needs.distinct().checkpoint(eager=True)
    provided = (
        file_keys.where(parent_kinds)
        .select("file_id", F.col("target").alias("parent"), "value")
        .join(file_needs, ["parent", "value"], "left_semi")
        .checkpoint(eager=True)
    )
    contested = contested_keys(file_keys).checkpoint(eager=True)

    started = time.monotonic()
    for round_no in count():
        if status.where(F.col("status") == UNDECIDED).isEmpty():
            log.info("upload outcomes settled after %d rounds in %.1fs", round_no, time.monotonic() - started)
            return status
        loaded_id = F.when(F.col("status") == LOADED, F.col("file_id"))
        active_id = F.when(F.col("status") != REJECTED, F.col("file_id"))
        per_key = (
            contested.join(status, "file_id")
            .groupBy("target", "kind", "value")
            .agg(F.min(loaded_id).alias("_first_loaded"), F.min(active_id).alias("_first_active"))
        )
        conflicts = (
            contested.join(per_key, ["target", "kind", "value"])
            .groupBy("file_id")
            .agg(
                F.max(F.coalesce(F.col("_first_loaded") < F.col("file_id"), F.lit(False))).alias("_blocked"),
                F.min(F.coalesce(F.col("_first_active") == F.col("file_id"), F.lit(False))).alias("_clear"),
            )
        )
        per_parent_key = (
            provided.join(status, "file_id")
            .groupBy("parent", "value")
            .agg(F.min(loaded_id).alias("_first_loaded"), F.min(active_id).alias("_first_active"))
        )
        need_state = (
            file_needs.join(per_parent_key, ["parent", "value"], "left")
            .groupBy("file_id")
            .agg(
                F.max(
                    F.coalesce(~(F.col("_first_active") < F.col("file_id")), F.lit(True))
                ).alias("_impossible"),
                F.min(F.coalesce(F.col("_first_loaded") < F.col("file_id"), F.lit(False))).alias("_satisfied"),
            )
        )
        decided = (
            status.join(conflicts, "file_id", "left")
            .join(need_state, "file_id", "left")
            .select(
                "file_id",
                F.when(F.col("status") != UNDECIDED, F.col("status"))
                .when(F.coalesce("_blocked", F.lit(False)) | F.coalesce("_impossible", F.lit(False)), F.lit(REJECTED))
                .when(F.coalesce("_clear", F.lit(True)) & F.coalesce("_satisfied", F.lit(True)), F.lit(LOADED))
                .otherwise(F.lit(UNDECIDED))
                .alias("status"),
            )
        )
        status = decided.checkpoint(eager=True)


def append_outcomes(
    spark: SparkSession, upload_lines: DataFrame, stored: dict[str, DataFrame]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Per-file outcomes and, per target table, the records of loaded files.

    ``stored`` holds the tables the uploads are checked against. Returns
    (outcomes, rows to append keyed by table name).
    """
    headers = uploads.file_headers(upload_lines)
    typed = uploads.all_typed_records(upload_lines)
    # The uploaded keys feed three checks and every round; write them once.
    keys = _file_keys(typed).checkpoint(eager=True)
    stored_keys = _stored_collisions(keys, stored)
    failed = standalone_failures(headers, typed, keys, stored_keys)
    needs = _file_needs(typed, stored)
    status = resolve_outcomes(spark, headers, keys, needs, failed)
    records = (
        uploads.data_records(upload_lines).groupBy("file_id").agg(F.count("*").alias("records"))
    )
    outcomes = (
        headers.select("file_id", "file_name", "target")
        .join(records, "file_id", "left")
        .join(status, "file_id")
        .select(
            "file_id",
            "file_name",
            "target",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.when(F.col("status") == LOADED, F.coalesce("records", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
                "loaded"
            ),
            F.col("status").alias("outcome"),
        )
    )
    loaded_files = status.where(F.col("status") == LOADED).select("file_id")
    rows = {
        uploads.TARGETS[target]: df.join(loaded_files, "file_id", "left_semi").select(
            *schemas.column_names(uploads.TARGETS[target])
        )
        for target, df in typed.items()
    }
    return outcomes, rows


def append_uploads(spark: SparkSession, upload_lines: DataFrame, warehouse, batch_name: str) -> DataFrame:
    """Check the uploads against the warehouse's current tables and append the loaded files.

    The appended rows of each table form one batch folder, so a retried run
    with the same ``batch_name`` replaces its own earlier attempt.
    """
    stored = {t: warehouse.read(t, exclude_batch=batch_name) for t in schemas.TABLES}
    outcomes, rows = append_outcomes(spark, upload_lines, stored)
    outcomes = outcomes.checkpoint(eager=True)
    for table, df in rows.items():
        warehouse.append(table, df, batch_name)
    return outcomes
