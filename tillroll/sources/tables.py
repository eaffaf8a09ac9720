"""Reading the shop tables and keeping typed copies of them.

``read_table`` reads one exported table from a folder of Parquet files;
``conform`` puts any DataFrame into a table's declared column order and types.
``Warehouse`` stores the five tables as Parquet under one root and swaps in a
new set of tables only after every table of the set is written, so readers
never see a half-finished refresh.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.session import committed_children, mark_committed, path_exists


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``source_dir`` (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, names=schemas.TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


def table_exists(spark: SparkSession, source_dir: str, name: str) -> bool:
    return path_exists(spark, table_path(source_dir, name))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select ``table``'s columns in declared order, cast to declared types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS[table].fields]
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.SCHEMAS[table])


class Warehouse:
    """Five shop tables stored as Parquet under ``root``, refreshed as a set.

    Each refresh writes a new snapshot folder ``snap-<n>-<id>``; a marker file
    written last makes it current. Readers take the newest marked snapshot, so
    a refresh that fails or stops half-way leaves the previous tables in use.
    Appends add batch folders inside the current snapshot's table folders.
    Every write goes to a folder of its own and is trusted only once its
    marker exists, so nothing is ever overwritten or removed: a retried
    append writes a new attempt, and readers use the latest marked attempt
    of each batch.
    """

    MARKER = "_SNAPSHOT_COMMITTED"
    BATCH_MARKER = "_BATCH_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshots(self) -> list[str]:
        """Committed snapshot folder names, oldest first."""
        names = [n for n, _ in committed_children(self.spark, self.root, self.MARKER) if n.startswith("snap-")]
        return sorted(names, key=lambda n: int(n.split("-")[1]))

    def current(self) -> str | None:
        snaps = self.snapshots()
        return f"{self.root}/{snaps[-1]}" if snaps else None

    @staticmethod
    def _batch_folder(batch_name: str) -> str:
        # The attempt's start time first, so the newest attempt sorts last.
        return f"batch=add-{batch_name}--{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _table_paths(self, snap: str, table: str, exclude_batch: str | None) -> list[str]:
        latest: dict[str, tuple[int, str]] = {}
        for name, stamp in committed_children(self.spark, f"{snap}/{table}", self.BATCH_MARKER):
            batch = name.rsplit("--", 1)[0]
            if exclude_batch is not None and batch == f"batch=add-{exclude_batch}":
                continue
            if batch not in latest or name > latest[batch][1]:
                latest[batch] = (stamp, name)
        return [f"{snap}/{table}/{name}" for _, name in sorted(latest.values(), key=lambda v: v[1])]

    def read(self, table: str, exclude_batch: str | None = None) -> DataFrame:
        """The current rows of ``table``; ``exclude_batch`` leaves one appended batch out."""
        snap = self.current()
        if snap is None:
            raise FileNotFoundError(f"no committed tables under {self.root}")
        paths = self._table_paths(snap, table, exclude_batch)
        return conform(self.spark.read.schema(schemas.SCHEMAS[table]).parquet(*paths), table)

    def read_all(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in schemas.TABLES}

    def refresh(self, tables: dict[str, DataFrame], beside: dict[str, DataFrame] | None = None) -> str:
        """Write every table of ``tables`` as a new snapshot, then commit it.

        ``beside`` holds further results by folder name (such as rejected
        rows) that are committed with the tables or not at all.
        """
        snap = self.begin()
        for table, df in tables.items():
            self.store(snap, table, df)
        for name, df in (beside or {}).items():
            df.write.parquet(f"{snap}/{name}")
        self.commit(snap)
        return snap

    def begin(self) -> str:
        """The folder of a new snapshot, which readers ignore until ``commit``."""
        snaps = self.snapshots()
        number = int(snaps[-1].split("-")[1]) + 1 if snaps else 1
        return f"{self.root}/snap-{number:08d}-{uuid.uuid4().hex[:8]}"

    def store(self, snap: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``table`` into the new snapshot ``snap`` and return its rows as stored."""
        folder = f"{snap}/{table}/batch=base"
        conform(df, table).write.parquet(folder)
        mark_committed(self.spark, folder, self.BATCH_MARKER)
        return self.spark.read.schema(schemas.SCHEMAS[table]).parquet(folder)

    def commit(self, snap: str) -> None:
        """Make ``snap`` the current tables."""
        mark_committed(self.spark, snap, self.MARKER)

    def append(self, table: str, df: DataFrame, batch_name: str) -> None:
        """Add ``df``'s rows to ``table`` as the batch ``batch_name``.

        Appending the same batch name again (a retry) supersedes the earlier
        attempt for readers, so a retried batch never lands twice.
        """
        snap = self.current()
        if snap is None:
            raise FileNotFoundError(f"no committed tables under {self.root}")
        folder = f"{snap}/{table}/{self._batch_folder(batch_name)}"
        conform(df, table).write.parquet(folder)
        mark_committed(self.spark, folder, self.BATCH_MARKER)

    def register_views(self) -> None:
        for table in schemas.TABLES:
            self.read(table).createOrReplaceTempView(table)
