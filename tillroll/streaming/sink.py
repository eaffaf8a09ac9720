"""Tables that streaming queries keep up to date, one version per micro-batch.

Each micro-batch writes into a new folder named by the batch id and an
attempt id, then a marker file. Readers trust marked folders only, so they
never see a half-written batch. A batch that is replayed after a stop writes a
new attempt of the same version, which supersedes the earlier one for readers;
nothing is ever overwritten or removed.

``write`` stores the whole table. ``upsert`` stores the changed rows alone, and
readers take the newest row of each key; every ``FOLD_EVERY`` versions the rows
are folded into one whole table, so readers never look through more than that.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import committed_children, mark_committed

MARKER = "_VERSION_COMMITTED"
FOLD_EVERY = 16
_WHOLE, _CHANGES = "v", "u"


class _Stored(NamedTuple):
    name: str
    kind: str


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self) -> dict[int, _Stored]:
        """The newest committed attempt of every version."""
        best: dict[int, _Stored] = {}
        for name, _ in committed_children(self.spark, self.root, MARKER):
            kind = name.split("-")[0]
            if kind not in (_WHOLE, _CHANGES):
                continue
            version = int(name[2:14])
            # Names go on with the attempt's start time, so the newest sorts last.
            if version not in best or name[2:] > best[version].name[2:]:
                best[version] = _Stored(name, kind)
        return best

    def versions(self) -> list[int]:
        return sorted(self._stored())

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self.versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version``, the newest unless one is named; None if there is none."""
        stored = self._stored()
        upto = [v for v in sorted(stored) if version is None or v <= version]
        if not upto:
            return None
        base = max((v for v in upto if stored[v].kind == _WHOLE), default=upto[0])
        parts = [(v, self.spark.read.parquet(f"{self.root}/{stored[v].name}")) for v in upto if v >= base]
        if len(parts) == 1:
            return parts[0][1].drop("_key")
        columns = [c for c in parts[0][1].columns if c != "_key"]
        rows = reduce(DataFrame.unionByName, (df.withColumn("_version", F.lit(v)) for v, df in parts))
        newest = rows.groupBy("_key").agg(F.max_by(F.struct(*columns), "_version").alias("_row"))
        return newest.select("_row.*")

    def _store(self, df: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.root}/{kind}-{version:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        mark_committed(self.spark, folder, MARKER)

    def write(self, df: DataFrame, version: int) -> None:
        """Store ``df`` as the whole table of ``version``; a later attempt supersedes earlier ones."""
        self._store(df, version, _WHOLE)

    def upsert(self, updates: DataFrame, keys: list[str], version: int) -> None:
        """Let ``updates`` (one row per key) replace the rows of the version before by ``keys``.

        Only ``updates`` is written, unless it is time to fold the changes, or
        the table so far was written whole without keys.
        """
        key = F.struct(*keys)
        earlier = {v: s for v, s in self._stored().items() if v < version}
        whole = max((v for v, s in earlier.items() if s.kind == _WHOLE), default=None)
        keyed = whole is not None and "_key" in self.spark.read.parquet(f"{self.root}/{earlier[whole].name}").columns
        if keyed and version - whole < FOLD_EVERY:
            self._store(updates.withColumn("_key", key), version, _CHANGES)
            return
        merged = updates.withColumn("_changed", F.lit(1))
        if earlier:
            merged = merged.unionByName(self.read(max(earlier)).withColumn("_changed", F.lit(0)))
            newest = F.max_by(F.struct(*updates.columns), "_changed").alias("_row")
            merged = merged.groupBy(key.alias("_key")).agg(newest).select("_row.*", "_key")
        else:
            merged = merged.drop("_changed").withColumn("_key", key)
        self._store(merged, version, _WHOLE)
