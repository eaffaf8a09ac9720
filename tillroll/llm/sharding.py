"""Sharding through a fixed number of virtual slots.

A record's hash puts it into one of ``SLOTS`` slots for good. A small map,
stored in versions, says which shard holds each slot. Balancing the shards, or
adding one, edits that map: only the records of the slots that move have to be
copied, and readers of an older version still find theirs.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.streaming.sink import VersionedTable

SLOTS = 8192
OVERHEAD = 16  # bytes that a record takes besides its text


def slot_of(*columns: str) -> Column:
    """The virtual slot that the values of ``columns`` belong to."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).cast("int")


def records(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text and an overhead), text_crc32 and virtual_slot of every row.

    Null and empty texts are alike: only the overhead counts. The slot comes
    from doc_id and text, so rows that share one of them still spread; fully
    equal rows share a slot. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of("doc_id", "text").alias("virtual_slot"),
    )


def slot_loads(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every slot in use; ``SLOTS`` entries at most."""
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in loads.collect()}


def _fair_share(falling: list[int], shards: int) -> float:
    """Bytes per shard, once slots larger than that have a shard of their own."""
    rest = sum(falling)
    for size in falling:
        if shards == 1 or size * shards <= rest:
            break
        rest, shards = rest - size, shards - 1
    return rest / shards


def assign(sizes: dict[int, int], shards: int, before: dict[int, int] | None = None, slack: float = 0.01) -> dict[int, int]:
    """The shard of every slot, near equal in bytes.

    ``before`` is the map to edit. While every shard is within ``slack`` of its
    fair share, slots stay where they are. Otherwise a shard gives up what
    exceeds its share, and one that is no longer there gives up everything.
    Free slots go to the emptiest shard, the heaviest first, so shards differ
    by less than one slot where slots are small. Slots without data are dealt
    by number. Ties go to the lower slot and shard.
    """
    by_size = sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s))
    share = _fair_share([sizes.get(s, 0) for s in by_size], shards)
    kept = {slot: shard for slot, shard in (before or {}).items() if shard < shards}
    load, held = [0] * shards, [0] * shards
    for slot, shard in kept.items():
        load[shard] += sizes.get(slot, 0)
    even = all(abs(x - share) <= slack * share for x in load)
    placed: dict[int, int] = {}
    load = [0] * shards
    for slot in by_size:
        shard = kept.get(slot, shards)
        if shard < shards and (even or not load[shard] or load[shard] + sizes.get(slot, 0) <= share):
            placed[slot] = shard
            load[shard] += sizes.get(slot, 0)
            held[shard] += 1
    used = [(load[k], k) for k in range(shards)]
    empty = [(held[k], k) for k in range(shards)]
    heapq.heapify(used)
    heapq.heapify(empty)
    for slot in by_size:
        if slot not in placed:
            heap, step = (used, sizes[slot]) if sizes.get(slot) else (empty, 1)
            weight, shard = heap[0]
            heapq.heapreplace(heap, (weight + step, shard))
            placed[slot] = shard
    return placed


class SlotMaps:
    """Versions of the slot-to-shard map under ``root``; a version is never changed once written."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._table = spark, VersionedTable(spark, root)

    def latest(self) -> int | None:
        return self._table.latest()

    def read(self, version: int | None = None) -> DataFrame:
        """Columns version, virtual_slot and shard; the newest version unless another is named."""
        return self._table.read(version)

    def as_dict(self, version: int | None = None) -> dict[int, int]:
        return {r["virtual_slot"]: r["shard"] for r in self.read(version).collect()}

    def write(self, placed: dict[int, int]) -> int:
        """Store ``placed`` as the next version and return its number."""
        version = (self.latest() or 0) + 1
        rows = [(version, slot, shard) for slot, shard in sorted(placed.items())]
        table = self._spark.createDataFrame(rows, "version int, virtual_slot int, shard int")
        self._table.write(table.coalesce(1), version)
        return version


def place(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``rows`` with the shard that the map gives their virtual slot; the map has ``SLOTS`` rows, so it is broadcast."""
    return rows.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")


def positions(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``rows`` with their shard and their place in it: 0, 1, 2, ... without gaps.

    A shard's slots follow one another, so only the rows of one slot are put
    in order together (by doc_id, then checksum and size; the rest are equal).
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = place(counts, slot_map).withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts.select("virtual_slot", "shard", "start")), "virtual_slot")
        .withColumn("place", (F.col("start") + F.col("place")).cast("bigint"))
        .drop("start")
    )


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str) -> None:
    """Write ``docs`` with all its columns to a new folder at ``path``, one folder per shard (``shard=0``, ...).

    Tasks write groups of slots, so a shard's files come from several tasks.
    A column of ``docs`` named virtual_slot or shard is replaced.
    """
    rows = docs.drop("shard").withColumn("virtual_slot", slot_of("doc_id", "text"))
    place(rows, slot_map).repartition("virtual_slot").drop("virtual_slot").write.partitionBy("shard").parquet(path)
