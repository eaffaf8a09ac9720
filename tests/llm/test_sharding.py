"""Virtual slots: balance, places without gaps, and maps that change as little as they must."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from tillroll.llm import sharding
from tillroll.session import new_work_dir

DOCS = "doc_id long, text string, shard string, size int"
# Made-up texts: null, empty, repeated, one very long, and rows without an id.
TEXTS = [None, "", "é" * 300, *["same"] * 40, "long " * 40_000, *[f"text {k} " * (k % 90) for k in range(900)]]
ROWS = [(None if k % 50 == 3 else k, text, "clash", -1) for k, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def placed(spark):
    rows = sharding.records(spark.createDataFrame(ROWS, DOCS).repartition(5))
    sizes = {slot: size for slot, (size, _) in sharding.slot_loads(rows).items()}
    maps = sharding.SlotMaps(spark, new_work_dir(spark, "test-maps"))
    maps.write(sharding.assign(sizes, 6))
    return sizes, maps, sharding.positions(rows, maps.read()).collect()


def test_every_row_has_its_size_checksum_and_place(placed):
    rows = placed[2]
    want = Counter((k, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t, *_ in ROWS)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    for shard in range(6):
        places = sorted(r["place"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_shards_are_near_equal_in_bytes(placed):
    load = Counter()
    for row in placed[2]:
        load[row["shard"]] += row["size"]
    # One text is larger than a fair share; the others level out without it.
    *others, largest = sorted(load.values())
    assert largest == 200_016
    assert others[-1] - others[0] < 100


def test_adding_a_shard_moves_only_what_the_new_one_takes():
    draw = random.Random(2)
    sizes = {slot: draw.randint(500, 1500) for slot in range(sharding.SLOTS)}
    before = sharding.assign(sizes, 10)
    after = sharding.assign(sizes, 11, before)
    moved = sum(sizes[slot] for slot in before if before[slot] != after[slot])
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot]
    assert moved < 1.02 * sum(sizes.values()) / 11
    assert max(load.values()) - min(load.values()) < 1500
    assert sharding.assign(sizes, 10, before) == before
    # A shard that goes gives its slots to the others.
    assert set(sharding.assign(sizes, 9, before).values()) == set(range(9))


def test_maps_keep_their_earlier_versions(placed):
    sizes, maps, _ = placed
    first = maps.as_dict()
    assert maps.write(sharding.assign(sizes, 7, first)) == 2
    assert maps.as_dict(1) == first
    assert set(maps.as_dict().values()) == set(range(7))


def test_written_shards_hold_all_rows_and_columns(spark, placed):
    path = new_work_dir(spark, "test-shards")
    docs = spark.createDataFrame(ROWS, DOCS)
    sharding.write_shards(docs, placed[1].read(1), path)
    back = spark.read.parquet(path)
    assert Counter(back.select("doc_id", "text", "size").collect()) == Counter(docs.select("doc_id", "text", "size").collect())
    assert Counter(r["shard"] for r in back.collect()) == Counter(r["shard"] for r in placed[2])


def test_no_rows(spark):
    rows = sharding.records(spark.createDataFrame([], DOCS))
    assert sharding.slot_loads(rows) == {}
    full = sharding.assign({}, 4)
    assert set(Counter(full.values()).values()) == {sharding.SLOTS // 4}
