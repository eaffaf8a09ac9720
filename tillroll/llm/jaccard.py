"""Group documents whose word-shingle sets have a high Jaccard similarity.

The shingles of the corpus have one global order, those of rare words first.
Sets that reach the similarity share a shingle among their first few,
so only those are indexed. Every document joins the group of the smallest
document it shares such a shingle with. Short parity sketches rule out members
that no other one can be similar to. For the rest the order is cut into
fragments, each fragment gives its part of every pair's overlap, and the parts
are summed per pair. Groups return only enough links to connect what belongs
together, so a large group of near copies never becomes a list of all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.filters import key_filter, passes
from tillroll.llm.graph import components
from tillroll.llm.lineage import checkpointed
from tillroll.llm.text import chunks, windows, words

# Words fall into this many counters, which tell frequent from rare ones.
COUNTER_BITS = 18
# Shingles, and documents, of a group compared at once in one task; larger groups are split.
BLOCK = 1 << 20
BLOCK_DOCS = 2048
# Shingles per fragment of the global order.
FRAGMENT = 4096


def word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words, A-Z lower-cased."""
    for chunk in chunks(texts):
        found = words(chunk, lower=True)
        for k in range(len(chunk.offsets) - 1):
            yield found.hashes[found.first[k] : found.first[k + 1]]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _word_levels(docs: DataFrame) -> np.ndarray:
    """Per counter, 4 times the binary logarithm of how much above the mean its count is; 0 up to the mean."""
    counters = 1 << COUNTER_BITS

    def count(batches):
        seen = np.zeros(counters, dtype=np.int64)
        for batch in batches:
            found = [np.zeros(0, np.uint64), *word_lists(batch.column(0))]
            seen += np.bincount(_counter(np.concatenate(found)), minlength=counters)
        # A task's counts below its own mean are left out: they can't lift a counter far above the overall mean.
        kept = np.flatnonzero(seen > seen.mean())
        columns = [np.append(-1, kept), np.append(seen.sum(), seen[kept])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counter, n = counts["counter"].to_numpy(), counts["n"].to_numpy()
    mean = max(1.0, n[counter < 0].sum() / counters)
    levels = np.zeros(counters, dtype=np.uint8)
    levels[counter[counter >= 0]] = 4 * np.log2(np.maximum(1, n[counter >= 0] / mean))
    return levels


def in_order(words_found: np.ndarray, width: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in the global order, and how frequent the words of each are together."""
    shingles, at = np.unique(windows(words_found, width), return_index=True)
    total = np.append(0, np.cumsum(levels[_counter(words_found)].astype(np.int64)))
    frequency = total[np.minimum(at + width, len(words_found))] - total[at]
    order = np.lexsort((shingles, frequency))
    return shingles[order], frequency[order]


def parity_sketch(shingles: np.ndarray) -> bytes:
    """About one bit per shingle: whether an odd number of them falls on it.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    size = 1 << max(6, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(sketch: bytes, width: int) -> np.ndarray:
    """The sketch of the same set with ``width`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint64).reshape(-1, width // 8), axis=0)


def may_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets could reach the similarity with another one, judged by size and sketch; misses none that does."""
    found = np.zeros(len(sizes), dtype=bool)
    widths = np.array([len(s) for s in sketches])
    for width in np.unique(widths):
        small = widths == width
        others = np.flatnonzero((widths >= width) & (percent * sizes <= 100 * sizes[small].max()))
        bits, n = np.stack([_folded(sketches[k], width) for k in others]), sizes[others]
        rows = np.flatnonzero(small[others])
        for some in np.array_split(rows, 1 + len(rows) * bits.size // (1 << 21)):
            differ = np.bitwise_count(bits[some][:, None] ^ bits).sum(axis=2, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (n[some][:, None] + n)
            near[np.arange(len(some)), some] = False
            found[others[some]] |= near.any(axis=1)
            found[others] |= near.any(axis=0)
    return found


def _index(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: set size, digest and sketch of the set, and the shingles that any partner must share one of."""

    def index(batches):
        for batch in batches:
            sizes, digests, sketches, prefixes = [], [], [], []
            for found in word_lists(batch.column(1)):
                ordered, _ = in_order(found, width, levels)
                shingles, n = np.sort(ordered), len(ordered)
                sizes.append(n)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if n else None)
                sketches.append(parity_sketch(shingles) if n else None)
                prefixes.append(ordered[: n - (percent * n + 99) // 100 + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "digest", "sketch", "prefix"],
            )

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        index, "doc_id long, n long, digest binary, sketch binary, prefix array<long>"
    )


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A matrix that tells which sets reach the similarity; a set reaches it with itself.

    Shingles are numbers that rise in the global order. Each fragment of the
    order gives a matrix of partial overlaps; their sum is the overlap of
    every pair.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[token]
    owner, token = owner[keep], place[token[keep]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(shared.sum()), FRAGMENT):
        a, b = np.searchsorted(token, [low, low + FRAGMENT])
        rows, local = np.unique(owner[a:b], return_inverse=True)
        has = np.zeros((len(rows), FRAGMENT), dtype=np.float32)
        has[local, token[a:b] - low] = 1
        overlap[np.ix_(rows, rows)] += has @ has.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    return linked


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component, where linked sets reach the similarity."""
    linked = linked_pairs(sets, percent)
    root = np.full(len(sets), -1)
    for k in range(len(sets)):
        if root[k] < 0:
            root[k], front = k, [k]
            while front:
                near = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[near] = k
                front = list(near)
    return root


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """Component of near duplicates of every document of ``docs`` (reads doc_id and text).

    Documents link when 100 * intersection >= percent * union of their sets of
    distinct ``width``-word shingles, A-Z lower-cased; a text with fewer words
    is one shingle. Returns doc_id, n_shingles and component_id, the smallest
    doc_id reachable by links, one row per input row. Texts without words
    (null, empty, blank) have no shingles and no links. Rows that share a
    doc_id are one node of the graph; a row without doc_id links with nothing
    and gets a null component. Shingles are compared by hashes: 64 bits to
    find equal sets and partners, 40 bits and the place in the order for the
    overlap of a pair. ``count_links`` adds n_links, the number of other
    documents that a document links with itself.
    """
    levels = _word_levels(docs)
    index = checkpointed(_index(docs, width, percent, levels))
    # Equal sets need no comparison: the smallest doc_id stands for all of them.
    classes = index.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    heads = index.join(classes.where("class_id IS NOT NULL"), "digest").where("doc_id = class_id").select("doc_id", "n", "prefix")
    members = checkpointed(_likely(_groups(heads, percent), index, percent))
    links = _links(_contents(docs, members, width, levels), members, percent)
    copies = index.join(classes, "digest").where("doc_id <> class_id").selectExpr("doc_id AS a", "class_id AS b")
    found = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    columns = ["doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")]
    if not count_links:
        return index.select("doc_id", "n").join(found, "doc_id", "left").select(*columns)

    found = checkpointed(found)
    nodes = index.where("digest IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "digest").distinct()
    classes = checkpointed(nodes.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")))
    # All links lie within components, and there every pair of different sets is met once.
    heads = members.select("doc_id", "n").distinct().join(found, "doc_id").selectExpr("component AS leader", "doc_id", "n")
    heads = checkpointed(heads.join(heads.groupBy("leader").count().where("count > 1"), "leader").drop("count"))
    weights = classes.selectExpr("class_id AS doc_id", "copies")
    others = _count_links(_contents(docs, heads, width, levels).join(weights, "doc_id"), heads, percent)
    own = classes.join(others.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
    own = own.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    rows = index.select("doc_id", "n", "digest").join(found, "doc_id", "left").join(own, "digest", "left")
    n_links = F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("bigint")
    return rows.select(*columns, n_links.alias("n_links"))


def _pack(shingles: np.ndarray, frequency: np.ndarray) -> bytes:
    """A byte for the place in the global order and the upper five bytes of the hash: enough for the shingles of a few documents."""
    packed = np.empty((len(shingles), 6), dtype=np.uint8)
    packed[:, 0] = np.minimum(frequency, 255)
    packed[:, 1:] = shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]
    return packed.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    wide[:, 2:] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return wide.view(">u8").ravel().astype(np.uint64)


def _only(tokens: np.ndarray):
    """Leave out the rows whose ``token`` is in one document only, before they are shuffled once more."""

    def kept(batches):
        for batch in batches:
            yield batch.filter(pa.array(passes(tokens, batch.column(2).to_numpy())))

    return kept


def _groups(heads: DataFrame, percent: int) -> DataFrame:
    """Members (leader, doc_id, n) of the groups to compare: whoever shares a prefix shingle and has a similar set size."""
    tokens = heads.select("doc_id", "n", F.posexplode("prefix").alias("place", "token"))
    sizes = tokens.groupBy("token").agg(
        F.count("*").alias("docs"), F.sum("n").alias("total"), F.min(F.col("n") - F.col("place")).alias("rest")
    )
    # Most shared shingles stand in two documents. If it is the first that the two share, all other common
    # ones come after it in both, and there must be enough left for the similarity.
    shared = checkpointed(sizes.where(f"docs > 2 OR (docs = 2 AND {100 + percent} * rest >= {percent} * total)").select("token"))
    tokens = tokens.select("doc_id", "n", "token").mapInArrow(_only(key_filter(shared)), "doc_id long, n long, token long")
    # Sizes that can reach the similarity lie in the same or in neighbouring steps.
    step = F.floor(F.log(F.col("n")) / -math.log(percent / 100 - 1e-6)) if percent < 100 else F.col("n")
    near = tokens.join(shared, "token").withColumn("step", F.explode(F.array(step, step + 1)))
    leaders = near.groupBy("token", "step").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    groups = near.join(leaders.where("leader < last"), ["token", "step"]).select("leader", "doc_id", "n").distinct()
    # A leader often belongs to another's group itself; its members then go there too, and meet once instead of twice.
    above = groups.groupBy("doc_id").agg(F.min("leader").alias("top")).withColumnRenamed("doc_id", "leader")
    return groups.join(above, "leader").select(F.col("top").alias("leader"), "doc_id", "n").distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """Members by leader, low, high: a group beyond the block size is cut into parts, and each pair of parts compared on its own."""
    size = F.greatest(F.sum("n") / BLOCK, F.count("*") / BLOCK_DOCS)
    parts = members.groupBy("leader").agg(F.ceil(size).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        members.join(parts, "leader")
        .withColumn("own", own)
        .withColumn("other", other)
        .where("own <> other OR parts = 1")
        .selectExpr("leader", "doc_id", "own", "least(own, other) AS low", "greatest(own, other) AS high")
    )


def _likely(members: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The members that may link with another one of their group."""

    def kept(group: pa.Table) -> pa.Table:
        found = may_link(group["n"].to_numpy(), group["sketch"].to_pylist(), percent)
        return group.select(["leader", "doc_id", "n"]).filter(pa.array(found))

    return (
        _blocks(members)
        .join(index.select("doc_id", "n", "sketch").where("n > 0"), "doc_id")
        .groupBy("leader", "low", "high")
        .applyInArrow(kept, "leader long, doc_id long, n long")
        .distinct()
    )


def _contents(docs: DataFrame, members: DataFrame, width: int, levels: np.ndarray) -> DataFrame:
    """doc_id and packed shingles of the documents in ``members``, and of a few others."""
    bits = key_filter(members.select("doc_id"))

    def sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits, batch.column(0).to_numpy())))
            packed = [_pack(*in_order(found, width, levels)) for found in word_lists(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    texts = docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    return texts.mapInArrow(sets, "doc_id long, shingles binary")


def _links(contents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges a, b that connect what the groups of ``members`` (leader, doc_id, n) hold of each component."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        ids = group["doc_id"].to_numpy()
        root = connect([_unpack(x) for x in group["shingles"]], percent)
        out = pd.DataFrame({"a": ids, "b": ids[root]})
        return out[out["a"] != out["b"]]

    return (
        _blocks(members)
        .drop("own")
        .join(contents, "doc_id")
        .groupBy("leader", "low", "high")
        .applyInPandas(compare, "a long, b long")
    )


def _count_links(contents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """doc_id and how many copies the other members of its group that it links with have."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "shingles"]).drop_duplicates("doc_id")
        linked = linked_pairs([_unpack(x) for x in group["shingles"]], percent)
        np.fill_diagonal(linked, False)
        own, low, high = group["own"].to_numpy(), group["low"].iloc[0], group["high"].iloc[0]
        # Two members of one part meet in every block of that part; only its first block counts them.
        for part, first in ((low, low == 0 and high <= 1), (high, low == 0)):
            if not first:
                linked[np.ix_(own == part, own == part)] = False
        return pd.DataFrame({"doc_id": group["doc_id"], "links": linked @ group["copies"].to_numpy()})

    blocks = _blocks(members).join(contents, "doc_id").groupBy("leader", "low", "high")
    return blocks.applyInPandas(count, "doc_id long, links long").groupBy("doc_id").agg(F.sum("links").alias("links"))
