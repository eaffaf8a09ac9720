"""Nearest vectors by inner product, through a forest of random-projection trees.

The trees are cut on a bounded sample and every vector is then put in its leaf
of each tree. A query walks all trees through one priority queue: the branch
with the smallest distance to the query's side is opened next, wherever it is,
until enough leaves are found. Vectors in those leaves are ranked exactly.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.lineage import checkpointed

SAMPLE = 20_000  # vectors that the trees are cut on
TREES = 8
LEAF = 1024  # vectors that a leaf should hold
# Leaves searched per query over all trees, as a share of one tree's leaves.
# High, because vectors without clusters have their neighbours everywhere;
# clustered ones reach the same recall with a tenth of it.
SHARE = 1.2
BLOCK = 4096  # vectors of one leaf that a task compares at once


class Forest(NamedTuple):
    """Per tree, a normal and a cut for each inner node; node i has the children 2i + 1 and 2i + 2."""

    normals: np.ndarray
    cuts: np.ndarray
    depth: int
    longest: float


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long, so near means large inner product."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def cut_forest(sample: np.ndarray, depth: int, longest: float, trees: int = TREES, seed: int = 3) -> Forest:
    """Cut each node in halves across the line between two random members."""
    draw, points = np.random.default_rng(seed), _lifted(sample, longest)
    normals = np.zeros((trees, (1 << depth) - 1, points.shape[1]))
    cuts = np.zeros((trees, (1 << depth) - 1))
    for tree in range(trees):
        members = {0: np.arange(len(points))}
        for node in range((1 << depth) - 1):
            here = members.pop(node)
            normal = draw.normal(size=points.shape[1])
            if len(here) > 1:
                a, b = draw.choice(here, 2, replace=False)
                if not np.array_equal(points[a], points[b]):
                    normal = points[a] - points[b]
            normal /= np.linalg.norm(normal)
            side = points[here] @ normal
            cut = float(np.median(side)) if len(here) else 0.0
            normals[tree, node], cuts[tree, node] = normal, cut
            members[2 * node + 1], members[2 * node + 2] = here[side <= cut], here[side > cut]
    return Forest(normals, cuts, depth, longest)


def leaves(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector in every tree."""
    points = _lifted(vectors, forest.longest)
    out = np.zeros((len(points), len(forest.cuts)), dtype=np.int64)
    for tree, (normals, cuts) in enumerate(zip(forest.normals, forest.cuts)):
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(forest.depth):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", points, normals[node]) > cuts[node])
        out[:, tree] = node
    return out


def search(forest: Forest, query: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The ``n`` most promising leaves (tree, node) over all trees.

    The query is made as long as the lifted vectors, as a shorter one would be
    outweighed by the cuts; its length does not change which vectors are nearest.
    """
    query = query * (forest.longest / np.linalg.norm(query))
    sides = [normals[:, :-1] @ query - cuts for normals, cuts in zip(forest.normals, forest.cuts)]
    inner, found = (1 << forest.depth) - 1, []
    queue = [(0.0, tree, 0) for tree in range(len(sides))]
    while queue and len(found) < n:
        far, tree, node = heapq.heappop(queue)
        if node >= inner:
            found.append((tree, node))
            continue
        side = sides[tree][node]
        heapq.heappush(queue, (max(far, side), tree, 2 * node + 1))
        heapq.heappush(queue, (max(far, -side), tree, 2 * node + 2))
    return found


def _matrix(column: pa.Array | list) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column, dtype=np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = TREES, share: float = SHARE) -> DataFrame:
    """The ``k`` vectors found nearest to each query: query_id, rank from 1, vec_id and score.

    Both inputs have vec_id and embedding (an array of numbers of one length);
    a query never finds its own vec_id. Scores are inner products in double
    precision of the vectors as given; equal scores rank by vec_id. Rows that
    are null, all zero, or hold a null or a number that is not finite take no
    part. Repeated rows count once. A leaf with very many vectors, such as
    copies, is compared in blocks.
    """
    usable = (
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0 "
        "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)"
    )
    as_double = [F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (df.where(usable).select(*as_double).distinct() for df in (vectors, queries))
    length = F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))")
    n, longest = vectors.agg(F.count("*"), F.max(length)).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], result)
    sample = vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).select("embedding").toArrow()
    depth = max(0, int(np.ceil(np.log2(min(n / LEAF, SAMPLE / 16)))) if n > LEAF else 0)
    forest = cut_forest(_matrix(sample["embedding"].combine_chunks()), depth, longest * (1 + 1e-9), trees)
    wanted = int(np.ceil(share * (1 << depth)))

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                found = leaves(forest, _matrix(batch.column(1)))
                take = np.repeat(np.arange(batch.num_rows), trees)
                tree = np.tile(np.arange(trees), batch.num_rows)
                rows = batch.take(pa.array(take))
                yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(found.ravel()), *rows.columns], ["tree", "leaf", "vec_id", "embedding"])

    def route(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                found = np.array(search(forest, _matrix(batch.column(1).slice(at, 1))[0], wanted))
                rows = batch.take(pa.array(np.full(len(found), at)))
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), *rows.columns], ["tree", "leaf", "vec_id", "embedding"])

    schema = "tree long, leaf long, vec_id long, embedding array<double>"
    items = checkpointed(vectors.mapInArrow(index, schema))
    blocks = items.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    items = items.join(blocks, ["tree", "leaf"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    routed = queries.mapInArrow(route, schema).join(blocks, ["tree", "leaf"])
    routed = routed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def rank(those: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "ids": [], "scores": []}
        points, ids = _matrix(here["embedding"].tolist()), here["vec_id"].to_numpy()
        for at in range(0, len(those) if len(here) else 0, 256):
            asked = those.iloc[at : at + 256]
            targets, own = _matrix(asked["embedding"].tolist()), asked["vec_id"].to_numpy()
            rough = targets @ points.T
            rough[own[:, None] == ids] = -np.inf
            place = max(0, len(ids) - k)
            last = np.partition(rough, place, axis=1)[:, place]
            for q in range(len(asked)):
                # Ties with the last place are settled on exact scores.
                near = np.flatnonzero((rough[q] >= last[q] - 1e-9 * (1 + abs(last[q]))) & np.isfinite(rough[q]))
                exact = np.einsum("ij,j->i", points[near], targets[q])
                best = np.lexsort((ids[near], -exact))[:k]
                out["query_id"].append(own[q])
                out["ids"].append(ids[near][best])
                out["scores"].append(exact[best])
        return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in out.items()})

    keys = ["tree", "leaf", "block"]
    schema = "query_id long, ids array<long>, scores array<double>"
    found = routed.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(rank, schema)

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        # k candidates from each leaf; the same vector comes from several trees.
        ids, first = np.unique(np.concatenate(lists["ids"].to_numpy()), return_index=True)
        scores = np.concatenate(lists["scores"].to_numpy())[first]
        best = np.lexsort((ids, -scores))[:k]
        ranks = np.arange(1, len(best) + 1, dtype=np.int32)
        return pd.DataFrame({"query_id": lists["query_id"].iloc[0], "rank": ranks, "vec_id": ids[best], "score": scores[best]})

    return found.groupBy("query_id").applyInPandas(merge, result)
