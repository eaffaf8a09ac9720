"""Remove long byte strings that occur more than once in a corpus.

Windows are compared by sorting suffixes. Only texts that share an anchor (see
``anchors``) can hold equal windows, so the suffixes of one anchor's contexts
are sorted together, in blocks of bounded size: the suffixes smaller than
their successors directly, the others by scanning the buckets of first bytes.
Equal windows are then neighbours with a common prefix of full length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.anchors import anchors
from tillroll.llm.filters import key_filter, passes
from tillroll.llm.lineage import checkpointed
from tillroll.llm.text import chunks

# Bytes of context that one task sorts at once.
BLOCK = 1 << 19
# Different contexts of one anchor that are sorted together. The windows of an
# anchor with more are compared by hash, spread over all tasks.
CONTEXTS = 512
# Contexts whose windows fill one part there.
PART = 4096


def sorted_suffixes(texts: list[bytes], length: int) -> tuple[bytes, list[int], list[int]]:
    """Two-stage suffix sort of the windows of ``length`` bytes of some UTF-8 texts.

    Returns the joined text (each byte raised by one, a zero after each text),
    the start of every text in it, and the window starts in suffix order, exact
    to ``length`` bytes.
    """
    sizes = np.array([len(t) for t in texts])
    bases = np.cumsum(sizes + 1) - sizes - 1
    codes = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
    codes[bases + sizes] = 0
    places = np.arange(len(codes))
    # A suffix is smaller than its successor if its first byte that differs from the next one is smaller.
    step = np.zeros(len(codes), dtype=np.int16)
    step[:-1] = codes[1:].astype(np.int16) - codes[:-1]
    decides = np.minimum.accumulate(np.where(step != 0, places, len(codes) - 1)[::-1])[::-1]
    smaller = step[decides] > 0
    smaller[bases + sizes] = True
    # The chain of larger suffixes after a text's last window ends at a smaller one, which must be sorted too.
    following = np.minimum.accumulate(np.where(smaller, places, len(codes))[::-1])[::-1]
    change = np.zeros(len(codes) + 1, dtype=np.int32)
    np.add.at(change, bases, 1)
    np.add.at(change, following[bases + sizes - length] + 1, -1)
    wanted = np.cumsum(change[:-1]) > 0
    data = codes.tobytes()
    direct: list[list[int]] = [[] for _ in range(256)]
    for place in sorted(np.flatnonzero(smaller & wanted).tolist(), key=lambda i: data[i : i + length]):
        direct[data[place]].append(place)
    induced: list[list[int]] = [[] for _ in range(256)]
    larger = (~smaller & wanted).tobytes()
    order: list[int] = []
    for first in range(256):
        for bucket in (induced[first], direct[first]):
            for place in bucket:  # the first bucket grows while it is read
                if place and larger[place - 1]:
                    induced[data[place - 1]].append(place - 1)
            order += bucket
    window = np.zeros(len(codes) + 1, dtype=np.int32)
    np.add.at(window, bases, 1)
    np.add.at(window, bases + sizes - length + 1, -1)
    window = np.cumsum(window) > 0
    order_array = np.array(order, dtype=np.int64)
    return data, bases.tolist(), order_array[window[order_array]].tolist()


def repeated_windows(texts: list[bytes], length: int) -> np.ndarray:
    """First and last start in each text of a window that another place has too; -1, -1 for none."""
    data, bases, order = sorted_suffixes(texts, length)
    found, before, last = [], b"", -1
    for place in order:
        window = data[place : place + length]
        if window == before:  # the common prefix of neighbours reaches the full length
            found += (last, place)
        before, last = window, place
    out = np.full((len(texts), 2), -1, dtype=np.int64)
    if found:
        places = np.unique(found)
        text = np.searchsorted(bases, places, side="right") - 1
        hit, first = np.unique(text, return_index=True)
        end = np.append(first[1:], len(text)) - 1
        out[hit, 0] = places[first] - np.array(bases)[hit]
        out[hit, 1] = places[end] - np.array(bases)[hit]
    return out


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def _contexts(batch: pa.RecordBatch, length: int):
    """Per chunk of column ``text``: its bytes, anchors, byte range and digest of each anchor's context."""
    for chunk in chunks(batch.column("text")):
        found = anchors(chunk, length)
        data, base = chunk.data.tobytes(), chunk.offsets[found.text]
        ranges = list(zip((base + found.low).tolist(), (base + found.high + length).tolist()))
        yield chunk, data, found, ranges, np.array([_digest(data[a:b]) for a, b in ranges], dtype=np.int64)


def _repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors that stand in two places or more, with their number of different contexts."""

    def keys(batches):
        for batch in batches:
            for _, _, found, _, digests in _contexts(batch, length):
                yield pa.RecordBatch.from_arrays([pa.array(found.key.view(np.int64)), pa.array(digests)], ["anchor", "context"])

    contexts = docs.select("text").mapInArrow(keys, "anchor long, context long").groupBy("anchor", "context").count()
    per_anchor = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.sum("count").alias("places"))
    return checkpointed(per_anchor.where("places > 1").select("anchor", "contexts"))


def _places(docs: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """Where the repeated anchors stand; the context's bytes come with its first place in a task, if it has rivals."""
    known = key_filter(repeated.select("anchor"))
    rivals = key_filter(repeated.where("contexts > 1").select("anchor"))

    def places(batches):
        given: set[tuple[int, int]] = set()
        for batch in batches:
            for chunk, data, found, ranges, digests in _contexts(batch, length):
                whole = [_digest(data[a:b]) for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())]
                keep = np.flatnonzero(passes(known, found.key))
                keys = found.key.view(np.int64)[keep]
                has_rivals = passes(rivals, found.key)[keep].tolist()
                texts = []
                for k, key, wanted in zip(keep.tolist(), keys.tolist(), has_rivals):
                    name = (key, int(digests[k]))
                    texts.append(data[slice(*ranges[k])] if wanted and name not in given else None)
                    if wanted:
                        given.add(name)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys),
                        pa.array(digests[keep]),
                        pa.array(np.array(whole, dtype=np.int64)[found.text[keep]]),
                        pa.array(found.low[keep]),
                        pa.array(found.high[keep]),
                        pa.array(texts, pa.binary()),
                    ],
                    ["anchor", "context", "text_id", "low", "high", "bytes"],
                )

    schema = "anchor long, context long, text_id long, low long, high long, bytes binary"
    return checkpointed(docs.select("text").mapInArrow(places, schema))


def _by_suffixes(contexts: DataFrame, length: int) -> DataFrame:
    """First and last repeated window of each context, by sorting blocks of suffixes."""
    total = contexts.agg(F.sum(F.length("bytes"))).first()[0] or 0

    def block(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(group["bytes"].tolist(), length)
        out = pd.DataFrame({"anchor": group["anchor"], "context": group["context"], "first": found[:, 0], "last": found[:, 1]})
        return out[out["first"] >= 0]

    blocks = F.pmod(F.xxhash64("anchor"), F.lit(total // BLOCK + 1)).alias("block")
    return contexts.groupBy(blocks).applyInPandas(block, "anchor long, context long, first long, last long")


def _by_hash(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many contexts: windows are dealt by hash, and equal ones meet in one part."""

    def deal(batches):
        for batch in batches:
            for anchor, context, data, rivals in zip(*(batch.column(k).to_pylist() for k in range(4))):
                found = np.array([_digest(data[k : k + length]) for k in range(len(data) - length + 1)], dtype=np.int64)
                part = found.view(np.uint64) % np.uint64(rivals // PART + 1)
                rows = [(anchor, int(p), context, np.flatnonzero(part == p)) for p in np.unique(part)]
                columns = [[r[k] for r in rows] for k in range(3)]
                places, windows = [r[3] for r in rows], [found[r[3]] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.array([p.tobytes() for p in places]), pa.array([w.tobytes() for w in windows])],
                    ["anchor", "part", "context", "places", "windows"],
                )

    def match(group: pd.DataFrame) -> pd.DataFrame:
        windows = np.frombuffer(b"".join(group["windows"]), dtype=np.int64)
        places = np.frombuffer(b"".join(group["places"]), dtype=np.int64)
        owner = np.repeat(np.arange(len(group)), [len(w) // 8 for w in group["windows"]])
        _, kind, count = np.unique(windows, return_inverse=True, return_counts=True)
        twice = count[kind] > 1
        spans = pd.DataFrame({"row": owner[twice], "at": places[twice]}).groupby("row")["at"].agg(["min", "max"])
        own = group.iloc[spans.index]
        return pd.DataFrame({"anchor": own["anchor"].to_numpy(), "context": own["context"].to_numpy(), "first": spans["min"].to_numpy(), "last": spans["max"].to_numpy()})

    schema = "anchor long, part long, context long, places binary, windows binary"
    dealt = contexts.select("anchor", "context", "bytes", "contexts").mapInArrow(deal, schema)
    found = dealt.groupBy("anchor", "part").applyInPandas(match, "anchor long, context long, first long, last long")
    return found.groupBy("anchor", "context").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per different text (text_id): the byte spans covered by windows that also start elsewhere."""
    repeated = _repeated_anchors(docs, length)
    places = _places(docs, repeated, length)
    # All windows of a context hold its anchor, so the repeated ones cover one span of it.
    contexts = checkpointed(
        places.groupBy("anchor", "context")
        .agg(F.count("*").alias("places"), F.max("bytes").alias("bytes"))
        .join(repeated, "anchor")
    )
    whole = contexts.where("places > 1").selectExpr("anchor", "context", "0L AS first", "NULL AS last")
    rivals = contexts.where("contexts > 1")
    sorted_ones = _by_suffixes(rivals.where(F.col("contexts") <= CONTEXTS), length)
    hashed = _by_hash(rivals.where(F.col("contexts") > CONTEXTS), length)
    partly = sorted_ones.unionByName(hashed).join(contexts.where("places = 1").select("anchor", "context"), ["anchor", "context"])
    spans = places.drop("bytes").join(whole.unionByName(partly), ["anchor", "context"]).select(
        "text_id",
        F.struct(
            (F.col("low") + F.col("first")).alias("start"),
            (F.coalesce(F.col("low") + F.col("last"), F.col("high")) + length).alias("end"),
        ).alias("span"),
    )
    return checkpointed(spans.groupBy("text_id").agg(F.collect_set("span").alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the strings of ``length`` bytes that also start anywhere else.

    Reads doc_id and text; judged are the UTF-8 bytes of the whole input, the
    same document included, and matches never cross documents. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the
    remaining bytes, one row per input row. Null counts as empty; texts shorter
    than ``length`` stay whole; repeated rows are copies and lose everything.
    """
    spans = repeated_spans(docs, length)
    touched = key_filter(spans.select("text_id"))

    def identify(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                data = chunk.data.tobytes()
                texts = [data[a:b] for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())]
                ids = np.array([_digest(t) for t in texts], dtype=np.int64)
                may = passes(touched, ids)
                # Rows that can't match anything stay where they are in the join.
                key = pa.array(ids, mask=~may)
                docs_here = batch.column(0).slice(chunk.first, len(texts))
                yield pa.RecordBatch.from_arrays([docs_here, key, pa.array(texts, pa.binary())], ["doc_id", "text_id", "bytes"])

    def cut(batches):
        for batch in batches:
            rows = []
            for data, spans_here in zip(batch.column("bytes").to_pylist(), batch.column("spans").to_pylist()):
                removed, runs, at, kept = 0, 0, 0, []
                end = -1
                for span in sorted((s["start"], s["end"]) for s in spans_here or ()):
                    if span[0] > end:
                        runs += 1
                        kept.append(data[at : span[0]])
                        removed += span[1] - span[0]
                        at = end = span[1]
                    elif span[1] > end:
                        removed += span[1] - end
                        at = end = span[1]
                kept.append(data[at:])
                rows.append((len(data), removed, runs, b"".join(kept)))
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, text_id long, bytes binary")
    result = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    touched_ones = known.where("text_id IS NOT NULL").join(spans, "text_id", "left")
    others = known.where("text_id IS NULL").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return touched_ones.unionByName(others).mapInArrow(cut, result)
