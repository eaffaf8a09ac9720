"""Words and their hashes for whole Arrow batches of text, in numpy.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. All work is on UTF-8 bytes; those six
characters are single bytes there, so words come out the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_IS_GAP = np.zeros(256, dtype=bool)
_IS_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One random number for each byte value at each of 64 positions of a word.
_CODES = np.random.default_rng(7).integers(0, 2**64, 64 * 256, dtype=np.uint64)
# An odd factor for each place in a window of words.
_MULTIPLIERS = np.random.default_rng(8).integers(0, 2**64, 16, dtype=np.uint64) | np.uint64(1)


class Chunk(NamedTuple):
    """Some consecutive texts of a batch: their first row, bytes, and n + 1 offsets into the bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, limit: int = 1 << 16) -> Iterator[Chunk]:
    """Cut an Arrow string array into chunks of about ``limit`` bytes; null counts as empty."""
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Chunk(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a chunk: byte range and 64-bit hash each; ``first[i]:first[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(chunk: Chunk, lower: bool = False) -> Words:
    """Find and hash the words of a chunk; ``lower`` takes A-Z as a-z."""
    data = _LOWER[chunk.data] if lower else chunk.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_GAP[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = chunk.offsets[1:-1]  # a word never runs on into the next text
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(starts, chunk.offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), first)
    return Words(starts, ends, hash_runs(data[inside[1:-1]], ends - starts), first)


def hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte strings that lie one after the other; no length is 0."""
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts, lengths).astype(np.int32)
    codes = _CODES[((place & 63) << 8) | data]
    if lengths.max() > 64:
        codes = codes * ((place >> 6).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return mix(np.add.reduceat(codes, starts))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` (1 to 16) consecutive words; fewer words make one run of all."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total = total + hashes[k : k + n] * _MULTIPLIERS[k]
    return mix(total)


def word_array(text: Column) -> Column:
    """The words of a text column as an array; null gives an empty one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def sampled(texts: DataFrame, sample: int) -> DataFrame:
    """The ``sample`` different texts with the smallest hashes; only hashes are put in order."""
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    return hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"])
