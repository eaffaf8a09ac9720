"""A set of keys as a bit array of fixed size, to drop rows early that a later join would drop anyway.

A key in the set always passes; another one passes by chance, so the join
stays in place. The size does not grow with the data: over very many keys the
filter lets more through, which costs time and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24
_PER_ROW = 32


def _slot(keys: np.ndarray) -> np.ndarray:
    spread = keys.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(64 - BITS)).astype(np.int64)


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the bigint column that ``keys`` consists of; 2 MB on the Spark driver at most."""

    def rows(batches):
        for batch in batches:
            slot = _slot(batch.column(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(slot // _PER_ROW), pa.array(1 << (slot % _PER_ROW))], ["at", "bit"])

    table = keys.dropna().mapInArrow(rows, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros((1 << BITS) // _PER_ROW, dtype=np.uint32)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the set."""
    slot = _slot(keys)
    return (bits[slot // _PER_ROW] >> (slot % _PER_ROW).astype(np.uint32)) & 1 == 1
