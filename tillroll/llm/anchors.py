"""Content-defined anchors: the same long string gets the same anchor wherever it stands.

Every window of ``LENGTH`` bytes is owned by the smallest hash among the short
strings in it. Equal windows have equal owners at the same distance, so only
texts that share an owner have to be compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillroll.llm.text import Chunk

GRAM = 32  # bytes of the short strings, a power of two
_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Runs of windows with one owner: text index, owner's hash, first and last window start in the text."""

    text: np.ndarray
    key: np.ndarray
    low: np.ndarray
    high: np.ndarray


def anchors(chunk: Chunk, length: int) -> Anchors:
    """The runs of windows of ``length`` bytes in the texts of a chunk."""
    data, offsets = chunk.data, chunk.offsets
    sizes = np.diff(offsets)
    if not len(data) or sizes.max() < length:
        none = np.zeros(0, np.int64)
        return Anchors(none, none.view(np.uint64), none, none)
    gram, step = _VALUES[data], 1
    while step < GRAM:
        head = gram[:-step] * np.uint64(pow(_BASE, step, 2**64))
        head += gram[step:]
        gram, step = head, 2 * step
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    # Hash above, place below: the minimum also tells where it stands, the leftmost of equals.
    low = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    width, step = length - GRAM + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if step < width:
        low = np.minimum(low[: step - width], low[width - step :])
    # A run ends where the owner changes, at a text's last window, and starts anew with the next text.
    long = np.flatnonzero(sizes >= length)
    new = np.zeros(len(low) + 1, dtype=bool)
    np.not_equal(low[1:], low[:-1], out=new[1:-1])
    new[offsets[long]] = True
    new[offsets[long] + sizes[long] - length + 1] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, first, side="right") - 1
    text = np.minimum(text, len(sizes) - 1)
    fits = first <= offsets[text] + sizes[text] - length
    last = np.append(first[1:], len(low)) - 1
    first, last, text = first[fits], last[fits], text[fits]
    owner = (low[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return Anchors(text, gram[owner], first - offsets[text], last - offsets[text])
