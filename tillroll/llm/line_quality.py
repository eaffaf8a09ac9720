"""Judge documents by their lines: a conditional random field marks each line good or bad.

A line is described by its own counts and those of the lines before and after
it. Only documents carry labels, so each training line takes its document's.
The lines' chances of being good, weighted by length, make up the document's
quality; a final calibration turns that into the chance of a good label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import crf, logistic
from tillroll.llm.labelled import labelled_sample
from tillroll.llm.text import Chunk, chunks, words

SAMPLE = 4000  # labelled documents that the model is fitted on

_CLASSES = ("#*$%&<>|", "!?", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:")
_IN_CLASS = np.array([[chr(c) in chars for c in range(256)] for chars in _CLASSES])


class Model(NamedTuple):
    chain: crf.Crf
    weights: np.ndarray


def lines(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line of a chunk; text i has the lines first[i]:first[i + 1], at least one."""
    breaks = np.flatnonzero(chunk.data == 10) + 1
    starts = np.sort(np.concatenate([chunk.offsets[:-1], breaks]), kind="stable")
    # A break at the very end of a text starts an empty last line, which belongs before the next text's start.
    first = np.searchsorted(breaks, chunk.offsets, side="right") + np.arange(len(chunk.offsets))
    first[0] = 0
    bounds = np.append(starts, len(chunk.data))
    size = np.diff(bounds)
    found = words(chunk)
    line = np.searchsorted(starts, found.starts, side="right") - 1
    n = np.bincount(line, minlength=len(starts))
    per_word = 1 / np.maximum(1, n)
    again = np.zeros(len(line), dtype=bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (line[1:] == line[:-1])
    _, kinds = np.unique(found.hashes ^ (line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(line[kinds], minlength=len(starts))
    own = [
        np.log1p(n) / 5,
        np.bincount(line, again, len(starts)) * per_word,
        np.where(n > 0, distinct * per_word, 1),
        np.bincount(line, found.ends - found.starts, len(starts)) * per_word / 10,
    ]
    for members in _IN_CLASS:
        total = np.append(0, np.cumsum(members[chunk.data]))
        own.append(np.minimum(3, (total[bounds[1:]] - total[bounds[:-1]]) * per_word))
    table = np.column_stack(own)
    before, after = np.zeros_like(table), np.zeros_like(table)
    before[1:], after[:-1] = table[:-1], table[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([table, before, after, np.ones(len(table))]), size, first


def _document_quality(model: crf.Crf, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: log-odds of the length-weighted share of good lines, and log number of words."""
    if len(first) < 2:
        return np.zeros((0, 2))
    good, weight = crf.marginals(model, features, first)[0][:, 1], size + 1.0
    share = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    share = np.clip(share, 1e-4, 1 - 1e-4)
    n_words = np.add.reduceat(np.expm1(features[:, 0] * 5), first[:-1])
    return np.column_stack([np.log(share / (1 - share)), np.minimum(np.log1p(n_words), 6) / 6])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` documents that ``labels`` (doc_id, quality) names."""

    def measure(batches):
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(0)):
                features, size, first = lines(chunk)
                table = np.column_stack([features, size]).astype(np.float32)
                parts = [table[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                here = label[chunk.first : chunk.first + len(parts)].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), pa.array(here)], ["lines", "label"])

    known = labelled_sample(docs, labels, "quality", sample)
    table = known.mapInArrow(measure, "lines binary, label long").toPandas()
    label, width = table["label"].to_numpy(), 3 * (4 + len(_CLASSES)) + 2
    parts = [np.frombuffer(x, dtype=np.float32).reshape(-1, width) for x in table["lines"]]
    rows = np.concatenate([np.zeros((0, width)), *parts])
    features, size = rows[:, :-1], rows[:, -1]
    n_lines = np.array([len(p) for p in parts], dtype=np.int64)
    first = np.append(0, np.cumsum(n_lines))
    chain = crf.fit(features, first, np.repeat(label, n_lines), 2)
    return Model(chain, logistic.fit(_document_quality(chain, features, size, first), label))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; a null or empty text is one empty line."""

    def scored(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1), 1 << 18):
                chances = logistic.chance(_document_quality(model.chain, *lines(chunk)), model.weights)
                ids = batch.column(0).slice(chunk.first, len(chances))
                yield pa.RecordBatch.from_arrays([ids, pa.array(chances)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
