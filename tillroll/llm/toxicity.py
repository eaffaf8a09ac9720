"""Score texts for toxicity with two Kneser-Ney models, one per class.

Each model gives the chance of a letter after the four before it (word gaps
count as a letter). Every class has its own discounted counts; what the
discount frees goes out by one shared distribution, which rests on how many
different letters were seen before a string and backs off to ever shorter
strings. A string rare in both classes thus says little, and one never seen
still counts by how open its context is in each class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import logistic
from tillroll.llm.labelled import all_labelled, labelled_sample
from tillroll.llm.text import Chunk, chunks

LETTERS = 5
DISCOUNT = 0.95  # taken from every count above 0
EXPRESSION = 16  # letters of a word that count as one expression; longer words are several
WORST = (3, 10)  # expressions that decide on a document
SAMPLE = 8000  # labelled documents that the final calibration is fitted on
ASIDE = 5  # one in so many labelled documents is left out of the counts, for the calibration

_GAP = 32
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91] += 32
_CLASS[[c for c in range(128) if not 97 <= _CLASS[c] <= 122]] = _GAP


class Model(NamedTuple):
    """Log-likelihood ratio per string and per context, in one hash table, and the calibration."""

    keys: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray


def strings(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of a chunk's texts with the four before it, as a number; those of text i lie at first[i]:first[i + 1]."""
    n, before = len(chunk.offsets) - 1, LETTERS - 1
    letters = np.full(len(chunk.data) + LETTERS * n, _GAP, dtype=np.uint8)
    text = np.repeat(np.arange(n), np.diff(chunk.offsets))
    letters[np.arange(len(chunk.data)) + LETTERS * text + before] = _CLASS[chunk.data]
    # Four gaps before each text, so its first letters count too, and one after; of several gaps in a row one stays.
    begins = chunk.offsets[:-1] + LETTERS * np.arange(n)
    keep = letters != _GAP
    keep[1:] |= letters[:-1] != _GAP
    keep[begins[:, None] + np.arange(before)] = True
    letters = letters[keep].astype(np.int64)
    first = np.append(np.cumsum(keep)[begins] - 1, len(letters))
    found = np.zeros(max(0, len(letters) - before), dtype=np.int64)
    for k in range(LETTERS):
        found = (found << 8) | letters[k : k + len(found)]
    inside = np.ones(len(letters), dtype=bool)
    inside[first[:-1, None] + np.arange(before)] = False  # strings that end in a text's leading gaps
    return found[inside[before:]], first - before * np.arange(n + 1)


def _home(found: np.ndarray, size: int) -> np.ndarray:
    """The slot of a table of ``size`` slots, a power of two, where the search for each string begins."""
    spread = found.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(65 - size.bit_length())).astype(np.int64)


def hash_table(strings: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and ratios of a table at most half full; strings whose slot is taken move on to the next free one."""
    size = 1 << max(4, (2 * len(strings)).bit_length())
    keys, values = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.float32)
    slot, rest = _home(strings, size), np.arange(len(strings))
    while len(rest):
        free = keys[slot] < 0
        keys[slot[free]] = strings[rest[free]]
        placed = keys[slot] == strings[rest]
        values[slot[placed]] = ratios[rest[placed]]
        slot, rest = (slot[~placed] + 1) % size, rest[~placed]
    return keys, values


def look_up(found: np.ndarray, keys: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ratio of every string, 0 for those not in the table, and which ones are not."""
    slot = _home(found, len(keys))
    held = keys[slot]
    out = np.where(held == found, ratios[slot], np.float32(0))
    missing = held != found
    rest = np.flatnonzero(missing & (held >= 0))
    slot = slot[rest]
    while len(rest):
        slot = (slot + 1) % len(keys)
        held = keys[slot]
        here = held == found[rest]
        out[rest[here]] = ratios[slot[here]]
        missing[rest[here]] = False
        on = ~here & (held >= 0)
        slot, rest = slot[on], rest[on]
    return out, missing


def _counts(training: DataFrame) -> DataFrame:
    """Columns string, toxic, ordinary: how often each string occurs in the texts of each class."""

    def count(batches):
        held: list[tuple[np.ndarray, ...]] = []

        def merged():
            every, toxic, ordinary = (np.concatenate(x) for x in zip(*held))
            unique, at = np.unique(every, return_inverse=True)
            return unique, np.bincount(at, toxic, len(unique)), np.bincount(at, ordinary, len(unique))

        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for chunk in chunks(batch.column(0)):
                found, first = strings(chunk)
                toxic = np.repeat(label[chunk.first : chunk.first + len(first) - 1] > 0, np.diff(first))
                unique, at = np.unique(found, return_inverse=True)
                n_toxic = np.bincount(at, toxic, len(unique))
                held.append((unique, n_toxic, np.bincount(at, minlength=len(unique)) - n_toxic))
                if len(held) > 64:
                    held = [merged()]
        if held:
            unique, toxic, ordinary = merged()
            for at in range(0, len(unique), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unique[part]), pa.array(toxic[part].astype(np.int64)), pa.array(ordinary[part].astype(np.int64))],
                    ["string", "toxic", "ordinary"],
                )

    counts = training.mapInArrow(count, "string long, toxic long, ordinary long")
    return counts.groupBy("string").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _shared(longer: np.ndarray, letters: int) -> np.ndarray:
    """Chance of the last letter of each string after the ``letters`` - 1 before it, for both classes.

    ``longer`` holds different strings of ``letters`` + 1; counted is in how many of them a shorter one occurs.
    """
    if not letters:
        return np.full(len(longer), 1 / len(np.unique(_CLASS)))
    tails, at, before = np.unique(longer & ((1 << 8 * letters) - 1), return_inverse=True, return_counts=True)
    _, context, kinds = np.unique(tails >> 8, return_inverse=True, return_counts=True)
    freed = DISCOUNT * kinds[context] * _shared(tails, letters - 1)
    return ((before - DISCOUNT + freed) / np.bincount(context, before)[context])[at]


def log_ratios(strings: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different strings and contexts, and the logarithm of how much likelier the toxic model finds each.

    A context (four letters) stands for all letters never seen after it: both
    models then fall back on the same distribution, so only their weights for it differ.
    """
    shared = _shared(strings, LETTERS - 1)
    contexts, context = np.unique(strings >> 8, return_inverse=True)
    of_string, of_context = np.zeros(len(strings)), np.zeros(len(contexts))
    for counts, sign in ((toxic, 1), (ordinary, -1)):
        total = np.bincount(context, counts, len(contexts))
        freed = DISCOUNT * np.bincount(context, counts > 0, len(contexts))
        back_off = np.where(total > 0, freed / np.maximum(total, 1), 1.0)
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[context]
        of_string += sign * np.log(own + back_off[context] * shared)
        of_context += sign * np.log(back_off)
    return np.concatenate([strings, contexts]), np.concatenate([of_string, of_context])


def letter_ratios(found: np.ndarray, keys: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ratio of every string; those never seen take their context's."""
    out, unseen = look_up(found, keys, ratios)
    out[unseen] = look_up(found[unseen] >> 8, keys, ratios)[0]
    return out


def features(texts: pa.Array, keys: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Per text: log-likelihood ratio of its most toxic expressions, few and more, that of a letter, and log length.

    Scaled to about the same spread, so the calibration's penalty treats them alike.
    """
    out = []
    for chunk in chunks(texts):
        found, first = strings(chunk)
        total = np.append(0.0, np.cumsum(letter_ratios(found, keys, ratios), dtype=np.float64))
        # Every text ends in a gap, so no expression runs on into the next one.
        place, gap = np.arange(len(found)), found & 255 == _GAP
        in_word = place - np.maximum.accumulate(np.where(gap, place, -1))
        ends = np.flatnonzero(gap | (in_word % EXPRESSION == 0)) + 1
        sums = np.diff(total[np.append(0, ends)])
        of_text = np.searchsorted(ends, first, side="right")
        for a, b, low, high in zip(first[:-1].tolist(), first[1:].tolist(), of_text[:-1].tolist(), of_text[1:].tolist()):
            worst = np.sort(sums[low:high])[::-1]
            most = [worst[:n].sum() / n / 2 for n in WORST]
            out.append((*most, 30 * (total[b] - total[a]) / max(1, b - a), np.log1p(b - a) / 10))
    return np.array(out, dtype=np.float64).reshape(-1, len(WORST) + 2)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on ``labels`` (doc_id, toxic) and their texts in ``docs``.

    The calibration from a document's features to a probability rests on at
    most ``sample`` documents left out of the counts; all others are counted.
    """
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(ASIDE)) == 0
    # Every string stays, so the table grows with the number of different strings in the labelled texts.
    table = _counts(all_labelled(docs, labels.where(~aside), "toxic")).toArrow()
    keys, values = hash_table(*log_ratios(*(table[name].to_numpy() for name in ("string", "toxic", "ordinary"))))

    def measure(batches):
        for batch in batches:
            found = features(batch.column(0), keys, values)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column(1).cast(pa.int64())], ["a", "b", "c", "d", "label"])

    known = labelled_sample(docs, labels.where(aside), "toxic", sample).mapInArrow(measure, "a double, b double, c double, d double, label long").toPandas()
    return Model(keys, values, logistic.fit(known[["a", "b", "c", "d"]].to_numpy(), known["label"].to_numpy()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; null and empty texts get the score of no evidence."""

    def scored(batches):
        for batch in batches:
            chances = logistic.chance(features(batch.column(1), model.keys, model.ratios), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
