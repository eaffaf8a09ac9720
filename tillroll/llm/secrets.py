"""Find credentials in texts: fixed patterns, and a conditional random field for what they miss.

The patterns cover assignments, access keys and long hexadecimal strings. The
random field tags every token of a line as begin, inside or outside of a
secret, from its shape, its neighbours and the text it stands in. It
learns from what the patterns mark and from invented credentials of other forms
that are put into the texts it is fitted on.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import crf
from tillroll.llm.lineage import checkpointed
from tillroll.llm.text import Chunk, chunks, sampled

KINDS = ("assign", "access", "hex", "tagged")
SAMPLE = 3000  # texts that the random field is fitted on, and as many again that hold a secret
PLAIN = 16  # of their passages without digits or secrets one in so many is learned from
PASSAGE = 100  # tokens of a line that are learned from together
TOKENS = 60_000  # tokens that are learned from, so the fit on the Spark driver takes some 60 MB at most
PENALTY = 1e-4
# Invented credentials make secrets look commoner than they are, so the logarithm of how much commoner, up to this,
# is taken off the score of a secret's first token. Without it one clean text in twenty had a word marked.
RARITY = 3.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = (b"passw", b"secret", b"token", b"key", b"credential", b"auth", b"bearer", b"pwd")

# What a byte is in a token: nothing, a token by itself, or part of one as a sign, small letter, capital or digit.
_GAP, _ALONE, _SIGN, _SMALL, _CAPITAL, _DIGIT = range(6)
_CLASS = np.full(256, _ALONE, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = _GAP
_CLASS[[*b"+/.=-_", *range(128, 256)]] = _SIGN
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = _SMALL, _CAPITAL, _DIGIT
# One bit per letter and digit, to count the different ones of a token; all signs share two.
_BITS = np.zeros(256, dtype=np.uint64)
_BITS[_CLASS == _SIGN] = np.uint64(1) << (np.flatnonzero(_CLASS == _SIGN) % 2).astype(np.uint64)
_BITS[_CLASS > _SIGN] = np.uint64(1) << np.arange(2, 64, dtype=np.uint64)


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    value: int  # where the secret itself starts


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then kind; offsets are code points."""
    found = []
    if "=" in text or ":" in text:
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Span(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


class Tokens(NamedTuple):
    """Tokens of a chunk: text, range in it (code points) and features each; line i has those at first[i]:first[i + 1]."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    features: np.ndarray


_N_SHAPE = 13
N_FEATURES = 3 * _N_SHAPE + 5


def tokens(chunk: Chunk) -> Tokens:
    """Cut every line of a chunk's texts into tokens and describe them."""
    data, kind = chunk.data, _CLASS[chunk.data]
    # Quotes, dashes and blanks outside ASCII part tokens as well.
    for lead, second, size in ((0xC2, None, 2), (0xE2, 0x80, 3), (0xE3, 0x80, 3)):
        at = np.flatnonzero(data == lead)
        at = at if second is None else at[data[at + 1] == second]
        kind[at[:, None] + np.arange(size)] = _GAP
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = kind >= _SIGN
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[chunk.offsets] = True
    joined = np.append(False, inside[:-1]) & inside & ~cut  # a byte that goes on with the token before it
    starts = np.flatnonzero((kind > _GAP) & ~joined[:-1])
    ends = np.flatnonzero((kind > _GAP) & ~joined[1:]) + 1
    text = np.searchsorted(chunk.offsets, starts, side="right") - 1
    if not len(starts):
        return Tokens(text, starts, ends, np.zeros(1, np.int64), np.zeros((0, N_FEATURES), np.float32))

    def total(x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x, starts, dtype=np.int32)

    n = (ends - starts).astype(np.float32)
    digits, upper, lower = (total(kind == k) for k in (_DIGIT, _CAPITAL, _SMALL))
    turns = kind > _SIGN
    turns[1:] &= (kind[1:] != kind[:-1]) | ~joined[1:-1]
    different = np.bitwise_count(np.bitwise_or.reduceat(_BITS[data] * (kind > _GAP), starts))
    sign = np.where(n == 1, data[starts], 0)
    telling, plain = np.zeros(len(starts), dtype=np.float32), data.tobytes().lower()
    for name in _NAMES:
        at, places = plain.find(name), []
        while at >= 0:
            places.append(at)
            at = plain.find(name, at + len(name))
        telling[np.searchsorted(starts, np.array(places, dtype=np.int64), side="right") - 1] = 1
    long = n >= 6
    own = np.zeros((len(starts), _N_SHAPE), dtype=np.float32)
    shape = (
        long,
        n >= 12,
        n >= 20,
        digits / n,
        upper / n,
        lower / n,
        (digits > 0) & (upper + lower > 0),
        long * np.minimum(1, 2 * total(turns) / n),
        long * different / n,
        total(data == 46) > 0,
        (sign == 61) | (sign == 58),
        (sign == 34) | (sign == 39),
        telling,
    )
    for k, column in enumerate(shape):
        own[:, k] = column
    line = text + np.cumsum(data == 10)[starts]
    new = np.append(True, line[1:] != line[:-1])
    features = np.zeros((len(starts), N_FEATURES), dtype=np.float32)
    features[:, :_N_SHAPE] = own
    features[1:, _N_SHAPE : 2 * _N_SHAPE] = own[:-1] * ~new[1:, None]
    features[:-1, 2 * _N_SHAPE : 3 * _N_SHAPE] = own[1:] * ~new[1:, None]
    number, named = np.cumsum(new), features[:, 3 * _N_SHAPE]
    for k in range(1, 5):  # a telling name up to four tokens earlier in the line
        named[k:] = np.maximum(named[k:], telling[:-k] * (number[k:] == number[:-k]))
    features[:, -4] = named * own[:, 6]
    features[:, -3] = named * long
    features[:, -2] = np.bincount(text, telling, len(chunk.offsets))[text] > 0
    features[:, -1] = 1
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    begin = points[chunk.offsets[text]]
    return Tokens(text, points[starts] - begin, points[ends] - begin, np.append(np.flatnonzero(new), len(starts)), features)


# What credentials are announced by; half of the invented ones have such a name before them.
_ANNOUNCED = ("pwd", "passwort", "auth key", "Authorization: Bearer", "credential", "login token", "private_key", "client-secret")
_MIXED = string.ascii_letters + string.digits


def _invented(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """A made-up credential and what stands before it; one in three is a decoy: a name and an ordinary word."""
    name = draw.choice(_ANNOUNCED) + draw.choice((": ", " = ", " ", ' "', " is "))
    kind = draw.randrange(6)
    if kind < 2:
        return name + draw.choice(words), ""
    if kind == 2:  # letters only, so a name has to tell
        return name, "".join(draw.choices(string.ascii_letters, k=draw.randint(9, 30)))
    value = "".join(draw.choices(_MIXED + ("-_" if kind == 3 else "+/" if kind == 4 else ""), k=draw.randint(16, 48)))
    if kind == 5:  # the issuer's letters in front
        value = "".join(draw.choices(string.ascii_lowercase, k=3)) + "_" + value
    return (name if draw.random() < 0.5 else ""), value


def with_invented(text: str) -> tuple[str, list[Span]]:
    """``text`` with up to eight invented credentials between its words, and where they are; the same for the same text."""
    gaps = [m.start() for m in re.finditer(" ", text)]
    if not gaps:
        return text, []
    draw, out, spans, end, size = random.Random(text), [], [], 0, 0
    words = text.split()
    for at in sorted(draw.sample(gaps, min(8, 1 + len(gaps) // 40))):
        before, value = _invented(draw, words)
        size += at - end + 1 + len(before)
        out += (text[end:at], " ", before, value)
        if value:
            spans.append(Span(size, 3, size + len(value), size))
        size, end = size + len(value), at
    return "".join([*out, text[end:]]), spans


def fit(docs: DataFrame, sample: int = SAMPLE, tokens_learned: int = TOKENS) -> crf.Crf:
    """Fit the random field on at most ``sample`` texts and as many that may hold a secret, picked by a hash of the text.

    Secrets are rare, so a plain sample would have too few to learn from. Of
    the passages found about ``tokens_learned`` tokens are used, also picked by
    hash, however long the texts are.
    """

    def learn(batches):
        for batch in batches:
            rows, states, real, keys = [], [], [], []
            given = [with_invented(text) for text in batch.column(0).to_pylist()]
            hashes = batch.column(1).to_pylist()
            for chunk in chunks(pa.array([text for text, _ in given], pa.large_string())):
                found = tokens(chunk)
                truth = np.zeros(len(found.starts), dtype=np.int32)
                known = np.zeros(len(found.starts), dtype=np.int32)
                first = np.searchsorted(found.text, np.arange(len(chunk.offsets)))
                for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    text, invented = given[chunk.first + k]
                    for span in sorted(pattern_spans(text) + invented, reverse=True):
                        low = a + int(np.searchsorted(found.ends[a:b], span.value, side="right"))
                        high = a + int(np.searchsorted(found.starts[a:b], span.end, side="left"))
                        truth[low:high] = 2
                        truth[low : min(low + 1, high)] = 1
                        known[low : min(low + 1, high)] = span.kind < 3
                cuts = [np.arange(a, b, PASSAGE) for a, b in zip(found.first[:-1], found.first[1:])]
                cuts = np.concatenate([*cuts, found.first[-1:]]).tolist()
                for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if number % PLAIN == 0 or truth[a:b].any() or found.features[a:b, 3].any():
                        rows.append(found.features[a:b].tobytes())
                        states.append(truth[a:b])
                        real.append(known[a:b].sum())
                        keys.append(zlib.crc32(b"%d %d" % (hashes[chunk.first + int(found.text[a])], int(found.starts[a]))))
            columns = [pa.array(rows, pa.binary()), pa.array(states, pa.list_(pa.int32())), pa.array(real, pa.int32()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["features", "states", "real", "key"])

    texts = docs.select("text").where("text <> ''")
    likely = F.col("text").rlike("|".join([f"(?i:{_ASSIGN.pattern})", _ACCESS.pattern, _HEX.pattern]))
    both = sampled(texts, sample).union(sampled(texts.where(likely), sample))
    passages = checkpointed(both.mapInArrow(learn, "features binary, states array<int>, real int, key bigint"))
    total = passages.agg(F.sum(F.size("states"))).first()[0] or 0
    share = min(1.0, tokens_learned / max(1, total))
    table = passages.where(F.col("key") <= int(share * 2**32)).orderBy("key", "features").toArrow()
    lengths = table["states"].combine_chunks().value_lengths().to_numpy() if len(table) else np.zeros(0, np.int64)
    states = np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in table["states"])])
    features = np.empty((len(states), N_FEATURES))
    first = np.append(0, np.cumsum(lengths)).astype(np.int64)
    for k, packed in enumerate(table["features"]):
        features[first[k] : first[k + 1]] = np.frombuffer(packed.as_buffer(), np.float32).reshape(-1, N_FEATURES)
    real = max(1, int(table["real"].to_numpy().sum()))
    del table
    model = crf.fit(features, first, states, 3, penalty=PENALTY)
    model.emit[-1, 1] -= min(RARITY, np.log(max(1, (states == 1).sum() / real)))
    return model


def tagged_spans(texts: list[str], model: crf.Crf) -> list[list[Span]]:
    """What the random field marks in each text."""
    out: list[list[Span]] = [[] for _ in texts]
    for chunk in chunks(pa.array(texts, pa.large_string()), 1 << 20):
        found = tokens(chunk)
        states = crf.decode(model, found.features, found.first)
        for at in np.flatnonzero(states == 1).tolist():
            end, last = at + 1, found.first[np.searchsorted(found.first, at, side="right")]
            while end < last and states[end] == 2:
                end += 1
            start = int(found.starts[at])
            out[chunk.first + int(found.text[at])].append(Span(start, 3, int(found.ends[end - 1]), start))
    return out


def all_spans(texts: list[str], model: crf.Crf) -> list[list[Span]]:
    """Pattern matches and, where they don't overlap one, the spans the random field adds."""
    out = []
    for text, added in zip(texts, tagged_spans(texts, model)):
        fixed = pattern_spans(text)
        out.append(sorted(fixed + [s for s in added if all(s.end <= f.start or s.start >= f.end for f in fixed)]))
    return out


def find_secrets(docs: DataFrame, model: crf.Crf) -> DataFrame:
    """doc_id and ``found``, the spans (kind, start, end; code points) of every row of ``docs``, in order.

    Null and empty texts have none; repeated rows are scanned each on their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = [t or "" for t in batch.column(1).slice(at, 500).to_pylist()]
                spans = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in x] for x in all_spans(texts, model)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 500), pa.array(spans, span)], ["doc_id", "found"])

    schema = f"doc_id {kind}, found array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def mask_secrets(docs: DataFrame, model: crf.Crf, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span found in ``text`` replaced by ``mask``; rows and other columns stay."""

    def masked(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                texts = part.column("text").to_pylist()
                for text, spans in zip(texts, all_spans([t or "" for t in texts], model)):
                    end, kept = 0, []
                    for s in spans:
                        if s.start >= end:
                            kept += (text[end : s.start], mask)
                        end = max(end, s.end)
                    out.append("".join([*kept, text[end:]]) if spans else text)
                column = pa.array(out, part.schema.field("text").type)
                yield part.set_column(part.schema.get_field_index("text"), "text", column)

    return docs.mapInArrow(masked, docs.schema)
