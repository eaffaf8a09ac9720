"""Encode texts into pieces of a given vocabulary, with the N best segmentations.

A text is a lattice of pieces. A forward Viterbi pass finds the best score up
to every position; that is the exact cost still ahead for an A* search from
the end back to the start, so complete segmentations come out best first. No
piece spans a gap between words, so words are segmented on their own: all
different words of a chunk together in numpy, and the A* search runs for those
whose second choice is close enough to matter for the whole text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.text import Chunk, chunks, hash_runs

N_BEST = 3
CHUNK = 2 << 20  # bytes of text whose different words are segmented together; a worker needs some 50 MB for that
_CELLS = 1 << 16
_PART = 1 << 19  # bytes of text whose words are hashed, and whose pieces are joined, together
_SPACE, _BREAK = 0x20, 0x0A
# A merge vocabulary has ranks, not probabilities. By Zipf's law a piece's
# probability falls with its rank; the offset flattens the most frequent ones.
_RANK_OFFSET = 300
_BYTE_SCORE = -30.0
_BASE = np.uint64(0x100000001B3)


class Vocabulary(NamedTuple):
    """Pieces as bytes with id and score, the ids of single bytes, and each id's bytes."""

    pieces: dict[bytes, tuple[int, float]]
    of_byte: list[int]
    as_bytes: list[bytes]
    longest: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece merge model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, of_byte, as_bytes = {}, [0] * 256, []
    for k in range(model.get_piece_size()):
        name = model.id_to_piece(k).replace("▁", " ")
        if model.is_byte(k):
            of_byte[int(name[3:5], 16)] = k
            as_bytes.append(bytes([int(name[3:5], 16)]))
        elif model.is_control(k) or model.is_unknown(k):
            as_bytes.append(b"")
        else:
            rank = min(-model.get_score(k), model.get_piece_size())
            pieces[name.encode()] = (k, -float(np.log(rank + _RANK_OFFSET)))
            as_bytes.append(name.encode())
    if any(b" " in p.lstrip(b" ") or b"\n" in p for p in pieces):
        raise ValueError("a piece of this vocabulary spans words")
    return Vocabulary(pieces, of_byte, as_bytes, max(map(len, pieces)))


def segmentations(text: bytes, vocabulary: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best segmentations of UTF-8 bytes with their scores, best first; equal scores by ids.

    Of equal scores at the n-th place the one found first stays. Paths share
    their ends, so time and memory grow with the length of the text only.
    """
    size, longest = len(text), vocabulary.longest
    best = [0.0] + [float("-inf")] * size
    edges: list[list[tuple[int, int, float]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        for end in range(start + 1, min(size, start + longest) + 1):
            piece = vocabulary.pieces.get(text[start:end])
            if piece is None:
                if end > start + 1:
                    continue
                piece = vocabulary.of_byte[text[start]], _BYTE_SCORE
            edges[end].append((start, *piece))
            best[end] = max(best[end], best[start] + piece[1])
    # Entries: cost of the whole path if it goes on in the best way, number, position, score so far, pieces so far.
    queue: list[tuple] = [(-best[size], 0, size, 0.0, None)]
    out: list[tuple[float, tuple[int, ...]]] = []
    number = 0
    while queue and len(out) < n:
        _, _, at, behind, path = heapq.heappop(queue)
        if not at:
            ids = []
            while path:
                piece, path = path
                ids.append(piece)
            out.append((behind, tuple(ids)))
            continue
        for start, piece, score in edges[at]:
            number += 1
            heapq.heappush(queue, (-(behind + score + best[start]), number, start, behind + score, (piece, path)))
    return sorted(out, key=lambda found: (-found[0], found[1]))


class _Table:
    """Hash tables from a byte string's rolling hash to its id and score; what collides goes to the next table."""

    def __init__(self, vocabulary: Vocabulary):
        known = {bytes([b]): (k, _BYTE_SCORE) for b, k in enumerate(vocabulary.of_byte)} | vocabulary.pieces
        self.lengths = sorted(set(map(len, known)))
        left = []
        for text, (k, score) in known.items():
            code = 0
            for b in text:
                code = (code * int(_BASE) + b + 1) % 2**64
            left.append((code, k, score))
        self.tables = []
        bits = 18
        while left:
            keys, ids, scores = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32), np.zeros(1 << bits)
            later = []
            for code, k, score in left:
                slot = code * 0x9E3779B97F4A7C15 % 2**64 >> (64 - bits)
                if keys[slot]:
                    later.append((code, k, score))
                else:
                    keys[slot], ids[slot], scores[slot] = code, k, score
            self.tables.append((np.uint64(64 - bits), keys, ids, scores))
            left, bits = later, max(8, bits - 2)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores; the score of what is no piece is minus infinity."""
        ids, scores = np.zeros(codes.size, np.int32), np.full(codes.size, -np.inf)
        left, at = codes.ravel(), None
        for shift, keys, of_slot, score in self.tables:
            slot = (left * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)
            key = keys[slot]
            same = np.flatnonzero(key == left)
            place = same if at is None else at[same]
            ids[place], scores[place] = of_slot[slot[same]], score[slot[same]]
            # What fell on another entry's slot may be in the next table; what fell on a free one is nowhere.
            other = np.flatnonzero((key != left) & (key != 0))
            left, at = left[other], other if at is None else at[other]
        return ids.reshape(codes.shape), scores.reshape(codes.shape)


def _segment_equal(words: np.ndarray, table: _Table):
    """Words of one length (a row of bytes each): best score, loss of the second choice, and the pieces.

    Pieces come as arrays (word, start, id) in no particular order.
    """
    n, size = words.shape
    codes, found = np.zeros((n, size + 1), np.uint64), {}
    for length in range(1, min(size, table.lengths[-1]) + 1):
        codes = codes[:, : size - length + 1] * _BASE + (words[:, length - 1 :].astype(np.uint64) + np.uint64(1))
        if length in table.lengths:
            found[length] = table.find(codes)
    ahead, came = np.full((n, size + 1), -np.inf), np.zeros((n, size + 1), np.int16)
    behind = np.full((n, size + 1), -np.inf)
    ahead[:, 0] = behind[:, size] = 0
    for end in range(1, size + 1):
        for length, (_, scores) in found.items():
            if length <= end:
                total = ahead[:, end - length] + scores[:, end - length]
                better = total > ahead[:, end]
                ahead[better, end], came[better, end] = total[better], length
    for start in range(size - 1, -1, -1):
        for length, (_, scores) in found.items():
            if start + length <= size:
                np.maximum(behind[:, start], behind[:, start + length] + scores[:, start], out=behind[:, start])
    rows, at, parts = np.arange(n), np.full(n, size), []
    while len(rows):
        length = came[rows, at]
        at = at - length
        ids = np.zeros(len(rows), np.int32)
        for k in np.unique(length).tolist():
            these = length == k
            ids[these] = found[k][0][rows[these], at[these]]
            # Struck out: every other segmentation has a piece that the best one has not.
            found[k][1][rows[these], at[these]] = -np.inf
        parts.append((rows, at, ids))
        rows, at = rows[at > 0], at[at > 0]
    second = np.full(n, -np.inf)
    for length, (_, scores) in found.items():
        np.maximum(second, (ahead[:, : size - length + 1] + scores + behind[:, length:]).max(axis=1), out=second)
    word, start, ids = (np.concatenate(x) for x in zip(*parts))
    return ahead[:, size], ahead[:, size] - second, word, start, ids


def _units(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a chunk with a space before each text, the starts of its words, and the first word of each text.

    A word has the spaces before it; a line break is a word of its own.
    """
    data = np.insert(chunk.data, chunk.offsets[:-1], _SPACE)
    texts = chunk.offsets[:-1] + np.arange(len(chunk.offsets) - 1)
    starts = data == _BREAK
    starts[1:] |= data[:-1] == _BREAK
    starts[1:] |= (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    starts[texts] = True
    starts = np.flatnonzero(starts)
    return data, starts, np.append(np.searchsorted(starts, texts), len(starts))


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The hash of every word; hashing takes some 25 times the bytes it reads, so it goes part by part."""
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _PART)), len(starts))).tolist()
    ends = np.append(starts, len(data))
    return np.concatenate([hash_runs(data[ends[a] : ends[b]], sizes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])


def _choices(word: bytes, ids: tuple[int, ...], vocabulary: Vocabulary, n: int) -> list[tuple[float, np.ndarray]]:
    """The ``n`` best segmentations of a word as (loss, ids); ``ids``, one of the best, comes first."""
    best = segmentations(word, vocabulary, n)
    others = [(best[0][0] - score, np.array(found, np.int32)) for score, found in best if found != ids]
    return [(0.0, np.array(ids, np.int32)), *others[: n - 1]]


class _Words:
    """The different words of a chunk, segmented: best score, loss of the second choice, and pieces of each."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary, table: _Table, n_best: int):
        self.score, self.loss, found = np.zeros(len(starts)), np.zeros(len(starts)), []
        order = np.argsort(lengths, kind="stable")
        bounds = np.append(0, np.flatnonzero(np.diff(lengths[order])) + 1)
        for low, high in zip(bounds.tolist(), [*bounds[1:].tolist(), len(order)]):
            length = int(lengths[order[low]])
            step = max(1, _CELLS // length)
            for k in range(low, high, step):
                some = order[k : min(high, k + step)]
                letters = data[starts[some][:, None] + np.arange(length)]
                self.score[some], self.loss[some], owner, place, ids = _segment_equal(letters, table)
                found.append((some[owner], place, ids))
        owner, place, ids = (np.concatenate(x) for x in zip(*found))
        self.ids = ids[np.lexsort((place, owner))]
        self.n_ids = np.bincount(owner, minlength=len(starts))
        self.first_id = np.cumsum(self.n_ids) - self.n_ids
        self._text = data, starts, lengths
        self._vocabulary, self._n_best = vocabulary, n_best
        self._choices: dict[int, list[tuple[float, np.ndarray]]] = {}

    def choices(self, w: int) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of word ``w``, searched for once."""
        if w not in self._choices:
            data, starts, lengths = self._text
            own = tuple(self.ids[self.first_id[w] : self.first_id[w] + self.n_ids[w]].tolist())
            self._choices[w] = _choices(data[starts[w] : starts[w] + lengths[w]].tobytes(), own, self._vocabulary, self._n_best)
        return self._choices[w]


def _join(word: np.ndarray, first: np.ndarray, empty: np.ndarray, words: _Words, n_best: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Of every text: the ids of its best segmentation, the scores of the ``n_best`` best, and the ids of all but the first.

    Text i consists of the words ``word[first[i]:first[i + 1]]``.
    """
    # Each word's pieces, in the order of the texts. An empty text has no pieces, not even its space.
    count = words.n_ids[word]
    count[first[:-1][empty]] = 0
    ends = np.cumsum(count)
    pick = np.arange(int(ends[-1])) + np.repeat(words.first_id[word] - (ends - count), count)
    text_ends = np.append(0, ends)[first]
    flat, word_starts = words.ids[pick], ends - count
    lists = pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(flat))
    scores, parts, n_other, others = [], [flat[:0]], [0], [0]
    for k, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if text_ends[k] == text_ends[k + 1]:
            scores.append([0.0])
            others.append(others[-1])
            continue
        own = word[low:high]
        total, losses, ways = float(words.score[own].sum()), words.loss[own], [(0.0, ())]
        # The n best of a text differ in the n - 1 words whose second choice costs least.
        near = np.argsort(losses, kind="stable")[: n_best - 1] if len(own) < 64 else np.argpartition(losses, n_best - 1)[: n_best - 1]
        for at in sorted(near.tolist()):
            choices = words.choices(int(own[at]))
            more = [(a + b, (*way, (low + at, c)) if c else way) for a, way in ways for c, (b, _) in enumerate(choices)]
            ways = heapq.nsmallest(n_best, more)
        scores.append([total - x for x, _ in ways])
        for _, way in ways[1:]:
            begin, size = int(text_ends[k]), 0
            for at, c in way:
                other = words.choices(int(word[at]))[c][1]
                parts += [flat[begin : word_starts[at]], other]
                size += int(word_starts[at]) - begin + len(other)
                begin = int(ends[at])
            parts.append(flat[begin : text_ends[k + 1]])
            n_other.append(size + int(text_ends[k + 1]) - begin)
        others.append(others[-1] + len(ways) - 1)
    each = pa.ListArray.from_arrays(pa.array(np.cumsum(n_other), pa.int32()), pa.array(np.concatenate(parts)))
    return lists, pa.array(scores, pa.list_(pa.float64())), pa.ListArray.from_arrays(pa.array(others, pa.int32()), each)


def _encode_chunk(chunk: Chunk, vocabulary: Vocabulary, table: _Table, n_best: int) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """What ``_join`` gives for the texts of a chunk, some of them at a time: pieces take several times the memory of text."""
    data, starts, first = _units(chunk)
    sizes = np.diff(np.append(starts, len(data)))
    _, at, word = np.unique(_hashes(data, starts, sizes), return_index=True, return_inverse=True)
    words = _Words(data, starts[at], sizes[at], vocabulary, table, n_best)
    empty = np.diff(chunk.offsets) == 0
    cuts = np.searchsorted(chunk.offsets[:-1], np.arange(0, len(chunk.data), _PART))
    cuts = np.unique(np.append([0, len(empty)], cuts)).tolist()
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield _join(word[first[low] : first[high]], first[low : high + 1] - first[low], empty[low:high], words, n_best)


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST) -> DataFrame:
    """doc_id, ``ids`` of the best segmentation, ``scores`` of the ``n_best`` best and the ids of the ``others``, for every row.

    One space is put before each text, as the vocabulary expects; decoding
    takes it off. Null and empty texts have no ids and the single score 0; a
    text with fewer segmentations has fewer scores. ``others`` holds the
    second-best segmentation first, so its scores start at the second one.
    """

    def encoded(batches):
        table = _Table(vocabulary)
        for batch in batches:
            for chunk in chunks(batch.column(1), CHUNK):
                at = chunk.first
                for found in _encode_chunk(chunk, vocabulary, table, n_best):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(found[0])), *found], ["doc_id", "ids", "scores", "others"])
                    at += len(found[0])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, scores array<double>, others array<array<int>>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ``text`` from doc_id and ``ids``; null or no ids give an empty text."""

    def decoded(batches):
        table = vocabulary.as_bytes
        for batch in batches:
            texts = [b"".join([table[k] for k in ids or ()])[1:].decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, text string")
