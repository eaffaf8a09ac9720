"""The n best segmentations against listing all of them, for words of every length."""

from __future__ import annotations

import os
import random
import time
import tracemalloc

import pyarrow as pa
import pytest

from tillroll.llm import pieces
from tillroll.llm.text import chunks


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def everything(text: bytes, vocabulary) -> list[tuple[float, tuple[int, ...]]]:
    if not text:
        return [(0.0, ())]
    out = []
    for end in range(1, len(text) + 1):
        piece = vocabulary.pieces.get(text[:end])
        if piece is None and end == 1:
            piece = vocabulary.of_byte[text[0]], pieces._BYTE_SCORE
        if piece:
            out += [(piece[1] + score, (piece[0], *ids)) for score, ids in everything(text[end:], vocabulary)]
    return out


@pytest.mark.parametrize("word", [" the", " housing", " élan", "aaaaaaaa", " \x01", "x"])
def test_search_finds_the_best_of_all(vocabulary, word):
    ways = sorted(everything(word.encode(), vocabulary), key=lambda x: (-x[0], x[1]))
    found = pieces.segmentations(word.encode(), vocabulary, 5)
    assert [score for score, _ in found] == pytest.approx([score for score, _ in ways[:5]])
    assert set(ids for _, ids in found) <= set(ids for _, ids in ways)


def test_long_words_have_all_their_scores(spark, vocabulary):
    # An invented address and a text without spaces.
    texts = ["see https://shop.example.com/a/very/long/path/that/goes/on/and/on/item?id=4711&sort=price", "語" * 200, "ab" * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begun = time.monotonic()
    rows = {r["doc_id"]: r["scores"] for r in pieces.encode(docs, vocabulary).collect()}
    for k, text in enumerate(texts[:2]):
        want = [score for score, _ in pieces.segmentations(f" {text}".encode(), vocabulary, 3)]
        assert rows[k] == pytest.approx(want) and len(want) == 3
    assert len(rows[2]) == 3
    assert time.monotonic() - begun < 60


def test_every_segmentation_comes_with_its_pieces(spark, vocabulary):
    # Made-up texts: equal words, one word with two ways that cost the same, a line break, and more than 64 words.
    texts = ["the housing the", "aaaaaaaa", "élan\nvital  x", "one more house " * 30, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score_of = {k: score for k, score in vocabulary.pieces.values()}
    for row in pieces.encode(docs, vocabulary).collect():
        text = texts[row["doc_id"]]
        ways = [row["ids"], *row["others"]] if text else row["others"]
        assert len({tuple(way) for way in ways}) == len(ways) == (3 if text else 0)
        for way, score in zip(ways, row["scores"]):
            assert b"".join(vocabulary.as_bytes[k] for k in way).decode() == f" {text}"
            assert sum(score_of.get(k, pieces._BYTE_SCORE) for k in way) == pytest.approx(score)


def test_memory_does_not_grow_with_the_batch(vocabulary):
    # 8 MB of made-up prose: working on all of it at once takes some 160 MB.
    draw = random.Random(3)
    words = ["".join(draw.choices(["ka", "lo", "mi", "ru", "te"], k=draw.randint(1, 5))) for _ in range(3000)]
    texts = pa.array([" ".join(draw.choices(words, k=300)) for _ in range(4000)])
    table = pieces._Table(vocabulary)
    tracemalloc.start()
    n = sum(len(found[0]) for c in chunks(texts, pieces.CHUNK) for found in pieces._encode_chunk(c, vocabulary, table, 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(texts)
    assert peak < 50 << 20


def test_parts_of_a_chunk_join_up(spark, vocabulary):
    # Made-up texts: several parts of one chunk, with empty texts and nulls at the seams and one text longer than a part.
    long = "one more house " * (pieces._PART // 15 + 1)
    texts = ["", None, "a house", long[:-40], None, "", long, "", "the end", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r["doc_id"]: r["text"] for r in pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()}
    assert rows == {k: t or "" for k, t in enumerate(texts)}
