"""Every stage on made-up documents whose columns are named like those the stages add."""

from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tillroll.llm import crf, secrets

DOCS = (
    "doc_id long, text string, lang string, source string, n_chars long, draw string, copy int, size string, "
    "ledger int, place int, row string, taken int, target string"
)
EXTRA = ("x", "d", 5, "big", 9, -1, "r", 77, "t")


def prose(draw, n):
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ru", "te", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    good = [prose(draw, 150) for _ in range(12)]
    near = good[0] + " again"
    # A password made up for the test.
    secret = prose(draw, 80) + ' password = "hunter22x" ' + prose(draw, 80)
    return [*good, near, good[1], secret, None, "", "too short", "ab " * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx", None if k % 5 == 0 else f"s{k % 3}", len(t or ""), *EXTRA[1:]) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def extra(df):
    return {tuple(r) for r in df.select("draw", "copy", "size", "ledger", "place", "row", "taken", "target").collect()}


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", ["quality rules", "near copies", "secrets", "source mix"])
def test_stages_keep_the_columns(spark, docs, name):
    out = STAGES[name](spark, docs, "")
    assert out.columns == docs.columns
    assert extra(out) == {EXTRA[1:]}
    assert STAGES[name](spark, docs.limit(0), "").count() == 0


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_what_each_stage_keeps(spark, docs, texts):
    assert ids(STAGES["quality rules"](spark, docs, "")) == Counter(range(15))
    kept = ids(STAGES["near copies"](spark, docs, ""))
    assert kept == Counter(set(range(len(texts))) - {12, 13})
    masked = {r["doc_id"]: r for r in STAGES["secrets"](spark, docs, "").collect()}
    assert "hunter22x" not in masked[14]["text"] and masked[14]["n_chars"] == len(masked[14]["text"])
    assert all(masked[k]["text"] == t for k, t in enumerate(texts) if k != 14)


def test_rows_sharing_an_id_keep_their_texts(spark, docs):
    twice = docs.where("doc_id < 3").selectExpr("1L AS doc_id", *(f"`{c}`" for c in docs.columns[1:]))
    out = STAGES["near copies"](spark, twice.union(twice), "")
    assert len({r["text"] for r in out.collect()}) == out.count() == 3


def test_masking_holds_few_texts_at_a_time():
    # A password made up for the test, in every third text.
    texts = [None if k % 7 == 0 else f'text {k} password = "hunter22x" end' if k % 3 == 0 else f"text {k}" for k in range(1203)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1203)), "text": texts})
    nothing = crf.Crf(np.zeros((secrets.N_FEATURES, 3)), np.zeros((3, 3)))
    masked = secrets.mask_secrets(SimpleNamespace(schema=None, mapInArrow=lambda rows, schema: rows), nothing)
    parts = list(masked([batch]))
    assert max(p.num_rows for p in parts) <= 500
    rows = pa.Table.from_batches(parts).to_pydict()
    assert rows["doc_id"] == list(range(1203))
    assert [t is None for t in rows["text"]] == [t is None for t in texts]
    assert all(("[secret]" in t) == ("hunter22x" in texts[k]) and "hunter22x" not in t for k, t in enumerate(rows["text"]) if t)
