"""The random field against all label sequences, and the credentials that only it can find."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tillroll.llm import crf, secrets


def test_viterbi_and_marginals_match_all_sequences():
    draw = np.random.default_rng(4)
    model = crf.Crf(draw.normal(size=(3, 3)), draw.normal(size=(3, 3)))
    lengths = [1, 5, 0, 3, 4]
    first = np.append(0, np.cumsum(lengths))
    features = draw.normal(size=(first[-1], 3))
    best = crf.decode(model, features, first)
    chance, pairs = crf.marginals(model, features, first)
    expected = np.zeros((3, 3))
    for a, b in zip(first[:-1], first[1:]):
        scores = features[a:b] @ model.emit
        ways = list(itertools.product(range(3), repeat=b - a))
        weight = np.array([sum(scores[i, s] for i, s in enumerate(w)) + sum(model.step[x, y] for x, y in zip(w, w[1:])) for w in ways])
        assert tuple(best[a:b]) == ways[int(weight.argmax())]
        share = np.exp(weight) / np.exp(weight).sum()
        for i in range(b - a):
            for s in range(3):
                assert np.isclose(chance[a + i, s], sum(p for p, w in zip(share, ways) if w[i] == s))
        for p, w in zip(share, ways):
            for x, y in zip(w, w[1:]):
                expected[x, y] += p
    assert np.allclose(pairs, expected)


def words(draw, n):
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ru", "te", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def test_credentials_of_unseen_forms_are_found(spark):
    # Made-up texts, and credentials made up for the test.
    draw = random.Random(11)
    docs = spark.createDataFrame([(k, "\n".join(words(draw, 15) for _ in range(8))) for k in range(300)], "doc_id long, text string")
    model = secrets.fit(docs, tokens_learned=20_000)
    hidden = ["ghx_16C7e42F292c6912E7710c838347Ae178B4a", "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY"]
    texts = [f"{words(draw, 9)} {value} {words(draw, 9)}" for value in hidden]
    found = [[text[s.start : s.end] for s in spans] for text, spans in zip(texts, secrets.all_spans(texts, model))]
    assert found == [[value] for value in hidden]
    clean = [words(draw, 60) for _ in range(300)]
    assert sum(map(bool, secrets.all_spans(clean, model))) == 0


def test_invented_credentials_stand_where_they_are_said_to():
    text, spans = secrets.with_invented(words(random.Random(1), 300))
    assert spans
    for span in spans:
        value = text[span.start : span.end]
        assert len(value) >= 9 and " " not in value
        assert text[span.start - 1] in ' "' and text[span.end] == " "
    assert secrets.with_invented("") == ("", []) and secrets.with_invented("one") == ("one", [])
