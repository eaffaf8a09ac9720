"""The text operations against brute-force versions, round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    jaccard,
    licenses,
    line_quality,
    mixing,
    neighbours,
    pieces,
    rules,
    secrets,
    suffixes,
    toxicity,
)
from tillroll.llm.text import chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, ledger int"


def sentence(draw, n):
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ru", "te", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def odd_texts():
    """Made-up texts: ordinary ones, near and exact copies, repeats within a text, and odd ones."""
    draw = random.Random(4)
    base = [sentence(draw, 120) for _ in range(12)]
    shared = sentence(draw, 90)
    copies = [t.replace(" ", " zu ", 1) for t in base[:5]] + base[:3]
    odd = [None, "", " ", "\n\n", "one", "one two", "ab " * 400, "x" * 900, shared + " end", "start " + shared, "Ü" * 300, "a\0b"]
    return base + copies + odd + [sentence(draw, 6000)]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx", None if k % 7 == 0 else f"s{k % 3}", 0, "clash", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_rules_match_a_plain_count(docs, texts):
    for row in rules.ledger(docs).select("doc_id", "ledger.*").collect():
        text = texts[row["doc_id"]] or ""
        found = WORD.findall(text)
        seen = Counter(zip(found, found[1:], found[2:]))
        covered = {k + j for k in range(len(found) - 2) if seen[tuple(found[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(found) and row["word_chars"] == sum(map(len, found))
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert bool(row["failed"] & 1) == (len(found) < 50)


def test_ablation_counts_what_a_rule_alone_rejects(docs, nothing):
    found = {r["rule"]: r for r in rules.ablation(rules.ledger(docs), "base").collect()}
    bits = [r[0] & 3 for r in rules.ledger(docs).select("ledger.failed").collect()]
    assert found["too_short"]["n_failed"] == sum(b & 1 for b in bits)
    assert found["too_short"]["n_regained"] == bits.count(1)
    assert rules.ablation(rules.ledger(nothing), "base").count() == 2


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 2048), (5, 80, 2048), (5, 80, 2)])
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block)
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set())
    group = list(range(len(texts)))
    linked = [
        sum(bool(a and b) and k != m and 100 * len(a & b) >= percent * len(a | b) for m, b in enumerate(sets))
        for k, a in enumerate(sets)
    ]
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    assert max(linked) >= 2
    for row in jaccard.near_duplicates(docs, width, percent, count_links=True).collect():
        k = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["n_links"]) == (len(sets[k]), group[k], linked[k])


def test_links_of_a_group_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 2)
    draw = random.Random(8)
    base = sentence(draw, 200).split()
    texts = []
    for k in range(14):
        changed = list(base)
        for place in draw.sample(range(len(base)), k % 5):
            changed[place] = f"other{k}"
        texts.append(" ".join(changed))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(196)} for t in texts]
    want = [sum(k != m and 100 * len(a & b) >= 80 * len(a | b) for m, b in enumerate(sets)) for k, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_links"] for r in jaccard.near_duplicates(docs, count_links=True).collect()}
    assert [found[k] for k in range(14)] == want
    assert len(set(want)) > 1


def test_sketches_keep_every_similar_set():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 2**64, n, dtype=np.uint64)) for n in (1, 2, 9, 60, 66, 130, 500, 3000)]
    sets += [s[: len(s) - len(s) // 12] for s in sets[3:]]
    sizes = np.array([len(s) for s in sets])
    for percent in (80, 90):
        near = [
            any(k != m and 100 * len(set(a) & set(b)) >= percent * len(set(a) | set(b)) for m, b in enumerate(sets))
            for k, a in enumerate(sets)
        ]
        found = jaccard.may_link(sizes, [jaccard.parity_sketch(s) for s in sets], percent)
        assert sum(near) == 10
        assert found.tolist() == near


@pytest.mark.parametrize("contexts", [512, 1])
def test_repeats_match_counting_every_window(docs, texts, monkeypatch, contexts):
    monkeypatch.setattr(suffixes, "CONTEXTS", contexts)
    data = [(t or "").encode() for t in texts]
    count = Counter(x[k : k + 400] for x in data for k in range(len(x) - 399))
    for row in suffixes.remove_repeats(docs).collect():
        own = data[row["doc_id"]]
        gone = {k + j for k in range(len(own) - 399) if count[own[k : k + 400]] > 1 for j in range(400)}
        assert row["n_removed"] == len(gone)
        assert bytes(row["kept"]) == bytes(b for k, b in enumerate(own) if k not in gone)


def test_mix_reaches_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(0 <= r["taken"] <= 3 * r["size"] and r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(total)
    assert {tuple(r) for r in mixing.mix_sources(docs.repartition(5)).collect()} == {tuple(r) for r in rows}


def test_pieces_round_trip_and_best_scores(docs, texts):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode(docs, vocabulary).cache()
    assert {r["doc_id"]: r["text"] for r in pieces.decode(encoded, vocabulary).collect()} == {k: t or "" for k, t in enumerate(texts)}
    for row in encoded.where(F.size("ids").between(1, 12)).collect():
        best = pieces.segmentations((" " + texts[row["doc_id"]]).encode(), vocabulary, 3)
        assert row["scores"] == pytest.approx([score for score, _ in best])


def test_patterns_and_masks(spark):
    # Made-up credentials.
    text = 'é password = "hunter22x" and token: ab, then AKIA' + "Q7" * 9 + " or " + "0a1b" * 8
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    model = secrets.fit(docs)
    found = {r["doc_id"]: [(x["kind"], text[x["start"] : x["end"]]) for x in r["found"]] for r in secrets.find_secrets(docs, model).collect()}
    assert found[1][:3] == [("assign", 'password = "hunter22x'), ("access", "AKIA" + "Q7" * 9), ("hex", "0a1b" * 8)]
    assert found[2] == found[3] == []
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, model).collect()}
    assert "hunter22x" not in masked[1] and masked[1].startswith("é [secret]") and masked[2] is None


def test_secrets_without_digits(spark):
    # Made-up credentials of letters only.
    draw = random.Random(6)
    made_up = ["".join(draw.choice("aBcDeFgHkLmNpQrStUvWxYz") for _ in range(20)) for _ in range(61)]
    rows = [(k, f"{sentence(draw, 12)}\n{sentence(draw, 4)} token: {word} {sentence(draw, 4)}") for k, word in enumerate(made_up[:60])]
    rows += [(k, sentence(draw, 20)) for k in range(60, 100)] + [(100, f"été {sentence(draw, 5)}\nuse pwd {made_up[60]} here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = secrets.fit(docs)
    found = {r["doc_id"]: r["found"] for r in secrets.find_secrets(docs, model).collect()}
    assert [(x["kind"], rows[100][1][x["start"] : x["end"]]) for x in found[100]] == [("tagged", made_up[60])]
    assert not any(found[k] for k in range(60, 100))


def test_licences_by_family(spark):
    draw = random.Random(2)
    # Wordings that are not templates: in other frames, wrapped over comment lines, or of licences nobody knows.
    notices = [
        ("mit", "Licensed under the MIT license."),
        ("mit", "This package is distributed under the terms of the MIT License, see below."),
        ("mit", "// Permission is hereby granted, free of charge, to any person\n// obtaining a copy of this software and associated files."),
        ("apache", "# SPDX-License-Identifier: Apache-2.0"),
        ("isc", "The code is available under the ISC License."),
        ("epl", "Made available under the terms of the Eclipse Public License 2.0."),
        ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1."),
        ("gpl", "This work is licensed under the GNU General Public License, version 3."),
        ("agpl", "SPDX-License-Identifier: AGPL-3.0-or-later"),
        ("cc0", "Released under CC0 1.0 Universal."),
        ("unlicense", "Released under the Unlicense."),
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the notice stays."),
        ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("cc-by", "Licensed under CC BY 4.0."),
        ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
        ("unknown", "Licensed under the Walrus Harbour License."),
        ("unknown", "SPDX-License-Identifier: Walrus-1.0"),
    ]
    rows = [(k, sentence(draw, 30) + ".\n" + notice) for k, (_, notice) in enumerate(notices)]
    ordinary = "My driving licence expired.\nThe doctor was licensed under the act of the general public.\n"
    rows += [(100 + k, ordinary + sentence(draw, 40)) for k in range(40)] + [(200, None), (201, ""), (202, sentence(draw, 90000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [x["family"] for x in r["notices"]] for r in licenses.find_licences(docs, licenses.fit(docs)).collect()}
    assert [(found[k], notice) for k, (_, notice) in enumerate(notices)] == [([name], notice) for name, notice in notices]
    assert not {k: found[k] for k in found if k >= 100 and found[k]}


def auc(pairs):
    good, bad = [s for s, label in pairs if label], [s for s, label in pairs if not label]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize(("module", "label", "parts", "least"), [(toxicity, "toxic", 5, 0.85), (line_quality, "quality", 3, 0.95)])
def test_models_on_held_out_labels(spark, medium_dir, nothing, module, label, parts, least):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    truth = {r["doc_id"]: r[label] for r in labels.collect()}
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0
    model = module.fit(docs, labels.where(~held_out))
    scores = module.score(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert auc([(r["score"], truth[r["doc_id"]]) for r in scores if r["doc_id"] in truth and zlib.crc32(str(r["doc_id"]).encode()) % parts == 0]) > least
    assert module.score(nothing, module.fit(nothing, labels.limit(0))).count() == 0


def test_every_string_keeps_its_ratio():
    strings = np.random.default_rng(1).choice(1 << 40, 300_000, replace=False)
    ratios = np.arange(1, len(strings) + 1, dtype=np.float32)
    keys, values = toxicity.hash_table(strings[::2], ratios[::2])
    found, missing = toxicity.look_up(strings, keys, values)
    assert np.array_equal(found[::2], ratios[::2]) and not found[1::2].any()
    assert np.array_equal(missing, np.arange(len(strings)) % 2 == 1)


def test_letter_models_match_a_plain_count():
    found, first = toxicity.strings(next(chunks(pa.array(["you are kind, so are we", "you are vile and he is", "été", "", "!"]))))
    assert np.diff(first).tolist() == [23, 23, 6, 0, 0]
    classes = [Counter(int(x).to_bytes(5, "big") for x in part) for part in (found[23:46], np.delete(found, slice(23, 46)))]
    every, cut = set(classes[0]) | set(classes[1]), toxicity.DISCOUNT
    letters = [bytes([c]) for c in np.unique(toxicity._CLASS).tolist()]

    def chance(counts, string):
        if not string:
            return 1 / len(letters)
        same = [n for other, n in counts.items() if other[:-1] == string[:-1]]
        shorter = Counter(x[1:] for x in {x[-len(string) :] for x in every})
        rest = chance(shorter, string[1:])
        return (max(counts[string] - cut, 0) + cut * len(same) * rest) / sum(same) if same else rest

    strings = np.unique(found)
    counts = ([c[int(x).to_bytes(5, "big")] for x in strings] for c in classes)
    keys, values = toxicity.hash_table(*toxicity.log_ratios(strings, *map(np.array, counts)))
    for context in (b"are ", b"you ", b" so ", b"    ", b"zzzz"):
        chances = np.array([[chance(+c, context + x) for x in letters] for c in classes])
        assert np.allclose(chances.sum(axis=1), 1)
        asked = np.array([int.from_bytes(context + x, "big") for x in letters])
        assert np.allclose(toxicity.letter_ratios(asked, keys, values), np.log(chances[0] / chances[1]), atol=1e-5)


def test_nearest_vectors_match_brute_force(spark):
    draw = random.Random(9)
    vectors = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(300)] + [[1.0] * 8] * 40
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()}
    assert {q for q, _ in found} == set(range(0, 340, 20))
    for q in range(0, 340, 20):
        near = sorted((k for k in range(340) if k != q), key=lambda k: (-sum(a * b for a, b in zip(vectors[q], vectors[k])), k))
        same = [found[q, rank + 1] == near[rank] for rank in range(5)]
        assert sum(same) >= 4 or q >= 300


def test_short_queries_find_their_neighbours(spark):
    draw = np.random.default_rng(12)
    vectors = draw.normal(size=(40, 16))[draw.integers(0, 40, 6000)] + 0.1 * draw.normal(size=(6000, 16))
    vectors *= draw.uniform(0.9, 1, size=(6000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::100] *= 0.01
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0"), k=10).collect()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    near = {(100 * q, int(k)) for q, row in enumerate(scores) for k in np.argsort(-row)[:10]}
    assert len(near & {(r["query_id"], r["vec_id"]) for r in found}) / len(near) > 0.9


def test_empty_tables(nothing):
    assert not jaccard.near_duplicates(nothing).collect()
    assert not suffixes.remove_repeats(nothing).collect()
    assert not mixing.mix_sources(nothing).collect()
    assert not licenses.find_licences(nothing, licenses.fit(nothing)).collect()
    assert not secrets.find_secrets(nothing, secrets.fit(nothing)).collect()
