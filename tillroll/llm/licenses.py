"""Find licence notices in texts and name the licence family of each paragraph.

A paragraph is a line, or several if a notice is wrapped over them. A
multinomial logistic regression over its word n-grams (one to three words)
tells ordinary text from notices and picks the family; the chance it demands
is set on ordinary paragraphs held back from training. A family is reported
only if one of its templates shares enough wording. A notice that matches no
known family, but the general form of a licence notice, is "unknown".
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import Chunk, chunks, sampled, windows, words


class Family(NamedTuple):
    """How a licence is named in prose, its SPDX identifiers, and wordings of its notices."""

    names: tuple[str, ...]
    tags: tuple[str, ...]
    wordings: tuple[str, ...] = ()


# Names, SPDX identifiers and well-known notice wordings of common licences.
KNOWN = {
    "mit": Family(
        ("MIT License", "MIT/Expat License"),
        ("MIT", "MIT-0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
    ),
    "apache": Family(("Apache License, Version 2.0", "Apache 2.0 license"), ("Apache-2.0",)),
    "gpl": Family(
        ("GNU General Public License", "GNU GPL", "GPL, version 2 or later", "GPL version 3", "GPLv3", "GPLv2"),
        ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0", "GPL-3.0"),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License",),
    ),
    "lgpl": Family(
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL version 2.1", "LGPLv3"),
        ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"),
        ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",),
    ),
    "agpl": Family(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL version 3", "AGPLv3"),
        ("AGPL-3.0-only", "AGPL-3.0-or-later"),
        ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",),
    ),
    "bsd": Family(
        ("BSD 3-Clause License", "BSD 2-Clause License", "BSD License", "BSD-style license"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    ),
    "isc": Family(
        ("ISC License",),
        ("ISC",),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    ),
    "mpl": Family(("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0"), ("MPL-2.0", "MPL-1.1")),
    "epl": Family(("Eclipse Public License", "Eclipse Public License v2.0", "EPL 2.0"), ("EPL-1.0", "EPL-2.0")),
    "boost": Family(("Boost Software License", "Boost Software License, Version 1.0"), ("BSL-1.0",)),
    "unlicense": Family(
        ("The Unlicense",), ("Unlicense",), ("This is free and unencumbered software released into the public domain.",)
    ),
    "cc0": Family(("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"), ("CC0-1.0",)),
    "cc-by": Family(("CC BY 4.0", "Creative Commons Attribution 4.0 International License"), ("CC-BY-4.0", "CC-BY-3.0")),
    "cc-by-sa": Family(
        ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"), ("CC-BY-SA-4.0", "CC-BY-SA-3.0")
    ),
    "cc-by-nc": Family(
        ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"), ("CC-BY-NC-4.0", "CC-BY-NC-3.0")
    ),
}
# How notices name a licence; with a name that no family has, they make an unknown licence.
FRAMES = ("Licensed under the {} License", "Released under the {} License", "This work is licensed under the {} License")
TAG_FRAME = "SPDX-License-Identifier: {}"

FAMILIES = ("none", "unknown", *KNOWN)
SAMPLE = 2000  # texts whose paragraphs serve as examples of no licence
EXAMPLES = 6000  # different ones of these paragraphs to learn from, at most
SIMILAR = 0.5  # share of a template's word pairs that a paragraph must hold
SAME_FORM = 0.95  # share of a frame's n-grams that a notice of an unknown licence must hold
FALSE_ALARMS = 0.001  # share of ordinary paragraphs that may pass the classifier alone
WRAPPED = 40  # bytes from which a line that ends no sentence runs on into the next one

_PLAIN = np.full(256, 0x20, dtype=np.uint8)
for _c in range(256):
    if _c >= 128 or chr(_c).isalnum() or _c == 10:
        _PLAIN[_c] = _c
# A line may run on into the next one after a word, a comma, a semicolon, a quote or a closing bracket.
_RUNS_ON = (_PLAIN != 0x20) | np.isin(np.arange(256), list(b",;\"')/-"))


class Template(NamedTuple):
    """Sorted n-grams of a notice, and its word pairs."""

    family: int
    grams: np.ndarray
    pairs: np.ndarray


class Model(NamedTuple):
    """Known n-grams (sorted hashes), which are word pairs, their weights by family, the demanded chance, and each template's shares."""

    grams: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray
    demanded: float
    shares: np.ndarray
    owners: np.ndarray


class Paragraphs(NamedTuple):
    """N-grams of all paragraphs of a chunk with the paragraph each is in, and the paragraphs of text i at first[i]:first[i + 1]."""

    paragraph: np.ndarray
    grams: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


def _breaks(chunk: Chunk) -> np.ndarray:
    """Where a new paragraph begins after a newline: a short line, or one that ends a sentence, comes before it."""
    newlines = np.flatnonzero(chunk.data == 10)
    begins = np.maximum(np.append(0, newlines + 1)[:-1], chunk.offsets[np.searchsorted(chunk.offsets, newlines, side="right") - 1])
    last = np.maximum(newlines - 1, 0)
    last = np.where(chunk.data[last] == 13, np.maximum(last - 1, 0), last)
    return newlines[(newlines - begins < WRAPPED) | ~_RUNS_ON[chunk.data[last]]] + 1


def paragraphs(chunk: Chunk) -> Paragraphs:
    """Hash the word n-grams of every paragraph; punctuation separates words and case does not matter."""
    breaks = _breaks(chunk)
    starts = np.sort(np.concatenate([chunk.offsets[:-1], breaks]), kind="stable")
    first = np.searchsorted(breaks, chunk.offsets, side="right") + np.arange(len(chunk.offsets))
    first[0] = 0
    found = words(Chunk(chunk.first, _PLAIN[chunk.data], chunk.offsets), lower=True)
    line = np.searchsorted(starts, found.starts, side="right") - 1
    owner, grams, pairs = [], [], []
    for width in (1, 2, 3):
        if len(line) >= width:
            inside = line[: len(line) - width + 1] == line[width - 1 :]
            owner.append(line[: len(line) - width + 1][inside])
            grams.append(windows(found.hashes, width)[inside])
            pairs.append(np.full(len(owner[-1]), width == 2))
    none = np.zeros(0, np.int64)
    if not owner:
        return Paragraphs(none, none.view(np.uint64), none.astype(bool), first)
    return Paragraphs(np.concatenate(owner), np.concatenate(grams), np.concatenate(pairs), first)


def _templates() -> list[Template]:
    """All notices to learn from: each name on its own and in frames, each SPDX tag, each wording, and empty frames."""

    def template(family: str, text: str) -> Template:
        found = paragraphs(next(chunks(pa.array([text]))))
        return Template(FAMILIES.index(family), np.unique(found.grams), np.unique(found.grams[found.pairs]))

    out = []
    for frame in (*FRAMES, TAG_FRAME):
        # What two made-up names leave in common is the frame itself.
        one, other = (template("unknown", frame.format(name)) for name in ("qzxj", "wvkq"))
        out.append(Template(one.family, np.intersect1d(one.grams, other.grams), np.intersect1d(one.pairs, other.pairs)))
    for name, family in KNOWN.items():
        texts = [*family.names, *family.wordings, *(TAG_FRAME.format(tag) for tag in family.tags)]
        texts += [frame.replace(" License", "").format(x) for frame in FRAMES for x in family.names]
        out += [template(name, text) for text in texts]
    return out


def _chances(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = features @ weights[:-1] + weights[-1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _matrix(found: Paragraphs, known: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paragraphs with a word pair of a notice, and which known n-grams each has."""
    place = np.minimum(np.searchsorted(known, found.grams), len(known) - 1)
    hit = known[place] == found.grams
    some = np.zeros(int(found.first[-1]), dtype=bool)
    some[found.paragraph[hit & pairs[place]]] = True
    hit &= some[found.paragraph]
    rows, at = np.unique(found.paragraph[hit], return_inverse=True)
    features = np.zeros((len(rows), len(known)), dtype=np.float32)
    features[at, place[hit]] = 1
    return rows, features


def fit(docs: DataFrame, sample: int = SAMPLE, examples: int = EXAMPLES) -> Model:
    """Train on the templates, whole and with words missing, against paragraphs of about ``sample`` texts picked by hash."""
    templates = _templates()
    known, pairs, shares = _known(templates)
    owners = np.array([t.family for t in templates])

    def ordinary(batches):
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = paragraphs(chunk)
                rows, features = _matrix(found, known, pairs)
                packed = [np.packbits(x > 0).tobytes() for x in features[~_confirmed(features, shares, owners).any(axis=1)]]
                # Paragraphs without a pair are never looked at; they only count for the share of false alarms.
                packed.append(b"")
                n = [1] * (len(packed) - 1) + [int(found.first[-1]) - len(rows)]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array(n, pa.int64())], ["grams", "n"])

    seen = sampled(docs.select("text").where("text <> ''"), sample).select("text").mapInArrow(ordinary, "grams binary, n long")
    table = seen.groupBy("grams").agg(F.sum("n").alias("n")).orderBy(F.expr("grams <> X''"), F.xxhash64("grams")).limit(examples + 1)
    table = table.toPandas()
    total = table["n"].sum()
    table = table[table["grams"].map(len) > 0]
    plain = np.array([np.unpackbits(np.frombuffer(x, np.uint8))[: len(known)] for x in table["grams"]], dtype=np.float32)
    plain, counts = plain.reshape(-1, len(known)), table["n"].to_numpy(dtype=np.float32)
    draw = np.random.default_rng(5)
    rows, labels = [], []
    for template in templates:
        has = np.isin(known, template.grams)
        # Long wordings are also quoted in part; in short ones every word counts.
        for kept in (1.0, 1.0, 0.9, 0.8, 0.7) if len(template.pairs) > 9 else (1.0,) * 5:
            rows.append(has & (draw.random(len(known)) < kept))
            labels.append(template.family)
    train = np.arange(len(plain)) % 3 != 0
    x = np.concatenate([np.array(rows, dtype=np.float32), np.zeros((1, len(known)), np.float32), plain[train]])
    y = np.eye(len(FAMILIES), dtype=np.float32)[np.concatenate([labels, np.zeros(1 + train.sum(), np.int64)]).astype(np.int64)]
    weight = np.concatenate([np.ones(len(rows)), [20.0], np.minimum(counts[train], 20)]).astype(np.float32)[:, None]
    # Ordinary text and notices weigh the same, however many examples there are of each.
    weight[len(rows) :] *= len(rows) / weight[len(rows) :].sum()
    weights = np.zeros((len(known) + 1, len(FAMILIES)), dtype=np.float32)
    speed = np.zeros_like(weights)
    for _ in range(300):
        slope = weight * (_chances(x, weights) - y) / weight.sum()
        speed = 0.9 * speed - np.concatenate([x.T @ slope + 1e-5 * weights[:-1], slope.sum(axis=0)[None]])
        weights += speed
    # The chance that all but a thousandth of the held-back ordinary paragraphs stay below.
    alarm = 1 - _chances(plain[~train], weights)[:, 0]
    order = np.argsort(-alarm)
    over = np.cumsum(counts[~train][order]) > FALSE_ALARMS * total / 3
    demanded = float(alarm[order][over][0]) if over.any() else 0.0
    return Model(known, pairs, weights, max(0.5, min(demanded, 0.9)), shares, owners)


def _known(templates: list[Template]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of the templates, which are word pairs, and the share each has when a paragraph is compared with a template.

    An unknown licence is known by its frame; for the others the frame says nothing.
    """
    known = np.unique(np.concatenate([t.grams for t in templates]))
    frames = np.concatenate([t.grams for t in templates if FAMILIES[t.family] == "unknown"])
    compared = []
    for t in templates:
        own = [np.setdiff1d(t.pairs, frames), np.setdiff1d(t.grams, frames)]
        compared.append(t.grams if FAMILIES[t.family] == "unknown" else own[0] if len(own[0]) else own[1])
    shares = np.stack([np.isin(known, some) / len(some) for some in compared], axis=1).astype(np.float32)
    return known, np.isin(known, np.concatenate([t.pairs for t in templates])), shares


def _confirmed(features: np.ndarray, shares: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Per paragraph and template, whether enough of the template's wording is there."""
    return features @ shares >= np.where(owners == 1, SAME_FORM, SIMILAR - 1e-6)


def _notices(chunk: Chunk, model: Model) -> list[list[dict]]:
    found = paragraphs(chunk)
    out: list[list[dict]] = [[] for _ in range(len(found.first) - 1)]
    rows, features = _matrix(found, model.grams, model.pairs)
    chance = _chances(features, model.weights)
    likely = 1 - chance[:, 0] >= model.demanded
    rows, features, chance = rows[likely], features[likely], chance[likely]
    near = features @ model.shares
    confirmed = _confirmed(features, model.shares, model.owners)
    for k, row in enumerate(rows.tolist()):
        family = int(chance[k, 1:].argmax()) + 1
        if not confirmed[k, model.owners == family].any():
            family = 1
        if confirmed[k, model.owners == family].any():
            text = int(np.searchsorted(found.first, row, side="right")) - 1
            out[text].append(
                {
                    "paragraph": int(row - found.first[text]),
                    "family": FAMILIES[family],
                    "chance": float(chance[k, family]),
                    "similarity": float(near[k, model.owners == family].max()),
                }
            )
    return out


def find_licences(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``notices`` (paragraph from 0, family, chance, similarity) of every row of ``docs``.

    The family is "unknown" where a notice names a licence that is not known.
    Texts without a notice, null and empty ones included, have an empty list;
    repeated rows are each judged. The likelier of two families wins, then the
    one listed first.
    """
    fields = [("paragraph", pa.int64()), ("family", pa.string()), ("chance", pa.float64()), ("similarity", pa.float64())]

    def find(batches):
        for batch in batches:
            for chunk in chunks(batch.column(1), 1 << 18):
                notices = pa.array(_notices(chunk, model), pa.list_(pa.struct(fields)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(notices)), notices], ["doc_id", "notices"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    notice = "struct<paragraph: bigint, family: string, chance: double, similarity: double>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, notices array<{notice}>")
