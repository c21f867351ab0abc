"""Licence notices in texts, by a trained classifier of paragraphs and their sentences.

A logistic regression over word n-grams tells the families of licences apart,
and all of them from ordinary text. It is trained here, on the notices below
with words lost and strange words around them, and on passages of the corpus
that merely use the same vocabulary. Its temperature is fitted on examples set
aside, so that the chance of "no licence" can be taken at its word. A prediction
counts as confirmed once enough of one notice's own words stand in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark.llm.common import Batches
from pacepark.sources.tables import read_table

UNKNOWN = "unknown"

# Usual short notices of each licence family, in the words that licences ask for.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC0": ["Released under CC0 1.0.", "Dedicated to the public domain under CC0 1.0 Universal"],
    "All rights reserved": ["All rights reserved.", "Copyright. All rights reserved.", "No part of this publication may be reproduced without prior written permission"],
    # Licences of no family above; {} stands for any name.
    UNKNOWN: [
        "Licensed under the {} License.",
        "Released under the {} License, version 1.0",
        "Distributed under the terms of the {} Public License",
        "This program and the accompanying materials are made available under the terms of the {} Public License",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
        "This is free and unencumbered software released into the public domain.",
    ],
}
NONE = "none"
for _family, _name in {"MIT": "MIT", "Apache": "Apache 2.0", "BSD": "BSD", "GPL": "GPLv3", "LGPL": "LGPL", "AGPL": "AGPL", "MPL": "MPL"}.items():
    NOTICES[_family] += [f"{verb} under {_name}" for verb in ("Distributed", "Licensed", "Released")]
# How source files name each family after "SPDX-License-Identifier:".
for _family, _name in {
    "MIT": "MIT", "Apache": "Apache-2.0", "BSD": "BSD-3-Clause", "GPL": "GPL-2.0-only", "LGPL": "LGPL-2.1-or-later", "AGPL": "AGPL-3.0-only",
    "MPL": "MPL-2.0", "CC-BY": "CC-BY-4.0", "CC-BY-SA": "CC-BY-SA-4.0", "CC-BY-NC": "CC-BY-NC-4.0", "CC-BY-ND": "CC-BY-ND-4.0", "CC0": "CC0-1.0",
}.items():
    NOTICES[_family].append(f"SPDX-License-Identifier: {_name}")
FAMILIES = [NONE, *NOTICES]

# Each notice has one of these; only sentences with them are classified. (In lower case, "mit" is a German word.)
SIGNAL = re.compile(
    r"licen[cs]|copyright|permission|redistribut|reserved|public domain|\bcc0?\b|creative commons"
    r"|(?-i:\bMIT\b)|\bapache\b|\bbsd\b|gpl|\bgnu\b|\bmpl\b|mozilla",
    re.IGNORECASE,
)
REACH = 240
SAMPLE = 4_000
CONFIRMED = 0.75
LEAST_CHANCE = 0.5
_WORD = re.compile(r"[^\W\d_]+|\d")
_VERSION = re.compile(r"v(?=\d)")
_EMPTY_LINE = re.compile(r"\n[^\S\n]*\n\s*")
# A full stop, then a letter other than a small one: "v. 2.0" goes on.
_SENTENCE_END = re.compile(r"[.!?\u3002][\"')\]\u00bb\u201d]*+\s++(?=[^\w\s]{0,3}[^\W\d_a-z])")
FOUND = "start INT, end INT, family STRING, chance DOUBLE, likeness DOUBLE, confirmed BOOLEAN, passage STRING"


def ngrams(text: str) -> set[str]:
    """Words in lower case and runs of two and three; digits don't count, as versions vary."""
    words = [w for w in _WORD.findall(_VERSION.sub(" ", text.lower())) if not w.isdigit()]
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def pieces(end: re.Pattern, text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Spans of a text between the places where ``end`` matches."""
    for found in end.finditer(text, start, stop):
        yield start, found.end()
        start = found.end()
    yield start, stop


def passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """For each paragraph that may hold notices, the spans of its sentences with signal words.

    A paragraph ends at an empty line; single line breaks are read as spaces.
    """
    if not SIGNAL.search(text):
        return
    for paragraph in pieces(_EMPTY_LINE, text, 0, len(text)):
        if SIGNAL.search(text, *paragraph):
            yield [span for span in pieces(_SENTENCE_END, text, *paragraph) if SIGNAL.search(text, *span)]


@dataclass
class LicenceModel:
    """Sparse weights of n-grams for each family, and the n-grams of each notice."""

    terms: dict[str, int]
    weights: np.ndarray  # terms and a constant by families
    notices: list[tuple[str, frozenset[str]]]

    def chances(self, text: str) -> np.ndarray:
        at = [self.terms[g] for g in ngrams(text) if g in self.terms]
        return softmax(self.weights[at].sum(axis=0) + self.weights[-1])

    def judge(self, text: str) -> tuple[str, float, float]:
        """Likeliest family, its chance, and the largest share of one of its notices that is in the text.

        What reads as a notice, but of no family with ``LEAST_CHANCE``, has an unknown licence.
        Families whose notices share most words are told apart by the notice that is most complete.
        """
        chances = self.chances(text)
        family = FAMILIES[int(chances.argmax())]
        chance = float(chances.max())
        if chance < LEAST_CHANCE:
            family, chance = UNKNOWN, 1 - float(chances[FAMILIES.index(NONE)])
        likeness = self.likeness(text, family)
        if family not in (NONE, UNKNOWN):
            grams = ngrams(text)
            complete, _, closest = max((len(own & grams) / len(own), len(own), name) for name, own in self.notices if name != UNKNOWN)
            if closest != family and complete >= max(CONFIRMED, likeness):
                family, chance, likeness = closest, float(chances[FAMILIES.index(closest)]), complete
        return family, chance, likeness

    def likeness(self, text: str, family: str) -> float:
        grams = ngrams(text)
        return max((len(own & grams) / len(own) for name, own in self.notices if name == family), default=0.0)

    def find(self, text: str) -> Iterator[tuple[int, int, str, float, float]]:
        """Notices of a text: start, end, family, chance and likeness. Neighbouring sentences of one family are one notice."""
        for spans in passages(text):
            found: list[tuple[int, int, str, float, float]] = []
            for start, end in spans:
                family, chance, likeness = self.judge(text[start:end])
                if family == NONE:
                    continue
                if found and found[-1][1] == start and found[-1][2] == family:
                    start, _, _, before, _ = found.pop()
                    chance, likeness = max(chance, before), self.likeness(text[start:end], family)
                found.append((start, end, family, chance, likeness))
            for start, end, *rest in found:
                yield start, start + len(text[start:end].rstrip()), *rest


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(ordinary: list[str], copies: int = 60, rounds: int = 400, sparsity: float = 2e-4) -> LicenceModel:
    """Fit the classifier on damaged notices and on passages of ordinary text."""
    random = np.random.default_rng(23)
    notices = [(family, frozenset(ngrams(text))) for family, texts in NOTICES.items() for text in texts]
    terms = {g: i for i, g in enumerate(sorted(set().union(*(own for _, own in notices))))}
    vocabulary = np.array(sorted({w for text in ordinary for w in text.split()}) or ["word"], object)
    examples: list[tuple[str, int]] = [(text, 0) for text in ordinary]
    words_of_notices = sorted({w for texts in NOTICES.values() for text in texts for w in text.split()})
    examples += [(" ".join(random.choice(words_of_notices, random.integers(1, 8))), 0) for _ in range(len(notices) * copies)]
    for family, texts in NOTICES.items():
        for text in texts:
            for _ in range(copies):
                words = [w if w != "{}" else str(random.choice(vocabulary)) for w in text.split() if random.random() > 0.05]
                around = [" ".join(random.choice(vocabulary, random.integers(0, 12))) for _ in range(2)]
                examples.append((f"{around[0]} {' '.join(words)} {around[1]}", FAMILIES.index(family)))
    x = np.zeros((len(examples), len(terms) + 1), np.float32)
    x[:, -1] = 1
    for i, (text, _) in enumerate(examples):
        x[i, [terms[g] for g in ngrams(text) if g in terms]] = 1
    y = np.array([label for _, label in examples])
    aside = random.random(len(y)) < 0.2
    seen, goal = x[~aside], np.eye(len(FAMILIES), dtype=np.float32)[y[~aside]]
    weights, speed = np.zeros((x.shape[1], len(FAMILIES)), np.float32), 0.0
    for _ in range(rounds):
        slope = seen.T @ (softmax(seen @ weights) - goal) / len(seen)
        speed = 0.9 * speed - 0.5 * slope
        weights = weights + speed
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - 0.5 * sparsity)
    scores = x[aside] @ weights
    losses = {t: -np.log(softmax(scores * t)[np.arange(aside.sum()), y[aside]] + 1e-9).mean() for t in np.linspace(0.5, 4, 36)}
    return LicenceModel(terms, weights * min(losses, key=losses.get), notices)


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, start, end, family, chance, likeness, confirmed, passage): notices in the texts of ``docs``.

    One row per passage that the classifier takes for a notice, of family
    "unknown" if it is none of those listed; texts without any,
    null and empty ones among them, have no row. Repeated rows repeat theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for start, end, family, chance, likeness in shared.value.find(text or ""):
                    found.append((doc_id, start, end, family, chance, likeness, likeness >= CONFIRMED, text[start:end]))
            if found:
                types = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.bool_(), pa.string())
                names = ["doc_id", *(c.split()[0] for c in FOUND.split(", "))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id LONG, {FOUND}")


def ordinary_passages(docs: DataFrame) -> list[str]:
    """A passage from anywhere in each of at most ``SAMPLE`` texts, to train on as ordinary text."""
    chosen = docs.select(F.col("doc_id").alias("chosen")).distinct().orderBy(F.xxhash64("chosen"), "chosen").limit(SAMPLE)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - REACH, F.lit(1))).cast("int") + 1
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select(
        F.substring(F.col("text"), start, F.lit(REACH)).alias("text")
    )
    return sorted(r["text"] for r in sample.where("text IS NOT NULL").collect() if not SIGNAL.search(r["text"]))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan(docs, train(ordinary_passages(docs)))
