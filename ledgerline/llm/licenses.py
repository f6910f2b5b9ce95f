"""Finding licence statements in documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, read_table, sampled

# Customary wordings of licence notices, by licence family.
TEMPLATES = {
    "Apache-2.0": ["licensed under the apache license version 2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"],
    "MIT": ["released under the mit license", "licensed under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["released under the bsd license", "use of this source code is governed by a bsd style license", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "GPL": ["this work is licensed under the gnu general public license version 3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"],
    "LGPL": ["licensed under the gnu lesser general public license version 3", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"],
    "AGPL": ["licensed under the gnu affero general public license version 3", "you can redistribute it and or modify it under the terms of the gnu affero general public license"],
    "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0", "licensed under the mozilla public license version 2.0"],
    "CC-BY": ["licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "CC-BY-SA": ["licensed under cc by-sa 4.0", "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
    "CC-BY-NC": ["licensed under cc by-nc 4.0", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "public domain": ["this work is dedicated to the public domain", "to the extent possible under law the author has waived all copyright and related rights to this work", "this is free and unencumbered software released into the public domain"],
    "all rights reserved": ["all rights reserved", "copyright all rights reserved", "no part of this publication may be reproduced without the prior written permission of the publisher"],
}
UNKNOWN = "unknown"
EDGES = ".,;:!?\"'()[]{}<>*#%-"

# Ordinary paragraphs that the classifier is trained against.
MAX_PARAGRAPHS = 2_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6


def words_of(paragraph: str) -> list[str]:
    """Words without outer punctuation; comment marks are no words."""
    return [w for word in paragraph.lower().replace("/", " ").split() if (w := word.strip(EDGES))]


def ngrams(words: list[str]) -> set[tuple[str, ...]]:
    """Single words and word pairs, with marks for the ends of the paragraph."""
    marked = ["^", *words, "$"]
    return {*zip(words), *zip(marked, marked[1:])}


def similarity(words: list[str], template: list[str]) -> float:
    """Share of a template's word pairs that a paragraph has."""
    pairs = set(zip(template, template[1:]))
    return len(pairs & set(zip(words, words[1:]))) / len(pairs)


class LicenseClassifier:
    """Multinomial logistic regression over sparse word n-grams of a paragraph."""

    def __init__(self, ordinary: list[str], seed: int = 7) -> None:
        """Train on the templates, damaged and embedded in various ways, against ordinary paragraphs."""
        self.templates = {family: [words_of(t) for t in texts] for family, texts in TEMPLATES.items()}
        self.pairs = {pair for texts in self.templates.values() for t in texts for pair in zip(t, t[1:])}
        self.owners = defaultdict(list)
        for number, template in enumerate(t for texts in self.templates.values() for t in texts):
            for pair in set(zip(template, template[1:])):
                self.owners[pair].append((number, len(template)))
        self.classes = [UNKNOWN, *TEMPLATES]
        random = np.random.default_rng(seed)
        plain = [w for w in map(words_of, ordinary) if w and not self._matches(w)]
        filler = sorted({w for words in plain for w in words}) or ["text"]
        rows = [(words, 0) for words in plain]
        for label, texts in enumerate(self.templates.values(), 1):
            for words in texts:
                for i in range(40):
                    kept = [w for w in words if i == 0 or random.random() > 0.05]
                    around = [list(random.choice(filler, random.integers(0, 12) if i % 2 else 0)) for _ in range(2)]
                    rows.append((around[0] + kept + around[1], label))
                    # The same words out of order, or a few of them, state no licence.
                    part = list(random.permutation(words)) if i % 2 else words[: max(1, len(words) // 4)]
                    if i < 10 and len(words) > 3 and similarity(part, words) < 0.5:
                        rows.append((part, 0))
        self.features = {g: i for i, g in enumerate(sorted({g for texts in self.templates.values() for t in texts for g in ngrams(t)}))}
        self.weights = np.zeros((len(self.features) + 1, len(self.classes)))
        held = random.random(len(rows)) < 0.2
        matrix, labels = np.stack([self._dense(words) for words, _ in rows]), np.array([label for _, label in rows])
        self._fit(matrix[~held], labels[~held])
        self.temperature = self._calibrate(matrix[held] @ self.weights, labels[held])

    def _matches(self, words: list[str]) -> bool:
        return not self.pairs.isdisjoint(zip(words, words[1:])) and any(similarity(words, t) >= MIN_SIMILARITY for texts in self.templates.values() for t in texts)

    def _dense(self, words: list[str]) -> np.ndarray:
        row = np.zeros(len(self.features) + 1, dtype=np.float32)
        row[[self.features[g] for g in ngrams(words) if g in self.features]] = 1
        row[-1] = 1
        return row

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return powers / powers.sum(axis=-1, keepdims=True)

    def _fit(self, matrix: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 2.0, sparsity: float = 2e-4) -> None:
        """Proximal gradient descent; weights that do not earn their keep become 0."""
        target = np.eye(len(self.classes))[labels]
        for _ in range(rounds):
            slope = matrix.T @ (self._softmax(matrix @ self.weights) - target) / len(matrix)
            moved = self.weights - rate * slope
            self.weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)

    def _calibrate(self, scores: np.ndarray, labels: np.ndarray) -> float:
        """The temperature that makes held-out paragraphs most likely."""
        loss = lambda t: -np.log(self._softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
        return min(np.geomspace(0.2, 5, 40), key=loss) if len(labels) else 1.0

    def _passages(self, words: list[str]) -> list[tuple[int, int]]:
        """Where the words follow a template, as starts and ends that do not overlap, the closest first."""
        hits = defaultdict(list)
        for i, pair in enumerate(zip(words, words[1:])):
            for template in self.owners.get(pair, ()):
                hits[template].append((i, pair))
        found = []
        for (_, length), places in hits.items():
            held, first = Counter(), 0
            for i, pair in places:
                held[pair] += 1
                while i - places[first][0] > 1.5 * length or held[places[first][1]] > 1:
                    held[places[first][1]] -= 1
                    first += 1
                matched = i - places[first][0] and sum(n > 0 for n in held.values())
                if matched >= MIN_SIMILARITY * (length - 1):
                    found.append((-matched / (length - 1), -length, places[first][0], i + 2))
        chosen: list[tuple[int, int]] = []
        for _, _, start, end in sorted(found):
            if all(end <= s or start >= e for s, e in chosen):
                chosen.append((start, end))
        return chosen

    def statements(self, text: str) -> Iterator[tuple[int, str, float, float, str]]:
        """First line, family, probability, similarity and lines of every licence statement.

        Notices may be wrapped over the lines of a paragraph. Lines outside of
        them are looked at one by one.
        """
        lines = text.split("\n")
        words: list[str] = []
        places: list[int] = []
        covered: set[int] = set()
        for number, line in enumerate([*lines, ""]):
            if own := words_of(line):
                words += own
                places += [number] * len(own)
                continue
            for start, end in sorted(self._passages(words)):
                if found := self.classify(" ".join(words[start:end])):
                    first, last = places[start], places[end - 1]
                    covered.update(range(first, last + 1))
                    yield first, *found, "\n".join(lines[first : last + 1])
            words, places = [], []
        for number, line in enumerate(lines):
            if number not in covered and (found := self.classify(line)):
                yield number, *found, line

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, its probability and the likeness to its closest template; None for ordinary text.

        A paragraph that reads like a licence, but like no template of the
        family found, is of family ``unknown``.
        """
        words = words_of(paragraph)
        if self.pairs.isdisjoint(zip(words, words[1:])):
            return None
        active = [self.features[g] for g in ngrams(words) if g in self.features]
        chances = self._softmax((self.weights[active].sum(axis=0) + self.weights[-1]) / self.temperature)
        best = int(chances[1:].argmax()) + 1
        if 1 - chances[0] < MIN_PROBABILITY:
            return None
        likeness = max(similarity(words, t) for t in self.templates[self.classes[best]])
        confirmed = chances[best] >= MIN_PROBABILITY and likeness >= MIN_SIMILARITY
        return self.classes[best] if confirmed else UNKNOWN, float(chances[best]), likeness


def license_statements(docs: DataFrame, max_paragraphs: int = MAX_PARAGRAPHS) -> DataFrame:
    """Licence statements in all paragraphs of all texts.

    Returns one row per statement: ``doc_id``, ``paragraph`` (the number of its
    first line, from 0), ``family``, ``probability``, ``similarity`` and the
    ``text`` of its lines. The classifier is trained afresh on the built-in templates and
    at most ``max_paragraphs`` short texts' lines from ``docs``. Null and
    empty texts have no statements; repeated rows give repeated statements;
    other columns are ignored; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    drawn = sampled(docs.where(F.octet_length("text") < 20_000).select("text"), max(1, max_paragraphs // 4))
    lines = [line for row in drawn for line in row.text.split("\n")[:4]]
    model = spark.sparkContext.broadcast(LicenseClassifier(lines[:max_paragraphs]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rows += [(doc_id, *found) for found in model.value.statements(text)]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability", "similarity", "text"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("text is not null").select("doc_id", "text").mapInPandas(run, f"doc_id {ids}, paragraph bigint, family string, probability double, similarity double, text string")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return license_statements(read_table(spark, tables_dir, "documents"))
