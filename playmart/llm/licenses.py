"""Licence notices in documents, found through a positional index of rare words.

Templates are short licence phrases and notices. Document frequencies over the
whole corpus tell each template's rarest words. Wherever one of these stands in a text, the template's
place follows from the word's position in it; places that several rare words agree on are
compared word by word, and count if the template's key phrase is there in full.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import PieceTable, map_batches, text_batches, word_slices, words_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Phrases that name a licence: every place counts.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Further notices: label, text, and the phrase in it that must stand word for word.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc", "under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "under cc by sa 4 0", "cc by sa"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
)
ANCHORS = 3
# Least share of a notice's words that stand at their places.
COVERAGE = 0.6


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    key_start: int
    key_words: int
    phrase: bool


def templates() -> list[Template]:
    out = [Template(label, tuple(text.split()), 0, len(text.split()), True) for label, text in PHRASES.items()]
    for label, text, key in NOTICES:
        words, must = text.split(), key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(must)] == must)
        out.append(Template(label, tuple(words), start, len(must), False))
    return out


def vocabulary() -> dict[str, int]:
    """All template words, numbered from 1; 0 is any other word."""
    return {w: i + 1 for i, w in enumerate(sorted({w for t in templates() for w in t.words}))}


def _numbered(known: dict[str, int]) -> PieceTable:
    return PieceTable(lambda piece: [known.get(w, 0) for w in words_of(piece)], "I")


def document_frequencies(docs: DataFrame) -> dict[int, int]:
    """In how many documents each template word occurs; one number per word reaches the driver."""
    text_batches(docs.sparkSession)
    known = vocabulary()

    def start():
        table = _numbered(known)

        def work(batch: pa.RecordBatch) -> dict:
            total = np.zeros(len(known) + 1, np.int64)
            for _, _, values, counts in word_slices(table, batch.column(0).to_pylist()):
                at = np.flatnonzero(values)
                pairs = np.unique(np.repeat(np.arange(len(counts)), counts)[at] * len(total) + values[at])
                total += np.bincount(pairs % len(total), minlength=len(total))
            words = np.flatnonzero(total)
            return {"word": pa.array(words, pa.int64()), "n": pa.array(total[words])}

        return work

    counts = map_batches(docs.select(F.col("text").cast("string")), start, "word long, n long")
    return {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class PositionalIndex:
    """Templates as word numbers, with the postings of their rarest words."""

    def __init__(self, known: dict[str, int], frequencies: dict[int, int]):
        self.templates = templates()
        self.words = [np.array([known[w] for w in t.words]) for t in self.templates]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for n, (template, words) in enumerate(zip(self.templates, self.words, strict=True)):
            key = range(template.key_start, template.key_start + template.key_words)
            rarest = min(key, key=lambda i: (frequencies.get(int(words[i]), 0), i))  # without it the key phrase isn't there
            others = sorted(range(len(words)), key=lambda i: (frequencies.get(int(words[i]), 0), i))[:ANCHORS]
            for i in {rarest} if template.phrase else {rarest, *others}:
                self.postings.setdefault(int(words[i]), []).append((n, i))
        self.rare = np.array(sorted(self.postings))

    def places(self, text: np.ndarray) -> list[tuple[Template, int, float]]:
        """Template, start and coverage of each place where a template stands."""
        starts = set()
        for at in np.flatnonzero(np.isin(text, self.rare)).tolist():
            starts.update((n, at - i) for n, i in self.postings[int(text[at])])
        found = []
        for n, start in sorted(starts):
            template, words = self.templates[n], self.words[n]
            key = start + template.key_start
            if key < 0 or not np.array_equal(text[key:key + template.key_words], words[template.key_start:][:template.key_words]):
                continue
            lo, hi = max(start, 0), min(start + len(words), len(text))
            coverage = float((text[lo:hi] == words[lo - start:hi - start]).mean() * (hi - lo) / len(words))
            if template.phrase or coverage >= COVERAGE:
                found.append((template, start, coverage))
        return found


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``.

    doc_id, n_words, phrase_starts (places of the fixed phrases, in words from 0, ascending),
    phrase_labels and labels (distinct and sorted; the latter with the notices') and score, the best template's
    coverage or 0. Null texts read as empty. Other columns play no part.
    """
    known = vocabulary()
    frequencies = document_frequencies(docs)

    def start():
        table, index = _numbered(known), PositionalIndex(known, frequencies)

        def work(batch: pa.RecordBatch) -> dict:
            rows: list[tuple] = []
            for _, _, values, counts in word_slices(table, batch.column(1).to_pylist()):
                ends = np.cumsum(counts)
                for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
                    found = index.places(values[end - count:end])
                    phrases = [(at, t.label) for t, at, _ in found if t.phrase]
                    rows.append((count, sorted(at for at, _ in phrases), sorted({label for _, label in phrases}),
                                 sorted({t.label for t, _, _ in found}), max((c for _, _, c in found), default=0.0)))
            count, starts, base, labels, score = zip(*rows, strict=True)
            return {"doc_id": batch.column(0), "n_words": pa.array(count, pa.int64()),
                    "phrase_starts": pa.array(starts, pa.list_(pa.int64())), "phrase_labels": pa.array(base, pa.list_(pa.string())),
                    "labels": pa.array(labels, pa.list_(pa.string())), "score": pa.array(score, pa.float64())}

        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), start,
                       "doc_id long, n_words long, phrase_starts array<bigint>, phrase_labels array<string>, labels array<string>, score double")
