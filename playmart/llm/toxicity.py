"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are lower-cased and folded first: letters of other scripts that look
Latin, and digits and signs that stand for letters, become those letters. A match inside an exception phrase
("class clown") doesn't count. The weighted matches, and their density over the text's words, go
through a logistic curve.

A small list of insults is built in. They match as whole words with their usual endings; those that describe things
as well ("ugly weather") only where a person is addressed or spoken of just before. ``learn_lexicon`` adds the word beginnings that
mark toxic texts in a labelled sample, each as long as its toxic words allow, and sets all weights from the sample.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import filter_batches, map_batches, text_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Insults that count before any label is seen.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "coward", "cretin", "degenerate", "disgusting", "dumbass", "fool",
    "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "lunatic", "moron", "pathetic", "pig", "psycho",
    "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
# Those of them that say something about things too, and the words before them that aim them at a person.
DESCRIPTIONS = ("degenerate", "disgusting", "freak", "garbage", "pathetic", "stupid", "trash", "ugly", "worthless")
_AIMED = re.compile(r"\b(you|your|youre|u|ur|he|hes|she|shes|they|theyre|him|her|them|such an?|what an?)\W+(\w+\W+){0,2}$")
# What may follow a built-in insult within its word.
ENDINGS = ("", "s", "es", "ly", "ish", "ic", "ity")
# Phrases in which such a word insults nobody.
EXCEPTIONS = (
    "circus clown", "class clown", "clown fish", "garbage collection", "garbage collector", "guinea pig",
    "idiot light", "sore loser", "trash can", "trash folder", "ugly duckling",
)
# Cyrillic, Greek and full-width letters that look like Latin ones, and digits and signs written for letters.
FOLDED = dict(zip("аеорсухіјѕԁһкмтвɑαεοριτυνκѵ０１３４５７013457@$",
                  "aeopcyxijsdhkmtbaaeopituvkvoieastoieastas", strict=True))
_FOLDABLE = re.compile("[" + re.escape("".join(FOLDED)) + "]")
# Texts that score so high count as toxic.
THRESHOLD = 0.3
# Labelled documents that the lexicon is learned from, at most.
SAMPLE_ROWS = 20_000
# A stem must occur in so many toxic documents of the sample, and so many times as often as in the others.
MIN_DOCUMENTS, MIN_LIFT, MAX_STEMS = 5, 5.0, 1000
STEM_SIZES = range(4, 13)
# A stem is lengthened while so large a share of its toxic documents still hold it.
SAME_WORD = 0.9
_WORDS = re.compile(r"\w+")


def fold(text: str | None) -> str:
    """Lower-cased text with look-alike letters, digits and signs folded to Latin letters."""
    return _FOLDABLE.sub(lambda m: FOLDED[m[0]], (text or "").lower())


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights, and the logistic curve over (weighted matches, density)."""

    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(map(fold, INSULTS), 1.0))
    curve: tuple[float, float, float] = (-3.0, 1.5, 1.0)
    stems: frozenset[str] = frozenset()  # the entries that match any word they begin

    def automaton(self) -> ahocorasick.Automaton:
        """Every form to look for, with its entry (None for an exception) and its length."""
        out = ahocorasick.Automaton()
        for word in self.weights:
            for ending in ("",) if word in self.stems else ENDINGS:
                out.add_word(word + ending, (word, len(word + ending)))
        for phrase in map(fold, EXCEPTIONS):
            for ending in ("", "s"):
                out.add_word(phrase + ending, (None, len(phrase + ending)))
        out.make_automaton()
        return out


_THINGS = frozenset(map(fold, DESCRIPTIONS))


def matches(automaton: ahocorasick.Automaton, text: str, stems: frozenset[str] = frozenset()) -> Counter:
    """Lexicon entries in a folded text, the longest at each word start, without those in exception phrases."""
    best: dict[int, str] = {}
    excused: list[tuple[int, int]] = []
    for end, (word, size) in automaton.iter(text):
        start = end - size + 1
        if start and text[start - 1].isalnum():
            continue
        if word not in stems:
            if text[end + 1:end + 2].isalnum():
                continue
            if word is None:
                excused.append((start, end))
                continue
            if word in _THINGS and not _AIMED.search(text, max(start - 40, 0), start):
                continue
        if len(word) > len(best.get(start, "")):
            best[start] = word
    if excused:
        best = {s: w for s, w in best.items() if not any(a <= s <= b for a, b in excused)}
    return Counter(best.values())


def strength(found: Counter, weights: dict[str, float], words: int) -> tuple[float, float]:
    """The weighted matches on a log scale, and the same per 100 words."""
    total = sum(weights[w] * n for w, n in found.items())
    return math.log1p(total), math.log1p(100.0 * total / max(words, 1))


def _scorer(lexicon: Lexicon):
    """A function from texts to their scores and numbers of matches."""
    automaton = lexicon.automaton()
    a, b, c = lexicon.curve

    def score(texts: list[str | None]) -> tuple[list[float], list[int]]:
        scores, hits = [], []
        for text in texts:
            found = matches(automaton, fold(text), lexicon.stems)
            total, density = strength(found, lexicon.weights, (text or "").count(" ") + 1)
            scores.append(1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, a + b * total + c * density)))))
            hits.append(sum(found.values()))
        return scores, hits

    return score


def score_documents(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, score between 0 and 1, and hits (matched entries).

    Null and empty texts score as texts without matches. Other columns play no part.
    """
    text_batches(docs.sparkSession)
    lexicon = lexicon or Lexicon()

    def start():
        score = _scorer(lexicon)

        def work(batch: pa.RecordBatch) -> dict:
            scores, hits = score(batch.column(1).to_pylist())
            return {"doc_id": batch.column(0), "score": pa.array(scores, pa.float64()), "hits": pa.array(hits, pa.int64())}

        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), start,
                       "doc_id long, score double, hits long")


def without_toxic(docs: DataFrame, lexicon: Lexicon | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    text_batches(docs.sparkSession)
    lexicon = lexicon or Lexicon()

    def start():
        score = _scorer(lexicon)
        return lambda texts: [s < threshold for s in score(texts)[0]]

    return filter_batches(docs, start)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts, the same ones on every run: text and toxic (0 or 1)."""
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # at most `rows` pairs of numbers


def _stem_counts(sample: DataFrame) -> DataFrame:
    """For each word beginning: the toxic and the other documents that hold it."""

    def work(batch: pa.RecordBatch) -> dict:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_WORDS.findall(fold(text)))
            counts[toxic].update({w[:n] for w in words for n in STEM_SIZES if len(w) >= n})
        stems = list(counts[0] | counts[1])
        return {"stem": pa.array(stems, pa.string()),
                "toxic": pa.array([counts[1][s] for s in stems], pa.int64()),
                "other": pa.array([counts[0][s] for s in stems], pa.int64())}

    return (map_batches(sample, lambda: work, "stem string, toxic long, other long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    ridge = np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Lexicon:
    """Find toxic word beginnings and set weights and curve from a bounded labelled sample.

    Only the counts of at most ``MAX_STEMS`` stems and three numbers for each of
    at most ``rows`` sampled documents reach the driver. Without toxic and other labels
    the built-in lexicon is returned.
    """
    text_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, rows)
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon()
    lift = (F.col("toxic") + 0.5) / (totals[1] + 1) / ((F.col("other") + 0.5) / (totals[0] + 1))
    gain = F.col("toxic") / totals[1] - F.col("other") / totals[0]
    found = (_stem_counts(sample).where((F.col("toxic") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT))
             .select("stem", "toxic", F.log(lift).alias("weight"), gain.alias("gain"))
             .orderBy(F.desc(F.col("gain") * F.col("weight")), "stem").limit(MAX_STEMS).collect())
    weights: dict[str, float] = {}
    for row in found:  # the best first; a stem whose beginning is taken adds nothing
        longest = max((r for r in found if r["stem"].startswith(row["stem"]) and r["toxic"] >= SAME_WORD * row["toxic"]), key=lambda r: len(r["stem"]))
        if not any(longest["stem"].startswith(s) or s.startswith(longest["stem"]) for s in weights):
            weights[longest["stem"]] = float(longest["weight"])
    stems = frozenset(weights)
    for word in map(fold, INSULTS):
        if not any(word.startswith(s) for s in stems):
            weights[word] = 1.0
    lexicon = Lexicon(weights, stems=stems)

    def work(batch: pa.RecordBatch) -> dict:
        automaton = lexicon.automaton()
        rows = [strength(matches(automaton, fold(t), stems), weights, (t or "").count(" ") + 1) for t in batch.column(0).to_pylist()]
        return {"total": pa.array([r[0] for r in rows], pa.float64()), "density": pa.array([r[1] for r in rows], pa.float64()),
                "toxic": batch.column(1)}

    points = map_batches(sample, lambda: work, "total double, density double, toxic int").toPandas()
    return Lexicon(weights, _fit_curve(points[["total", "density"]].to_numpy(), points["toxic"].to_numpy(float)), stems)
