"""Text quality learned from overlapping rules of thumb, without labels.

Several simple labellers vote on each text or abstain. Expectation-maximisation
estimates from their agreement how often each one is right, and turns each pattern of votes into a
probability that the text is good. These probabilities train a linear scorer
over hashed features, which scores every text.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import PieceTable, map_batches, slices, text_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 4096
# Texts that the scorer is fitted on, at most.
SAMPLE_ROWS = 20_000
# Texts that score lower are poor.
THRESHOLD = 0.5
# Shares of pieces (texts cut at spaces) from which on a labeller calls a text poor, and up to which it calls it good.
# Most labellers know one fault and say nothing where they don't see it.
LABELLERS = {
    "symbols": (0.2, -1),  # pieces with two signs in a row
    "capitals": (0.5, -1),  # pieces in capitals only
    "repeats": (0.25, -1),  # pieces equal to the one before
    "separators": (0.15, -1),  # pieces without letters or digits
    "numbers": (0.5, -1),  # pieces with a digit
    "prose": (0.4, 0.2),  # pieces that repeat, or are no plain word
}
_FLAGS = (re.compile(r"[^\w\s]{2}"), re.compile(r"^[^a-zà-ÿ]*[A-ZÀ-Þ]{2}[^a-zà-ÿ]*$"), None, re.compile(r"^\W*$"), re.compile(r"\d"),
          re.compile(r"^(?!\W?[^\W\d_][^\WA-ZÀ-Þ\d_]*\W?$)"))
# Which labellers each combination of flags holds.
_BITS = np.arange(64)[:, None] >> np.arange(len(_FLAGS)) & 1
_SHAPES = ((re.compile(r"[A-ZÀ-Þ]+"), "A"), (re.compile(r"[^\W\d_A-ZÀ-Þ]+"), "a"), (re.compile(r"\d+"), "0"))


def _piece(piece: str) -> list[int]:
    """A space-separated piece as one number: the bucket of its shape, and a bit per labeller."""
    core, end = (piece[:-1], piece[-1]) if piece[-1:] in (".", ",") else (piece, "")
    if core.isalpha() and core.islower():  # most pieces are plain words, which need no patterns
        shape, flags = "a" + end, 0
    else:
        shape = piece.strip()
        for pattern, letter in _SHAPES:
            shape = pattern.sub(letter, shape)
        flags = sum(1 << i for i, pattern in enumerate(_FLAGS) if pattern and pattern.search(piece.strip()))
    word = xxhash.xxh3_64_intdigest(piece) % 2 ** 32
    return [word << 32 | xxhash.xxh3_64_intdigest(shape[:12]) % BUCKETS << 8 | flags]


def _describe(table: PieceTable, texts: list[str | None], features: bool = True):
    """For each text: the labellers' shares and, if asked for, its hashed features with values."""
    for lo, hi in slices(texts):
        values, counts = table.spread([(t or "").split(" ") for t in texts[lo:hi]])
        for own in np.split(values, np.cumsum(counts)[:-1]):
            flags, shapes, words = own & np.uint64(255), (own >> np.uint64(8)) % np.uint64(BUCKETS), own >> np.uint64(32)
            seen = np.bincount(flags.astype(np.int64), minlength=64)
            shares = (seen @ _BITS / len(own)).tolist()
            again = np.concatenate([[False], words[1:] == words[:-1]])
            shares[2], shares[5] = float(again.mean()), float((again | (flags >= 32)).mean())
            if not features:
                yield shares, None, None
                continue
            buckets, times = np.unique(shapes, return_counts=True)
            extra = BUCKETS + np.arange(len(shares))
            yield shares, np.concatenate([buckets.astype(np.int64), extra]), np.concatenate([np.sqrt(times / len(own)), np.sqrt(shares)])


def _votes(shares: list[float]) -> int:
    """One digit per labeller to base 3: 0 abstains, 1 poor, 2 good."""
    digits = [1 if s >= poor else 2 if s <= good else 0 for s, (poor, good) in zip(shares, LABELLERS.values(), strict=True)]
    return sum(d * 3 ** i for i, d in enumerate(digits))


def posterior(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The probability of "good" per vote pattern, and how often each labeller's votes are right.

    Labellers are taken to be right eight times in ten until their votes say otherwise.
    """
    votes = np.array([0, -1, 1])[patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3]
    right, prior = np.full(len(LABELLERS), 0.8), 0.5
    good = np.full(len(patterns), 0.5)
    for _ in range(steps):
        before = good
        good = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right)), -50, 50)))
        agree = np.where(votes > 0, good[:, None], 1 - good[:, None]) * (votes != 0)
        right = (counts @ agree + 8) / (counts @ (votes != 0) + 10)
        prior = (counts @ good + 1) / (counts.sum() + 2)
        if np.abs(good - before).max() < 1e-6:
            break
    return good, right


def _fit(rows: list[tuple[list[int], list[float], float]], steps: int = 300) -> np.ndarray:
    """A logistic regression on sparse rows with soft labels, by gradient steps scaled per feature."""
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    index = np.concatenate([r[0] for r in rows]).astype(np.int64)
    value, label = np.concatenate([r[1] for r in rows]), np.array([r[2] for r in rows])
    weights, bias, seen = np.zeros(BUCKETS + len(LABELLERS)), 0.0, np.full(BUCKETS + len(LABELLERS), 1e-8)
    for _ in range(steps):
        score = np.bincount(owner, value * weights[index], len(rows)) + bias
        error = (label - 1 / (1 + np.exp(-np.clip(score, -30, 30)))) / len(rows)
        slope = np.bincount(index, value * error[owner], len(weights)) - 1e-5 * weights
        seen += slope ** 2
        weights += 0.3 * slope / np.sqrt(seen)
        bias += 2 * error.sum()
    return np.append(weights, bias)


def score_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, votes, score (0 to 1, higher is better) and keep (score at ``THRESHOLD`` or more).

    The votes of all texts are counted; the scorer is fitted on at most ``sample_rows`` of them. Null and
    empty texts are poor: their score is 0. Other columns play no part.
    """
    spark = docs.sparkSession
    text_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def vote():
        table = PieceTable(_piece)

        def work(batch: pa.RecordBatch) -> dict:
            found = np.array([_votes(shares) for shares, _, _ in _describe(table, batch.column(0).to_pylist(), False)])
            patterns, counts = np.unique(found, return_counts=True)
            return {"votes": pa.array(patterns, pa.int64()), "n": pa.array(counts, pa.int64())}

        return work

    filled = texts.where("trim(text) <> ''")
    counted = map_batches(filled.select("text"), vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    if not counted:
        return texts.select("doc_id", F.lit(0).cast("long").alias("votes"), F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    patterns, counts = np.array([r["votes"] for r in counted]), np.array([r["n"] for r in counted], float)
    good = dict(zip(patterns.tolist(), posterior(patterns, counts)[0].tolist(), strict=True))

    def features():
        table = PieceTable(_piece)

        def work(batch: pa.RecordBatch) -> dict:
            rows = list(_describe(table, batch.column(0).to_pylist()))
            return {"index": pa.array([r[1] for r in rows], pa.list_(pa.int64())), "value": pa.array([r[2] for r in rows], pa.list_(pa.float64())),
                    "label": pa.array([good[_votes(r[0])] for r in rows], pa.float64())}

        return work

    chosen = filled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = map_batches(filled.join(F.broadcast(chosen), "doc_id", "left_semi").select("text"), features,
                         "index array<bigint>, value array<double>, label double")
    weights = _fit([(r["index"], r["value"], r["label"]) for r in sample.collect()])
    shared = spark.sparkContext.broadcast(weights)

    def score():
        table, weights = PieceTable(_piece), shared.value

        def work(batch: pa.RecordBatch) -> dict:
            own = batch.column(1).to_pylist()
            votes, scores = [], []
            for text, (shares, index, value) in zip(own, _describe(table, own), strict=True):
                total = float(weights[index] @ value + weights[-1])
                votes.append(_votes(shares))
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))) if text and text.strip(" ") else 0.0)
            return {"doc_id": batch.column(0), "votes": pa.array(votes, pa.int64()), "score": pa.array(scores, pa.float64()),
                    "keep": pa.array([s >= THRESHOLD for s in scores])}

        return work

    return map_batches(texts, score, "doc_id long, votes long, score double, keep boolean")
