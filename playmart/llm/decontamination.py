"""Finding benchmark passages in documents by spaced-seed hashing.

A spaced seed is a mask over consecutive words: it hashes the words at its marked
positions and ignores the others, so a passage is still hit where single words
were replaced. Hashes of the benchmark are looked up by those of every document
position; around each hit the two texts are compared word by word along the hit's
diagonal, and the best run of equal words with few substitutions is kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import PieceTable, filter_batches, hashed_words, map_batches, shuffle_bits, text_batches, word_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 1: the word counts, 0: it may differ. Each has six counted words; the last one serves items of six words.
MASKS = ("110100110001", "1101100011", "11101011", "111111")
# A run counts from so many equal words on, or from the whole item if that is shorter, down to six words.
MIN_EQUAL, LEAST_EQUAL = 12, 6
# What a replaced word takes from a run of equal ones.
SUBSTITUTION = 2
# Benchmark words that one pass over the documents looks for: about 100 MB in a task.
BLOCK_WORDS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def seed_hashes(values: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at each position where it fits."""
    size = max(len(values) - len(mask) + 1, 0)
    total = np.full(size, np.uint64(int(mask, 2)))
    for i, kept in enumerate(mask):
        if kept == "1":
            total = (total + values[i:i + size]) * _ODD
            total ^= total >> np.uint64(29)
    return shuffle_bits(total)


class BenchmarkIndex:
    """Word hashes of benchmark items and, per mask, their sorted seed hashes with positions."""

    def __init__(self, items: list[tuple[int, str]]):
        table = hashed_words()
        self.ids = [i for i, _ in items]
        self.words, self.sizes = table.spread([(t or "").split(" ") for _, t in items]) if items else (np.zeros(0, np.uint64), np.zeros(0, int))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(items)), self.sizes)
        self.seeds = []
        for mask in MASKS:
            hashes = seed_hashes(self.words, mask)
            where = np.flatnonzero(self.owner[:len(hashes)] == self.owner[len(mask) - 1:][:len(hashes)])
            where = where[np.argsort(hashes[where], kind="stable")]
            bits = max(16, int(len(where)).bit_length() + 5)
            present = np.zeros(2 ** bits, bool)
            present[hashes[where] >> np.uint64(64 - bits)] = True
            self.seeds.append((mask, hashes[where], where, present, np.uint64(64 - bits)))

    def positions(self, values: np.ndarray) -> np.ndarray:
        """Positions whose seed hash may be one of the benchmark's."""
        return np.unique(np.concatenate([np.flatnonzero(present[seed_hashes(values, mask) >> shift])
                                         for mask, _, _, present, shift in self.seeds]))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct diagonals (item number, document start of the item's first word) with a seed hit."""
        found = []
        for mask, hashes, where, present, shift in self.seeds:
            seeds = seed_hashes(words, mask)
            at = np.flatnonzero(present[seeds >> shift])
            if len(at):
                lo, hi = np.searchsorted(hashes, seeds[at], "left"), np.searchsorted(hashes, seeds[at], "right")
                times = hi - lo
                spot = where[np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())]
                item = self.owner[spot]
                found.append(np.column_stack([item, np.repeat(at, times) - (spot - self.starts[item])]))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), int)

    def overlap(self, words: np.ndarray, item: int, start: int) -> tuple[int, int, int] | None:
        """Document start, length and equal words of the best run along a diagonal, if it is long enough."""
        lo, hi = max(start, 0), min(start + int(self.sizes[item]), len(words))
        own = self.words[self.starts[item] + lo - start:self.starts[item] + hi - start]
        equal = words[lo:hi] == own
        height = np.concatenate([[0], np.cumsum(np.where(equal, 1, -SUBSTITUTION))])
        lowest = np.minimum.accumulate(height)
        end = int(np.argmax(height - lowest))
        begin = int(np.argmin(height[:end + 1]))
        same = int(equal[begin:end].sum())
        needed = min(MIN_EQUAL, max(LEAST_EQUAL, int(self.sizes[item]) - 1))
        return (lo + begin, end - begin, same) if same >= needed else None


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size, each one small enough for the driver and every task."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null")
    total = items.select(F.sum(F.length("text"))).first()[0] or 0
    count = int(total // (5 * BLOCK_WORDS)) + 1
    for i in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == i)
        yield sorted((r["item_id"], r["text"]) for r in part.collect())


def _passages(index: BenchmarkIndex, table: PieceTable, texts: list[str | None]) -> Iterator[tuple]:
    """For each text that shares a passage with an item: its row, the item's number, and the longest such run."""
    for lo, _, values, counts in word_slices(table, texts):
        ends = np.cumsum(counts)
        # All texts of a slice are hashed as one; only those near a hit are looked at one by one.
        for row in np.unique(np.searchsorted(ends, index.positions(values), "right")).tolist():
            words, best = values[ends[row] - counts[row]:ends[row]], {}
            for item, start in index.hits(words).tolist():
                run = index.overlap(words, item, start)
                if run and run[2] > best.get(item, (0, 0, 0))[2]:
                    best[item] = run
            for item, run in sorted(best.items()):
                yield lo + row, item, run


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Columns: doc_id, item_id, first_word (the passage's place in the document, words from 0),
    n_words (its length) and n_equal (words that are the same). An item found several times in a document
    gives its longest passage. Null and empty texts hold none. Benchmark items of fewer
    than six words are too short to tell from chance and are never found. A benchmark
    beyond ``BLOCK_WORDS`` words takes one pass over the documents per block.
    """
    spark = docs.sparkSession
    text_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    names = ("doc_id", "item_id", "first_word", "n_words", "n_equal")

    def search(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def start():
            index, table = BenchmarkIndex(shared.value), hashed_words()

            def work(batch: pa.RecordBatch) -> dict:
                ids = batch.column(0).to_pylist()
                rows = [(ids[row], index.ids[item], *run) for row, item, run in _passages(index, table, batch.column(1).to_pylist())]
                return {n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)}

            return work

        return map_batches(texts, start, ", ".join(f"{n} long" for n in names))

    return reduce(DataFrame.union, [search(items) for items in _blocks(benchmark)])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    text_batches(docs.sparkSession)

    def clean(rest: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def start():
            index, table = BenchmarkIndex(shared.value), hashed_words()

            def passes(texts: list[str | None]) -> np.ndarray:
                out = np.ones(len(texts), bool)
                out[[row for row, _, _ in _passages(index, table, texts)]] = False
                return out

            return passes

        return filter_batches(rest, start)

    return reduce(clean, _blocks(benchmark), docs)
