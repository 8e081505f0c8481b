"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents become token ids followed by one separator. The number of pieces of
each length is a histogram of at most ``capacity`` entries, whatever the corpus.
Over it a configuration linear program chooses how often each combination of
lengths fills a sequence: multiplicative weights price the lengths, and a
knapsack dynamic program finds the best combinations for the prices. The fractional solution is rounded, and the few pieces
that remain are packed best-fit. Each piece then finds its place from its
number among the pieces of its length.
"""

from __future__ import annotations

import json
import math
import re
import sys

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.components import stored
from playmart.llm.words import PieceTable, map_batches, slices, text_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 2048
SEPARATOR = 0
# The linear program: times it is solved, steps of multiplicative weights each time, how strongly a step changes prices, and the
# fraction of a sequence that is rounded up.
ROUNDS, STEPS, STEP, ROUNDED_UP = 2, 32, 1.0, 0.3
# Pieces of one length are numbered in so many groups, so that a frequent length needs no single task.
GROUPS = 256


class _Spaced(ValueError):
    """A text whose spaces do not separate tokens."""


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextTokenizer:
    """Token ids of texts by a byte-level BPE vocabulary file (JSON), each distinct word tokenised once.

    Where a text holds the string of one of the file's added tokens, that token's id stands for it. A single space between
    two other characters always begins a new token, so the pieces between such spaces are
    tokenised apart; texts with added tokens or with other white space next to a space are tokenised whole.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, vocabulary: tuple[dict[str, int], dict[str, int]]):
        vocabulary, self.added = vocabulary
        self.cut = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        of = _byte_characters()
        ranks = {bytes(of[c] for c in token): i for token, i in vocabulary.items() if all(c in of for c in token)}
        self.encode = tiktoken.Encoding("text", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.table = PieceTable(self._piece, "I")

    @staticmethod
    def vocabulary(path: str) -> tuple[dict[str, int], dict[str, int]]:
        """The ids of the file's ordinary tokens, and those of its added tokens."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
        if any(t.get(rule) for t in content.get("added_tokens", ()) for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the characters around them are not supported")
        return {t: i for t, i in content["model"]["vocab"].items() if t not in added}, added

    def _piece(self, piece: str) -> list[int]:
        if piece.startswith(" "):  # the start of a text, which no space precedes; no other piece holds a space
            if piece[1:] and piece[-1].isspace():
                raise _Spaced
            return self.encode(piece[1:])
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Spaced
        return self.encode(" " + piece)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids per text."""
        if not any(map(self.cut.search, texts)):
            pieces = [[" " + first, *others] for first, *others in (text.split(" ") for text in texts)]
            try:
                return self.table.spread(pieces)
            except _Spaced:
                pass
        if len(texts) > 1:
            parts = [self([text]) for text in texts]
            return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        parts = self.cut.split(texts[0])  # every second one is an added token
        ids = np.array([i for n, part in enumerate(parts) for i in ([self.added[part]] if n % 2 else self.encode(part))], np.uint32)
        return ids, np.array([len(ids)])


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each document ended by token 0.

    Only longer documents are cut, into pieces of ``capacity`` tokens, of which the
    first may be shorter. Columns: doc_id, piece (from 0), start (tokens of the document before it), length and
    ids (little-endian unsigned 32-bit numbers, as bytes). Null texts read as empty: one piece of one token.
    The vocabulary file is read where this is called and travels with the job.
    """
    spark = docs.sparkSession
    text_batches(spark)
    shared = spark.sparkContext.broadcast(TextTokenizer.vocabulary(vocabulary_path))

    def start():
        tokenizer = TextTokenizer(shared.value)

        def work(batch: pa.RecordBatch) -> dict:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            rows: list[tuple] = []
            for lo, hi in slices(texts):
                tokens, counts = tokenizer(texts[lo:hi])
                ends = np.cumsum(counts)
                for doc, end, count in zip(ids[lo:hi], ends.tolist(), counts.tolist(), strict=True):
                    own = np.append(tokens[end - count:end], np.uint32(SEPARATOR)).astype("<u4")
                    first = len(own) % capacity or capacity
                    for n, at in enumerate([0, *range(first, len(own), capacity)]):
                        part = own[at:at + capacity if n else first]
                        rows.append((doc, n, at, len(part), part.tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            return {name: pa.array(column, kind) for name, column, kind in
                    zip(("doc_id", "piece", "start", "length", "ids"), zip(*rows, strict=True), kinds, strict=True)}

        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), start,
                       "doc_id long, piece int, start long, length long, ids binary")


# A combination: the lengths it holds, by number, how often each, and how many sequences it fills.
Filling = tuple[np.ndarray, np.ndarray, int]


def _best_combinations(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the most valuable combination that holds it: how often each length occurs, and the room left.

    One knapsack table by room, filled by dynamic programming, gives them all.
    """
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        total = prices[:fits] + value[room - lengths[:fits]]
        best = int(total.argmax())
        value[room], last[room] = total[best], best
    out, room, growing = np.eye(len(lengths), dtype=np.int16), capacity - lengths, np.arange(len(lengths))
    while len(growing):
        added = last[room[growing]]
        growing, added = growing[added >= 0], added[added >= 0]
        out[growing, added] += 1
        room[growing] -= lengths[added]
    return out, room


def _fill(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[Filling]:
    """Best-fit over a histogram: the longest piece left, then again and again the longest that still fits."""
    left, out = left.copy(), []
    while left.any():
        combination, room, top = np.zeros(len(lengths), np.int64), capacity, len(lengths)
        while True:
            fits = np.flatnonzero(left[:min(top, np.searchsorted(lengths, room, "right"))])
            if not len(fits):
                break
            top = int(fits[-1])
            combination[top] = min(room // int(lengths[top]), int(left[top]))
            room -= int(combination[top] * lengths[top])
        used = np.flatnonzero(combination)
        times = int((left[used] // combination[used]).min())
        left[used] -= combination[used] * times
        out.append((used, combination[used], times))
    return out


def _configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Filling]:
    """The rounded solution of the configuration linear program: combinations that leave the least room, and how often to use each.

    Every step prices the lengths, dearer the less they have been covered, and takes each length's best combination. Where
    combinations ask for more pieces of a length than there are, they share them out.
    """
    covered, chosen = np.zeros(len(lengths)), {}
    for _ in range(STEPS):
        prices = lengths / capacity * np.exp(-STEP * (covered - covered.mean()))
        uses, room = _best_combinations(lengths, prices, capacity)
        asked = np.where(room <= room.min(), counts / uses.diagonal(), 0.0)
        times = asked / np.maximum(np.where(uses > 0, asked @ uses / counts, 0).max(axis=1), 1)
        covered += times @ uses / counts
        for i in np.flatnonzero(times):
            used = np.flatnonzero(uses[i]).astype(np.int16)
            key = used.tobytes(), uses[i, used].tobytes()
            chosen[key] = chosen.get(key, 0.0) + times[i]
    left, fractions = counts.copy(), []
    for key, times in chosen.items():
        used, often = (np.frombuffer(part, np.int16) for part in key)
        fractions.append((times / max(covered[used].max(), 1), used, often))
    out = []
    for times, used, often in sorted(fractions, key=lambda f: -f[0]):
        whole = min(math.ceil(times - ROUNDED_UP), int((left[used] // often).min()))
        if whole > 0:
            left[used] -= often.astype(np.int64) * whole
            out.append((used, often.astype(np.int64), whole))
    return out


def fill_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int = CAPACITY) -> list[Filling]:
    """Combinations of lengths, each with the number of sequences it fills; every piece has a place.

    ``lengths`` ascend and are at most ``capacity``. The linear program is solved and rounded ``ROUNDS`` times, each time for the
    pieces still left, whose last ones are packed best-fit.
    """
    left, plan = counts.astype(np.int64), []
    for _ in range(ROUNDS):
        there = np.flatnonzero(left)
        if len(there) < 2:
            break
        for used, often, times in _configurations(lengths[there], left[there], capacity):
            plan.append((there[used], often, times))
            left[there[used]] -= often * times
    return plan + _fill(lengths, left, capacity)


def _places(lengths: np.ndarray, plan: list[Filling]) -> dict[int, np.ndarray]:
    """Per length, rows of (first number, first sequence, pieces per sequence, offset), in order of number."""
    rows: dict[int, list] = {int(n): [] for n in lengths}
    taken, sequence = np.zeros(len(lengths), np.int64), 0
    for used, often, times in plan:
        offset = 0
        for i, n in zip(used[::-1], often[::-1], strict=True):
            rows[int(lengths[i])].append((taken[i], sequence, n, offset))
            taken[i] += n * times
            offset += int(n * lengths[i])
        sequence += times
    return {n: np.array(r, np.int64) for n, r in rows.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces: which sequence holds each, and where.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``), and is read three times, so it
    should be a stored table. Sequences have no gaps. Only the counts per
    length and group reach the driver: at most ``capacity`` x ``GROUPS`` numbers.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int"))
    table = grouped.groupBy("length", "_group").count().toPandas()
    before = np.zeros((capacity + 1, GROUPS), np.int64)
    before[table["length"], table["_group"]] = table["count"]
    totals = before.sum(axis=1)
    before = np.cumsum(before, axis=1) - before
    lengths = np.flatnonzero(totals)
    places = _places(lengths, fill_plan(lengths, totals[lengths], capacity)) if len(lengths) else {}
    shared = spark.sparkContext.broadcast((before, places))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_nth", F.row_number().over(order) - 1).select(*columns, "_group", "_nth")

    def start():
        before, places = shared.value

        def work(batch: pa.RecordBatch) -> dict:
            length = batch.column("length").to_numpy()
            number = before[length, batch.column("_group").to_numpy()] + batch.column("_nth").to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for n in np.unique(length):
                rows, table = np.flatnonzero(length == n), places[int(n)]
                found = table[np.searchsorted(table[:, 0], number[rows], "right") - 1]
                nth = number[rows] - found[:, 0]
                sequence[rows] = found[:, 1] + nth // found[:, 2]
                offset[rows] = found[:, 3] + nth % found[:, 2] * n
            return {c: batch.column(c) for c in columns} | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)}

        return work

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return map_batches(numbered, start, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """All documents tokenised and packed: the columns of ``token_pieces`` with sequence_id and offset."""
    return pack(stored(token_pieces(docs, vocabulary_path, capacity), "token-pieces"), capacity)
