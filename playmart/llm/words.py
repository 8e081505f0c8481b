"""Whole texts as arrays of 64-bit word hashes, for code that runs inside Arrow tasks.

A word is a run of ASCII letters, digits and any non-ASCII characters, with
A-Z lower-cased. Texts are cut at spaces first and every distinct piece is
analysed once per cache, so that frequent words cost one dictionary lookup.
"""

from __future__ import annotations

import re
import string
import sys
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_CACHED_PIECES = 400_000
_SLICE_CHARS = 4_000_000
# Rows per Arrow batch: texts may be long, and a batch must fit a worker's memory.
BATCH_ROWS = 256


def text_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of texts small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and nothing else, lower-cased."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(lower_ascii(text or ""))


def word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


class PieceTable(dict):
    """Maps a piece of text to a code; ``values`` of all pieces lie in one flat array."""

    def __init__(self, analyse: Callable[[str], Iterable[int]], typecode: str = "Q"):
        super().__init__()
        self.analyse, self.typecode = analyse, typecode
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.flat, self.ends = array(self.typecode), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.flat.extend(self.analyse(piece))
        code = self[piece] = len(self.ends) - 1
        self.ends.append(len(self.flat))
        return code

    def spread(self, pieces: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The values of each list's pieces in a row, and the number of values per list."""
        if len(self) > _CACHED_PIECES:
            self._reset()
        codes = np.fromiter(map(self.__getitem__, chain.from_iterable(pieces)), np.int64)
        ends = np.frombuffer(self.ends, np.int64)
        flat = np.frombuffer(self.flat, np.dtype(self.typecode)) if len(self.flat) else np.zeros(0, self.typecode)
        starts, sizes = ends[codes], ends[codes + 1] - ends[codes]
        before = np.cumsum(sizes) - sizes
        values = flat[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]
        per_piece = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.diff(per_piece[np.concatenate([[0], np.cumsum([len(many) for many in pieces])]).astype(np.int64)])
        return values, counts


def hashed_words() -> PieceTable:
    return PieceTable(lambda piece: [word_hash(w) for w in words_of(piece)])


def slices(texts: Sequence[str | None]) -> Iterable[tuple[int, int]]:
    """Cut a batch into runs of rows of bounded total length, one row at least."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars > _SLICE_CHARS and i > start:
            yield start, i
            start, chars = i, len(text or "")
    if start < len(texts):
        yield start, len(texts)


def word_slices(table: PieceTable, texts: Sequence[str | None]) -> Iterable[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of a batch: its first and last row, all word hashes, and words per row."""
    for lo, hi in slices(texts):
        values, counts = table.spread([(t or "").split(" ") for t in texts[lo:hi]])
        yield lo, hi, values, counts


def shuffle_bits(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer, so that sums of products become uniform hashes."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Apply a function to each Arrow batch; it returns the new columns by name.

    ``start`` runs once per task and returns the function, so that tables and caches live for one task.
    """
    names = [part.split()[0] for part in re.split(r",\s*(?![^<]*>)", schema)]

    def run(batches):
        work = start()
        for batch in batches:
            if batch.num_rows:
                columns = work(batch)
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return df.mapInArrow(run, schema)


def filter_batches(df: DataFrame, start: Callable[[], Callable[[list], Sequence[bool]]], column: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes; whole rows go through Arrow, so nothing is shuffled or joined."""
    position = df.columns.index(column)

    def run(batches):
        passes = start()
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column(position).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
