"""How many members each pair of sets shares, for sets of any size over bounded many names.

Pairs are never listed member by member, which a member of very many sets would make too many. Sets are dealt into blocks, and a task
counts all pairs between two blocks in one matrix while it reads their members. Whoever wants each set's closest others only gets them
picked from the matrix, so that the other pairs, which may be nearly all that there are, never become rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import checkpoint_root

# Functions of this module run inside Python workers; their code travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sets in a block, on average. A matrix of counts between two blocks takes about 64 MB.
BLOCK_SETS = 4000
# Members that a task reads for one matrix. Beyond that, several tasks count and others add up their counts.
SLICE_MEMBERS = 1_000_000
# Pairs of a member and a set that a task turns into lists.
TASK_PAIRS = 200_000
# Rows of a matrix whose counts are added up, or turned into pairs, at a time.
STRIP = 250
_ROWS = "block_a int, block_b int, part int, opens boolean, ids_a array<int>, ids_b array<int>, counts array<int>"
_PAIRS = "block_a int, a int, block_b int, b int, shared long"


def shared_members(pairs: DataFrame, closest: int | None = None, block_sets: int = BLOCK_SETS, slice_members: int = SLICE_MEMBERS) -> DataFrame:
    """Every two different sets that share a member: ``set``, ``other``, ``shared`` and their sizes ``size`` and ``other_size``, in both directions.

    ``pairs`` has the distinct pairs ``member`` (a number) and ``set`` (its name), neither NULL. With ``closest``, pairs may be missing that are not
    among the ``closest`` of their ``set`` by members of both out of those of either, ties by the name of ``other``.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint()
    n_pairs, n_sets, n_members = pairs.agg(F.count(F.lit(1)), F.approx_count_distinct("set"), F.approx_count_distinct("member")).first()
    blocks = n_sets // block_sets + 1
    slices = min(n_members, n_pairs // blocks) // slice_members + 1
    # Ids follow the names, so the smaller of two ids in a block has the smaller name.
    sets = (pairs.groupBy("set").agg(F.count(F.lit(1)).alias("size"))
            .withColumn("block", F.pmod(F.xxhash64("set"), F.lit(blocks)).cast("int"))
            .withColumn("id", F.row_number().over(Window.partitionBy("block").orderBy("set")) - 1).checkpoint())
    # Dealt by member once, for the lists and for their meetings.
    held = (pairs.join(sets, "set").select("member", "block", "id").repartition(n_pairs // TASK_PAIRS + 1, "member")
            .groupBy("member", "block").agg(F.collect_list("id").alias("ids")))
    sizes = (sets.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("id", F.col("size").cast("int").alias("size")))).alias("sets"))
             .select("block", F.col("sets.size").alias("ids")))
    opening = _two_blocks(sizes).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    meetings = _two_blocks(held, "member").withColumn("part", F.pmod(F.xxhash64("member"), F.lit(slices)).cast("int"))
    rows = _dealt(opening, meetings.withColumn("counts", F.lit(None).cast("array<int>")), blocks, slices, F.col("part"))
    if slices > 1:
        strips = (_two_blocks(sizes).withColumn("part", F.explode(F.sequence(F.lit(0), F.size("ids_a") - 1, F.lit(STRIP))))
                  .withColumn("ids_a", F.slice("ids_a", F.col("part") + 1, STRIP)))
        most = 2 * block_sets // STRIP + 1
        rows = _dealt(strips, rows.mapInPandas(_slice_counts, _ROWS), blocks, most, F.floor(F.col("part") / STRIP))
    found = rows.mapInPandas(lambda batches: _pairs(batches, closest), _PAIRS)
    one, two = (sets.select(F.col("block").alias(f"block_{x}"), F.col("id").alias(x), F.col("set").alias(name), F.col("size").alias(size))
                for x, name, size in (("a", "set", "size"), ("b", "other", "other_size")))
    return found.join(one, ["block_a", "a"]).join(two, ["block_b", "b"]).select("set", "other", "size", "other_size", "shared")


def _two_blocks(lists: DataFrame, *on: str) -> DataFrame:
    """Each two blocks' lists side by side, a block's with itself included."""
    first, second = (lists.select(*on, F.col("block").alias(f"block_{x}"), F.col("ids").alias(f"ids_{x}")) for x in "ab")
    both = first.join(second, [*on]) if on else first.crossJoin(F.broadcast(second))
    return both.where(F.col("block_a") <= F.col("block_b"))


def _dealt(opening: DataFrame, rows: DataFrame, blocks: int, parts: int, part: Column) -> DataFrame:
    """A task for each part of each two blocks; the sizes of their sets come first, in place of ids."""
    columns = ["block_a", "block_b", "part", "opens", "ids_a", "ids_b", "counts"]
    both = (opening.withColumns({"opens": F.lit(True), "counts": F.lit(None).cast("array<int>")}).select(columns)
            .unionByName(rows.withColumn("opens", F.lit(False)).select(columns)))
    b = F.col("block_b").cast("long")
    task = (F.shiftright(b * (b + 1), 1) + F.col("block_a")) * parts + part
    return (both.repartitionById(blocks * (blocks + 1) // 2 * parts, task.cast("int"))
            .sortWithinPartitions("block_a", "block_b", "part", F.desc("opens")))


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Two blocks, the part, the sizes of their sets, and how many members each two of them share."""
    found = None
    for batch in batches:
        for a, b, part, opens, ids_a, ids_b, counts in zip(*(batch[name] for name in batch)):
            if opens:
                if found:
                    yield found
                found = a, b, part, ids_a.astype(np.int64), ids_b.astype(np.int64), np.zeros((len(ids_a), len(ids_b)), dtype=np.int32)
            else:
                found[-1][ids_a[:, None], ids_b] += 1 if counts is None else counts
    if found:
        yield found


def _slice_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The counts over one slice of the members, a row for each set of the first block, dealt into strips."""
    for a, b, _, _, _, counts in _matrices(batches):
        for first in range(0, len(counts), STRIP):
            ids = [np.flatnonzero(row) for row in counts[first:first + STRIP]]
            yield pd.DataFrame({"block_a": a, "block_b": b, "part": first, "opens": False, "ids_a": [[i] for i in range(len(ids))], "ids_b": ids,
                                "counts": [counts[first + i, others] for i, others in enumerate(ids)]})


def _pairs(batches: Iterator[pd.DataFrame], closest: int | None) -> Iterator[pd.DataFrame]:
    """The pairs of each matrix in both directions; its part is the first set that it has rows for."""
    for a, b, part, sizes_a, sizes_b, counts in _matrices(batches):
        ways = [(a, part, sizes_a, b, 0, sizes_b, counts)]
        if a == b:
            np.fill_diagonal(counts[:, part:], 0)
        else:
            ways.append((b, 0, sizes_b, a, part, sizes_a, counts.T))
        for block, start, sizes, other_block, other_start, other_sizes, shared in ways:
            for first in range(0, len(shared), STRIP):
                strip = np.ascontiguousarray(shared[first:first + STRIP])
                ids, others = np.nonzero(strip if closest is None else _closest(strip, sizes[first:first + STRIP], other_sizes, closest))
                yield pd.DataFrame({"block_a": block, "a": ids + first + start, "block_b": other_block, "b": others + other_start, "shared": strip[ids, others]})


def _closest(shared: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` others closest to each row's set, the first ones of equals."""
    if shared.shape[1] <= k:
        return shared > 0
    closeness = shared / (sizes[:, None] + other_sizes - shared)
    least = np.partition(closeness, -k, axis=1)[:, [-k]]
    closer, equal = closeness > least, closeness == least
    return (shared > 0) & (closer | equal & (np.cumsum(equal, axis=1) <= k - closer.sum(axis=1, keepdims=True)))
