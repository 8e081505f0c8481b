"""Conversations mended into the form that training needs: an optional system turn, then user and assistant in alternation.

Blank turns and repeated ones must go; turns that break off are better dropped than kept. A turn can be kept, deleted,
given the other role, or a turn with no text put in. The cheapest edits follow from a dynamic program that runs backwards over the
conversation: for each of the four states a well-formed transcript can be in, what the rest will cost. These costs are stored
only at every so many turns (the square root of their number); walking forward, one block after another is
computed again, and each turn gets the first edit, in order of the letters, that keeps the cost least.

The program needs one byte per turn. So each turn is sent twice, first without its text: a task reads a conversation's
bytes, then lets its texts pass by in order. Not even the longest conversation is held in memory.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# A turn's byte: its role's initial (system, user, assistant or any other), then its fault.
INITIALS = "sua"
FAULTS = ("none", "blank", "duplicate", "truncated")
FOLLOWS = {"su", "ua", "au"}

# States of a transcript: nothing yet, after the system's turn, the user's, the assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The state that each initial leads to; the only role besides the system's that may come next.
NEXT = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WANTED = {EMPTY: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

Costs = tuple[int, ...]
# What is left to pay in each state when no turn remains: an open exchange needs turns put in.
AT_END: Costs = (0, 2 * INSERT_COST, INSERT_COST, 0)
STATES = range(4)


@lru_cache(maxsize=100_000)
def _turn(after: Costs, code: int) -> tuple[Costs, tuple[str, ...]]:
    """From the costs after a turn, those before it and the edit to choose, for each state.

    Costs are relative to the least one, so few different ones ever occur.
    """
    initial, fault = (*INITIALS, "")[code // 4], FAULTS[code % 4]
    stays = TRUNCATED_COST if fault == "truncated" else 0
    options: list[dict[str, int]] = []
    for state in STATES:
        options.append({DELETE: DELETE_COST + after[state]})
        if fault in ("none", "truncated"):
            options[state][REROLE] = REROLE_COST + stays + after[WANTED[state][1]]
            if initial in NEXT[state]:
                options[state][KEEP] = stays + after[NEXT[state][initial]]
    costs = [min(o.values()) for o in options]
    for _ in STATES:  # turns put in one after another
        costs = [min(costs[s], INSERT_COST + costs[WANTED[s][1]]) for s in STATES]
    for state in STATES:
        options[state][INSERT] = INSERT_COST + costs[WANTED[state][1]]
    edits = tuple(min(e for e, cost in options[s].items() if cost == costs[s]) for s in STATES)
    return tuple(c - min(costs) for c in costs), edits


def cheapest_edits(codes: bytes | bytearray) -> Iterator[tuple[str, str | None]]:
    """The edits of a conversation, in order, each with the new role of a turn put in or given another role.

    Of all cheapest ones these are the first in ASCII order. Besides ``codes``, about twice the square root
    of its length is held in memory.
    """
    block = isqrt(len(codes)) + 1
    ends, costs = {}, AT_END
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % block == 0:
            ends[i + 1] = costs
        costs = _turn(costs, codes[i])[0]
    state = EMPTY
    for start in range(0, len(codes), block):
        part, costs, edits = codes[start:start + block], ends.get(start + block, AT_END), []
        for code in reversed(part):
            costs, edit = _turn(costs, code)
            edits.append(edit)
        for code, edit in zip(part, reversed(edits), strict=True):
            while edit[state] == INSERT:
                role, state = WANTED[state]
                yield INSERT, role
            if edit[state] == REROLE:
                role, state = WANTED[state]
                yield REROLE, role
            elif edit[state] == KEEP:
                state = NEXT[state][INITIALS[code // 4]]
                yield KEEP, None
            else:
                yield DELETE, None
    while AT_END[state]:
        role, state = WANTED[state]
        yield INSERT, role


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition: all its turns in order, as bytes, then all of them again with their texts.

    Turns of one number are ordered by role and text (by a digest of both where the texts' first 32 characters are equal).
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    rows = rows.withColumns({"head": F.left("text", F.lit(32)), "digest": F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256))})
    order = ["turn", "role", "head", "digest"]
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1)).alias("last")
    first = F.left("role", F.lit(1))
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", 1).when(earlier, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    codes = rows.select("conv_id", *order, last).select("conv_id", *order, (initial * 4 + fault).alias("code"), F.lit(None).cast("string").alias("text"))
    texts = rows.select("conv_id", *order, F.lit(None).cast("int").alias("code"), "text")
    return (codes.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", F.col("code").isNull(), *order)
            .select("conv_id", "turn", "code", "role", "text"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, bytearray, Iterator[tuple]]]:
    """Per conversation: its id, missing turn numbers, bytes, and (edit, role, text) of each edit, to be read before the next conversation."""
    grouped = groupby(_rows(batches), key=lambda row: (row[0], row[2] is None))
    for (conv_id, _), bare in grouped:
        codes, first, last, distinct = bytearray(), None, None, 0
        for _, turn, code, _, _ in bare:
            codes.append(code)
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        texts = next(grouped)[1]

        def edits(codes=codes, texts=texts):
            for edit, role in cheapest_edits(codes):
                said, text = ("", "") if edit == INSERT else next(texts)[3:]
                yield edit, role or said, text

        yield conv_id, last - first + 1 - distinct if distinct else 0, codes, edits()


def _collected(rows: Iterable[tuple], schema: pa.Schema, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``most`` characters; the last column is text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: conv_id, place (from 0), edit (K, R, D or I), role and text afterwards.

    ``turns`` needs conv_id, turn, role and text; other columns play no part. Leave out the rows with edit D to get the mended
    conversations. Turns without a number come first, null roles and texts read as one space, and rows without a conv_id form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches):
        yield from _collected(((conv_id, place, *edit) for conv_id, _, _, edits in _repairs(batches) for place, edit in enumerate(edits)), schema)

    return _in_order(turns).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, what mending it costs, and a digest of the result.

    Columns: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost, repaired_sha256 (of ``role:text`` per remaining turn, joined by line breaks) and audit
    (the edits' letters). Takes the same rows as ``repaired_turns``.
    """
    counts = ("gaps", *FAULTS[1:], "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts), ("repaired_sha256", pa.string()), ("audit", pa.string())])

    def reports(batches):
        for conv_id, gaps, codes, edits in _repairs(batches):
            faults = [sum(codes.count(4 * initial + fault) for initial in range(4)) for fault in (1, 2, 3)]
            initials = [(*INITIALS, "?")[code // 4] for code in codes]
            illegal = sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:], strict=False))
            digest, audit, between = hashlib.sha256(), [], ""
            for edit, role, text in edits:
                audit.append(edit)
                if edit != DELETE:
                    digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                    between = "\n"
            stay = iter(e for e in audit if e != INSERT)
            unfinished = sum(code % 4 == 3 and edit != DELETE for code, edit in zip(codes, stay, strict=True))
            cost = (REROLE_COST * audit.count(REROLE) + DELETE_COST * audit.count(DELETE) + INSERT_COST * audit.count(INSERT)
                    + TRUNCATED_COST * unfinished)
            yield conv_id, gaps, *faults, illegal, cost, digest.hexdigest(), "".join(audit)

    return _in_order(turns).mapInArrow(lambda batches: _collected(reports(batches), schema),
                                       f"conv_id long, {', '.join(f'{name} long' for name in counts)}, repaired_sha256 string, audit string")
