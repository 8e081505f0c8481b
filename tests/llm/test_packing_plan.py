"""The packing plan against exact optima of small cases, and against best-fit on large ones."""

import random
from functools import lru_cache

import numpy as np

from playmart.llm.packing import _fill, fill_plan


def _optimum(pieces, capacity):
    """Fewest sequences, by trying every filling of the sequence that holds the first piece."""

    @lru_cache(None)
    def best(left):
        if not left:
            return 0

        def fillings(rest, room, start):
            yield rest
            for i in range(start, len(rest)):
                if rest[i] <= room and (i == start or rest[i] != rest[i - 1]):
                    yield from fillings(rest[:i] + rest[i + 1:], room - rest[i], i)

        return 1 + min(best(rest) for rest in set(fillings(left[1:], capacity - left[0], 0)))

    return best(tuple(sorted(pieces, reverse=True)))


def _size(lengths, counts, capacity):
    plan = fill_plan(lengths, counts, capacity)
    placed = np.zeros(len(lengths), np.int64)
    for used, often, times in plan:
        assert times > 0 and often @ lengths[used] <= capacity
        placed[used] += often * times
    assert (placed == counts).all()
    return sum(times for *_, times in plan)


def test_small_cases_come_close_to_the_optimum():
    rng, over = random.Random(4), 0
    for _ in range(150):
        capacity = rng.randrange(5, 30)
        pieces = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 10))]
        lengths, counts = np.unique(pieces, return_counts=True)
        more = _size(lengths, counts, capacity) - _optimum(pieces, capacity)
        assert 0 <= more <= 1, pieces
        over += more
    assert over <= 8


def test_large_cases_need_no_more_than_best_fit():
    rng = np.random.default_rng(1)
    for size in (3_000, 60_000):
        lengths, counts = np.unique(np.minimum(rng.lognormal(5.5, 1, size).astype(int) + 1, 512), return_counts=True)
        best_fit = sum(times for *_, times in _fill(lengths, counts, 512))
        assert -(-int(lengths @ counts) // 512) <= _size(lengths, counts, 512) <= best_fit
