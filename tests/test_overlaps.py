"""Shared members of sets, counted in blocks and slices, against counting them one by one."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from playmart.operators.overlaps import shared_members


def test_many_small_blocks_equal_plain_counting(spark):
    """One member is in every set, and some sets have no other member."""
    pick = random.Random(3)
    pairs = {(0, f"s{i}") for i in range(60)} | {(pick.randrange(-40, 40), f"s{pick.randrange(50)}") for _ in range(600)}
    of_member = defaultdict(set)
    for member, name in pairs:
        of_member[member].add(name)
    want = Counter(pair for names in of_member.values() for pair in permutations(names, 2))
    size = Counter(name for _, name in pairs)
    frame = spark.createDataFrame(sorted(pairs), "member long, set string")
    got = shared_members(frame, block_sets=20, slice_members=30).collect()
    assert {(r["set"], r["other"]): r["shared"] for r in got} == want and len(got) == len(want)
    assert all((r["size"], r["other_size"]) == (size[r["set"]], size[r["other"]]) for r in got)
    assert shared_members(frame.limit(0)).collect() == []


@pytest.mark.parametrize("slice_members", [30, 1000])
def test_a_member_of_every_set_does_not_turn_all_pairs_into_rows(spark, slice_members):
    """Each set keeps its three closest others, with many equals among them; of 89,700 pairs only few leave the matrices."""
    pick = random.Random(5)
    members = {f"s{i}": {0} | {pick.randrange(1, 200) for _ in range(i % 4)} for i in range(300)}
    frame = spark.createDataFrame([(member, name) for name, held in members.items() for member in held], "member long, set string")
    got = shared_members(frame, closest=3, block_sets=100, slice_members=slice_members).collect()
    assert len(got) < 300 * 3 * 10
    ranked = defaultdict(list)
    for r in got:
        ranked[r["set"]].append((-r["shared"] / (r["size"] + r["other_size"] - r["shared"]), r["other"]))
    for name, held in members.items():
        want = sorted((-len(held & others) / len(held | others), other) for other, others in members.items() if other != name)
        assert sorted(ranked[name])[:3] == want[:3]
