import hashlib
import random
import re
from itertools import product

from playmart.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place long, code string"


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = text.rstrip(" \t\n\x0b\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "none")
        seen.add((role, text))
    return out


def _brute_force(rows):
    """Cost, letters and result of the best of all edits, each tried out."""
    choices = []
    for (role, text), fault in zip(rows, _faults(rows), strict=True):
        stays = 5 if fault == "truncated" else 0
        whole = [] if fault in ("blank", "duplicate") else [(stays, "K", [(role, text)]), (1 + stays, "R", [("user", text)]), (1 + stays, "R", [("assistant", text)])]
        choices.append([(2, "D", []), *whole])
    put_in = [(5 * len(roles), "I" * len(roles), [(role, "") for role in roles])
              for roles in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"])]
    parts = [put_in]
    for choice in choices:
        parts += [choice, put_in]
    tried = ((sum(p[0] for p in script), "".join(p[1] for p in script), [row for p in script for row in p[2]]) for script in product(*parts))
    return min((s for s in tried if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in s[2]))), key=lambda s: s[:2])


def _digest(rows):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in rows).encode()).hexdigest()


def test_repairs_equal_a_trial_of_all_edits(spark):
    rng = random.Random(8)
    # Made-up turns: whole, broken off, blank, and repeated ones by chance.
    texts, roles = ["Yes.", "No!\n", "so and", " \t", "Why? "], ["system", "user", "assistant", "user", "assistant", "tool"]
    cases = [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 4))] for _ in range(150)]
    frame = spark.createDataFrame([(i, t, *row, 1, "x") for i, rows in enumerate(cases) for t, row in enumerate(rows)], SCHEMA).repartition(3)
    got = {r["conv_id"]: r for r in repair_report(frame).collect()}
    assert len(got) == len(cases)
    for i, rows in enumerate(cases):
        cost, audit, result = _brute_force(rows)
        r, faults = got[i], _faults(rows)
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, _digest(result)), rows
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    edits = repaired_turns(frame).where("edit <> 'D'").orderBy("conv_id", "place").collect()
    by_id = {}
    for r in edits:
        by_id.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert all(_digest(by_id.get(i, [])) == got[i]["repaired_sha256"] for i in got)


def test_long_conversations_are_repaired_in_blocks():
    """A plain table over all turns gives the same edits as the stored checkpoints."""
    from playmart.llm import conversation_repair as c
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 8, 9, 10, 1000):
        codes = bytes(rng.randrange(16) for _ in range(n))
        table, costs = [], c.AT_END
        for code in reversed(codes):
            costs, edits = c._turn(costs, code)
            table.append(edits)
        state, want = c.EMPTY, []
        for code, edits in zip(codes, reversed(table), strict=True):
            while edits[state] == "I":
                want.append("I")
                state = c.WANTED[state][1]
            want.append(edits[state])
            state = {"D": state, "R": c.WANTED[state][1]}.get(edits[state], None) if edits[state] != "K" else c.NEXT[state][c.INITIALS[code // 4]]
        want += "I" * (c.AT_END[state] // 5)
        assert [edit for edit, _ in cheapest_edits(codes)] == want


def test_odd_rows(spark):
    rows = [(1, None, "user", "First."), (1, 5, None, "x."), (1, 2, "assistant", None), (1, 9, "assistant", "Last."), (1, 9, "assistant", "Last."),
            (None, 0, "user", "Alone."), (2, None, None, None), (3, 0, "", "No role."), (4, 1, "user", "z" * 100_000 + "."), (4, 2, "assistant", "b.")]
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["duplicate"], got[1]["audit"]) == (5, 1, 1, "KDDKD")
    assert (got[None]["audit"], got[None]["cost"]) == ("D", 2)
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["repaired_sha256"]) == (0, 1, "D", _digest([]))
    assert got[3]["audit"] == "D" and got[4]["audit"] == "KK"
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0 and repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0
