"""Cheapest repairs against trying every repair, on made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from marketflow.llm.dialogues import BLANK, DUPLICATE, OK, TRUNCATED, Repair, repair_conversations, repaired_turns

EMPTY = hashlib.sha256(b"").hexdigest()


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out.append(BLANK if not bare else DUPLICATE if (role, text) in seen else OK if bare[-1] in ".!?" else TRUNCATED)
        seen.add((role, text))
    return out


def all_repairs(rows, inserts):
    """Least (cost, letters, text) over every way to edit the rows."""
    gap = [t for n in range(inserts + 1) for t in itertools.product(("user", "assistant"), repeat=n)]
    options = [[(3 * len(g), "I" * len(g), [f"{r}:" for r in g]) for g in gap]]
    for (role, text), fault in zip(rows, faults(rows), strict=True):
        edits = [(4, "D", [])]
        if fault in (OK, TRUNCATED):
            extra = 3 * (fault == TRUNCATED)
            edits += [(extra, "K", [f"{role}:{text}"])]
            edits += [(3 + extra, "R", [f"{r}:{text}"]) for r in ("user", "assistant")]
        options += [edits, options[0]]
    best = None
    for choice in itertools.product(*options):
        lines = [line for part in choice for line in part[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            found = sum(p[0] for p in choice), "".join(p[1] for p in choice), "\n".join(lines)
            best = found if best is None else min(best, found)
    return best


def repaired(rows):
    repair = Repair()
    for i, (row, fault) in enumerate(zip(rows, faults(rows), strict=True)):
        repair.add(i, *row, fault)
    return repair.result()


@pytest.mark.parametrize("length,inserts,trials", [(0, 2, 1), (1, 2, 60), (2, 2, 60), (3, 1, 60), (4, 1, 12)])
def test_no_repair_is_cheaper(length, inserts, trials):
    rnd = random.Random(length)
    for _ in range(trials):
        rows = [(rnd.choice(["system", "user", "assistant", "tool"]), rnd.choice(["One.", "Two!", "cut", " ", f"{i}?"]))
                for i in range(length)]
        cost, audit, text = all_repairs(rows, inserts)
        found = repaired(rows)
        assert (found["cost"], found["audit"]) == (cost, audit), rows
        assert found["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest(), rows


def plain_choice(rows):
    """The same choice with weights as pairs of a cost and whole strings."""
    best = {"": (0, "")}
    faulty = faults(rows)

    def after(state):
        return "a" if state == "u" else "u"

    def with_inserts(states):
        out = dict(states)
        for state, (cost, letters) in states.items():
            for n in (1, 2):
                state = after(state)
                out[state] = min(out.get(state, (cost + 3 * n, letters + "I" * n)), (cost + 3 * n, letters + "I" * n))
        return out

    for (role, _), fault in zip(rows, faulty, strict=True):
        new = {}
        for state, (cost, letters) in with_inserts(best).items():
            ways = [(state, 4, "D")]
            if fault in (OK, TRUNCATED):
                extra = 3 * (fault == TRUNCATED)
                ways.append((after(state), 3 + extra, "R"))
                if role[0] == after(state) or role[0] == "s" and state == "":
                    ways.append((role[0], extra, "K"))
            for end, more, letter in ways:
                way = cost + more, letters + letter
                new[end] = min(new.get(end, way), way)
        best = new
    best = with_inserts(best)
    return min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("length", [63, 64, 65, 300])
def test_long_conversations(length):
    rnd = random.Random(length)
    for roles in (["user"], ["system", "user"], ["user", "assistant"], ["system", "user", "assistant", "tool"]):
        rows = [(rnd.choice(roles), f"{i}" + rnd.choice("..!a")) for i in range(length)]
        found = repaired(rows)
        assert (found["cost"], found["audit"]) == plain_choice(rows)


def test_conversations_table(spark):
    rnd = random.Random(3)
    rows = {None: [(None, "user", "No id."), (0, "assistant", "Still one.")],
            1: [(None, None, None), (0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", "Yes.")]}
    for conv in range(2, 40):
        rows[conv] = [(t, rnd.choice(["system", "user", "assistant"]), rnd.choice(["A.", "B!", "c", "", f"{t}."]))
                      for t in range(rnd.randrange(1, 9))]
    table = spark.createDataFrame([(c, t, r, x, 1, "x") for c, part in rows.items() for t, r, x in part],
                                  "conv_id bigint, turn bigint, role string, text string, fault int, nth string")
    expected = spark.createDataFrame([(c,) for c in [*rows, 99]], "conv_id bigint")
    found = {r.conv_id: r for r in repair_conversations(table.repartition(5), expected).collect()}
    lines = {}
    for r in sorted(repaired_turns(table).collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert set(found) == {*rows, 99}
    for conv, part in rows.items():
        given = [(r or " ", " " if x is None else x) for _, r, x in part]
        assert (found[conv].cost, found[conv].audit) == plain_choice(given)
        assert found[conv].repaired_sha256 == hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest()
    assert found[1].gaps == 2 and found[1].blank == 1 and found[1].duplicate == 1 and found[1].illegal == 2
    assert found[99].asDict() == {"conv_id": 99, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0,
                                  "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": EMPTY}
    assert repair_conversations(table.limit(0)).collect() == []
