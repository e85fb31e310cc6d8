"""Conversation repair against exhaustive search, on turns made up for these tests."""

from __future__ import annotations

import random
import re

from panelkit.llm import conversations
from panelkit.llm.conversations import SOUND_ENDS, START, block_repairs, cheapest, join_blocks, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, id string, at int, block string, digest string"


def every_repair(codes: str) -> tuple[int, str]:
    """The best of all edit sequences with at most len + 2 inserted turns, by trying them all."""
    best = None
    stack = [(0, "", "", 0, 0)]
    while stack:
        at, audit, roles, cost, inserted = stack.pop()
        if best and cost > best[0]:
            continue
        if at == len(codes) and SOUND.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < 3:
            stack += [(at, audit + "I", roles + new, cost + 3, inserted + 1) for new in "ua"]
        if at < len(codes):
            code, extra = codes[at], 3 * codes[at].isupper()
            stack.append((at + 1, audit + "D", roles, cost + 4, inserted))
            if not code.isdigit():
                stack.append((at + 1, audit + "K", roles + code.lower(), cost + extra, inserted))
                stack += [(at + 1, audit + "R", roles + new, cost + 3 + extra, inserted) for new in "ua"]
    return best


def test_search_finds_the_least_of_the_cheapest_repairs():
    rng = random.Random(4)
    for _ in range(400):
        codes = "".join(rng.choice("ssuuuaaaxSUAX1234") for _ in range(rng.randint(0, 5)))
        assert cheapest(codes, START, SOUND_ENDS) == every_repair(codes), codes


def test_blocks_join_to_the_repair_of_the_whole():
    rng = random.Random(5)
    for _ in range(100):
        codes = "".join(rng.choice("suuuuaaaaxUA3") for _ in range(rng.randint(8, 40)))
        cuts = sorted({0, len(codes), *(rng.randrange(len(codes)) for _ in range(3))})
        blocks = [{"repairs": block_repairs(codes[a:b], a == 0, b == len(codes))} for a, b in zip(cuts, cuts[1:])]
        parts = join_blocks(blocks)
        whole = cheapest(codes, START, SOUND_ENDS)
        assert (sum(p[0] for p in parts), "".join(p[1] for p in parts)) == whole


def repaired(spark, rows):
    """Summary and repaired turns by conversation; further columns clash with the operator's own names."""
    turns = spark.createDataFrame([(*r, "own", 1, "own", "own") for r in rows], SCHEMA)
    found = repair_conversations(spark, turns)
    said: dict[int, list] = {}
    for r in sorted(found.turns.collect(), key=lambda r: (r.id, r.place)):
        said.setdefault(r.id, []).append((r.edit, r.role, r.text))
    return {r.id: r for r in found.summary.collect()}, said


def test_faults_gaps_and_repaired_turns(spark):
    long = [(9, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(2000) if i != 700]
    summary, turns = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes!  \n"),
        (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 5, "assistant", "It is"), (2, 6, "user", "\t"),
        (3, None, None, None), (3, None, "robot", "Beep."), (None, 1, "user", "Lost."),
        *long])
    assert sorted(summary) == [1, 2, 3, 9]
    assert (summary[1].cost, summary[1].audit, summary[1].illegal) == (0, "KKK", 0)
    two = summary[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (4, 1, 1, 1, 1)
    assert (two.cost, two.audit) == (4 + 3 + 4, "KDKD")
    assert turns[2] == [("K", "user", "Hello?"), ("K", "assistant", "It is")]
    assert (summary[3].gaps, summary[3].blank, summary[3].cost, summary[3].audit) == (0, 1, 8, "DD")
    assert 3 not in turns
    # One turn is missing, so two users' or assistants' turns meet; all others stay.
    assert (summary[9].gaps, summary[9].illegal, summary[9].cost) == (1, 1, 3)
    assert [t for t in turns[9] if t[0] == "K"] == [("K", r, t) for _, _, r, t in long]
    assert turns[9].count(("I", "user", "")) == 1


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})
