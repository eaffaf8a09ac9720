"""Conversation repair against trying every sequence of edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tillroll.llm import turns
from tillroll.llm.turns import Turn

WHOLE = re.compile("(s?(ua)+)?")
ROWS = "conv_id long, turn long, role string, text string, digest string, cost int"


def brute_force(given: list[Turn]) -> tuple[int, str]:
    """The cheapest edits among all strings of letters with up to two inserted turns."""
    best = None
    for size in range(len(given), len(given) + 3):
        for letters in itertools.product("DIKR", repeat=size):
            if size - letters.count("I") != len(given):
                continue
            cost, roles, rest = 0, [""], iter(given)
            for letter in letters:
                turn = None if letter == "I" else next(rest)
                if letter == "D":
                    cost += 2
                    continue
                if turn and turn.must_go:
                    break
                cost += {"I": 5, "K": 0, "R": 1}[letter] + (5 if turn and turn.cut_off else 0)
                choice = [turn.role[:1] or "?"] if letter == "K" else ["u", "a"]
                roles = [r + c for r in roles for c in choice]
            else:
                if any(WHOLE.fullmatch(r) for r in roles):
                    best = min(best or (cost, "".join(letters)), (cost, "".join(letters)))
    return best


def test_edits_are_the_cheapest_and_first_by_letters():
    draw = random.Random(8)
    for _ in range(250):
        roles = draw.choices(["user", "assistant", "system", "tool", ""], [6, 6, 2, 1, 1], k=draw.randint(0, 5))
        given = [Turn(r, draw.random() < 0.2, draw.random() < 0.2) for r in roles]
        assert turns.cheapest_edits(given) == brute_force(given), given


def test_inserted_turns_are_used_where_they_are_cheaper(monkeypatch):
    monkeypatch.setattr(turns, "INSERT", 1)
    monkeypatch.setattr(turns, "DELETE", 4)
    monkeypatch.setattr(turns, "RETITLE", 3)
    given = [Turn("user", False, False), Turn("user", False, False), Turn("assistant", False, False)]
    assert turns.cheapest_edits(given) == (1, "KIKK")
    assert list(turns.repaired_roles(given, "KIKK")) == [(0, "user"), (None, "assistant"), (1, "user"), (2, "assistant")]


def test_long_conversations_keep_their_turns():
    given = [Turn("user" if k % 2 == 0 else "assistant", False, False) for k in range(5000)]
    assert turns.cheapest_edits(given) == (0, "K" * 5000)


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 5, "user", "And"),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 2, "assistant", "Hello! \n"), (2, None, "user", " \t"),
        (3, None, None, None), (3, None, None, None),
        (None, 0, "user", "a."), (None, 1, "user", "b."),
    ]
    return spark.createDataFrame([(*r, "clash", 7) for r in rows], ROWS).repartition(3)


def test_faults_and_repairs(conversations):
    plans = turns.plan_repairs(conversations)
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    found = {r["conv_id"]: tuple(r[c] for c in columns) for r in plans.collect()}
    assert found == {
        1: (2, 0, 0, 1, 0, 2, "KKKD"),
        2: (0, 1, 1, 0, 2, 4, "DKDK"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    repaired = turns.repaired_turns(conversations, plans)
    told = {}
    for row in sorted(repaired.collect(), key=lambda r: r["turn"]):
        told.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert told == {
        1: ["system:Be brief.", "user:Why?", "assistant:So."],
        2: ["user:Hi.", "assistant:Hello! \n"],
        None: ["user:a.", "assistant:b."],
    }
    digests = {r["conv_id"]: r["sha256"] for r in turns.conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in told.items()}


def test_no_turns(spark):
    nothing = spark.createDataFrame([], ROWS)
    plans = turns.plan_repairs(nothing)
    assert plans.count() == 0
    assert turns.conversation_digests(turns.repaired_turns(nothing, plans)).count() == 0
