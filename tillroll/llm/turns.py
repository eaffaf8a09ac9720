"""Repair of conversations whose turns are lost, doubled, cut off or under the wrong role.

A repaired conversation has the roles system, then user and assistant in
turns; the system turn may be missing, and so may everything. Each turn is
kept (K), put under another role (R) or deleted (D), and empty turns may be
inserted (I). Of the cheapest ways the one whose letters come first in the
alphabet is taken.

Both wishes are one number. Every edit weighs its cost in the high digits, and
below them the code of its letter at the letter's own place in a field of fixed
width, whose unused end stays zero. Comparing two such numbers compares costs
first and letters next, so a plain shortest path over integers decides all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.lineage import checkpointed

RETITLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; keeping is free, a cut-off turn that stays costs extra
BLANKS = " \t\n\x0b\x0c\r"

_LETTERS = "DIKR"  # in the order of the alphabet; their codes are 1 to 4, three bits each
_D, _I, _K, _R = range(1, 5)
_ROLES = {"u": "user", "a": "assistant"}
# What may follow: nothing yet, a system turn, a user turn, an assistant turn. Only the first and last may end.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# A way dearer than another by more than this never wins: two inserted turns and
# a deleted system turn let the other go on in the same manner.
_HOPELESS = 2 * INSERT + DELETE


class Turn(NamedTuple):
    """A turn's role, whether it must go, and whether its text is cut off."""

    role: str
    must_go: bool
    cut_off: bool


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the best repair.

    A point of the graph is (turns read, turns inserted, last role), so every
    letter's place is known. Deleting everything is always possible, which
    bounds the turns that are worth inserting and with them the field's width.
    """
    most = DELETE * len(turns) // INSERT
    width = len(turns) + most
    unit = 1 << 3 * width

    def inserted(points: dict) -> dict:
        for _ in range(2):
            for (n, state), weight in list(points.items()):
                for after in {2, 3} & set(_NEXT[state].values()) if n < most else ():
                    total = weight + INSERT * unit + (_I << 3 * (width - 1 - read - n))
                    points[n + 1, after] = min(total, points.get((n + 1, after), total))
        limit = min(points.values()) + (_HOPELESS + 1) * unit
        return {point: weight for point, weight in points.items() if weight < limit}

    read = 0
    points = inserted({(0, 0): 0})
    for turn in turns:
        ahead: dict = {}
        for (n, state), weight in points.items():
            place = 3 * (width - 1 - read - n)
            ways = [(state, DELETE, _D)]
            if not turn.must_go:
                extra = CUT_OFF if turn.cut_off else 0
                ways += [(after, RETITLE + extra, _R) for initial, after in _NEXT[state].items() if initial != "s"]
                if turn.role[:1] in _NEXT[state]:
                    ways.append((_NEXT[state][turn.role[:1]], extra, _K))
            for after, cost, letter in ways:
                total = weight + cost * unit + (letter << place)
                if total < ahead.get((n, after), total + 1):
                    ahead[n, after] = total
        read += 1
        points = inserted(ahead)
    best = min(weight for (_, state), weight in points.items() if state in (0, 3))
    digits = format(best % unit, "o").zfill(width).rstrip("0")
    return best // unit, "".join(_LETTERS[int(d) - 1] for d in digits)


def repaired_roles(turns: list[Turn], letters: str) -> Iterator[tuple[int | None, str]]:
    """Which turn (None: an inserted one) stands at each place of the repaired conversation, and its role."""
    state, at = 0, 0
    for letter in letters:
        if letter != "D":
            initial = turns[at].role[:1] if letter == "K" else "a" if state == 2 else "u"
            state = _NEXT[state][initial]
            yield (None if letter == "I" else at), (turns[at].role if letter == "K" else _ROLES[initial])
        at += letter != "I"


def _digest() -> Column:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_PLAN = pa.schema(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("digest", pa.binary())])))]
)


def _plan(turns: list[tuple]) -> dict:
    """Faults and repair of one conversation, from its turns in order: (turn, role, last letter, digest)."""
    seen: set[bytes] = set()
    judged, count = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, last, digest in turns:
        fault = "blank" if not last else "duplicate" if digest in seen else "truncated" if last not in ".!?" else None
        seen.add(digest)
        if fault:
            count[fault] += 1
        judged.append(Turn(role, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {number for number, *_ in turns if number is not None}
    cost, audit = cheapest_edits(judged)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **count,
        "illegal": sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [
            {"role": role, "digest": None if at is None else turns[at][3]} for at, role in repaired_roles(judged, audit)
        ],
    }


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conv_id, written once: gaps, blank, duplicate, truncated, illegal, cost, audit (the edits' letters) and repaired.

    Reads conv_id, turn, role and text. A conversation's turns are taken by
    turn (nulls first), then role and a digest of role and text, so copies lie
    side by side and reruns agree. A turn's first fault counts: blank,
    duplicate (role and text came before), truncated (the last letter that is
    no blank is not one of . ! ?). ``gaps`` are numbers missing between the
    first and last turn; ``illegal`` are neighbours whose roles don't follow
    one another. Null roles and texts are empty; turns with a null conv_id are
    one conversation; an empty table gives an empty result.

    Texts stay where they are: one task reads a conversation's roles, marks
    and digests only, some 40 bytes a turn, in order.
    """
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), last.alias("last"), _digest().alias("digest"))
    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), *_PLAN])

    def plans(batches):
        out = []
        for conv_id, held in groupby(_rows(batches), itemgetter(0)):
            out.append({"conv_id": conv_id, **_plan([turn for _, *turn in held])})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    columns = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, repaired array<struct<role: string, digest: binary>>"
    )
    return checkpointed(ordered.mapInArrow(plans, columns))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0, without gaps), role and text; inserted texts are empty.

    A kept text is looked up by conversation and digest, so a long conversation
    spreads over many tasks.
    """
    wanted = plans.select("conv_id", F.posexplode("repaired").alias("turn", "kept")).select("conv_id", "turn", "kept.*")
    texts = turns.select(F.col("conv_id").alias("of"), _digest().alias("found"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.dropDuplicates(["of", "found"])
    joined = wanted.join(texts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("found")), "left")
    return joined.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256: the hash of a conversation's ``role:text`` lines in order of turn, read one after another."""
    lines = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    schema = pa.schema([("conv_id", to_arrow_type(turns.schema["conv_id"].dataType)), ("sha256", pa.string())])

    def hashed(batches):
        out = []
        for conv_id, held in groupby(_rows(batches), itemgetter(0)):
            total, gap = hashlib.sha256(), b""
            for *_, line in held:
                total.update(gap + line.encode())
                gap = b"\n"
            out.append({"conv_id": conv_id, "sha256": total.hexdigest()})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
