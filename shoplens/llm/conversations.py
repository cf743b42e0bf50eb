"""Repair of conversations whose turns are missing, empty, repeated, cut off or in the wrong order.

A well-formed conversation is an optional system turn followed by pairs of a user and an assistant turn. The
cheapest edits that make one so are found by dynamic programming from the last turn to the first. What an edit
sequence is worth is one whole number: its cost in the high digits, and below them its letters, one digit each
from the left, with zeros behind the last. The smaller number is the cheaper repair, and among equally cheap ones
the one whose letters come first in the alphabet, so taking the least number decides everything.

Texts never gather in memory. The edits are planned from a few bytes a turn; the plan then goes ahead of its
conversation in a sorted stream and is carried out turn by turn. The numbers of a plan are as long as the
conversation, so planning time grows with the square of its turns (a few seconds for 20,000).

Defined results: turns are taken by number, NULL first, and those of one number by role and a hash of the text; a NULL text is blank; a NULL role
is none of the known ones; rows without a conv_id are one conversation; repeated rows are duplicates of the first;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, REROLE = 3, 2, 2
#: The letters of edits by their digit, in alphabetical order; 0 stands behind the last one.
LETTERS = "0DIKR"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that each place in a conversation wants next, and where that leads.
WANTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
BATCH = 1000


def _after(place: int, initial: str) -> int | None:
    """Where a turn with this role initial leads from ``place``; None if it may not stand there."""
    if place == START and initial == "s":
        return SYSTEM
    role, then = WANTED[place]
    return then if initial == role[0] else None


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the best repair of ``turns`` (role initial, fault)."""
    width = 3 * (2 * len(turns) + 4)  # bits: at most an insertion before each turn, and two at the start and end
    letters = (1 << width) - 1

    @cache
    def edit(letter: str, cost: int) -> int:
        return (cost << width) + (LETTERS.index(letter) << width - 3)

    def moved(worth: int) -> int:
        """``worth`` with its letters one digit further right, which makes room for an edit before them."""
        return worth - (behind := worth & letters) + (behind >> 3)

    def with_insertions(start: int, system: int, user: int, assistant: int) -> list[int]:
        user, assistant = min(user, moved(assistant) + edit("I", INSERT)), min(assistant, moved(user) + edit("I", INSERT))
        inserted = moved(user) + edit("I", INSERT)
        return [min(start, inserted), min(system, inserted), user, assistant]

    never = (4 * len(turns) + 9) << width
    worth = with_insertions(0, never, never, 0)  # a conversation may end empty or with an assistant's turn
    for initial, fault in reversed(turns):
        rest = [moved(w) for w in worth]
        worth = [r + edit("D", DELETE) for r in rest]
        if fault not in (BLANK, DUPLICATE):
            short = int(fault == TRUNCATED)
            for place in WANTED:
                then = _after(place, initial)  # another role is never better for a turn that may stay
                better = rest[WANTED[place][1]] + edit("R", REROLE + short) if then is None else rest[then] + edit("K", short)
                worth[place] = min(worth[place], better)
        worth = with_insertions(*worth)
    audit = f"{worth[START] & letters:0{width // 3}o}".rstrip("0")
    return worth[START] >> width, "".join(LETTERS[int(d)] for d in audit)


def _plan(turns: Iterable[tuple]) -> dict:
    """The figures of one conversation and its repair. ``turns``: turn, role, digest of the text, its last mark."""
    seen, found, numbers = set(), [], set()
    for number, role, digest, last in turns:
        fault = BLANK if not last else DUPLICATE if (role, digest) in seen else None if last in ".!?" else TRUNCATED
        seen.add((role, digest))
        found.append(((role or "")[:1], fault))
        numbers.add(number)
    numbers.discard(None)
    cost, audit = cheapest_edits(found)
    faults = [f for _, f in found]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **{f: faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(found, found[1:])), "cost": cost, "audit": audit}


def _carried_out(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits of ``audit`` leave of ``turns``."""
    place = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter != "D":
            role = role if letter == "K" else WANTED[place][0]
            place = _after(place, role[:1])
            yield role, text


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, its other columns row by row) of a stream sorted by conv_id, the first column."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in own)


def _in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", *first, "turn", "role", "digest")]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", F.col("turn").cast("long"), "role", F.md5(F.coalesce("text", F.lit(""))).alias("digest"), "text")


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation of ``conversations`` (conv_id, turn, role, text): its faults and the cheapest edits that mend it.

    gaps counts the turn numbers missing between the first and the last; blank, duplicate and truncated count
    turns by their first fault; illegal counts neighbours whose roles may not follow each other.
    """
    last = F.regexp_extract(F.coalesce("text", F.lit("")), r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    schema = StructType([conversations.schema["conv_id"], *StructType.fromDDL(PLAN)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(({"conv_id": c, **_plan(turns)} for c, turns in _conversations(batches)), arrow)

    return _in_order(_turns(conversations).withColumn("last", last).drop("text")).mapInArrow(run, schema)


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns in order, each conversation's plan ahead of them."""
    figures = F.struct(*[c for c in plans.columns if c != "conv_id"]).alias("plan")
    both = _turns(conversations).withColumn("behind", F.lit(1)).unionByName(plans.select("conv_id", F.lit(0).alias("behind"), figures), True)
    return _in_order(both, "behind").select("conv_id", "plan", "role", "text")


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, place (from 0), role, text. ``plans``: from ``plan_repairs``, staged."""
    schema = StructType([conversations.schema["conv_id"], *StructType.fromDDL("place long, role string, text string")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(({"conv_id": c, "place": k, "role": role, "text": text} for c, rows in _conversations(batches)
                            for k, (role, text) in enumerate(_carried_out(next(rows)[0]["audit"], ((r, t) for _, r, t in rows)))), arrow)

    return _with_plans(conversations, plans).mapInArrow(run, schema)


def repair_report(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with repaired_sha256, a checksum of the mended conversation (``role:text`` a turn, joined by line feeds)."""
    schema = StructType([*plans.schema, *StructType.fromDDL("repaired_sha256 string")])
    arrow = to_arrow_schema(schema)

    def report(conv_id, rows: Iterator[tuple]) -> dict:
        plan, digest, mark = next(rows)[0], sha256(), ""
        for role, text in _carried_out(plan["audit"], ((r, t) for _, r, t in rows)):
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
        return {"conv_id": conv_id, **plan, "repaired_sha256": digest.hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((report(c, rows) for c, rows in _conversations(batches)), arrow)

    return _with_plans(conversations, plans).mapInArrow(run, schema)
