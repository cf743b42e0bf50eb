"""Conversation repair against every possible edit sequence. The conversations are made up for the tests."""

import random
import re
from hashlib import sha256

from shoplens.llm import conversations as repair
from shoplens.llm.staging import stage

SCHEMA = "conv_id long, turn long, role string, text string, plan string, digest int"


def every_repair(turns, inserted=0, letters="", roles="", cost=0):
    """All (cost, letters, roles) that edit ``turns`` into a well-formed conversation with at most three insertions."""
    if not turns and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, letters, roles
    if inserted < 3:
        for role in "ua":
            yield from every_repair(turns, inserted + 1, letters + "I", roles + role, cost + 2)
    if turns:
        (initial, fault), *rest = turns
        yield from every_repair(rest, inserted, letters + "D", roles, cost + 3)
        if fault not in ("blank", "duplicate"):
            short = fault == "truncated"
            yield from every_repair(rest, inserted, letters + "K", roles + (initial or " "), cost + short)
            for role in "ua":
                yield from every_repair(rest, inserted, letters + "R", roles + role, cost + 2 + short)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 4, 4, 4, 4) * 25:
        turns = [(rng.choice("suua a".replace(" ", "") + "x"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(n)]
        cost, letters, roles = min(every_repair(turns))
        assert repair.cheapest_edits(turns) == (cost, letters), turns
        texts = repair._carried_out(letters, iter([({"s": "system", "u": "user", "a": "assistant"}.get(i, i), "t") for i, _ in turns]))
        assert "".join(r[0] for r, _ in texts) == roles


def test_long_conversation():
    turns = [("u" if k % 2 == 0 else "a", None) for k in range(4000)]
    assert repair.cheapest_edits(turns) == (0, "K" * 4000)
    del turns[2001]
    assert repair.cheapest_edits(turns)[0] == 2


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! \n"), (1, 4, "user", "Tell me"), (1, 5, "assistant", " \t"), (1, 5, "assistant", "Sure."),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, None, None, None), (3, 7, "tool", "Done."), (None, 1, "user", "A?"), (None, 2, "assistant", "B."), (4, 0, "user", "x" * 2_000_000 + "."), (4, 1, "assistant", "　."),
    ]
    talks = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA).repartition(3)
    plans = stage(repair.plan_repairs(talks), "plans")
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {1: (1, 1, 0, 1, 1, 4, "KKKKDK"), 2: (0, 1, 1, 0, 2, 8, "DKDI"), 3: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 0, "KK")}
    mended = {}
    for r in repair.repaired(talks, plans).orderBy("conv_id", "place").collect():
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert mended[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi! \n", "user:Tell me", "assistant:Sure."]
    assert mended[2] == ["user:Same.", "assistant:"] and 3 not in mended
    report = {r.conv_id: r for r in repair.repair_report(talks, plans).collect()}
    assert {c: r.repaired_sha256 for c, r in report.items()} == {c: sha256("\n".join(mended.get(c, [])).encode()).hexdigest() for c in got}
    assert {c: tuple(r)[1:-1] for c, r in report.items()} == got


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    plans = stage(repair.plan_repairs(none), "plans")
    assert plans.count() == repair.repaired(none, plans).count() == repair.repair_report(none, plans).count() == 0
