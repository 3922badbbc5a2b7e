import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from tablelab.llm import conversations
from tablelab.llm.conversations import audit_conversations, repair_conversations

# Made-up turns with every kind of fault, odd roles and nulls.
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
TEXTS = ["A.", "B!", "Is it?\n", "cut off", " \t", "", None, "C. ", "D.", "E."]


@cache
def cheapest(roles, faults):
    """Try every string of edits, with up to two inserts at each place."""
    best = []
    gaps = ["", "I", "II"]
    for edits in product("DKR", repeat=len(roles)):
        for inserts in product(gaps, repeat=len(roles) + 1):
            letters = "".join(i + e for i, e in zip(inserts, (*edits, "")))
            cost, out, at = 0, "", 0
            for x in letters:
                fault = faults[at] if x != "I" else None
                due = "a" if out.endswith("u") else "u"
                cost += {"D": 2, "K": 0, "R": 1, "I": 5}[x] + (5 if fault == "truncated" and x != "D" else 0)
                out += "" if x == "D" else (roles[at][:1] or "-") if x == "K" else due
                cost += 1000 if fault in ("blank", "duplicate") and x != "D" else 0
                at += x != "I"
            if cost < 1000 and re.fullmatch("(s?(ua)+)?", out):
                best.append((cost, letters))
    return min(best)


def by_hand(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired digest) of one conversation."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        bare = text.strip(" \t\n\v\f\r")
        seen = any((role, text) == r[1:] for r in rows[:i])
        faults.append("blank" if not bare else "duplicate" if seen else "truncated" if bare[-1] not in ".!?" else None)
    turns = [t for t, *_ in rows if t is not None]
    roles = [r for _, r, _ in rows]
    cost, letters = cheapest(tuple(roles), tuple(faults))
    out, at = [], 0
    for x in letters:
        due = "assistant" if len(out) % 2 != (bool(out) and out[0].startswith("s")) else "user"
        text = rows[at][2] if x != "I" else ""
        if x != "D":
            out.append(f"{roles[at] if x == 'K' else due}:{text}")
        at += x != "I"
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            cost, letters, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    rows = []
    for conversation in range(120):
        for _ in range(rng.randrange(1, 4)):
            row = (conversation or None, rng.choice([None, *range(6)]), rng.choice(ROLES), rng.choice(TEXTS))
            rows += [row] * rng.choice((1, 1, 1, 2))
    return [r for i, r in enumerate(rows) if sum(x[0] == r[0] for x in rows[:i]) < 4]


SCHEMA = "`a.id` long, turn long, role string, text string, place int"


@pytest.mark.parametrize("held, block", [(1 << 24, 1 << 16), (10, 2)])
def test_same_as_trying_every_edit(spark, turns, monkeypatch, held, block):
    monkeypatch.setattr(conversations, "HELD", held)
    monkeypatch.setattr(conversations, "BLOCK", block)
    table = spark.createDataFrame([(*r, 1) for r in turns], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in audit_conversations(table, "a.id").collect()}
    assert got == {key: by_hand([r[1:] for r in turns if r[0] == key]) for key in {r[0] for r in turns}}


def test_repaired_turns_and_listed_conversations(spark, turns):
    table = spark.createDataFrame([(*r, 1) for r in turns], SCHEMA)
    edits = sorted(repair_conversations(table, "a.id").collect(), key=lambda r: (r["a.id"] or 0, r.place))
    audits = {r["a.id"]: r for r in audit_conversations(table.where("`a.id` > 9"), "a.id", listed=table).collect()}
    for key, audit in audits.items():
        mine = [r for r in edits if r["a.id"] == key]
        kept = [f"{r.role}:{r.text}" for r in mine if r.edit != "D"]
        if key is None or key < 10:
            assert tuple(audit)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
        else:
            assert audit.audit == "".join(r.edit for r in mine) and audit.cost == sum(r.cost for r in mine)
            assert audit.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert len(audits) == len({r[0] for r in turns})
    assert repair_conversations(table.limit(0), "a.id").count() == 0


def test_long_conversation(spark):
    table = spark.range(200_000).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    [row] = audit_conversations(table).collect()
    assert row.cost == 0 and row.audit == "K" * 200_000
