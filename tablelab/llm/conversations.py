"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn and otherwise alternates
between user and assistant, who has the last word.  Turns are brought together
by conversation, sorted, and read as a stream.  For each turn the repair knows
the least cost of every state that the conversation can be in, and stores one
byte for each state: the edits that led there.  Following those bytes
backwards gives the edits of the whole conversation.  What has been read of
one waits in a buffer that spills to a scratch file of the task, so memory
doesn't grow with its length.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import product
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelab.llm.frames import named

WHITE = " \t\n\v\f\r"
HELD = 1 << 24  # bytes of a conversation in memory
BLOCK = 1 << 16  # stored choices read at a time
ROW = 200  # bytes of a result besides its text
NEVER = 1 << 60

# The state a conversation is in: nothing yet, or the initial of the role that spoke last.
STATES = ("", "s", "u", "a")
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SOUND = ("", "a")  # states in which it may end
ROLES = {"u": "user", "a": "assistant"}
EDITS = "DKR"  # delete, keep, change the role; I inserts an empty turn
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5  # for keeping a truncated turn


class Edit(NamedTuple):
    """One turn of the repaired conversation, or one that was deleted."""

    turn: int | None
    edit: str
    fault: str | None
    cost: int
    illegal: bool  # the role as it was does not follow the one before it
    role: str | None
    text: str | None


def after_inserts(state: str, number: int) -> str:
    """The state after empty turns of the roles that are due."""
    for _ in range(number):
        state = next(x for x in NEXT[state] if x in ROLES)
    return state


def options(initial: str, fault: str | None) -> Iterator[tuple[int, int, int, str, int]]:
    """(from state, to state, cost, letters, choice) of every way to take one turn."""
    for source, inserts, edit in product(range(4), range(3), EDITS):
        at = after_inserts(STATES[source], inserts)
        cost = inserts * COSTS["I"] + COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit == "K":
            at = NEXT[at].get(initial)
        elif edit == "R":
            at = after_inserts(at, 1)
        if at is not None and (edit == "D" or fault not in ("blank", "duplicate")):
            yield source, STATES.index(at), cost, "I" * inserts + edit, source | inserts << 2 | EDITS.index(edit) << 4


class Steps(dict):
    """From (costs, order) of the states and a kind of turn: four choices, what was paid, and the new (costs, order).

    Costs are differences to the least, so there are few cases and each is
    worked out once.  ``order`` has the place of each state's edits among all
    four in ASCII order.  No edits begin with those of another state, as all
    end in a letter other than I and have as many of these.
    """

    def __missing__(self, key):
        costs, order, initial, fault = key
        best: dict[int, tuple] = {}
        for source, target, cost, letters, choice in options(initial, fault):
            found = costs[source] + cost, order[source], letters, choice
            if costs[source] < NEVER and (target not in best or found < best[target]):
                best[target] = found
        paid = min(x[0] for x in best.values())
        ranked = sorted(best, key=lambda target: best[target][1:3])
        self[key] = value = (
            bytes(best[t][3] if t in best else 0 for t in range(4)), paid,
            tuple(best[t][0] - paid if t in best else NEVER for t in range(4)),
            tuple(ranked.index(t) if t in best else 4 for t in range(4)))
        return value


class Conversation:
    """Takes the turns of one conversation in order, then gives its edits."""

    def __init__(self, steps: Steps):
        self.steps, self.size = steps, 0
        self.costs, self.order = (0, NEVER, NEVER, NEVER), (0, 4, 4, 4)
        self.rows, self.choices = SpooledTemporaryFile(HELD), SpooledTemporaryFile(HELD)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        choice, _, self.costs, self.order = self.steps[
            self.costs, self.order, initial if initial in ("s", "u", "a") else "", fault]
        pickle.dump((turn, role, text, fault), self.rows)
        self.choices.write(choice)
        self.size += 1

    def edits(self) -> Iterator[Edit]:
        """The cheapest edits, the least in ASCII order if several cost the same."""
        ends = [(cost + inserts * COSTS["I"], self.order[i], inserts, i) for i, cost in enumerate(self.costs)
                for inserts in range(3) if cost < NEVER and after_inserts(STATES[i], inserts) in SOUND]
        _, _, added, state = min(ends)
        for start in reversed(range(0, self.size, BLOCK)):  # put each choice taken in the place of its four
            self.choices.seek(4 * start)
            block = bytearray(self.choices.read(4 * BLOCK))
            for i in reversed(range(0, len(block), 4)):
                block[i] = block[i + state]
                state = block[i] & 3
            self.choices.seek(4 * start)
            self.choices.write(block)
        self.choices.seek(0)
        self.rows.seek(0)
        state, before = "", None
        for _ in range(self.size):
            turn, role, text, fault = pickle.load(self.rows)
            choice = self.choices.read(4)[0]
            for _ in range(choice >> 2 & 3):
                state = after_inserts(state, 1)
                yield Edit(None, "I", None, COSTS["I"], False, ROLES[state], "")
            edit = EDITS[choice >> 4]
            illegal = before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if edit == "D":
                role = text = None
            else:
                state = NEXT[state][before] if edit == "K" else after_inserts(state, 1)
                role = role if edit == "K" else ROLES[state]
            cost = COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
            yield Edit(turn, edit, fault, cost, illegal, role, text)
        for _ in range(added):
            state = after_inserts(state, 1)
            yield Edit(None, "I", None, COSTS["I"], False, ROLES[state], "")
        self.rows.close()
        self.choices.close()


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Edit]]]:
    """Each conversation of sorted turns with its edits, which are to be read before the next one."""
    steps, current, key, at, last, repeated = Steps(), None, None, None, None, set()
    for batch in batches:
        for conversation, turn, kind, role, text, digest in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conversation != key:
                if current is not None:
                    yield key, current.edits()
                current, key, at = Conversation(steps), conversation, NEVER
            if turn != at:
                at, last, repeated = turn, None, set()
            if kind == 1:  # a row of this turn that an earlier turn had
                repeated.add(digest)
            elif kind == 2:
                bare = text.strip(WHITE)
                fault = ("blank" if not bare else "duplicate" if digest == last or digest in repeated
                         else "truncated" if bare[-1] not in ".!?" else None)
                last = digest
                current.add(turn, role, text, fault)
    if current is not None:
        yield key, current.edits()


def _results(rows: DataFrame, produce: Callable[[Iterator], Iterator[tuple]], columns: str) -> DataFrame:
    """A table of the tuples that ``produce`` makes of each partition's conversations."""
    schema = StructType([rows.schema["conversation"], *StructType.fromDDL(columns)])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in produce(_repaired(batches)):
            held.append(row)
            size += ROW + len(row[-1] or "")
            if size > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), types)], schema=types)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), types)], schema=types)

    return rows.mapInArrow(run, schema)


def _sorted_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str,
                  listed: DataFrame | None) -> DataFrame:
    """Whole conversations in order, with a note before each turn of what it repeats from earlier ones."""
    rows = turns.select(named(conv_col).alias("conversation"), named(turn_col).cast("long").alias("turn"),
                        F.lit(2).alias("kind"), F.coalesce(named(role_col), F.lit(" ")).alias("role"),
                        F.coalesce(named(text_col), F.lit(" ")).alias("text"))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    rows = rows.withColumn("digest", digest)
    repeats = rows.select("conversation", "turn", "digest").distinct().selectExpr(
        "*", "row_number() over (partition by conversation, digest order by turn) as place").where("place > 1")
    everything = rows.unionByName(repeats.drop("place").withColumn("kind", F.lit(1)), allowMissingColumns=True)
    if listed is not None:
        ids = listed.select(named(conv_col).alias("conversation")).distinct().withColumn("kind", F.lit(0))
        everything = everything.unionByName(ids, allowMissingColumns=True)
    return everything.repartition("conversation").sortWithinPartitions("conversation", "turn", "kind", "role", "text")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edits that repair each conversation, in order; those other than D make up the repaired one.

    Returns the conversation's id, ``place`` (from 0), ``turn``, ``edit``, ``fault``,
    ``cost``, ``illegal``, ``role`` and ``text``.  ``edit`` is K for a turn kept as
    it is, R for one given to the user or assistant, D for one deleted (``role``
    and ``text`` are then null) and I for an empty one inserted (``turn`` is null).
    ``fault`` is blank for a text of white space, duplicate for a role and text
    that an earlier turn had, truncated for a text that doesn't end in ``.``,
    ``!`` or ``?``, else null.  Blank turns and duplicates are always deleted.

    A null role or text counts as one space, and a null id as one id.  Null
    turns come first; rows of one turn follow by role and text.  Other columns
    are left out, and an empty table gives no rows.
    """
    def edits(conversations: Iterator) -> Iterator[tuple]:
        return ((key, place, *edit) for key, found in conversations for place, edit in enumerate(found))

    rows = _sorted_turns(turns, conv_col, turn_col, role_col, text_col, None)
    return _results(rows, edits, "place long, turn long, edit string, fault string, cost int, illegal boolean, "
                                 "role string, text string").withColumnRenamed("conversation", conv_col)


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", listed: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and what ``repair_conversations`` makes of it.

    ``gaps`` counts the turn numbers missing between the least and the greatest,
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault, and
    ``illegal`` the turns that don't follow the one before them.  ``cost`` is
    that of the edits, whose letters ``audit`` holds; ``repaired_sha256`` is the
    digest of the repaired turns as ``role:text`` lines.  The ids in
    ``listed`` have a row even without turns.
    """
    def summaries(conversations: Iterator) -> Iterator[tuple]:
        return ((key, *_summary(found)) for key, found in conversations)

    rows = _sorted_turns(turns, conv_col, turn_col, role_col, text_col, listed)
    return _results(rows, summaries, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                     "audit string, repaired_sha256 string").withColumnRenamed("conversation", conv_col)


def _summary(edits: Iterator[Edit]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    letters, digest, line = bytearray(), hashlib.sha256(), b""
    gaps = illegal = cost = 0
    last = None
    for turn, edit, fault, price, odd, role, text in edits:
        faults[fault] += 1
        illegal += odd
        cost += price
        letters += edit.encode()
        if turn is not None:
            gaps += max(0, turn - last - 1) if last is not None else 0
            last = turn
        if edit != "D":
            digest.update(line + f"{role}:{text}".encode())
            line = b"\n"
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, letters.decode(),
            digest.hexdigest())
