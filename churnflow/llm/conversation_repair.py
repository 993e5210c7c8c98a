"""Cheapest repair of conversations whose turns are damaged or out of order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.columns import rows_of

# What a repaired conversation may look like so far, and who may speak next.
NOTHING, SYSTEM, USER, REPLY = range(4)
SPEAKER = {NOTHING: "user", SYSTEM: "user", USER: "assistant", REPLY: "user"}
AFTER = {NOTHING: USER, SYSTEM: USER, USER: REPLY, REPLY: USER}
COMPLETE = (NOTHING, REPLY)

RETITLE = INSERT = TRUNCATED = 3
DELETE = 4
LETTERS = " DIKR"  # an edit's digit is its place here, so numbers order like texts
TURNS_AT_ONCE = 64
SLOT = 6  # bits of a turn: an insertion before it, then its own edit, three bits each
DIGITS = SLOT * TURNS_AT_ONCE
COST = DIGITS + 2  # above the digits, two bits rank the edits of earlier turns
# From any state, the edits that follow any other can be taken up at less than this.
CATCH_UP = 10


def _digits(edits: str) -> int:
    return int("".join(str(LETTERS.index(e)) for e in edits.ljust(2)), 8)


@cache
def _choices(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """State before, state after, cost and digits of all that may be done at a turn."""
    found = []
    for state in AFTER:
        for edits, now, cost in (("", state, 0), ("I", AFTER[state], INSERT)):
            found.append((state, now, cost + DELETE, _digits(edits + "D")))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED if fault else 0
            if initial == SPEAKER[now][0]:
                found.append((state, AFTER[now], cost, _digits(edits + "K")))
            else:
                found.append((state, AFTER[now], cost + RETITLE, _digits(edits + "R")))
            if initial == "s" and now == NOTHING:
                found.append((state, SYSTEM, cost, _digits(edits + "K")))
    return found


class _Conversation:
    """Decides the edits of one conversation while its turns come in.

    A path of edits is a single whole number: its cost in the high digits, then one fixed
    slot of digits for each turn. The least number that leads to a state is the cheapest
    path and, among equals, the first by its letters. After every 64 turns the digits are
    written down and replaced by their rank. Turns are given out once all paths still
    open agree on them, so a long conversation needs little memory.
    """

    def __init__(self):
        self.open = {NOTHING: 0}
        self.blocks = []  # turns, and for each open state the state it came from and its edits
        self.turns = []
        self.state = NOTHING
        self._begin()

    def _begin(self):
        self.paths = {state: (value, state) for state, value in self.open.items()}

    def add(self, turn: tuple) -> Iterator[tuple]:
        """Take ``(turn, role, text, fault, legal)``; give out turns that are decided."""
        shift = DIGITS - SLOT * (len(self.turns) + 1)
        best = {}
        for state, after, cost, digits in _choices(turn[1][:1], turn[3]):
            if state in self.paths:
                value, origin = self.paths[state]
                value += (cost << COST) + (digits << shift)
                if after not in best or value < best[after][0]:
                    best[after] = value, origin
        least = min(value for value, _ in best.values()) + (CATCH_UP << COST)
        self.paths = {state: path for state, path in best.items() if path[0] < least}
        self.turns.append(turn)
        if len(self.turns) == TURNS_AT_ONCE:
            self._write_down()
            yield from self._decided(set(self.open))

    def _write_down(self):
        low = (1 << COST) - 1
        ranks = {digits: k for k, digits in enumerate(sorted({v & low for v, _ in self.paths.values()}))}
        edits = {s: (origin, value & ((1 << DIGITS) - 1)) for s, (value, origin) in self.paths.items()}
        self.open = {s: (v >> COST << COST) | (ranks[v & low] << DIGITS) for s, (v, _) in self.paths.items()}
        self.blocks.append((self.turns, edits))
        self.turns = []
        self._begin()

    def _decided(self, states: set[int]) -> Iterator[tuple]:
        """Turns of the blocks up to the last one that all open paths leave in one state."""
        way = []
        for turns, edits in reversed(self.blocks):
            if way or len(states) == 1:
                (state,) = states
                way.append((turns, edits[state][1]))
                states = {edits[state][0]}
            else:
                states = {edits[s][0] for s in states}
        self.blocks = self.blocks[len(way) :]
        for turns, digits in reversed(way):
            for turn, letters in zip(turns, self._slots(digits)):
                for letter in letters:
                    yield self._edited(letter, turn)

    @staticmethod
    def _slots(digits: int) -> Iterator[str]:
        text = format(digits, f"0{DIGITS // 3}o")
        for k in range(0, len(text), 2):
            yield "".join(LETTERS[int(d)] for d in text[k : k + 2]).strip()

    def _edited(self, letter: str, turn: tuple) -> tuple:
        number, role, text, fault, legal = turn
        speaker, cost = SPEAKER[self.state], {"K": 0, "R": RETITLE, "D": DELETE, "I": INSERT}[letter]
        if letter == "I":
            self.state = AFTER[self.state]
            return letter, cost, None, None, True, speaker, ""
        if letter != "D":
            cost += TRUNCATED if fault else 0
            first = self.state == NOTHING and letter == "K" and role[:1] == "s"
            self.state = SYSTEM if first else AFTER[self.state]
        return letter, cost, number, fault, legal, speaker if letter == "R" else role, text

    def close(self) -> Iterator[tuple]:
        """Give out the rest, with a reply added where the last user has none."""
        if self.turns:
            self._write_down()
        ends = {s: v for s, v in self.open.items() if s in COMPLETE}
        if USER in self.open:
            ends[USER] = self.open[USER] + (INSERT << COST)
        best = min(ends, key=ends.get)
        yield from self._decided({best})
        if best == USER:
            yield self._edited("I", (None,) * 5)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit conversations so that users and assistants take turns, at the least cost.

    Takes ``conv_id, turn, role, text``. A repaired conversation is empty, or an optional
    system turn and then pairs of a user's and an assistant's turn. Keeping a turn is free,
    a new role (``R``) or an added empty turn (``I``) costs 3, deletion (``D``) 4. Blank
    turns and repeated ones (same role and text as an earlier turn) must go; a truncated
    turn, without a full stop, question or exclamation mark at its end, costs 3 if it
    stays. Of equally cheap repairs the one whose letters come first is taken.

    Turns follow their numbers, null first, ties by role and text. Null roles and texts are
    a single space. Rows with a null ``conv_id`` are one conversation. Conversations
    stream through their task in order; none is held whole.

    Returns a row for every edit: ``conv_id, place`` (from 0), ``edit, cost, turn, fault``
    (``blank``, ``duplicate``, ``truncated`` or null), ``legal`` (whether the turn may
    follow the one before it, as they came in), ``role`` and ``text``. The repaired
    conversation is every row but the deleted ones.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(earlier))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, place long, edit string, cost long, turn long, fault string, legal boolean, role string, text string"

    def repair(batches):
        ids = None
        current, conversation, place, before, out = None, None, 0, "", []

        def note(edits):
            nonlocal place
            for edit in edits:
                out.append((current, place, *edit))
                place += 1

        def batch():
            columns = list(zip(*out)) if out else [()] * 9
            types = [ids, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string()]
            names = ["conv_id", "place", "edit", "cost", "turn", "fault", "legal", "role", "text"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for table in batches:
            ids = table.schema.field("conv_id").type
            for row in zip(*next(rows_of([table], "conv_id", "turn", "role", "text", "copy"))):
                conv_id, turn, role, text, copy = row
                if conversation is None or conv_id != current:
                    if conversation:
                        note(conversation.close())
                    current, conversation, place, before = conv_id, _Conversation(), 0, None
                said = text.rstrip(" \t\n\v\f\r")
                fault = "blank" if not said else "duplicate" if copy > 1 else None if said[-1] in ".!?" else "truncated"
                legal = before is None or before + role[:1] in ("su", "ua", "au")
                before = role[:1]
                note(conversation.add((turn, role, text, fault, legal)))
            yield batch()
            out.clear()
        if conversation:
            note(conversation.close())
            yield batch()

    return rows.mapInArrow(repair, schema)
