"""Repair the structure of conversations with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn can be kept (K, free), given the role user or assistant
(R, 3) or deleted (D, 4), and an empty turn of either role can be inserted anywhere (I, 3).
A turn with a fault has to go if it is blank or repeats an earlier turn of the
conversation; one whose text breaks off costs 3 more if it stays. Of equally cheap repairs
the one whose letters come first in the alphabet is taken.

Turns are dealt by conversation and streamed in order, so a conversation of any length
takes one task's time but not its memory. A first pass runs from the last turn to the first
and notes beside each turn what every state of the conversation would still cost
after it, packed into one number: the back pointers, which Spark keeps and spills with the rows.
A second pass runs forwards and takes the best edit at each turn. Both carry their state
from one Arrow batch to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaintables.llm import common

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
USER, ASSISTANT = "user", "assistant"
#: State of a repaired conversation so far: nothing, after the system turn, after a user's, after an assistant's.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: Turns to add at the end of each state.
CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), ASKED: (ASSISTANT,), ANSWERED: ()}

#: Kept, inserted and deleted turns in order. ``turn`` and ``old_role`` are null for inserted ones, ``role`` and ``text`` for deleted ones.
REPAIRED = "conv_id long, turn long, edit string, fault string, cost long, old_role string, role string, text string"


def options(state: int, initial: str, fault: str | None) -> list[tuple[str, int, int, str | None]]:
    """What can be done with a turn: letters, cost, next state, role that it gets (null: its own).

    The letters never begin alike, and come in alphabetical order.
    """
    found = [("D", DELETE, state, None)]
    if fault in ("blank", "duplicate"):
        return found
    extra = CUT_OFF if fault == "truncated" else 0
    asked = state == ASKED
    due, other = (ASSISTANT, USER) if asked else (USER, ASSISTANT)
    after = {USER: ASKED, ASSISTANT: ANSWERED}
    # An inserted turn takes the place of the one that is due, and this turn follows it.
    if initial == other[0]:
        found.append(("IK", INSERT + KEEP + extra, after[other], None))
    found.append(("IR", INSERT + REROLE + extra, after[other], other))
    if initial == due[0]:
        found.append(("K", KEEP + extra, after[due], None))
    elif initial == "s" and state == START:
        found.append(("K", KEEP + extra, SYSTEM, None))
    found.append(("R", REROLE + extra, after[due], due))
    return found


def costs_before(after: list[int], initial: str, fault: str | None) -> list[int]:
    """Least cost from each state on, given the costs after this turn; the smallest is set to zero."""
    found = [min(cost + after[to] for _, cost, to, _ in options(state, initial, fault)) for state in range(4)]
    least = min(found)
    return [c - least for c in found]


def marked(conversations: DataFrame) -> DataFrame:
    """Turns with their ``fault``: blank, duplicate, truncated or null."""
    turns = conversations.selectExpr("cast(conv_id as bigint) conv_id", "cast(turn as bigint) turn", "role", "text")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return turns.withColumn("_again", earlier).selectExpr(
        "conv_id", "turn", "role", "text",
        r"case when text is null or not text rlike '[^\\x20\\x09-\\x0D]' then 'blank' when _again then 'duplicate'"
        r" when not text rlike '[.!?][\\x20\\x09-\\x0D]*\\z' then 'truncated' end fault")


def repair(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation with their edits (columns ``REPAIRED``), whole conversations one after another, in order.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. A null
    turn comes first; turns with equal numbers follow their role and text. A null text is blank,
    a null role is none of the three. A null ``conv_id`` is a conversation like any other. An empty table gives no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("ahead", pa.int64())])
    ending = [sum(INSERT for _ in CLOSING[state]) for state in range(4)]

    def look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, costs = (), ending
        for batch in batches:
            ahead = []
            for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
                if here != (conv,):
                    here, costs = (conv,), ending
                ahead.append(sum(min(c, 255) << 8 * state for state, c in enumerate(costs)))
                costs = costs_before(costs, (role or "")[:1], fault)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ahead, pa.int64())], schema=schema)

    out = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("cost", pa.int64()),
                     ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, state = (), START

        def inserted(role: str) -> tuple:
            return (*here, None, "I", None, INSERT, None, role, "")

        for batch in batches:
            rows = []
            for conv, turn, role, text, fault, ahead in zip(*(c.to_pylist() for c in batch.columns)):
                if here != (conv,):
                    rows += map(inserted, CLOSING[state])
                    here, state = (conv,), START
                letters, cost, to, given = min(options(state, (role or "")[:1], fault), key=lambda o: (o[1] + (ahead >> 8 * o[2] & 255), o[0]))
                if letters[0] == "I":
                    rows.append(inserted(ASSISTANT if state == ASKED else USER))
                    cost -= INSERT
                deleted = letters == "D"
                rows.append((conv, turn, letters[-1], fault, cost, role, None if deleted else given or role, None if deleted else text))
                state = to
            yield common.rows_of(out, zip(*rows) if rows else [[]] * 8)
        if here and CLOSING[state]:
            yield common.rows_of(out, zip(*map(inserted, CLOSING[state])))

    # The second sort finds whole conversations in each partition already.
    first = (marked(conversations).repartition("conv_id")
             .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc_nulls_last("role"), F.desc_nulls_last("text")))
    noted = first.mapInArrow(look_ahead, "conv_id long, turn long, role string, text string, fault string, ahead long")
    return noted.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")).mapInArrow(edit, REPAIRED)


class Findings:
    """What ``report`` says of one conversation, gathered turn by turn."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.distinct = 0
        self.lowest = self.turn = self.initial = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.between = b""

    def add(self, turn: int | None, edit: str, fault: str | None, cost: int, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.turn:
            self.lowest = turn if self.lowest is None else self.lowest
            self.turn = turn
            self.distinct += 1
        if edit != "I":
            initial = (old_role or "")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        if edit != "D":
            self.digest.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = self.turn - self.lowest + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of a ``repair`` result, which must come straight from there.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that fault,
    ``illegal`` neighbours that no sound conversation has, ``cost`` is the price of the repair, ``audit`` lists
    its edits, and ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.
    """
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in REPORT.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            done = []
            for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if found is None or found.conv_id != conv:
                    if found:
                        done.append(found.row())
                    found = Findings(conv)
                found.add(*turn)
            yield common.rows_of(schema, zip(*done) if done else [[]] * len(schema))
        if found:
            yield common.rows_of(schema, zip(found.row()))

    return repaired.mapInArrow(run, REPORT)
