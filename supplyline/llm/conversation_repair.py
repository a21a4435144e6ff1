"""Repair of conversations whose turns are missing, repeated, empty or out of role.

A sound conversation is empty or holds one leading system turn at most and then
pairs of a user and an assistant turn. Turns are edited one by one: kept (``K``),
given the role that is due (``R``), deleted (``D``), or an empty turn is
inserted (``I``). The cheapest edits are found by dynamic programming over the
four states that a repaired conversation can be in.

Rows are shuffled by conversation and sorted by turn, and the programme walks
through the sorted rows. What it carries from one Arrow batch to the next does
not grow with the conversation: the cost of each state, a running digest of the
turns repaired on the way to it, and the order in which the edits of all states
sort. Only the way back grows, by two bytes a turn, and is spilled.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import cache
from tempfile import TemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.operators.joins import broadcast_if_small
from supplyline.session import python_partitions, ship_package

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: States of a repaired conversation: empty, after a system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may be added in each state, other than a leading system turn, and what is still to insert at the end.
DUE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: No state is ever worth more than this beyond the cheapest one: two inserted turns, or a deleted and an inserted one.
MOST_AHEAD = DELETE + INSERT

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SPACES = " \t\n\x0b\f\r"
#: Steps of one conversation that a task holds in memory before it writes them to a temporary file.
STEPS_HELD = 1 << 20

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
REPAIRED = "conv_id long, place long, role string, text string, edit string, turn long"


class Step(NamedTuple):
    """What one turn does to the states in ``layer``."""

    layer: tuple[tuple[int, int], ...]  # (state, cost beyond the cheapest), in the order in which their edits sort
    cost: int  # by which the cheapest state became dearer
    moves: tuple[tuple[int, str, bytes, bytes | None], ...]  # per state: place in the last layer, edits, text before, role


STEPS: list[Step] = []
START = ((EMPTY, 0),)


def choices(state: int, initial: str, fault: int):
    """``(edit, next state, cost)`` for a turn with this first letter of its role."""
    yield "D", state, DELETE
    if fault in (BLANK, DUPLICATE):
        return
    extra = CUT_OFF if fault == TRUNCATED else 0
    if initial == "s" and state == EMPTY:
        yield "K", SYSTEM, extra
    elif initial == "sua"[DUE[state] - 1]:
        yield "K", DUE[state], extra
    yield "R", DUE[state], REROLE + extra


def inserted(state: int, number: int) -> tuple[int, bytes]:
    """The state after ``number`` empty turns, and these turns as text."""
    text = b""
    for _ in range(number):
        text += (b"" if state == EMPTY else b"\n") + ROLES[DUE[state]].encode() + b":"
        state = DUE[state]
    return state, text


@cache
def advance(layer: tuple[tuple[int, int], ...], initial: str, fault: int) -> int:
    """The number of the :class:`Step` for a turn; there are few, as cost counts from the cheapest state.

    Of equally cheap ways to a state the one whose edits sort first is kept.
    Edits up to a turn end with that turn's letter, so none is the beginning of
    another and later edits never change their order.
    """
    found: dict[int, tuple] = {}
    for place, (state, cost) in enumerate(layer):
        for number in range(3):
            at, text = inserted(state, number)
            for edit, after, price in choices(at, initial, fault):
                way = cost + number * INSERT + price, place, "I" * number + edit
                if after not in found or way < found[after][0]:
                    role = None if edit == "D" else b"" if edit == "K" else ROLES[after].encode()
                    found[after] = way, text + (b"\n" if at != EMPTY and role is not None else b""), role
    least = min(way[0] for way, _, _ in found.values())
    kept = sorted(((way[1:], way[0] - least, state, text, role) for state, (way, text, role) in found.items()
                   if way[0] <= least + MOST_AHEAD), key=lambda k: k[0])
    STEPS.append(Step(tuple((state, cost) for _, cost, state, _, _ in kept), least,
                      tuple((*way, text, role) for way, _, _, text, role in kept)))
    return len(STEPS) - 1


class Trail:
    """The steps of one conversation.

    Beyond :data:`STEPS_HELD` they go to an unnamed temporary file, which is the
    task's own and vanishes with it; a task that runs again writes its own.
    """

    def __init__(self):
        self.held, self.file, self.blocks = array("H"), None, 0

    def add(self, step: int) -> None:
        self.held.append(step)
        if len(self.held) == STEPS_HELD:
            self.file = self.file or TemporaryFile()
            self.held.tofile(self.file)
            self.held, self.blocks = array("H"), self.blocks + 1

    def edits(self, place: int) -> str:
        """All edits on the way to the state at ``place`` in the last layer."""
        parts = []
        for block in range(self.blocks, -1, -1):
            if block < self.blocks:
                self.file.seek(block * STEPS_HELD * self.held.itemsize)
                self.held = array("H")
                self.held.fromfile(self.file, STEPS_HELD)
            letters = []
            for step in reversed(self.held):
                place, edits, _, _ = STEPS[step].moves[place]
                letters.append(edits)
            parts.append("".join(reversed(letters)))
        if self.file:
            self.file.close()
        return "".join(reversed(parts))


class Conversation:
    """Running account of one conversation whose turns arrive in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.layer, self.cost, self.digests, self.trail = START, 0, [hashlib.sha256()], Trail()
        self.faults, self.illegal = [0, 0, 0, 0], 0
        self.first = self.last = self.before = None
        self.numbers = 0

    def add(self, turn: int | None, role: bytes, text: bytes, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        initial = role[:1].decode("latin-1")
        if self.before:
            if fault != BLANK and self.before == (turn, role, text):
                fault = DUPLICATE
            self.illegal += self.before[1][:1].decode("latin-1") + initial not in ("su", "ua", "au")
        self.before = turn, role, text
        self.faults[fault] += 1

        number = advance(self.layer, initial if initial in ("s", "u", "a") else "", fault)
        self.trail.add(number)
        self.layer, cost, moves = STEPS[number]
        self.cost += cost
        digests = []
        for place, _, inserts, new_role in moves:
            digest = self.digests[place]
            if new_role is not None:
                digest = digest.copy()
                digest.update(inserts + (new_role or role) + b":")
                digest.update(text)
            elif inserts:
                digest = digest.copy()
                digest.update(inserts)
            digests.append(digest)
        self.digests = digests

    def report(self) -> tuple:
        """A row of :data:`REPORT`."""
        cost, place, ending, state = min((cost + INSERT * len(ENDING[state]), place, ENDING[state], state)
                                         for place, (state, cost) in enumerate(self.layer))
        digest = self.digests[place]
        digest.update(inserted(state, len(ending))[1])
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults[BLANK:], self.illegal, self.cost + cost, self.trail.edits(place) + ending,
                digest.hexdigest())


def turn_order() -> list[Column]:
    """Turns in order, those without a number first; equal numbers go by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def plain_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` without nulls in the last two."""
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``, the first fault of each turn.

    Copies within one turn number are left to the walk through the sorted rows,
    where they are neighbours. Other copies need the first place of their role and
    text in the conversation, which only texts that do occur under several numbers
    are joined to.
    """
    place = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)))
    turns = turns.withColumn("content", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    first = (turns.groupBy("conv_id", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("first < last").select(F.col("conv_id").alias("of"), F.col("content").alias("same"), "first"))
    turns = turns.join(broadcast_if_small(first), F.col("conv_id").eqNullSafe(F.col("of"))
                       & (F.col("content") == F.col("same")), "left")
    end = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    fault = (F.when(end == "", BLANK).when(F.col("first") < place, DUPLICATE)
             .when(~end.isin(*".!?"), TRUNCATED).otherwise(SOUND))
    return turns.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def inspect_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Returns a row
    per ``conv_id``: missing turn numbers (``gaps``), turns by their first fault
    (``blank``; ``duplicate``, role and text were there before; ``truncated``, the
    text does not end with ``.``, ``!`` or ``?``), neighbours whose roles may not
    follow each other (``illegal``), the ``cost`` of the repair, its edits in order
    (``audit``; of equally cheap ones those that sort first), and the SHA-256 of the
    repaired turns as ``role:text`` lines.

    Blank and duplicate turns are always deleted. Keeping a truncated one costs 1.
    A null role or text counts as empty, turns without a number come first, rows of
    one number go by role and text, and a repeated row is a duplicate. A
    conversation in ``expected`` (column ``conv_id``) that has no turns is reported
    as sound and empty. Without any rows the result has none.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = with_faults(plain_turns(turns))
    if expected is not None:  # a row without a fault stands for the conversation itself and sorts before its turns
        ids = expected.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)

    def walk(batches):
        current = None
        for batch in batches:
            done = []
            columns = [batch.column(i) for i in range(5)]
            columns[2:4] = [c.cast(pa.large_binary()) for c in columns[2:4]]
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.report())
                    current = Conversation(conv_id)
                if fault is not None:
                    current.add(turn, role, text, fault)
            yield as_batch(done, schema)
        if current:
            yield as_batch([current.report()], schema)

    schema = arrow_schema(REPORT)
    ordered = (rows.repartition(python_partitions(spark), "conv_id")
               .sortWithinPartitions("conv_id", F.col("fault").isNotNull(), *turn_order()))
    return ordered.mapInArrow(walk, REPORT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place`` (from 0), ``role, text, edit`` and the original ``turn``.

    ``edit`` is ``K``, ``R`` or ``I``; inserted turns have an empty text and no
    ``turn``. Null values, ties and repeated rows are treated as by
    :func:`inspect_conversations`, whose edits are applied here.
    """
    spark = turns.sparkSession
    edits = inspect_conversations(turns).select("conv_id", "audit")
    rows = plain_turns(turns).unionByName(edits, allowMissingColumns=True)

    def apply(batches):
        conv_id, audit, at, place, state = None, "", 0, 0, EMPTY
        for batch in batches:
            out = []
            for new_id, turn, role, text, new_audit in zip(*(c.to_pylist() for c in batch.columns)):
                if new_audit is not None:  # sorts before the turns of its conversation
                    conv_id, audit, at, place, state = new_id, new_audit, 0, 0, EMPTY
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = SYSTEM if edit == "K" and role[0] == "s" else DUE[state]
                        out.append((conv_id, place, role if edit == "K" else ROLES[state], text, edit, turn))
                        place += 1
                while audit[at:at + 1] == "I":
                    state = DUE[state]
                    out.append((conv_id, place, ROLES[state], "", "I", None))
                    at, place = at + 1, place + 1
            yield as_batch(out, schema)

    schema = arrow_schema(REPAIRED)
    ordered = (rows.repartition(python_partitions(spark), "conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), *turn_order()))
    return ordered.mapInArrow(apply, REPAIRED)


def arrow_schema(columns: str) -> pa.Schema:
    """An Arrow schema of 64-bit integers and strings from a Spark schema string."""
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                      for name, kind in (c.split() for c in columns.split(","))])


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
