"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A repaired conversation may open with a system turn, then user and assistant take turns, and the assistant has the
last word. Of all ways to get there, the cheapest edits win: every turn is kept, given to the other speaker or
deleted, and empty turns may be inserted.

Turns stream by in order. For each point that a repaired conversation can be at, the best edits so far survive,
as a branch of a tree that points backwards. Once all survivors share a branch, its edits are final and leave the
tree, so that a long conversation needs memory only for what is still undecided. Equally cheap edits are told
apart by their letters from the first undecided turn on: survivors keep their alphabetical order, which
decides about everything that follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
ENDINGS = ".!?"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANK, REPEATED, TRUNCATED = "blank", "duplicate", "truncated"
USER, ASSISTANT = "user", "assistant"
BATCH_ROWS = 2048

# Where a repaired conversation can be, and which turns may come next there.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWING = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
             AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
SPEAKERS = {"u": USER, "a": ASSISTANT}
# What it can cost at most to go on from the second place with the turns that suit the first.
CATCH_UP = {(START, AFTER_ASSISTANT): DELETE, (START, AFTER_USER): DELETE + INSERT, (AFTER_SYSTEM, AFTER_ASSISTANT): 0,
            (AFTER_SYSTEM, AFTER_USER): INSERT, (AFTER_USER, AFTER_ASSISTANT): INSERT, (AFTER_ASSISTANT, AFTER_USER): INSERT}


def insertions(place: int) -> list[tuple[int, int, str]]:
    """(place, cost, letters) after none, one or two inserted turns; more would only lead back."""
    found = [(place, 0, "")]
    for _ in range(2):
        place = next(FOLLOWING[place][c] for c in "ua" if c in FOLLOWING[place])
        found.append((place, found[-1][1] + INSERT, found[-1][2] + "I"))
    return found


def choices(place: int, initial: str, must_go: bool, cut_off: bool) -> list[tuple[int, int, str]]:
    """(place, cost, letters) for everything that can be done with a turn, turns inserted before it included.

    Inserting before a deleted turn is never needed: the same turn can be inserted after it."""
    found = [(place, DELETE, "D")]
    for at, cost, letters in [] if must_go else insertions(place):
        cost += CUT_OFF * cut_off
        for c, after in FOLLOWING[at].items():
            if c == initial:
                found.append((after, cost, letters + "K"))
            if c in SPEAKERS:
                found.append((after, cost + REROLE, letters + "R"))
    return found


@dataclass(slots=True)
class Step:
    """The edits at one turn, after those of ``before``. ``uses`` counts the steps that build on it and the survivors that end in it."""

    before: Step | None
    letters: str
    turn: object
    uses: int = 0


@dataclass
class Repair:
    """The cheapest edits of one conversation, found turn by turn. ``emit(letters, turn)`` gets them as they become final."""

    emit: Callable[[str, object], None]
    root: Step = field(default_factory=lambda: Step(None, "", None, 1))
    cost: int = 0
    undecided: int = 0
    patience: int = 8

    # What follows from survivors (place, cost beyond the cheapest, alphabetical rank) and a kind of turn. There
    # are few of either, as places that can't win any more are dropped.
    moves: ClassVar[dict[tuple, tuple]] = {}

    def __post_init__(self) -> None:
        self.places: tuple = ((START, 0, 0),)
        self.heads = [self.root]

    @classmethod
    def move(cls, places: tuple, kind: tuple) -> tuple[int, tuple, list[tuple[int, str]]]:
        """(cost of the cheapest, new places, and for each the survivor it comes from with its letters)."""
        best: dict[int, tuple] = {}
        for i, (place, cost, rank) in enumerate(places):
            for after, more, letters in choices(place, *kind):
                best[after] = min(best.get(after, (cost + more, rank, letters, i)), (cost + more, rank, letters, i))
        kept = {p: b for p, b in best.items()
                if not any((p, q) in CATCH_UP and b[0] > c[0] + CATCH_UP[p, q] for q, c in best.items())}
        least = min(b[0] for b in kept.values())
        order = sorted(kept, key=lambda p: kept[p][1:3])
        return least, tuple((p, kept[p][0] - least, order.index(p)) for p in kept), [(b[3], b[2]) for b in kept.values()]

    def add(self, turn: object, initial: str, must_go: bool, cut_off: bool) -> None:
        situation = (self.places, (initial if initial in ("s", "u", "a") else "", must_go, cut_off))
        if situation not in self.moves:
            self.moves[situation] = self.move(*situation)
        cost, self.places, sources = self.moves[situation]
        self.cost += cost
        heads = []
        for source, letters in sources:
            before = self.heads[source]
            before.uses += 1
            heads.append(Step(before, letters, turn, 1))
        for old in self.heads:
            self.release(old)
        self.heads = heads
        self.undecided += 1
        if self.undecided >= self.patience:
            self.settle()
            self.patience = 8 + 2 * self.undecided

    def release(self, step: Step | None) -> None:
        """One use less; a step without any is forgotten, and so on backwards."""
        while step is not None:
            step.uses -= 1
            if step.uses:
                return
            before, step.before = step.before, None
            step = before

    def settle(self) -> None:
        """Emits the steps that all survivors share."""
        path, step = [], self.heads[0]
        while step is not self.root:
            path.append(step)
            step = step.before
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.before = None
            self.emit(self.root.letters, self.root.turn)
        self.undecided = len(path)

    def finish(self) -> int:
        """Emits what is left, turns inserted at the end included, and returns the cost of all edits."""
        ends = []
        for (place, cost, rank), head in zip(self.places, self.heads):
            ends += [(cost + more, rank, letters, head) for at, more, letters in insertions(place) if at in (START, AFTER_ASSISTANT)]
        more, _, letters, winner = min(ends, key=lambda e: e[:3])
        for head in self.heads:
            if head is not winner:
                self.release(head)
        self.heads = [winner]
        self.settle()
        if letters:
            self.emit(letters, None)
        return self.cost + more


def repeated_turns(rows: DataFrame) -> DataFrame:
    """(conv, turn, content): turns whose speaker and text occurred at an earlier turn of their conversation.

    ``rows`` has these columns. Only they are shuffled; the first turn of a content combines before the shuffle."""
    turn = F.struct("turn")
    spans = (rows.groupBy("conv", "content").agg(F.min(turn).alias("first"), F.max(turn).alias("last"))
             .filter("first < last").select(F.col("conv").alias("c"), F.col("content").alias("k"), "first"))
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("content") == F.col("k"))
    return rows.join(spans, same).filter(turn > F.col("first")).select("conv", "turn", "content").distinct()


def _ordered(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns, each conversation in one partition and in order, with what is wrong with each.

    Before the turns of each number come notes (without text) of contents that occurred earlier, so that no task has
    to remember a conversation's texts."""
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = df.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    content = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b"))
    bare = F.rtrim("text", F.lit(WHITE))
    fault = F.when(bare == "", BLANK).when(~F.right(bare, F.lit(1)).isin(*ENDINGS), TRUNCATED)
    rows = rows.withColumns({"content": content, "fault": fault})
    notes = repeated_turns(rows.select("conv", "turn", "content")).select(
        "conv", "turn", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "content", F.lit(None).cast("string").alias("fault"))
    return (rows.union(notes).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
            .select("conv", "turn", "role", "text", "content.a", "content.b", "fault"))


class Script:
    """Turns final edits of one conversation into (edit, role, text), a deleted turn as it was."""

    def __init__(self) -> None:
        self.place, self.lines = START, []

    def write(self, letters: str, turn: tuple[str, str] | None) -> None:
        for edit in letters:
            role, text = turn if edit != "I" else ("", "")
            if edit != "D":
                initial = role[:1] if edit == "K" else next(c for c in SPEAKERS if c in FOLLOWING[self.place])
                self.place = FOLLOWING[self.place][initial]
                role = role if edit == "K" else SPEAKERS[initial]
            self.lines.append((edit, role, text))

    def take(self) -> list[tuple[str, str, str]]:
        lines, self.lines = self.lines, []
        return lines


@dataclass
class Report:
    """What is wrong with one conversation, counted as its turns pass by."""

    lowest: int | None = None
    turns: int = 0
    turn: int | None = None
    faults: dict[str, int] = field(default_factory=lambda: {BLANK: 0, REPEATED: 0, TRUNCATED: 0})
    illegal: int = 0
    initial: str | None = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.turn:
            self.lowest, self.turn, self.turns = turn if self.lowest is None else self.lowest, turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial

    def counts(self) -> list[int]:
        gaps = self.turn - self.lowest + 1 - self.turns if self.turns else 0
        return [gaps, *self.faults.values(), self.illegal]


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv, edits, counts) along sorted turns: edits as they become final, and counts with the last of a conversation."""
    going, conv = False, None
    for batch in batches:
        for key, turn, role, text, a, b, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if not going or key != conv:
                if going:
                    cost = repair.finish()
                    yield conv, script.take(), [*report.counts(), cost]
                going, conv, at, noted, last = True, key, turn, set(), None
                script, report = Script(), Report()
                repair = Repair(script.write)
            if turn != at:
                at, noted, last = turn, set(), None
            if role is None:
                noted.add((a, b))
                continue
            if fault != BLANK and ((a, b) == last or (a, b) in noted):
                fault = REPEATED
            last = (a, b)
            report.add(turn, role[:1], fault)
            repair.add((role, text), role[:1], fault in (BLANK, REPEATED), fault == TRUNCATED)
            if script.lines:
                yield conv, script.take(), None
    if going:
        cost = repair.finish()
        yield conv, script.take(), [*report.counts(), cost]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The edits that repair every conversation, in order: ``conv``, place (from 1), edit, role and text.

    Edits are K (kept), R (given to the other speaker), I (inserted, with empty text) and D (deleted, shown as it
    was). Without the deleted ones the rows are the repaired conversations. Turns count in order of ``turn``,
    nulls first, then of role and text. Blank turns and those that repeat an earlier one are always deleted; a
    turn that doesn't end in . ! or ? costs extra if it stays. A null role or text counts as one space. Rows with
    a null ``conv`` are one conversation. A table without rows has no edits. Other columns are left out."""
    schema = pa.schema([("conv", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for key, edits, counts in _edits(batches):
            for edit in edits:
                place += 1
                yield key, place, *edit
            place = 0 if counts else place

    rows = _ordered(df, conv, turn, role, text).mapInArrow(lambda b: _batches(lines(b), schema), "conv long, place long, edit string, role string, text string")
    return rows.withColumnRenamed("conv", conv)


def audit_conversations(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: what is wrong with it and what ``repair_conversations`` does about it.

    Returns ``conv``, gaps (numbers missing between the first and the last turn), blank, duplicate, truncated (turns by
    their first fault in this order), illegal (neighbours that can't follow each other), cost, audit (the letters of
    all edits) and repaired_sha256 (of the repaired turns as role:text lines). The text is digested as it streams by."""
    names = ["gaps", BLANK, REPEATED, TRUNCATED, "illegal", "cost"]
    schema = pa.schema([("conv", pa.int64()), *[(n, pa.int64()) for n in names], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        letters, digest, between = [], hashlib.sha256(), ""
        for key, edits, counts in _edits(batches):
            for edit, who, said in edits:
                letters.append(edit)
                if edit != "D":
                    digest.update(f"{between}{who}:{said}".encode())
                    between = "\n"
            if counts:
                yield key, *counts, "".join(letters), digest.hexdigest()
                letters, digest, between = [], hashlib.sha256(), ""

    kind = f"conv long, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    return _ordered(df, conv, turn, role, text).mapInArrow(lambda b: _batches(reports(b), schema), kind).withColumnRenamed("conv", conv)
