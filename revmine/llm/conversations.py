"""Repairing the structure of conversations with the fewest changes.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, the last by the assistant; or no turn at all. Four edits lead there: keep
a turn (cost 0), give it to the other speaker (1), delete it (2) and insert an empty
turn (5). Blank turns and repeats of an earlier turn must go. A turn that was cut off
costs 5 more if it stays. Of equally cheap repairs the one whose edits, written as
K, R, D and I, sort first is taken.

Spark puts each conversation's turns into one task in order. The task walks over the
Arrow batches with four partial repairs, one for each last speaker, and notes for every
turn how each was reached. At the end of a conversation these notes are followed back.
They take four bytes a turn; notes and turns beyond a bound lie in files of the shared
folder, so a giant conversation needs no more memory than a short one.

Turns with equal numbers are ordered by role and text, turns without a number come
first. A null text counts as blank and a null role as no speaker. Turns with a null
conversation id form one conversation. Other columns than those named are ignored, and
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.llm.storage import attempt_name, new_folder, open_input, open_output, remove_file

SPACE = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5                        # further cost of a cut-off turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)   # who spoke last in a partial repair
DUE = (USER, USER, ASSISTANT, USER)         # who speaks next
ROLES = (None, "system", "user", "assistant")
STEPS = ("D", "K", "R", "IK", "IR")         # what can happen at a turn, insertions first
TAILS = ("", "II", "I", "")                 # what completes each partial repair
FIRST, TAIL = 1 << 5, 3                     # flag of a conversation's first turn, place of its tail's length
HELD_BYTES = 32 << 20

FAULTS = BLANK, REPEATED, TRUNCATED = "blank", "duplicate", "truncated"
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
REPORT = pa.schema([*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): every turn with its first fault, in order within its task.

    The window's keys begin with the key that the turns are already placed by, so
    the texts are moved once.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn))
    said = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(said == "", BLANK).when(F.col("nth") > 1, REPEATED)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return (rows.withColumn("nth", nth).select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", by_turn, "role", "text"))


def reached(last: int, edit: str, role: str) -> int | None:
    """Who speaks last after an edit, or None if the edit isn't allowed there."""
    if edit == "D":
        return last
    if edit != "K":
        return DUE[last]
    speaker = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role)
    return speaker if speaker == DUE[last] or speaker == SYSTEM and last == START else None


@cache
def advance(paths: tuple, kind: tuple[str, str | None]) -> tuple[tuple, int, bytes]:
    """Extend the cheapest partial repairs by one turn, given its role's initial and its fault.

    ``paths`` has (cost, rank of its edits in sorting order) for every last speaker.
    Returned are the new ones less their least cost, that cost, and for each of them
    where it came from: the earlier speaker and the step, in one byte. Costs stay
    close together, so there are few different arguments.
    """
    role, fault = kind
    best: dict[int, tuple] = {}
    for last, path in enumerate(paths):
        for number, step in enumerate(STEPS):
            if path is None or fault in (BLANK, REPEATED) and step != "D":
                continue
            to, cost = last, path[0] + (CUT_OFF if fault == TRUNCATED and step != "D" else 0)
            for edit in step:
                to, cost = (None if to is None else reached(to, edit, role)), cost + COSTS[edit]
            if to is not None:
                best[to] = min(best.get(to, (cost + 1,)), (cost, path[1], step, last | number << 2))
    ranked = sorted(best, key=lambda to: best[to][1:3])
    least = min(path[0] for path in best.values())
    return (tuple((best[to][0] - least, ranked.index(to)) if to in best else None for to in range(4)), least,
            bytes(best[to][3] if to in best else 0 for to in range(4)))


class Spool:
    """Blocks of bytes, kept in memory up to a bound and beyond it in a file of the shared folder."""

    def __init__(self, folder: str, room: int):
        self.folder, self.room, self.blocks, self.out = folder, room, [], None

    def add(self, block: bytes) -> None:
        if self.out is None and len(block) <= self.room:
            self.blocks.append(block)
            self.room -= len(block)
            return
        if self.out is None:
            self.name = f"{attempt_name('turns')}-{os.urandom(4).hex()}"
            self.out, self.at = open_output(self.folder, self.name), 0
        self.out.write(block)
        self.blocks.append((self.at, len(block)))
        self.at += len(block)

    def read(self, backwards: bool = False) -> Iterator[bytes]:
        """All blocks once; their file goes afterwards."""
        source = None
        if self.out is not None:
            self.out.close()
            source = open_input(self.folder, self.name)
        for block in reversed(self.blocks) if backwards else self.blocks:
            if isinstance(block, tuple):
                source.seek(block[0])
                block = source.read(block[1])
            yield block
        if source is not None:
            source.close()
            remove_file(self.folder, self.name)


class Repair:
    """The search for one conversation's cheapest repair."""

    def __init__(self, folder: str, room: int):
        self.spool = lambda: Spool(folder, room)
        self.paths, self.notes = ((0, 0), None, None, None), self.spool()

    def add(self, kinds: list[tuple[str, str | None]]) -> None:
        notes, paths = bytearray(), self.paths
        for kind in kinds:
            paths, _, note = advance(paths, kind)
            notes += note
        self.paths = paths
        self.notes.add(bytes(notes))

    def steps(self) -> Iterator[bytes]:
        """The number of the step taken at every turn, in the blocks in which turns were added."""
        last = min((path[0] + COSTS["I"] * len(TAILS[to]), path[1], to)
                   for to, path in enumerate(self.paths) if path is not None)[2]
        back, tail, left = self.spool(), len(TAILS[last]) << TAIL, len(self.notes.blocks)
        for notes in self.notes.read(backwards=True):
            steps = bytearray(len(notes) // 4)
            for i in reversed(range(len(steps))):
                note = notes[4 * i + last]
                steps[i], last = note >> 2 | tail, note & 3
                tail = 0
            left -= 1
            if left == 0:
                steps[0] |= FIRST
            back.add(bytes(steps))
        return back.read(backwards=True)


def edited(turns: pa.RecordBatch, steps: bytes, last: int) -> tuple[pa.RecordBatch, int]:
    """The edits of consecutive turns, one row each; ``last``: who spoke last before them."""
    near, own, edits, roles, costs = [], [], [], [], []
    before, fault = turns["role"].to_pylist(), turns["fault"].to_pylist()
    for i, step in enumerate(steps):
        if step & FIRST:
            last = START
        for edit in STEPS[step & 7] + "I" * (step >> TAIL & 3):
            inserted = edit == "I"
            if edit != "D":
                last = reached(last, edit, before[i][:1])
            near.append(i)
            own.append(None if inserted else i)
            edits.append(edit)
            roles.append(None if edit == "D" else before[i] if edit == "K" else ROLES[last])
            costs.append(COSTS[edit] + (CUT_OFF if fault[i] == TRUNCATED and edit in "KR" else 0))
    own = pa.array(own, pa.int64())
    text = turns["text"].take(own)
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].take(pa.array(near, pa.int64())), turns["turn"].take(own), turns["role"].take(own),
         turns["fault"].take(own), pa.array(edits, pa.string()), pa.array(costs, pa.int64()),
         pa.array(roles, pa.string()), text.fill_null("")],
        ["conv_id", "turn", "old_role", "fault", "edit", "cost", "role", "text"]), last


def repair_turns(turns: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """The edits that repair every conversation, with ``role`` and ``text`` as they leave each turn.

    The rows without ``edit = 'D'`` are the repaired conversations. A conversation's
    rows stand together in one partition, in order. Inserted turns have no number and
    no old role. ``turns``: conv_id, turn, role, text. ``held_bytes`` bounds what a task
    holds of an open conversation's turns, and of the notes on them.
    """
    folder = new_folder(turns.sparkSession, "conversations")

    def finished(repair: Repair, rows: Spool) -> Iterator[pa.RecordBatch]:
        last = START
        for part, steps in zip(rows.read(), repair.steps(), strict=True):
            with pa.ipc.open_stream(part) as stream:
                edits, last = edited(stream.read_next_batch(), steps, last)
            yield edits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = rows = open_id = None  # the conversation that may go on in the next batch

        def extend(part: pa.RecordBatch, kinds: list) -> None:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema) as stream:
                stream.write_batch(part)
            rows.add(sink.getvalue().to_pybytes())
            repair.add(kinds)

        for batch in batches:
            ids = batch["conv_id"].to_pylist()
            if not ids:
                continue
            roles, fault = batch["role"].to_pylist(), batch["fault"].to_pylist()
            kinds = [(role[:1], why) for role, why in zip(roles, fault, strict=True)]
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            if repair is not None:
                if ids[0] == open_id:
                    extend(batch.slice(0, cuts[1]), kinds[:cuts[1]])
                    cuts = cuts[1:]
                    if len(cuts) == 1:
                        continue
                yield from finished(repair, rows)
            steps = []
            for start, stop in zip(cuts[:-2], cuts[1:-1], strict=True):  # those that end in this batch
                repair = Repair(folder, held_bytes)
                repair.add(kinds[start:stop])
                steps += repair.steps()
            if steps:
                yield edited(batch.slice(cuts[0], cuts[-2] - cuts[0]), b"".join(steps), START)[0]
            repair, rows, open_id = Repair(folder, held_bytes), Spool(folder, held_bytes), ids[-1]
            extend(batch.slice(cuts[-2]), kinds[cuts[-2]:])
        if repair is not None:
            yield from finished(repair, rows)

    fields = turns.schema
    schema = T.StructType([
        T.StructField("conv_id", fields["conv_id"].dataType), T.StructField("turn", fields["turn"].dataType),
        T.StructField("old_role", T.StringType()), T.StructField("fault", T.StringType()),
        T.StructField("edit", T.StringType()), T.StructField("cost", T.LongType()),
        T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return faults(turns).mapInArrow(run, schema)


def conversation_reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_turns`: what was wrong, and the repair in short.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles
    don't follow each other, ``audit`` has the edits' initials and ``repaired_sha256``
    hashes the repaired turns, written ``role:text`` on a line each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id = report = None
        done = []
        for batch in batches:
            columns = [batch[name].to_pylist() for name in
                       ("conv_id", "turn", "old_role", "fault", "edit", "cost", "role", "text")]
            for conv_id, turn, old_role, fault, edit, cost, role, text in zip(*columns, strict=True):
                if report is None or conv_id != open_id:
                    if report is not None:
                        done.append(report.row(open_id))
                    open_id, report = conv_id, Report()
                report.add(turn, old_role, fault, edit, cost, role, text)
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, REPORT.insert(0, batch.schema.field("conv_id")))
                done = []
        if report is not None:
            done.append(report.row(open_id))
            yield pa.RecordBatch.from_pylist(done, REPORT.insert(0, batch.schema.field("conv_id")))

    counts = [T.StructField(name, T.LongType()) for name in COUNTS]
    return edits.mapInArrow(run, T.StructType([
        T.StructField("conv_id", edits.schema["conv_id"].dataType), *counts,
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())]))


class Report:
    """The running figures of one conversation."""

    def __init__(self):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.turn = self.role = None
        self.edits, self.hash, self.lines = [], hashlib.sha256(), 0

    def add(self, turn, old_role, fault, edit, cost, role, text) -> None:
        if edit != "I":
            if turn is not None:
                self.counts["gaps"] += 0 if self.turn is None else max(0, turn - self.turn - 1)
                self.turn = turn
            if fault is not None:
                self.counts[fault] += 1
            if self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.role = old_role[:1]
        self.counts["cost"] += cost
        self.edits.append(edit)
        if edit != "D":
            self.hash.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self, conv_id) -> dict:
        return {"conv_id": conv_id, **self.counts, "audit": "".join(self.edits), "repaired_sha256": self.hash.hexdigest()}
