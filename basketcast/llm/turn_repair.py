"""Repairs conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a
user turn and an assistant turn. Each conversation is brought into that form by
the cheapest edits of its turns:

    Keep    the turn stays                                         costs 0
    Rerole  it stays, as a user or assistant turn                  costs 1
    Delete  it goes; needed for blank and duplicate turns          costs 2
    Insert  a user or assistant turn without text, anywhere        costs 5

A kept or reroled turn whose text is truncated costs 5 more. Of equally cheap
repairs, the one whose edits' initials come first in ASCII order is taken.

Turns are shuffled by conversation, sorted and streamed from the last to the
first. The state carried from turn to turn, across Arrow batches, is the cost to complete
the conversation from each of four grammar states. For each turn it leaves one
byte: the best edit in every state. At the first turn these bytes are followed forwards.
Turns wait for that in memory, and beyond HELD_BYTES in the task's temporary file, so
a conversation of any length needs bounded memory except for its edits, one byte a turn.

Odd rows: null roles and texts count as empty, so such a turn is blank. Turns
without a number come first; turns with equal numbers go by role, then text.
Repeated rows are duplicates. An empty table gives no rows. Other columns are
ignored. A role counts by its first character.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
HELD_BYTES = 64 << 20
ROWS_A_BATCH = 10_000

# Grammar states, by the turn before: none yet, system, user, assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_TURN = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
INITIALS = "sua"
FOLLOWS = {(0, 1), (1, 2), (2, 1)}

# In ASCII order, so that the lower code wins a tie.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Cost to complete a conversation after its last turn: missing answers are inserted.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
TURNS = "conv_id long, position long, edit string, role string, text string"


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one partition from its last turn to its first."""
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    # The hash comes first, so that texts are hardly ever compared; a long conversation spreads over tasks.
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    numbered = rows.withColumn("copy", F.row_number().over(same)).withColumn("last", last)
    fault = (
        F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    order = ["conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    return (
        numbered.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))
        .repartition("conv_id").sortWithinPartitions(*order).drop("copy")
    )


def _step(costs: tuple[int, ...], initial: int, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs to complete from each state before a turn, given those after it, and the best edit in each state."""
    stays = TRUNCATED_COST if fault == TRUNCATED else 0
    best = []
    for state in range(4):
        choices = [(DELETE_COST + costs[state], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            if initial == INITIALS.index("s") and state == START:
                choices.append((stays + costs[AFTER_SYSTEM], KEEP))
            elif initial >= 0 and initial == NEXT_TURN[state] - 1:
                choices.append((stays + costs[NEXT_TURN[state]], KEEP))
            choices.append((REROLE_COST + stays + costs[NEXT_TURN[state]], REROLE))
        best.append(min(choices))
    for _ in range(2):  # at most a user and an assistant turn are inserted in a row
        best = [min(best[s], (INSERT_COST + best[NEXT_TURN[s]][0], INSERT)) for s in range(4)]
    return tuple(cost for cost, _ in best), sum(edit << (2 * s) for s, (_, edit) in enumerate(best))


class _Steps(dict):
    """_step with its results remembered: costs only differ by a few points, so few cases exist."""

    def __missing__(self, key: tuple[tuple[int, ...], int, int]) -> tuple[int, tuple[int, ...], int]:
        costs, edits = _step(*key)
        least = min(costs)
        self[key] = least, tuple(c - least for c in costs), edits
        return self[key]


@dataclass
class _Conversation:
    """One conversation while its turns arrive, last turn first."""

    conv_id: int
    costs: tuple[int, ...] = AT_END
    paid: int = 0
    faults: list[int] = field(default_factory=lambda: [0, 0, 0, 0])
    illegal: int = 0
    after: int | None = None
    last_turn: int | None = None
    first_turn: int | None = None
    numbers: int = 0
    held: list[tuple[list[str], list[str], bytes]] = field(default_factory=list)
    held_bytes: int = 0
    file: object = None
    offsets: list[int] = field(default_factory=list)

    def add(self, turns: list, roles: list[str], texts: list[str], faults: list[int], steps: _Steps) -> None:
        edits = bytearray()
        for turn, role, fault in zip(turns, roles, faults):
            initial = INITIALS.find(role[0]) if role else -1
            least, self.costs, best = steps[self.costs, initial, fault]
            self.paid += least
            edits.append(best)
            self.faults[fault] += 1
            if self.after is not None and (initial, self.after) not in FOLLOWS:
                self.illegal += 1
            self.after = initial
            if turn is not None and turn != self.first_turn:
                self.last_turn = turn if self.last_turn is None else self.last_turn
                self.first_turn = turn
                self.numbers += 1
        self.held.append((roles, texts, bytes(edits)))
        self.held_bytes += sum(map(len, texts)) + 100 * len(texts)
        if self.held_bytes > HELD_BYTES:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for part in self.held:
            self.offsets.append(self.file.tell())
            pickle.dump(part, self.file)
        self.held, self.held_bytes = [], 0

    def _parts(self) -> Iterator[tuple[list[str], list[str], bytes]]:
        """The parts held, from the first turns to the last."""
        yield from reversed(self.held)
        for offset in reversed(self.offsets):
            self.file.seek(offset)
            yield pickle.load(self.file)

    def edits(self) -> Iterator[tuple[str, str, str]]:
        """(initial of the edit, role, text) from the first turn to the last; a deleted turn has its own role and text."""
        state = START
        for roles, texts, best in self._parts():
            for role, text, code in zip(reversed(roles), reversed(texts), reversed(best)):
                while (edit := code >> (2 * state) & 3) == INSERT:
                    state = NEXT_TURN[state]
                    yield "I", ROLES[state], ""
                if edit != DELETE:
                    state = AFTER_SYSTEM if edit == KEEP and role[0] == "s" else NEXT_TURN[state]
                yield EDITS[edit], ROLES[state] if edit == REROLE else role, text
        while state in (AFTER_SYSTEM, AFTER_USER):
            state = NEXT_TURN[state]
            yield "I", ROLES[state], ""
        if self.file:
            self.file.close()

    def report(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.numbers if self.numbers else 0
        digest, audit, parts = hashlib.sha256(), bytearray(), 0
        for edit, role, text in self.edits():
            audit += edit.encode()
            if edit != "D":
                digest.update((f"\n{role}:{text}" if parts else f"{role}:{text}").encode())
                parts += 1
        _, blank, duplicate, truncated = self.faults
        cost = self.paid + self.costs[START]
        return self.conv_id, gaps, blank, duplicate, truncated, self.illegal, cost, audit.decode(), digest.hexdigest()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[_Conversation]:
    """Whole conversations from sorted batches; one may go on over any number of batches."""
    steps, current = _Steps(), None
    for pdf in batches:
        # -1 stands for a null conversation id when looking for changes of the id.
        ids = pdf["conv_id"].astype("Int64")
        new = (ids != ids.shift()).fillna(True) & ~(ids.isna() & ids.shift().isna())
        starts = [0, *(i for i in new.to_numpy().nonzero()[0] if i)] if len(pdf) else []
        turns = [None if pd.isna(t) else int(t) for t in pdf["turn"]]
        roles, texts, faults = pdf["role"].tolist(), pdf["text"].tolist(), pdf["fault"].tolist()
        for a, b in zip(starts, [*starts[1:], len(pdf)]):
            conv_id = None if pd.isna(ids.iloc[a]) else int(ids.iloc[a])
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current
                current = _Conversation(conv_id)
            current.add(turns[a:b], roles[a:b], texts[a:b], faults[a:b], steps)
    if current is not None:
        yield current


def _in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(batch) == ROWS_A_BATCH or size > HELD_BYTES:
            yield pd.DataFrame(batch, columns=columns)
            batch, size = [], 0
    if batch:
        yield pd.DataFrame(batch, columns=columns)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, in order: conv_id, position, edit (K, R or I), role and text."""

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conversation in _conversations(batches):
                kept = (e for e in conversation.edits() if e[0] != "D")
                for position, edit in enumerate(kept):
                    yield conversation.conv_id, position, *edit

        yield from _in_batches(rows(), _names(TURNS))

    return _ordered(turns).mapInPandas(repair, TURNS)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the repaired text.

    gaps counts the turn numbers missing between the lowest and the highest.
    blank, duplicate and truncated count turns by their first fault, illegal the neighbouring
    turns whose roles can't follow each other. repaired_sha256 is taken over the
    repaired turns as lines `role:text`.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _in_batches((c.report() for c in _conversations(batches)), _names(REPORT))

    return _ordered(turns).mapInPandas(report, REPORT)
