"""Repair of damaged conversations with the fewest, cheapest edits.

A whole conversation opens with at most one system turn, and then user and assistant
take turns, the assistant last.  Damaged ones have turns that are empty, repeated, cut off
or given to the wrong speaker, and turns are missing.  Every turn is kept, given to another
speaker or deleted, and empty turns are inserted, at the least total cost.

Turns are partitioned by conversation and sorted from last to first.  Each task reads its
conversations as one stream of batches.  From turn to turn only four costs are carried: what
the rest takes if the repaired conversation so far ends in nothing, a system, a user or an
assistant turn.  One byte a turn remembers the best edit for each of the four.  Once the
first turn is reached, the edits are read off forwards.  Long conversations wait for that in
a file of the task, so memory does not grow with them.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlake.llm.line_quality import WORD

#: What an edit costs.  Their initials are in this order, which settles ties.
EDITS = ("Delete", "Insert", "Keep", "Rerole")
COST = {"Delete": 3, "Insert": 2, "Keep": 0, "Rerole": 2}
#: Added for a cut-off turn that stays.
TRUNCATED_COST = 1
#: Faults for which a turn must go.
USELESS = ("blank", "duplicate")

#: What a repaired conversation may end in so far, and what may follow, by a role's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Where a turn of the only speaker that may be made up leads.
MADE_UP = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The cost of ending there: an unfinished exchange is filled up.
ENDING = (0, 2 * COST["Insert"], COST["Insert"], 0)

#: Characters of text that a task holds of a conversation before it writes them to a file.
HELD_CHARS = 4_000_000

_TURN = "conv_id string, turn string, role string, text string, fault string"
_EDITED = f"{_TURN}, edit string, new_role string"


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the first ``fault`` of each.

    ``blank`` without a character other than white space, ``duplicate`` if role and text
    occur earlier in the conversation, ``truncated`` if the last character is not one of
    ``.!?``; null for a sound turn.
    """
    same = Window.partitionBy("conv_id", "role", "_digest").orderBy(F.col("turn").asc_nulls_first())
    return turns.withColumn("_digest", F.sha2("text", 256)).withColumn("fault", F.when(
        ~F.col("text").rlike(WORD), "blank").when(
        F.row_number().over(same) > 1, "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")).drop("_digest")


def best_edits(role: str, fault: str | None, rest: list[int]) -> tuple[list[int], int]:
    """The cost from a turn on, for each ending before it, and the edits that reach it (two bits each).

    ``rest`` holds the costs after the turn.
    """
    cut = TRUNCATED_COST if fault == "truncated" else 0
    stays = fault not in USELESS
    options: list[dict[str, int]] = []
    for ending in range(4):
        costs = {"Delete": COST["Delete"] + rest[ending]}
        if stays:
            costs["Rerole"] = COST["Rerole"] + cut + rest[MADE_UP[ending]]
            if (kept := FOLLOWS[ending].get(role[:1])) is not None:
                costs["Keep"] = cut + rest[kept]
        options.append(costs)
    total = [min(costs.values()) for costs in options]
    for _ in range(3):
        total = [min(cost, COST["Insert"] + total[MADE_UP[ending]]) for ending, cost in enumerate(total)]
    packed = 0
    for ending, costs in enumerate(options):
        costs["Insert"] = COST["Insert"] + total[MADE_UP[ending]]
        best = next(code for code, edit in enumerate(EDITS) if costs.get(edit) == total[ending])
        packed |= best << 2 * ending
    return total, packed


class Backlog:
    """Rows that are read again from last to first; long ones wait in a temporary file."""

    def __init__(self) -> None:
        self._rows: list[tuple] = []
        self._chars = 0
        self._starts: list[int] = []
        self._file = None

    def add(self, row: tuple, chars: int) -> None:
        self._rows.append(row)
        self._chars += chars + 100
        if self._chars > HELD_CHARS:
            self._file = self._file or tempfile.TemporaryFile()
            self._starts.append(self._file.tell())
            pickle.dump(self._rows, self._file)
            self._rows, self._chars = [], 0

    def backwards(self) -> Iterator[tuple]:
        yield from reversed(self._rows)
        for start in reversed(self._starts):
            self._file.seek(start)
            yield from reversed(pickle.load(self._file))
        if self._file:
            self._file.close()


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edited turns, first to last, of one conversation given last to first as (conv_id, turn, role, text, fault).

    Adds the edit and the new role to each; an inserted turn has no turn and no old role.
    """
    backlog, costs, conv_id = Backlog(), list(ENDING), None
    for row in turns:
        conv_id, _, role, text, fault = row
        costs, packed = best_edits(role, fault, costs)
        backlog.add((row, packed), len(text))
    ending = START

    def inserted() -> tuple:
        return conv_id, None, None, "", None, "Insert", NAMES[ending]

    for row, packed in backlog.backwards():
        while (edit := EDITS[packed >> 2 * ending & 3]) == "Insert":
            ending = MADE_UP[ending]
            yield inserted()
        if edit == "Keep":
            ending = FOLLOWS[ending][row[2][:1]]
        elif edit == "Rerole":
            ending = MADE_UP[ending]
        yield *row, edit, {"Keep": row[2], "Rerole": NAMES.get(ending), "Delete": None}[edit]
    while ENDING[ending]:
        ending = MADE_UP[ending]
        yield inserted()


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of all batches one after another, so that a conversation may span them."""
    return chain.from_iterable(
        (tuple(None if value is None or value != value else value for value in row)
         for row in batch.itertuples(index=False, name=None)) for batch in batches)


def _frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in schema.split(", ")]
    return (pd.DataFrame(part, columns=names, dtype=object) for part in batched(rows, 1000))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its edit, and the turns to insert.

    Returns ``conv_id``, ``turn``, ``role``, ``text``, ``fault``, ``edit`` (Keep, Rerole,
    Delete, Insert) and ``new_role`` (null for a deleted turn).  The rows of a conversation
    follow each other in order within one partition; the repaired conversation is those
    with a ``new_role``.

    Turns are ordered by ``turn``, nulls first, then by role and text.  A null role or text
    counts as one space; rows without a conv_id are one conversation.  Repeated rows are
    duplicates, so one of them stays.
    """
    known = find_faults(turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id"))
    latest_first = known.sortWithinPartitions(
        "conv_id", F.col("turn").desc_nulls_last(), F.col("role").desc(), F.col("text").desc(),
        F.col("fault").eqNullSafe("duplicate").desc())

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        return _frames(chain.from_iterable(repair(own) for _, own in conversations), _EDITED)

    # Numbers travel as text: pandas would make floats of a column that holds a null.
    return latest_first.select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault").mapInPandas(
        edit, _EDITED).withColumns({name: F.col(name).cast("long") for name in ("conv_id", "turn")})


_REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _report(conv_id: str | None, turns: Iterable[tuple]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    lowest = last = before = None
    distinct = illegal = cost = 0
    audit, repaired, joint = [], hashlib.sha256(), b""
    for _, turn, role, text, fault, edit, new_role in turns:
        audit.append(edit[0])
        cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "Delete" else 0)
        if fault:
            faults[fault] += 1
        if new_role is not None:
            repaired.update(joint + f"{new_role}:{text}".encode("utf-8", "replace"))
            joint = b"\n"
        if edit == "Insert":
            continue
        if before is not None and before + role[:1] not in ("su", "ua", "au"):
            illegal += 1
        before = role[:1]
        if turn is not None:
            distinct += turn != last
            lowest, last = lowest or turn, turn
    gaps = int(last) - int(lowest) + 1 - distinct if last is not None else 0
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), repaired.hexdigest()


def conversation_report(edited: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, read in the order in which that leaves them.

    ``gaps`` (turn numbers missing between the first and the last), the number of turns with
    each fault, ``illegal`` (neighbours whose speakers may not follow each other), ``cost``,
    ``audit`` (the initials of all edits) and ``repaired_sha256`` (of the repaired
    ``role:text``, joined by newlines).
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        return _frames((_report(conv_id, own) for conv_id, own in conversations), _REPORT)

    return edited.withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")}).mapInPandas(
        summarise, _REPORT).withColumn("conv_id", F.col("conv_id").cast("long"))
