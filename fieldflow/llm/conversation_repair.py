"""Repair of conversations: the cheapest edits that give turns in proper order.

A conversation is in order when it is empty, or an optional system turn is
followed by pairs of a user and an assistant turn.  Rows can be kept, given
another role or deleted, and empty turns inserted.  Every series of edits is a
path through a graph whose weights are single integers: the high digits carry
the cost, and one fixed-width low digit per edit carries its letter, with zeros
after the last edit.  The least integer is then the cheapest series and, among
equally cheap ones, the one whose letters come first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLANKS = " \t\n\x0b\f\r"
DIGIT = 3  # bits per letter
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = "?DIKR"
# What has been kept so far ends with: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The turn that each role's initial stands for, and the ends after which it may follow.
FOLLOWS = {"s": (SYSTEM, (NOTHING,)), "u": (USER, (NOTHING, SYSTEM, ASSISTANT)),
           "a": (ASSISTANT, (USER,))}
ROLE = {USER: "user", ASSISTANT: "assistant"}
ORDERLY = {"su", "ua", "au"}
# Edits settled together once all paths agree on them.
SETTLE_ROWS = 64


class CheapestEdits:
    """Least weights of all ways to edit the rows seen so far, one per ending.

    A weight has ``room`` low digits.  Digits on which all endings agree are
    settled: handed out and taken off, so that weights stay short however long
    the conversation is.
    """

    def __init__(self):
        self.room = 16
        self.cost = 0  # taken off all weights
        self.best: dict[int, tuple[int, int]] = {NOTHING: (0, 0)}  # weight and number of edits

    def _step(self, start: tuple[int, int], cost: int, letter: int) -> tuple[int, int]:
        weight, edits = start
        return (weight + (cost << DIGIT * self.room)
                + (letter << DIGIT * (self.room - 1 - edits)), edits + 1)

    def _insert(self) -> None:
        """Endings reached by inserting turns here; two turns lead from any ending to any other."""
        if max(edits for _, edits in self.best.values()) + 3 > self.room:
            self.best = {end: (weight << DIGIT * self.room, edits)
                         for end, (weight, edits) in self.best.items()}
            self.room *= 2
        for _ in range(2):
            ways = dict(self.best)
            for end, before in (FOLLOWS["u"], FOLLOWS["a"]):
                found = [self._step(self.best[start], 2, INSERT) for start in before
                         if start in self.best]
                ways[end] = min([*found, *([ways[end]] if end in ways else [])], default=None)
            self.best = {end: way for end, way in ways.items() if way}

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        """Extend every way by one row."""
        self._insert()
        ways = {end: [self._step(way, 3, DELETE)] for end, way in self.best.items()}
        if not must_go:
            moves = [(FOLLOWS[letter], 2, REROLE) for letter in "ua"]
            if initial in FOLLOWS:
                moves.append((FOLLOWS[initial], 0, KEEP))
            for (end, before), cost, letter in moves:
                ways.setdefault(end, []).extend(
                    self._step(self.best[start], cost + truncated, letter)
                    for start in before if start in self.best)
        self.best = {end: min(some) for end, some in ways.items() if some}

    def finish(self) -> None:
        """Leave only the best way that ends in order."""
        self._insert()
        best = min(self.best[end] for end in (NOTHING, ASSISTANT) if end in self.best)
        self.best = {ASSISTANT: best}

    def settle(self) -> list[int]:
        """Take off the letters on which all ways agree."""
        low = (1 << DIGIT * self.room) - 1
        digits = [weight & low for weight, _ in self.best.values()]
        differing = 0
        for one in digits:
            differing |= one ^ digits[0]
        agreed = min(self.room - -(-differing.bit_length() // DIGIT),
                     min(edits for _, edits in self.best.values()))
        letters = [digits[0] >> DIGIT * (self.room - 1 - i) & 7 for i in range(agreed)]
        least = min(weight >> DIGIT * self.room for weight, _ in self.best.values())
        self.cost += least
        self.best = {
            end: (((weight >> DIGIT * self.room) - least << DIGIT * self.room)
                  | ((weight & low) << DIGIT * agreed & low), edits - agreed)
            for end, (weight, edits) in self.best.items()}
        return letters


def edited(rows: Iterator[dict], count: Callable[[CheapestEdits], None]) -> Iterator[dict]:
    """The edits of one conversation in order: letter, row (none if inserted), role and text.

    ``count`` receives the finished search.  Rows wait only until their edit is settled.
    """
    search, waiting, last = CheapestEdits(), [], NOTHING

    def hand_out() -> Iterator[dict]:
        nonlocal last
        taken = 0
        for letter in search.settle():
            row = None
            if letter != INSERT:
                row, taken = waiting[taken], taken + 1
            if letter == DELETE:
                yield {"edit": LETTERS[letter], "row": row, "role": None, "text": None}
                continue
            if letter == KEEP:
                last = FOLLOWS[row["role"][0]][0]
            else:
                last = ASSISTANT if last == USER else USER
            yield {"edit": LETTERS[letter], "row": row,
                   "role": row["role"] if letter == KEEP else ROLE[last],
                   "text": row["text"] if row else ""}
        del waiting[:taken]

    for number, row in enumerate(rows, 1):
        waiting.append(row)
        search.add(row["role"][:1], row["fault"] in ("blank", "duplicate"),
                   row["fault"] == "truncated")
        if number % SETTLE_ROWS == 0:
            yield from hand_out()
    search.finish()
    yield from hand_out()
    count(search)


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with each row's first ``fault``, in order within partitions.

    One shuffle brings a conversation's rows together; both sorts after it are
    local and spill to disk.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    bare = F.rtrim("text", F.lit(BLANKS))
    rows = rows.withColumn("copy", F.row_number().over(same))
    fault = (F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).sortWithinPartitions(
        F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text", "copy").drop("copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1000)
            for row in batch.slice(part, 1000).to_pylist())
    return groupby(rows, lambda row: row["conv_id"])


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: conv_id, place (from 0), edit, turn, fault, role, text.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted).
    ``role`` and ``text`` are those after the repair, null where a row goes; an
    inserted turn has no ``turn`` and an empty text.

    ``turns`` needs conv_id, turn, role and text; other columns are not read.  A
    null role or text counts as one space.  Rows stand in order of turn, nulls
    first, rows of one turn by role and text.  Rows without conv_id form one
    conversation, and an empty table gives no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("turn", pa.int64()), ("fault", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(
            ({"conv_id": conv_id, "place": place, "edit": one["edit"], "role": one["role"],
              "text": one["text"], "turn": one["row"] and one["row"]["turn"],
              "fault": one["row"] and one["row"]["fault"]}
             for conv_id, rows in _conversations(batches)
             for place, one in enumerate(edited(rows, lambda search: None))), schema)

    return with_faults(turns).mapInArrow(
        repair, "conv_id long, place long, edit string, turn long, fault string, role string, text string")


class _Facts:
    """Counts over the rows of one conversation as they pass by."""

    def __init__(self, conv_id: int | None):
        self.facts = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0,
                      "illegal": 0}
        self.last_turn = self.last_initial = None

    def watch(self, rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if row["fault"]:
                self.facts[row["fault"]] += 1
            if self.last_initial is not None:
                self.facts["illegal"] += self.last_initial + row["role"][:1] not in ORDERLY
            self.last_initial = row["role"][:1]
            if row["turn"] is not None:
                if self.last_turn is not None:
                    self.facts["gaps"] += max(row["turn"] - self.last_turn - 1, 0)
                self.last_turn = row["turn"]
            yield row


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest.

    gaps counts the turn numbers missing between the first and the last; blank,
    duplicate and truncated count rows by their first fault; illegal counts
    neighbours whose roles may not follow each other.  audit has one letter per
    edit (see ``repaired_turns``, which also says how odd rows count), and
    repaired_sha256 digests the repaired ``role:text`` lines.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in numbers),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(conv_id: int | None, rows: Iterator[dict]) -> dict:
        seen, digest, letters, lines = _Facts(conv_id), hashlib.sha256(), [], 0
        for one in edited(seen.watch(rows), lambda search: seen.facts.update(cost=search.cost)):
            letters.append(one["edit"])
            if one["role"] is not None:
                digest.update(f"{chr(10) * (lines > 0)}{one['role']}:{one['text']}".encode())
                lines += 1
        return seen.facts | {"audit": "".join(letters), "repaired_sha256": digest.hexdigest()}

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((report(*one) for one in _conversations(batches)), schema)

    return with_faults(turns).mapInArrow(
        reports, "conv_id long, " + ", ".join(f"{name} long" for name in numbers)
        + ", audit string, repaired_sha256 string")
