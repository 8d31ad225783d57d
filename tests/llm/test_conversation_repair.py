"""Repair of small made-up conversations against a search of all series of edits."""

import hashlib
import re

import numpy as np

from fieldflow.llm import conversation_repair
from fieldflow.llm.conversation_repair import edited, repair_report, repaired_turns

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}  # role initials that may follow


def cheapest(rows, at=0, state=0, inserted=0):
    """Least (cost, letters) over all edits from row ``at`` on; rows are (initial, must go, truncated)."""
    found = [(0, "")] if at == len(rows) and state in (0, 3) else []

    def add(cost, letter, rest):
        found.extend([(cost + rest[0], letter + rest[1])] if rest else [])

    for initial, then in NEXT[state].items():
        if initial in "ua" and inserted < 3:
            add(2, "I", cheapest(rows, at, then, inserted + 1))
    if at < len(rows):
        role, must_go, truncated = rows[at]
        add(3, "D", cheapest(rows, at + 1, state))
        for initial, then in NEXT[state].items():
            if not must_go and initial == role:
                add(truncated, "K", cheapest(rows, at + 1, then))
            if not must_go and initial in "ua":
                add(2 + truncated, "R", cheapest(rows, at + 1, then))
    return min(found, default=None)


def test_edits_are_the_cheapest_and_first_in_order(monkeypatch):
    draw = np.random.default_rng(1)
    for settle in (1, 64):
        monkeypatch.setattr(conversation_repair, "SETTLE_ROWS", settle)
        for _ in range(150):
            rows = [(str(draw.choice(list("suuaa x"))), bool(draw.random() < .2), bool(draw.random() < .2))
                    for _ in range(draw.integers(0, 5))]
            turns = [{"role": role + "x", "text": "t",
                      "fault": "blank" if gone else "truncated" if cut else None} for role, gone, cut in rows]
            done = []
            edits = list(edited(iter(turns), done.append))
            assert (done[0].cost, "".join(one["edit"] for one in edits)) == cheapest(rows)
            assert re.fullmatch("(s?(ua)+)?", "".join(one["role"][0] for one in edits if one["role"]))


def test_long_conversations_of_one_role_alternate():
    turns = [{"role": "user", "text": "t", "fault": None}] * 3001
    done = []
    letters = "".join(one["edit"] for one in edited(iter(turns), done.append))
    assert done[0].cost == 3002 and len(letters) in (3001, 3002)


def test_report_of_odd_rows(spark):
    # made up: turns out of order, nulls, copies, a role that has no place, rows without a conversation
    rows = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Is it?"), (1, 3, "user", "Is it?"), (1, 4, "user", " \n"),
            (2, None, None, None), (2, 7, "tool", "x"), (2, 9, "user", "open"),
            (None, 0, "system", "S."), (None, 1, "user", "U."), (None, 2, "assistant", "A.")]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  "conv_id long, turn long, role string, text string, fault string, place int")
    found = {r.conv_id: r for r in repair_report(table).collect()}
    kept = {1: "user:Is it?\nassistant:Yes.", None: "system:S.\nuser:U.\nassistant:A."}
    for conv_id, text in kept.items():
        assert found[conv_id].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    one, two, none = found[1], found[2], found[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (
        1, 1, 1, 0, 1, 6, "KKDD")
    assert (two.gaps, two.blank, two.truncated, two.illegal) == (1, 1, 2, 2)
    assert (two.cost, two.audit) == (9, "DDD")
    assert (none.cost, none.audit) == (0, "KKK")
    turns = repaired_turns(table).where("conv_id = 1").orderBy("place").collect()
    assert [(r.edit, r.turn, r.text) for r in turns] == [
        ("K", 0, "Is it?"), ("K", 1, "Yes."), ("D", 3, None), ("D", 4, None)]
    assert repair_report(table.limit(0)).count() == 0


def test_copies_count_wherever_they_stand(spark):
    table = spark.createDataFrame([(1, i, "user", f"Line {i % 3}.") for i in range(30)],
                                  "conv_id int, turn int, role string, text string")
    assert repair_report(table).first().duplicate == 27
