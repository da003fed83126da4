"""Repaired conversations against a search of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from partlake.llm import conversations
from partlake.llm.conversations import conversation_report, repair, repair_conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, initials of the edits and result of the best repair of (role, text, fault), tried one by one."""
    @lru_cache(None)
    def rest(at: int, before: str, inserted: int):
        options = []
        speaker = "assistant" if before == "u" else "user"
        if at == len(turns) and before in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            options.append((2, "I", f"{speaker}:", rest(at, speaker[0], inserted + 1)))
        if at < len(turns):
            role, text, fault = turns[at]
            options.append((3, "D", None, rest(at + 1, before, 0)))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                options.append((2 + extra, "R", f"{speaker}:{text}", rest(at + 1, speaker[0], 0)))
                if role[0] == speaker[0] or (before == "" and role[0] == "s"):
                    options.append((extra, "K", f"{role}:{text}", rest(at + 1, role[0], 0)))
        whole = [option if len(option) == 3 else (
            option[0] + option[3][0], option[1] + option[3][1], (option[2], *option[3][2]) if option[2] else option[3][2])
            for option in options if len(option) == 3 or option[3]]
        return min(whole, default=None, key=lambda option: option[:2])

    cost, audit, result = rest(0, "", 0)
    return cost, audit, list(result)


def random_turns(draw: random.Random) -> list[tuple[str, str, str | None]]:
    return [(ROLES[draw.choice("suuaat")], f"t{i}", draw.choice([None, None, "truncated", "blank", "duplicate"]))
            for i in range(draw.randint(0, 7))]


@pytest.mark.parametrize("held_chars", [conversations.HELD_CHARS, 150])
def test_repairs_equal_a_search_of_all_edits(monkeypatch, held_chars):
    """Also when a conversation waits in a file."""
    monkeypatch.setattr(conversations, "HELD_CHARS", held_chars)
    draw = random.Random(2)
    for _ in range(400):
        turns = random_turns(draw)
        edited = list(repair([("1", str(i), *turn) for i, turn in enumerate(turns)][::-1]))
        cost = sum(conversations.COST[row[5]] + (row[4] == "truncated" and row[5] != "Delete") for row in edited)
        result = [f"{row[6]}:{row[3]}" for row in edited if row[6]]
        assert [row[1] for row in edited if row[5] != "Insert"] == [str(i) for i in range(len(turns))]
        if turns:
            assert (cost, "".join(row[5][0] for row in edited), result) == cheapest(turns)


def test_conversations_are_repaired_whole(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 2, "user", " "), (1, 5, "user", "Bye"),
        (2, None, None, None), (2, 1, "user", "Same."), (2, 1, "user", "Same."),
        (None, 3, "system", "Be kind."),
        (3, 2**60, "user", "é?"), (3, 2**60 + 1, "assistant", "Yes!"),
    ]
    table = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn long, role string, text string, edit string")
    edited = repair_conversations(table)
    report = {row.conv_id: row for row in conversation_report(edited).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(report[1]) == (1, 2, 1, 0, 1, 1, 6, "KKDD", digest("user:Hi.", "assistant:Hello."))
    assert tuple(report[2]) == (2, 0, 1, 1, 0, 2, 8, "DKDI", digest("user:Same.", "assistant:"))
    assert tuple(report[None])[5:] == (0, 3, "D", digest())
    assert tuple(report[3]) == (3, 0, 0, 0, 0, 0, 0, "KK", digest("user:é?", "assistant:Yes!"))
    assert {row.turn for row in edited.where("conv_id = 3").collect()} == {2**60, 2**60 + 1}
    assert conversation_report(repair_conversations(table.limit(0))).count() == 0


def test_a_conversation_longer_than_many_batches(spark):
    size = 30_001
    table = spark.range(size).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('t', id, '.') as text")
    row, = conversation_report(repair_conversations(table)).collect()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (0, 0, 2, "K" * size + "I")
    lines = [f"{'assistant' if i % 2 else 'user'}:t{i}." for i in range(size)] + ["assistant:"]
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
