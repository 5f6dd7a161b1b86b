from __future__ import annotations

import itertools
import random

from adlens.llm.conversation_repair import cheapest_edits, conversation_repairs, inspect_conversations, repair_conversations


def least_of_all_edits(rows: str, most: int) -> tuple[int, str]:
    """The cheapest of all ways to edit a conversation for at most ``most``, then the least of these."""
    found = []
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def go(at: int, last: str, cost: int, edits: str) -> None:
        if cost > most:
            return
        if at == len(rows) and last in ("", "a"):
            found.append((cost, edits))
        go(at, follow[last], cost + 3, edits + "I")
        if at < len(rows):
            go(at + 1, last, cost + 4, edits + "D")
            role, fault = rows[at].lower(), 3 * rows[at].isupper()
            if role != "d":
                go(at + 1, follow[last], cost + 3 + fault, edits + "R")
                if role == follow[last] or (role == "s" and not last):
                    go(at + 1, role, cost + fault, edits + "K")

    go(0, "", 0, "")
    return min(found)


def test_edits_are_the_least_of_the_cheapest():
    choose = random.Random(3)
    short = ["".join(rows) for n in range(4) for rows in itertools.product("suaxSUAXd", repeat=n)]
    for rows in [*short, *("".join(choose.choices("suaxSUAXduuaa", k=6)) for _ in range(60))]:
        cost, edits = cheapest_edits(rows)
        assert (cost, edits) == least_of_all_edits(rows, cost)


def test_long_conversations_are_repaired():
    cost, edits = cheapest_edits("ua" * 3000 + "u" + "ua" * 3000)
    assert cost == 3 and len(edits) == 12002 and edits.count("I") == 1


def test_faults_and_repaired_rows(spark):
    # Conversations made up for the test.
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And now?"), (1, 5, "user", " \n"),
        (2, None, None, None), (2, 7, "tool", "x."),
        (None, 1, "system", "Be kind."), (None, 2, "user", "Why?"), (None, 3, "assistant", "Because"),
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    reports = {r.conv_id: tuple(r)[1:] for r in inspect_conversations(table).collect()}
    assert reports[1] == (2, 1, 1, 0, 2, 4 + 4 + 3, "KKDKDI")
    assert reports[2] == (0, 1, 0, 0, 1, 8, "DD")
    assert reports[None] == (0, 0, 0, 1, 0, 3, "KKK")
    repaired = sorted((r.conv_id or 0, r.position, r.role, r.text) for r in repair_conversations(table, inspect_conversations(table)).collect())
    assert repaired[3:] == [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 2, "user", "And now?"), (1, 3, "assistant", "")]
    assert [r[2] for r in repaired[:3]] == ["system", "user", "assistant"]
    ids = spark.createDataFrame([(1,), (2,), (5,), (None,)], "conv_id long")
    summary = {r.conv_id: r for r in conversation_repairs(table, ids).collect()}
    assert summary.keys() == {1, 2, 5, None} and summary[5].audit == "" and summary[5].repaired_sha256 == summary[2].repaired_sha256
    assert conversation_repairs(table.limit(0)).isEmpty()
