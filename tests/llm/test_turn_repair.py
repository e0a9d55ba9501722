"""Conversation repair against trying every edit, on conversations made up for the tests."""

from __future__ import annotations

import random
from functools import cache

from tarmac.llm import turn_repair as tr

TURNS = "conv_id long, turn long, role string, text string, cost string, rows string"


def plain_repair(initials, faults):
    """Least cost and audit by trying every edit at every row."""

    @cache
    def best(row, place, inserted):
        options = [(0, "")] if row == len(initials) and place in (0, 3) else []
        follows = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}[place]

        def add(cost, letter, *then):
            more, audit = best(*then)
            options.append((cost + more, letter + audit))

        if inserted < 3:
            for initial in follows.keys() & set("ua"):
                add(5, "I", row, follows[initial], inserted + 1)
        if row < len(initials):
            add(2, "D", row + 1, place, 0)
            if faults[row] not in "bd":
                extra = 5 if faults[row] == "t" else 0
                if initials[row] in follows:
                    add(extra, "K", row + 1, follows[initials[row]], 0)
                for initial in follows.keys() & set("ua"):
                    add(1 + extra, "R", row + 1, follows[initial], 0)
        return min(options, default=(10**9, ""))

    return best(0, 0, 0)


def test_edits_equal_trying_all(monkeypatch):
    rng = random.Random(3)
    convs = [("".join(rng.choices("suua?", k=n)), "".join(rng.choices("---tbd", k=n))) for n in range(12) for _ in range(60)]
    initials, faults = map(list, zip(*convs, strict=True))
    found = tr.repair_group(initials, faults)
    assert [result[:2] for result in found] == [plain_repair(*conv) for conv in convs]


def test_ranks_decide_between_arcs_with_one_letter():
    # Two arcs with the same letter leave node 0; only the third letter tells them apart.
    source, target = [0, 0, 1, 2, 3, 4], [1, 2, 3, 4, 5, 5]
    letters = [ord(c) for c in "KKKKRD"]
    import numpy as np

    rank = tr.audit_ranks(np.array(source), np.array(letters), np.array(target), 6)
    assert rank[2] < rank[1] and rank[5] == 0 and rank[4] < rank[3]


def test_repaired_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief.", "x", "y"),
        (1, 1, "user", "Hello?", "x", "y"),
        (1, 3, "assistant", "Hi.", "x", "y"),
        (1, 3, "assistant", "Hi.", "x", "y"),
        (1, 6, "user", " \n", "x", "y"),
        (2, None, None, None, None, None),
        (3, 5, "assistant", "Yes, and", None, None),
        (3, None, "user", "So?", None, None),
        (4, 0, "user", "Why?", None, None),
        (4, 1, "user", "Because.", None, None),
    ]
    turns += [(5, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", None, None) for t in range(3000)]
    rows = {row["conv_id"]: row for row in tr.repaired(spark.createDataFrame(turns, TURNS)).collect()}
    assert tuple(rows[1])[1:8] == (3, 1, 1, 0, 1, 4, "KKKDD")
    assert [tuple(t) for t in rows[1]["turns"]] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert tuple(rows[2])[1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert tuple(rows[3])[1:8] == (0, 0, 0, 1, 0, 4, "DD")
    assert [tuple(t) for t in rows[4]["turns"]] == [("user", "Why?"), ("assistant", "Because.")]
    assert rows[5]["cost"] == 0 and rows[5]["audit"] == "K" * 3000
    assert tr.repaired(spark.createDataFrame([], TURNS)).count() == 0
