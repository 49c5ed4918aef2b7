"""Cheapest edits against a search over all edit strings.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from repute.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place int"
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
SPACES = " \t\n\x0b\x0c\r"


def search(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """The cheapest edits, the first in ASCII order, by trying them in order of cost and spelling."""
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[state]:
                to = FOLLOWS[state][role[0]]
                heapq.heappush(heap, (cost + 2, audit + "I", i, to, (*out, role + ":")))
                if i < len(turns) and faults[i] not in ("blank", "duplicate"):
                    heapq.heappush(heap, (cost + 2 + (faults[i] == "truncated"), audit + "R", i + 1, to,
                                          (*out, f"{role}:{turns[i][1]}")))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            to = FOLLOWS[state].get(turns[i][0][:1])
            if faults[i] not in ("blank", "duplicate") and to:
                heapq.heappush(heap, (cost + (faults[i] == "truncated"), audit + "K", i + 1, to,
                                      (*out, ":".join(turns[i]))))


def plain_report(rows: list[tuple]) -> dict:
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    turns = [(role or "", text or "") for _, _, role, text in rows]
    faults = ["blank" if not text.strip(SPACES) else "duplicate" if (role, text) in turns[:i]
              else "truncated" if text.strip(SPACES)[-1] not in ".!?" else None for i, (role, text) in enumerate(turns)]
    numbers = [r[1] for r in rows if r[1] is not None]
    cost, audit, out = search(turns, faults)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut of", "Really? ", " \t", "", None, "A\n\nb.", "é", "Ends.\x0b"]
    rows = []
    for conv in range(150):
        turn = rng.choice([0, 1, -3])
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8])):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""])
            rows.append((conv, None if rng.random() < 0.05 else turn, role, rng.choice(texts) or None))
            turn += rng.choice([0, 1, 1, 1, 3])
    long = [(900, i, ("user", "assistant")[i * 7 % 3 % 2], f"Turn {i}" + "."[i % 4 == 0:]) for i in range(5000)]
    return rows + long + [(None, 0, "user", "No id."), (None, 1, "assistant", "None.")]


def test_reports_equal_a_search_over_all_edits(spark, conversations):
    rows = spark.createDataFrame([(*row, "x", 3) for row in conversations], SCHEMA)
    known = rows.select("conv_id").union(spark.createDataFrame([(901,)], "conv_id long"))
    found = {row["conv_id"]: row.asDict() for row in cr.repair_digests(rows, known).collect()}
    groups = {901: []}
    for row in conversations:
        groups.setdefault(row[0], []).append(row)
    assert set(found) == set(groups)
    for conv, group in groups.items():
        assert found[conv] == {"conv_id": conv} | plain_report(group), conv


def test_mended_conversations_are_sound(spark, conversations):
    rows = spark.createDataFrame([(*row, "x", 3) for row in conversations if row[0] != 900], SCHEMA)
    report, mended = cr.repair(rows)
    roles = {}
    for row in mended.orderBy("conv_id", "place", "part").collect():
        roles.setdefault(row["conv_id"], []).append(row["role"][:1])
    for found in roles.values():
        pairs = "".join(found).removeprefix("s")
        assert pairs and pairs == "ua" * (len(pairs) // 2)


def test_empty_table(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert cr.repair_digests(rows, rows).collect() == []
