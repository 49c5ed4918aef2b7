"""Credit verdicts against a sequential model that walks candidates one by one.

The model reads the tables with pyarrow, orders the candidates by (created,
message_id) and applies the rules in order, remembering what it credited:
the way the hourly script works, one confirmation at a time.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repute.plans import ledger, reports

AS_OF = datetime(2024, 4, 1)


def _rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sequential_verdicts(data_dir: str, as_of: datetime = AS_OF, days: int | None = 10,
                        thread_id: int | None = None,
                        words: tuple[str, ...] = ("confirm", "received")) -> dict:
    """Verdict per candidate of the tables in ``data_dir`` (see ``model_verdicts``)."""
    return model_verdicts(_rows(data_dir, "messages"),
                          {u["user_key"] for u in _rows(data_dir, "users")},
                          {t["thread_id"] for t in _rows(data_dir, "threads") if t["active"]},
                          {c["confirmation_id"] for c in _rows(data_dir, "credits")},
                          as_of, days, thread_id, words)


def model_verdicts(messages: list[dict], known: set, active: set, credited_before: set,
                   as_of: datetime = AS_OF, days: int | None = 10,
                   thread_id: int | None = None,
                   words: tuple[str, ...] = ("confirm", "received")) -> dict:
    """Verdict per candidate, deciding candidates one at a time in time order.

    By default the window is the last ``days`` calendar days of active threads;
    with ``thread_id`` it is every message of that thread, at any time.
    """
    start = datetime(as_of.year, as_of.month, as_of.day) - timedelta(days=days or 0)

    def parent_of(m):
        return m["parent_id"] or None

    children: dict[str, list[str]] = {}
    for m in messages:
        if parent_of(m):
            children.setdefault(m["parent_id"], []).append(m["message_id"])
    marked = {m["message_id"] for m in messages if "added" in (m["body"] or "").lower()}
    marked |= credited_before

    def below(node: str) -> set[str]:
        seen, stack = set(), list(children.get(node, []))
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(children.get(x, []))
        return seen

    if thread_id is not None:
        window = {m["message_id"]: m for m in messages
                  if m["user_key"] in known and m["thread_id"] == thread_id}
    else:
        window = {m["message_id"]: m for m in messages
                  if m["user_key"] in known and m["thread_id"] in active
                  and m["created"] is not None and m["created"] >= start}
    candidates = sorted(
        (m for m in window.values() if parent_of(m)
         and any(w in (m["body"] or "").lower() for w in words)),
        key=lambda m: (m["created"] is not None, m["created"] or datetime.min,
                       m["message_id"]))
    credited: set[str] = set()
    out = {}
    for c in candidates:
        p = window.get(c["parent_id"])
        if p is None or not p["body"]:
            verdict = "no_parent"
        elif p["user_key"] == c["user_key"]:
            verdict = "self"
        elif below(c["message_id"]) & marked:
            verdict = "acked"
        elif below(p["message_id"]) & marked or p["message_id"] in credited_before:
            verdict = "parent_acked"
        elif ({p["message_id"]} | below(p["message_id"])) & credited:
            verdict = "superseded"
        else:
            verdict = "credit"
            credited.add(c["message_id"])
        out[c["message_id"]] = (c["parent_id"], p["user_key"] if p else None,
                                c["user_key"], verdict)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_match_the_sequential_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["confirmation_id"]: (r["parent_id"], r["poster"], r["confirmer"], r["verdict"])
           for r in ledger.credit_decisions(spark, data_dir).collect()}
    expected = sequential_verdicts(data_dir)
    assert any(v[3] == "credit" for v in expected.values())
    assert any(v[3] == "superseded" for v in expected.values())
    wrong = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    assert not wrong and set(got) == set(expected), list(wrong.items())[:5]


def test_single_thread_credit(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    threads = _rows(data_dir, "threads")
    mega = min(t["thread_id"] for t in threads
               if t["active"] and (t["name"] or "").startswith("Evergreen"))
    community = next(t["community"] for t in threads if t["thread_id"] == mega)
    verdicts = sequential_verdicts(data_dir, thread_id=mega, words=("confirm",))
    k: dict = {}
    for _, poster, confirmer, verdict in verdicts.values():
        if verdict == "credit":
            for u in (poster, confirmer):
                k[u] = k.get(u, 0) + 1
    assert k
    shown = {r["user_key"]: r["trades"] for r in reports.displayed_counts(spark, data_dir)
             .filter(f"community = '{community}'").collect()}
    expected = {}
    for f in _rows(data_dir, "flair"):
        count = f["trade_count"]
        if f["user_key"] in k:
            stored = Decimal(count if count is not None and count > 0 else 0)
            top = max(stored, shown.get(f["user_key"], stored))
            count = int((top + k[f["user_key"]]).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        expected[f["user_key"]] = (f["flair_text"], count, f["emojis"], f["updated"])
    got = {r["user_key"]: (r["flair_text"], r["trade_count"], r["emojis"], r["updated"])
           for r in ledger.credit_single_thread(spark, data_dir).collect()}
    assert got == expected


# Made-up forests for the property test: a few users, bodies built from the
# words the rules look at, parents among earlier messages (or none, or a
# message that is not stored), times inside and outside the ten-day window.
USERS = ["alice", "bob", "carol", "[deleted]"]
BODIES = ["Traded with u/bob", "confirmed", "Confirm!", "received, thanks", "Added!",
          "not confirmed", "hello", "", None, "u/alice confirmed, added"]


@st.composite
def forests(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    rows = []
    for i in range(n):
        parent = draw(st.one_of(st.none(), st.just(""), st.just("gone"),
                                st.sampled_from([f"m{j}" for j in range(i)] or ["gone"])))
        day = draw(st.integers(min_value=15, max_value=31))
        rows.append({"message_id": f"m{i}", "parent_id": parent,
                     "user_key": draw(st.sampled_from(USERS + [None, "stranger"])),
                     "thread_id": draw(st.sampled_from([1, 1, 1, 2])),
                     "body": draw(st.sampled_from(BODIES)),
                     "created": datetime(2024, 3, day, draw(st.integers(0, 23)),
                                         draw(st.integers(0, 1))),
                     "raw_json": None})
    credited = draw(st.sets(st.sampled_from([r["message_id"] for r in rows]), max_size=3))
    return rows, credited


@settings(max_examples=8, deadline=None)
@given(forests())
def test_verdicts_on_generated_forests(spark, forest):
    from repute import schemas
    from repute.operators import ledger as lg

    rows, credited = forest
    messages = spark.createDataFrame(rows, schemas.MESSAGES)
    users = spark.createDataFrame([(u, u.title(), 0) for u in USERS], schemas.USERS)
    threads = spark.createDataFrame(
        [(1, "t1", "cards", "https://forum.example/t1/", "Trades", "{}", True),
         (2, "t2", "old", "https://forum.example/t2/", "Old", "{}", False)], schemas.THREADS)
    credits = spark.createDataFrame(
        [(c, "x", [c], "a", "b", 1, datetime(2024, 3, 1)) for c in sorted(credited)],
        schemas.CREDITS)
    got = {r["confirmation_id"]: (r["parent_id"], r["poster"], r["confirmer"], r["verdict"])
           for r in lg.credit_decisions(messages, users, threads, credits, AS_OF).collect()}
    assert got == model_verdicts(rows, set(USERS), {1}, set(credited))
