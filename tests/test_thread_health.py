"""Open trade posts and per-thread daily health against a plain Python count."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from repute.plans import reports

MENTION = re.compile(r"(?:^|(?<=\s))[uU]/([A-Za-z0-9_-]+)")


def _rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def open_posts(data_dir: str) -> dict:
    threads = {t["thread_id"]: t for t in _rows(data_dir, "threads")}
    users = {u["user_key"] for u in _rows(data_dir, "users")}
    messages = _rows(data_dir, "messages")
    confirmed = {m["parent_id"] for m in messages
                 if m["parent_id"] and "confirmed" in (m["body"] or "").lower()}
    out = {}
    for m in messages:
        if m["parent_id"] or m["thread_id"] not in threads or m["user_key"] not in users:
            continue
        names = list(dict.fromkeys(MENTION.findall(m["body"] or "")))
        if names and m["message_id"] not in confirmed:
            out[m["message_id"]] = ", ".join(names)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_posts_and_thread_health(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected_open = open_posts(data_dir)
    got_open = {r["message_id"]: r["tagged"]
                for r in reports.open_trade_posts(spark, data_dir).collect()}
    assert got_open == expected_open and expected_open

    threads = {t["thread_id"]: t["community"] for t in _rows(data_dir, "threads")}
    want = Counter()
    for m in _rows(data_dir, "messages"):
        if m["thread_id"] not in threads:
            continue
        body = (m["body"] or "").lower()
        key = (m["thread_id"], threads[m["thread_id"]],
               m["created"].date() if m["created"] else None)
        want[key + ("messages",)] += 1
        want[key + ("posts",)] += not m["parent_id"]
        want[key + ("confirmations",)] += bool(m["parent_id"]) and "confirmed" in body
        want[key + ("acks",)] += "added" in body
        want[key + ("open_posts",)] += m["message_id"] in expected_open
    got = Counter()
    for r in reports.thread_health(spark, data_dir).collect():
        for c in ("messages", "posts", "confirmations", "acks", "open_posts"):
            got[(r["thread_id"], r["community"], r["day"], c)] = r[c]
    assert +got == +want
