"""Thread dump jobs against a plain Python walk of the same payloads."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_FLOOR, Decimal

import pyarrow.parquet as pq
import pytest

from repute.plans import ingest, reports

EPOCH = datetime(1970, 1, 1)


def _rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_time(secs):
    if secs is None:
        return None
    micros = (Decimal(repr(secs)) * 1_000_000).to_integral_value(rounding=ROUND_FLOOR)
    return EPOCH + timedelta(microseconds=int(micros))


def canonical(value):
    """A JSON value in a form where equal documents compare equal (numbers by value)."""
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(canonical(v) for v in value)
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return Decimal(repr(value)).normalize()
    return value


def parse(data_dir: str):
    """(valid dumps as (dump, thread_id, doc), quarantine {dump_id: reason})."""
    keys = {t["thread_key"]: t["thread_id"] for t in _rows(data_dir, "threads")}
    valid, quarantine = [], {}
    for d in _rows(data_dir, "thread_dumps"):
        try:
            doc = json.loads(d["payload"])
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            quarantine[d["dump_id"]] = "bad_json"
        elif not isinstance(doc.get("comments"), list):
            quarantine[d["dump_id"]] = "no_comments"
        elif doc.get("thread_id") not in keys:
            quarantine[d["dump_id"]] = "unknown_thread"
        else:
            valid.append((d, keys[doc["thread_id"]], doc))
    return valid, quarantine


def flatten(data_dir: str) -> list[tuple]:
    out = []
    for d, tid, doc in parse(data_dir)[0]:
        stack = [(c, None, 0) for c in doc["comments"]]
        while stack:
            c, parent, depth = stack.pop()
            author = c.get("author") or "[deleted]"
            out.append((d["dump_id"], c.get("id"), parent, depth, author, author.lower(),
                        c.get("body") if c.get("body") is not None else "",
                        to_time(c.get("created_utc")), tid, d["fetched_at"]))
            stack.extend((r, c.get("id"), depth + 1) for r in c.get("replies") or [])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_and_quarantine(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    valid, quarantine = parse(data_dir)
    expected = Counter()
    for d, tid, doc in valid:
        for pos, c in enumerate(doc["comments"]):
            expected[(d["dump_id"], d["fetched_at"], tid, doc.get("thread_title"), c.get("id"),
                      pos, canonical(c))] += 1
    got = Counter((r["dump_id"], r["fetched_at"], r["thread_id"], r["thread_title"],
                   r["comment_id"], r["position"], canonical(json.loads(r["node"])))
                  for r in reports.read_thread_dumps(spark, data_dir).collect())
    assert got == expected
    assert {r["dump_id"]: r["reason"]
            for r in reports.dump_quarantine(spark, data_dir).collect()} == quarantine


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_comment_tree(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cols = ["dump_id", "message_id", "parent_id", "depth", "author", "user_key", "body",
            "created", "thread_id", "fetched_at"]
    got = Counter(tuple(r[c] for c in cols)
                  for r in reports.flatten_comment_tree(spark, data_dir).collect())
    assert got == Counter(flatten(data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_messages_change_set(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    winners = {}
    for row in flatten(data_dir):
        dump_id, mid, depth, body, fetched = row[0], row[1], row[3], row[6], row[9]
        order = (fetched, dump_id, depth)
        if mid not in winners or winners[mid][0] < order:
            winners[mid] = (order, body, dump_id)
    stored = {m["message_id"]: m["body"] for m in _rows(data_dir, "messages")}
    expected = {}
    for mid, (_, body, dump_id) in winners.items():
        if mid not in stored:
            expected[mid] = ("insert", None, body, dump_id)
        elif stored[mid] != body:
            expected[mid] = ("update", stored[mid], body, dump_id)
        else:
            expected[mid] = ("unchanged", stored[mid], body, dump_id)
    got = {r["message_id"]: (r["action"], r["old_body"], r["new_body"], r["dump_id"])
           for r in ingest.upsert_messages(spark, data_dir).collect()}
    assert got == expected
    assert {v[0] for v in expected.values()} == {"insert", "update", "unchanged"}
