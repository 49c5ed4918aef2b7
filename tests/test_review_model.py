"""Manual review and the in-sync credit against a plain Python reading of the tables."""

from __future__ import annotations

import json
import os
import re
import tempfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from repute.plans import ledger

CENT = Decimal("0.000001")


def _rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def displayed_labels(data_dir: str) -> dict:
    """(community, user_key) -> label of the latest page naming the user; empty removes."""
    best: dict = {}
    for page in _rows(data_dir, "flair_pages"):
        try:
            body = json.loads(page["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        for pos, (name, label) in enumerate(body.items()):
            key = (page["community"], name.lower())
            order = (page["fetched_at"], page["page_id"], pos)
            if key not in best or best[key][0] < order:
                best[key] = (order, label)
    return {k: v[1] for k, v in best.items() if v[1]}


def displayed_value(label: str) -> Decimal:
    m = re.search(r"Trades:\s*([0-9.]+)", label)
    if not m:
        return Decimal(0).quantize(CENT)
    try:
        value = Decimal(m.group(1)).quantize(CENT, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0).quantize(CENT)
    return value if value < Decimal(10) ** 12 else Decimal(0).quantize(CENT)


def review_rows(data_dir: str) -> dict:
    messages = _rows(data_dir, "messages")
    threads = {t["thread_id"]: t for t in _rows(data_dir, "threads")}
    flair = {f["user_key"]: f for f in _rows(data_dir, "flair")}
    updated = [f["updated"] for f in flair.values() if f["updated"] is not None]
    since = max(updated) if updated else None
    batch = {m["message_id"]: m for m in messages
             if m["thread_id"] in threads and threads[m["thread_id"]]["active"]
             and m["created"] is not None and (since is None or m["created"] > since)}
    dropped = set()
    for m in batch.values():
        if "added" in (m["body"] or "").lower():
            dropped.add(m["message_id"])
            p = batch.get(m["parent_id"] or "")
            if p is not None:
                dropped.add(p["message_id"])
                g = batch.get(p["parent_id"] or "")
                if g is not None:
                    dropped.add(g["message_id"])
    kept = {k: m for k, m in batch.items() if k not in dropped}
    children: dict = {}
    for m in messages:
        if m["parent_id"]:
            children.setdefault(m["parent_id"], []).append(m)

    def acked_below(mid: str) -> bool:
        stack, seen = list(children.get(mid, [])), set()
        while stack:
            x = stack.pop()
            if x["message_id"] in seen:
                continue
            seen.add(x["message_id"])
            if "Added" in (x["body"] or ""):
                return True
            stack.extend(children.get(x["message_id"], []))
        return False

    labels = displayed_labels(data_dir)
    out = {}
    for c in kept.values():
        if not c["parent_id"] or "confirm" not in (c["body"] or "").lower():
            continue
        p = kept.get(c["parent_id"])
        if p is None or p["user_key"] == c["user_key"]:
            continue
        if c["user_key"] is None or c["user_key"].lower() not in (p["body"] or "").lower():
            continue
        if acked_below(c["message_id"]):
            continue
        community = threads[c["thread_id"]]["community"]

        def side(user):
            stored = flair[user]["trade_count"] if user in flair else None
            label = labels.get((community, user))
            shown = displayed_value(label) if label is not None else None
            return stored, shown

        out[c["message_id"]] = (p["user_key"], c["user_key"], side(p["user_key"]),
                                side(c["user_key"]))
    return out


def review_input(data_dir: str, latest: datetime) -> str:
    """A copy of the table folder built for reviewing.

    The stored tables were last updated in the final hour of the data, which
    leaves no confirmation to review, so flair update times are pulled back
    to ``latest``.
    Stored and displayed counts rarely agree in the data, so every other user
    whose label shows a whole count gets that count stored (the first
    community by name), which puts some reviewed trades in sync.
    """
    folder = tempfile.mkdtemp(prefix="review-")
    for name in os.listdir(data_dir):
        if name != "flair.parquet":
            os.symlink(os.path.join(data_dir, name), os.path.join(folder, name))
    shown: dict = {}
    for (community, user), label in sorted(displayed_labels(data_dir).items()):
        value = displayed_value(label)
        if user not in shown and value == value.to_integral_value() and value < 2 ** 31:
            shown[user] = int(value)
    chosen = {u: v for i, (u, v) in enumerate(sorted(shown.items())) if i % 2 == 0}
    flair = pq.read_table(os.path.join(data_dir, "flair.parquet"))
    i = flair.schema.get_field_index("updated")
    cap = pa.scalar(latest, flair.schema.field("updated").type)
    capped = pc.if_else(pc.greater(flair.column(i), cap), cap, flair.column(i))
    flair = flair.set_column(i, "updated", capped)
    j = flair.schema.get_field_index("trade_count")
    counts = [chosen.get(u, c) for u, c in zip(flair.column("user_key").to_pylist(),
                                                 flair.column("trade_count").to_pylist())]
    flair = flair.set_column(j, "trade_count", pa.array(counts, flair.schema.field(j).type))
    pq.write_table(flair, os.path.join(folder, "flair.parquet"))
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_and_sync_credit_match_a_plain_reading(spark, data_root, folder):
    data_dir = review_input(f"{data_root}/{folder}", datetime(2024, 3, 21))
    expected = review_rows(data_dir)
    got = {r["confirmation_id"]: (r["poster"], r["confirmer"],
                                  (r["poster_stored"], r["poster_displayed"]),
                                  (r["confirmer_stored"], r["confirmer_displayed"]))
           for r in ledger.review_confirmations(spark, data_dir).collect()}
    assert got == expected

    def in_sync(side):
        return side[0] is not None and side[1] is not None and Decimal(side[0]) == side[1]

    bumps: dict = {}
    for poster, confirmer, ps, cs in expected.values():
        if in_sync(ps) and in_sync(cs):
            for u in (poster, confirmer):
                bumps[u] = bumps.get(u, 0) + 1
    assert expected and bumps, "nothing to review or nothing in sync"
    before = {f["user_key"]: f["trade_count"] for f in _rows(data_dir, "flair")}
    after = {r["user_key"]: r["trade_count"]
             for r in ledger.credit_if_in_sync(spark, data_dir).collect()}
    assert set(after) == set(before)
    for user, count in before.items():
        # In-sync rows have stored counts on both sides, so bumped counts are not NULL.
        assert after[user] == (count + bumps[user] if user in bumps else count), user
