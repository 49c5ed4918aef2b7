"""Outputs of a credit run against a plain Python reading of the verdicts and tables.

The verdicts themselves are checked against a sequential model elsewhere;
here the run's new flair table, ledger rows and 'Added!' replies are
rebuilt in Python from those verdicts.
"""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from repute.plans import ledger, reports

AS_OF = datetime(2024, 4, 1)


def _rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _path(messages: dict, mid: str) -> list[str]:
    path = [mid]
    while messages[path[-1]]["parent_id"] and messages[path[-1]]["parent_id"] in messages:
        path.append(messages[path[-1]]["parent_id"])
    return path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_credit_run_outputs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    credited = [r for r in ledger.credit_decisions(spark, data_dir).collect()
                if r["verdict"] == "credit"]
    assert credited
    k: dict = {}
    for r in credited:
        for u in (r["poster"], r["confirmer"]):
            k[u] = k.get(u, 0) + 1
    highest = {r["user_key"]: r["highest"] for r in reports.reconcile_counts(spark, data_dir)
               .collect()}
    flair = {f["user_key"]: f for f in _rows(data_dir, "flair")}
    expected = {}
    for user, row in flair.items():
        expected[user] = (row["flair_text"], row["trade_count"], row["emojis"], row["updated"])
    for user, n in k.items():
        value = (highest.get(user) or Decimal(0)) + n
        count = int(value.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        old = flair.get(user)
        expected[user] = (old["flair_text"] if old else None, count,
                          old["emojis"] if old else None, AS_OF)
    got = {r["user_key"]: (r["flair_text"], r["trade_count"], r["emojis"], r["updated"])
           for r in ledger.apply_credits(spark, data_dir).collect()}
    assert got == expected

    messages = {m["message_id"]: m for m in _rows(data_dir, "messages")}
    next_batch = max(c["batch_id"] for c in _rows(data_dir, "credits")) + 1
    store = tempfile.mkdtemp(prefix="credit-run-") + "/store"
    added = ledger.credit_active_threads(spark, data_dir, store_dir=store)
    assert {r["confirmation_id"]: (r["parent_id"], list(r["path"]), r["poster_key"],
                                   r["confirmer_key"], r["batch_id"]) for r in added.collect()} \
        == {r["confirmation_id"]: (r["parent_id"], _path(messages, r["confirmation_id"]),
                                   r["poster"], r["confirmer"], next_batch) for r in credited}
    again = ledger.credit_active_threads(spark, data_dir, store_dir=store)
    assert again.count() == 0, "a second run on the published tables credited again"

    threads = {t["thread_id"]: t["community"] for t in _rows(data_dir, "threads")}
    replies = {(r["community"], r["target"]) for r in ledger.action_outbox(spark, data_dir)
               .filter("kind = 'reply'").collect()}
    assert replies == {(threads.get(messages[r["confirmation_id"]]["thread_id"]),
                        r["confirmation_id"]) for r in credited}


def test_outbox_sets_only_changed_labels_with_stable_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = {(r["user_key"], r["community"]): r["flair_text"]
              for r in ledger.credit_labels(spark, data_dir).collect()}
    shown = {(r["user_key"], r["community"]): r["flair_text"]
             for r in reports.latest_displayed_flair(spark, data_dir).collect()}
    names = {u["user_key"]: u["username"] for u in _rows(data_dir, "users")}
    want = {(c, names.get(u, u), text) for (u, c), text in labels.items()
            if shown.get((u, c)) != text}
    first = ledger.action_outbox(spark, data_dir).filter("kind = 'set_flair'").collect()
    assert want and {(r["community"], r["target"], r["text"]) for r in first} == want
    second = ledger.action_outbox(spark, data_dir).filter("kind = 'set_flair'").collect()
    assert sorted(r["action_id"] for r in first) == sorted(r["action_id"] for r in second)
    assert len({r["action_id"] for r in first}) == len(first)
