"""What the manual credit jobs publish besides the flair table."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import ROUND_HALF_UP
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repute.operators import flair as fl
from repute.plans import ledger, reports
from repute.plans.ingest import open_store, store_tables
from repute.sources.store import TableStore

from .test_plans import FORBIDDEN, plan_text
from .test_review_model import review_input


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_a_decrement_lasts(spark, sf001, tmp_path):
    t = store_tables(spark, open_store(spark, sf001, str(tmp_path / "before")))
    shown = ledger._displayed(t)
    before = {r["user_key"]: r["highest"] for r in fl.reconcile_counts(t.flair, shown, t.threads).collect()}
    stored = {r["user_key"] for r in t.flair.collect()}
    targets = sorted(u for u in stored if before[u] >= 1)[:5]
    ledger.decrement_counts(spark, sf001, targets=[targets[0].upper(), *targets, "nobody"], store_dir=str(tmp_path / "store"))
    store = TableStore(spark, str(tmp_path / "store"))
    t = store_tables(spark, store)
    after = {r["user_key"]: r["highest"] for r in fl.reconcile_counts(t.flair, t.displayed_flair, t.threads).collect()}
    for user, count in before.items():
        # The stored count is whole, so half a trade is stored as one.
        lower = max(count - 1, (count - 1).to_integral_value(ROUND_HALF_UP))
        assert after[user] == (lower if user in targets else count), user
    assert rows(store.read("decrement_rejects"), "user_key", "reason") == [("nobody", "no_flair")]
    ledger.decrement_counts(spark, sf001, targets=targets, store_dir=str(tmp_path / "store"))
    assert rows(store.read("flair"), "user_key", "trade_count") == rows(t.flair, "user_key", "trade_count")


def test_a_single_thread_run_is_recorded(spark, sf001, tmp_path):
    folder = str(tmp_path / "store")
    first = rows(ledger.credit_single_thread(spark, sf001, store_dir=folder), "user_key", "trade_count")
    store = TableStore(spark, folder)
    old = spark.read.parquet(f"{sf001}/credits.parquet").select("confirmation_id")
    added = store.read("credits").join(old, "confirmation_id", "left_anti")
    credited = {r["confirmation_id"] for r in added.collect()}
    replies = store.read("outbox").filter("kind = 'reply'")
    assert credited and {r["target"] for r in replies.collect()} == credited
    community = spark.read.parquet(f"{sf001}/threads.parquet").filter("active AND name LIKE 'Evergreen%'").first()["community"]
    traders = added.select(F.explode(F.array("poster_key", "confirmer_key")).alias("user_key")).distinct()
    counts = {u: n for u, n in first}
    labels = store.read("displayed_flair").filter(F.col("community") == community).join(traders, "user_key").collect()
    assert labels and all(r["flair_text"].startswith(f"Trades: {counts[r['user_key']]}") for r in labels if r["user_key"] in counts)
    again = ledger.credit_single_thread(spark, sf001, store_dir=folder, key="again")
    assert rows(again, "user_key", "trade_count") == first


def test_in_sync_credits_come_with_review_and_replies(spark, sf001, tmp_path):
    data_dir = review_input(sf001, datetime(2024, 3, 21))
    ledger.credit_if_in_sync(spark, data_dir, store_dir=str(tmp_path / "store"))
    store = TableStore(spark, str(tmp_path / "store"))
    review = store.read("sync_review").collect()
    credited = {r["confirmation_id"] for r in review if r["in_sync"]}
    assert credited and len(review) > len(credited)
    assert {r["target"] for r in store.read("outbox").collect()} == credited
    assert credited <= {r["confirmation_id"] for r in store.read("credits").collect()}


def test_applied_credits_are_stored_with_labels(spark, sf001, tmp_path):
    flair = rows(ledger.apply_credits(spark, sf001, store_dir=str(tmp_path / "store")), "user_key", "trade_count")
    store = TableStore(spark, str(tmp_path / "store"))
    verdicts = ledger.credit_decisions(spark, sf001).filter("verdict = 'credit'")
    old = spark.read.parquet(f"{sf001}/credits.parquet").select("confirmation_id")
    assert rows(store.read("credits").join(old, "confirmation_id", "left_anti"), "confirmation_id") == rows(
        verdicts, "confirmation_id")
    shown = {(r["community"], r["user_key"]): r["flair_text"] for r in store.read("displayed_flair").collect()}
    for label in ledger.credit_labels(spark, sf001).collect():
        assert shown[label["community"], label["user_key"]] == label["flair_text"]
    assert rows(ledger.apply_credits(spark, sf001, store_dir=str(tmp_path / "store")), "user_key", "trade_count") == flair


def test_onboarding_a_thread_happens_once(spark, sf001, tmp_path):
    folder = str(tmp_path / "store")
    added = ledger.onboard_thread(spark, sf001, store_dir=folder).collect()
    store = TableStore(spark, folder)
    messages = {r["message_id"]: r for r in store.read("messages").select("message_id", "parent_id", "thread_id").collect()}
    old = {r["message_id"]: r["thread_id"] for r in spark.read.parquet(f"{sf001}/messages.parquet").select("message_id", "thread_id").collect()}
    new = {messages[i]["thread_id"] for i in set(messages) - set(old)}
    assert added and len(new) == 1 and {messages[r["confirmation_id"]]["thread_id"] for r in added} == new
    for row in added:
        assert row["path"][:2] == [row["confirmation_id"], row["parent_id"]]
        assert all(messages[a]["parent_id"] == b for a, b in zip(row["path"], row["path"][1:]))
        assert not messages[row["path"][-1]]["parent_id"] or messages[row["path"][-1]]["parent_id"] not in messages
    tables = {name: rows(store.read(name), "user_key", column) for name, column in (("flair", "trade_count"), ("displayed_flair", "flair_text"))}
    for batch in (None, 12345):
        assert ledger.onboard_thread(spark, sf001, batch_id=batch, store_dir=folder).collect() == []
    assert tables == {name: rows(store.read(name), "user_key", column)
                      for name, column in (("flair", "trade_count"), ("displayed_flair", "flair_text"))}


def test_published_json(spark, sf001, tmp_path):
    board = reports.publish_leaderboard(spark, sf001, str(tmp_path / "board")).collect()
    text = "".join(part.read_text() for part in sorted(Path(tmp_path / "board").glob("part-*")))
    assert json.loads(text) == {r["username"]: r["trade_count"] for r in board} and board
    history = rows(reports.publish_trade_history(spark, sf001, str(tmp_path / "history")), "confirmation_id", "created", "trade")
    lines = [json.loads(line) for part in Path(tmp_path / "history").glob("part-*") for line in part.read_text().splitlines()]
    assert len(lines) == len(history) and set(lines[0]) <= set(reports.trade_history(spark, sf001).columns)
    assert history == rows(reports.trade_history(spark, sf001), "confirmation_id", "created", "trade")


@pytest.mark.parametrize("frames", [lambda t: ledger.credit_run_frames(t, None, 9), lambda t: ledger.single_thread_frames(t, 1),
                                    ledger.sync_frames, ledger.decrement_frames], ids=["credit", "thread", "sync", "decrement"])
def test_published_tables_have_no_python_or_nested_loops(spark, sf001, tmp_path, frames):
    t = store_tables(spark, open_store(spark, sf001, str(tmp_path / "store")))
    for frame in frames(t).values():
        text = plan_text(frame)
        assert not [name for name in FORBIDDEN if name in text]
