"""Merges are idempotent, and decrements follow the highest known count."""

from __future__ import annotations

import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from repute import schemas
from repute.operators import merge as mg
from repute.operators import trees
from repute.plans import ingest, ledger, reports
from repute.sources.store import TableStore

from .helpers import spark_rows


def _folder_from_store(spark, data_dir: str, store_dir: str, names: list[str]) -> str:
    """A table folder whose named tables are the store's published versions."""
    folder = tempfile.mkdtemp(prefix="rerun-")
    current = TableStore(spark, store_dir).current()
    for name in os.listdir(data_dir):
        stem = name[:-len(".parquet")]
        source = current[stem] if stem in names else os.path.join(data_dir, name)
        os.symlink(source, os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("job", ["ingest_thread_dumps", "ingest_reply_lists"])
def test_ingest_rerun_on_its_output_changes_nothing(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    store = tempfile.mkdtemp(prefix="ingest-") + "/store"
    first = getattr(ingest, job)(spark, data_dir, store_dir=store)
    first_users = spark.read.parquet(TableStore(spark, store).current()["users"])
    folder = _folder_from_store(spark, data_dir, store, ["messages", "users"])
    store2 = tempfile.mkdtemp(prefix="ingest-") + "/store"
    second = getattr(ingest, job)(spark, folder, store_dir=store2)
    second_users = spark.read.parquet(TableStore(spark, store2).current()["users"])
    assert spark_rows(second, first.columns) == spark_rows(first, first.columns)
    assert spark_rows(second_users, first_users.columns) == \
        spark_rows(first_users, first_users.columns)
    assert first.count() == first.select("message_id").distinct().count()


def test_decrement_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    flair = {f["user_key"]: f for f in pq.read_table(f"{data_dir}/flair.parquet").to_pylist()}
    users = {u["user_key"]: u["username"]
             for u in pq.read_table(f"{data_dir}/users.parquet").to_pylist()}
    highest = {r["user_key"]: r["highest"]
               for r in reports.reconcile_counts(spark, data_dir).collect()}
    with_counts = sorted(u for u in flair if u in users and (highest.get(u) or 0) >= 1)
    zero = sorted(u for u in flair if u in users and (highest.get(u) or 0) == 0)
    no_row = sorted(u for u in users if u not in flair)
    assert with_counts and no_row
    picked = with_counts[:3] + zero[:1] + no_row[:1]
    # Targets are usernames in any case; a repeated target counts once.
    targets = [users[u].upper() for u in picked] + [users[picked[0]]]
    got = {r["user_key"]: r["trade_count"]
           for r in ledger.decrement_counts(spark, data_dir, targets=targets).collect()}
    expected = {u: f["trade_count"] for u, f in flair.items()}
    for u in picked:
        if u not in flair:
            continue
        new = (highest.get(u) or Decimal(0)) - 1
        if new >= 0:
            expected[u] = int(new.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_flair_snapshot(spark, data_root, folder):
    import json
    import re
    from datetime import datetime

    data_dir = f"{data_root}/{folder}"
    community = "cardswap"
    entries = [r.asDict() for r in reports.latest_displayed_flair(spark, data_dir)
               .filter(f"community = '{community}'").collect()]
    users = {u["user_key"] for u in pq.read_table(f"{data_dir}/users.parquet").to_pylist()}
    flair = {f["user_key"]: f for f in pq.read_table(f"{data_dir}/flair.parquet").to_pylist()}
    known = [e for e in entries if e["user_key"] in users]
    assert known

    def count(label):
        m = re.search(r"Trades\s*:?\s*([0-9]+)", label, re.IGNORECASE)
        n = int(m.group(1)) if m else 0
        return n if n < 2 ** 31 else 0

    def emojis(label):
        return re.findall(r":([^\W]+?):", label)

    as_of = datetime(2024, 4, 1)
    expected = {u: (f["flair_text"], f["trade_count"], f["emojis"], f["updated"])
                for u, f in flair.items()}
    for e in known:
        old = flair.get(e["user_key"])
        text = old["flair_text"] if old else e["flair_text"]
        expected[e["user_key"]] = (text, count(e["flair_text"]), emojis(e["flair_text"]), as_of)
    store = tempfile.mkdtemp(prefix="snapshot-") + "/store"
    got = {}
    for r in ingest.import_flair_snapshot(spark, data_dir, community, store_dir=store).collect():
        e = r["emojis"]
        if r["user_key"] in {k["user_key"] for k in known}:
            e = json.loads(e)
        got[r["user_key"]] = (r["flair_text"], r["trade_count"], e, r["updated"])
    assert got == expected
    rejects = spark.read.parquet(TableStore(spark, store).current()["flair_rejects"])
    assert {r["user_key"] for r in rejects.collect()} == \
        {e["user_key"] for e in entries if e["user_key"] not in users}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_flair(spark, data_root, folder):
    import re

    data_dir = f"{data_root}/{folder}"

    def count(label):
        m = re.search(r"Trades\s*:?\s*([0-9]+)", label, re.IGNORECASE)
        n = int(m.group(1)) if m else 0
        return n if n < 2 ** 31 else 0

    want = {f["user_key"]: (count(f["flair_text"]), f["trade_count"])
            for f in pq.read_table(f"{data_dir}/flair.parquet").to_pylist()
            if f["flair_text"] is not None and count(f["flair_text"]) != (f["trade_count"] or 0)}
    got = {r["user_key"]: (r["label_count"], r["trade_count"])
           for r in reports.stale_flair(spark, data_dir).collect()}
    assert want and got == want


def test_messages_that_no_winner_changes_are_not_shuffled(spark, monkeypatch):
    """With a bitmap of 64 bits most ids share bits with a winner's; the merged rows are the same."""
    stored = spark.createDataFrame([(f"m{i}", None, "a", 1, f"body {i}", None, "{}") for i in range(300)], schemas.MESSAGES)
    winners = spark.createDataFrame(
        [(f"m{i}", None, "b", 1, f"new {i}", None, "[]", None) for i in range(290, 310)],
        "message_id string, parent_id string, user_key string, thread_id long, body string, created timestamp_ntz, "
        "raw_json string, fetched_at timestamp_ntz")
    expected = sorted([(f"m{i}", "a" if i < 300 else "b", f"body {i}" if i < 290 else f"new {i}") for i in range(310)])
    for bits in (mg.HIT_BITS, 64):
        monkeypatch.setattr(mg, "HIT_BITS", bits)
        merged = mg.merge_messages(stored, winners)
        assert sorted((r["message_id"], r["user_key"], r["body"]) for r in merged.collect()) == expected
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mg.merge_messages(stored, winners)._jdf.queryExecution().sparkPlan()
        assert plan.nodeName() == "Union"
        assert "SortMergeJoin" not in plan.children().apply(0).toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_walk_shuffles_the_stored_ids_once(spark, monkeypatch):
    """Each level joins the kept ids where they are."""
    plans = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint

    def noted(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "false")
    try:
        chain = spark.createDataFrame([(f"m{i}", f"m{i - 1}" if i else None, "a", 1, "", None, None) for i in range(5)],
                                      schemas.MESSAGES)
        found = trees.ancestor_paths(chain, chain.where("message_id = 'm4'").select("message_id")).collect()
        assert found[0]["path"] == ["m4", "m3", "m2", "m1", "m0"]
        assert len(plans) == 6 and all(plan.count("ENSURE_REQUIREMENTS") == 1 for plan in plans), plans
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.optimizer.runtime.bloomFilter.enabled")
