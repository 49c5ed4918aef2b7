"""Streams give the batch result whatever the arrival order and batching.

Each test lands slices of a table as separate files (several micro-batches,
in a shuffled order, one slice landing twice), runs the stream, restarts it
and compares the published table with the batch job over the whole table.
"""

from __future__ import annotations

import json
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repute.plans import ingest, reports, streams
from repute.sources.store import TableStore

from .helpers import spark_rows


def land(table_path: str, landing: str, slices: int, key: str, seed: int = 7,
         repeat_one: bool = True) -> list[str]:
    """Write the rows of a table as ``slices`` files (by ``key``), shuffled; one lands twice."""
    table = pq.read_table(table_path)
    keys = sorted(set(table.column(key).to_pylist()), key=str)
    random.Random(seed).shuffle(keys)
    groups = [set(keys[i::slices]) for i in range(slices)]
    os.makedirs(landing, exist_ok=True)
    files = []
    for i, g in enumerate(groups):
        mask = [v in g for v in table.column(key).to_pylist()]
        part = table.filter(mask)
        path = os.path.join(landing, f"slice-{i:03d}.parquet")
        pq.write_table(part, path)
        files.append(path)
    if repeat_one:
        pq.write_table(pq.read_table(files[0]), os.path.join(landing, "slice-again.parquet"))
    return files


def table_rows(df):
    return spark_rows(df, df.columns)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_dump_stream_equals_full_sync(spark, sf001, scratch):
    landing = f"{scratch}/dumps"
    land(f"{sf001}/thread_dumps.parquet", landing, 5, "dump_id")
    store_dir = f"{scratch}/store"
    tables = _folder_with(sf001, scratch, thread_dumps=landing)
    got = streams.sync_recent_threads(spark, tables, lookback=None, store_dir=store_dir,
                                      files_per_batch=1)
    expected = ingest.ingest_thread_dumps(spark, sf001)
    assert table_rows(got) == table_rows(expected.select(*got.columns))
    store = TableStore(spark, store_dir)
    batches = store.batches()
    assert len([b for b in batches if b.startswith("sync:")]) == 6
    again = streams.sync_recent_threads(spark, tables, lookback=None, store_dir=store_dir,
                                        files_per_batch=1)
    assert store.batches() == batches, "a restart applied a micro-batch again"
    assert table_rows(again) == table_rows(got)
    users = spark.read.parquet(store.current()["users"])
    assert table_rows(users) == table_rows(ingest.upsert_users(spark, sf001))


def test_recent_sync_matches_a_tree_walk(spark, data_root, scratch):
    """The 7-day sync against a plain Python walk of the dump documents."""
    data_dir = f"{data_root}/sf0.001"
    landing = f"{scratch}/dumps"
    land(f"{data_dir}/thread_dumps.parquet", landing, 3, "dump_id")
    tables = _folder_with(data_dir, scratch, thread_dumps=landing)
    got = streams.sync_recent_threads(spark, tables, store_dir=f"{scratch}/store",
                                      files_per_batch=1)
    expected = _walk_recent_sync(data_dir, timedelta(days=7))
    rows = {r["message_id"]: (r["parent_id"], r["user_key"], r["thread_id"], r["body"],
                              r["created"]) for r in got.collect()}
    assert rows == expected


def test_reply_stream_equals_batch_merge(spark, sf001, scratch):
    landing = f"{scratch}/replies"
    land(f"{sf001}/fetched_replies.parquet", landing, 4, "reply_id")
    tables = _folder_with(sf001, scratch, fetched_replies=landing)
    store_dir = f"{scratch}/store"
    got = streams.stream_reply_ingest(spark, tables, store_dir=store_dir, files_per_batch=1)
    expected = ingest.ingest_reply_lists(spark, sf001)
    assert table_rows(got) == table_rows(expected.select(*got.columns))
    store = TableStore(spark, store_dir)
    batches = store.batches()
    streams.stream_reply_ingest(spark, tables, store_dir=store_dir, files_per_batch=1)
    assert store.batches() == batches


def test_flair_stream_ignores_late_older_pages(spark, sf001, scratch):
    landing = f"{scratch}/pages"
    # Newest pages land first, so older pages arrive late and must not win.
    table = pq.read_table(f"{sf001}/flair_pages.parquet").sort_by([("fetched_at", "descending")])
    os.makedirs(landing)
    for i in range(table.num_rows):
        pq.write_table(table.slice(i, 1), f"{landing}/page-{i:03d}.parquet")
    tables = _folder_with(sf001, scratch, flair_pages=landing)
    store_dir = f"{scratch}/store"
    got = streams.stream_displayed_flair(spark, tables, store_dir=store_dir, files_per_batch=2)
    expected = reports.latest_displayed_flair(spark, sf001)
    assert table_rows(got) == table_rows(expected.select(*got.columns))
    store = TableStore(spark, store_dir)
    batches = store.batches()
    assert len(batches) > 2
    again = streams.stream_displayed_flair(spark, tables, store_dir=store_dir,
                                           files_per_batch=2)
    assert store.batches() == batches, "a restart applied a micro-batch again"
    assert table_rows(again) == table_rows(got)


def test_credit_stream_credits_each_confirmation_once(spark, sf001, scratch):
    landing = f"{scratch}/messages"
    table = pq.read_table(f"{sf001}/messages.parquet")
    months = [m.month if m else 1 for m in table.column("created").to_pylist()]
    os.makedirs(landing)
    for month in sorted(set(months)):
        part = table.filter([x == month for x in months])
        pq.write_table(part, f"{landing}/month-{month:02d}.parquet")
    tables = _folder_with(sf001, scratch, messages=landing)
    store_dir = f"{scratch}/store"
    added = streams.stream_credits(spark, tables, store_dir=store_dir, files_per_batch=1)
    rows = added.collect()
    assert rows, "the stream credited nothing"
    ids = [r["confirmation_id"] for r in rows]
    assert len(ids) == len(set(ids))
    seed = spark.read.parquet(f"{sf001}/credits.parquet").select("confirmation_id")
    assert added.join(seed, "confirmation_id").isEmpty()
    store = TableStore(spark, store_dir)
    batches = store.batches()
    again = streams.stream_credits(spark, tables, store_dir=store_dir, files_per_batch=1)
    assert store.batches() == batches
    assert again.count() == len(rows)
    # Counts carried across micro-batches: every credited user has a stored count.
    flair = spark.read.parquet(store.current()["flair"])
    credited = added.select(F.explode(F.array("poster_key", "confirmer_key")).alias("user_key"))
    assert credited.join(flair, "user_key", "left_anti").isEmpty()


def _folder_with(data_dir: str, scratch: str, **landed: str) -> str:
    """A table folder whose named tables are the landed folders, the rest links."""
    folder = f"{scratch}/tables"
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(data_dir):
        target = os.path.join(folder, name)
        stem = name[:-len(".parquet")]
        source = landed.get(stem, os.path.join(data_dir, name))
        if not os.path.exists(target):
            os.symlink(source, target)
    return folder


def _walk_recent_sync(data_dir: str, lookback: timedelta) -> dict:
    """Messages after the recent sync, by walking every dump's comment tree in Python."""
    threads = {r["thread_key"]: r["thread_id"]
               for r in pq.read_table(f"{data_dir}/threads.parquet").to_pylist()}
    winners = {}
    for d in pq.read_table(f"{data_dir}/thread_dumps.parquet").to_pylist():
        try:
            doc = json.loads(d["payload"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("comments"), list):
            continue
        tid = threads.get(doc.get("thread_id"))
        if tid is None:
            continue
        cut = d["fetched_at"] - lookback
        stack = [(c, None, 0) for c in doc["comments"]]
        while stack:
            c, parent, depth = stack.pop()
            secs = c.get("created_utc")
            if secs is None:
                continue
            created = datetime.fromtimestamp(secs, timezone.utc).replace(tzinfo=None)
            if not created > cut:
                continue
            author = c.get("author") or "[deleted]"
            row = (parent, author.lower(), tid, c.get("body") or "", created)
            order = (d["fetched_at"], d["dump_id"], depth)
            if c["id"] not in winners or winners[c["id"]][0] < order:
                winners[c["id"]] = (order, row)
            stack.extend((r, c["id"], depth + 1) for r in c.get("replies") or [])
    out = {}
    for m in pq.read_table(f"{data_dir}/messages.parquet").to_pylist():
        row = (m["parent_id"], m["user_key"], m["thread_id"], m["body"], m["created"])
        if m["message_id"] in winners:
            row = row[:3] + (winners[m["message_id"]][1][3],) + row[4:]
        out[m["message_id"]] = row
    for mid, (_, row) in winners.items():
        out.setdefault(mid, row)
    return out
