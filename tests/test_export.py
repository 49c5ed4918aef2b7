"""Thread documents: the sharded writer gives the same documents, and they flatten back."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from repute.plans import ingest


def test_sharded_documents_equal_the_row_documents(spark, sf001):
    out = tempfile.mkdtemp(prefix="dumps-") + "/docs"
    ingest.write_thread_dumps(spark, sf001, out, shards=7)
    written = {}
    for folder in sorted(glob.glob(f"{out}/thread_id=*")):
        parts = sorted(glob.glob(f"{folder}/part-*"))
        text = "".join(open(p, encoding="utf-8").read().replace("\n", "") for p in parts)
        written[int(folder.rsplit("=", 1)[1])] = json.loads(text)
    rows = ingest.export_thread_dump(spark, sf001).collect()
    assert rows
    assert written == {r["thread_id"]: json.loads(r["document"]) for r in rows}


def test_documents_flatten_back_to_their_trees(spark, sf001):
    docs = ingest.export_thread_dump(spark, sf001).collect()
    stored = {r["message_id"]: r["parent_id"] or None for r in
              spark.read.parquet(os.path.join(sf001, "messages.parquet")).collect()}

    def walk(nodes, parent, seen):
        for n in nodes:
            seen[n["id"]] = parent
            walk(n["replies"], n["id"], seen)

    for r in docs:
        seen: dict = {}
        walk(json.loads(r["document"])["comments"], None, seen)
        assert all(stored[i] == p for i, p in seen.items())


def test_export_then_flatten_gives_back_the_stored_comments(spark, sf001):
    """Exported documents read as dumps flatten to the stored comments below each post."""
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from repute.sources import dumps as du
    from repute.sources.tables import Tables

    t = Tables(spark, sf001)
    docs = ingest.export_thread_dump(spark, sf001)
    as_dumps = docs.select(F.col("thread_id").cast("bigint").alias("dump_id"),
                           F.lit(datetime(2024, 4, 1)).cast("timestamp_ntz").alias("fetched_at"),
                           F.col("document").alias("payload"))
    flat = {r["message_id"]: r for r in du.flatten_comment_tree(as_dumps, t.threads).collect()}
    stored = {m["message_id"]: m for m in t.messages.collect()}
    names = {u["user_key"]: u["username"] for u in t.users.collect()}
    assert flat and set(flat) <= set(stored)
    for mid, r in flat.items():
        m = stored[mid]
        assert r["parent_id"] == (m["parent_id"] or None)
        assert r["body"] == (m["body"] if m["body"] is not None else "")
        author = names.get(m["user_key"], m["user_key"]) or "[deleted]"
        assert r["author"] == author
        if m["created"] is None:
            assert r["created"] is None
        else:
            assert abs(r["created"] - m["created"]) <= timedelta(microseconds=1)
    # Every stored comment whose chain reaches a post of a registered thread comes back.
    registered = {th["thread_id"] for th in t.threads.collect()}

    def reaches_post(mid, seen=()):
        m = stored.get(mid)
        if m is None or mid in seen:
            return False
        if not m["parent_id"]:
            return m["thread_id"] in registered
        return reaches_post(m["parent_id"], seen + (mid,))

    assert set(flat) == {mid for mid in stored if reaches_post(mid)}
