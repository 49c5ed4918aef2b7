"""Behaviour at the edges: shared stores, missing values, empty and repeated ids, huge counts, cycles, groups."""

from __future__ import annotations

import json
import tempfile

import pytest

from repute import schemas
from repute.functions.flair_text import half_up_int
from repute.operators import trees
from repute.operators.export import export_thread_dump
from repute.plans import ingest, reports, streams
from repute.sources.store import TableStore

from .helpers import spark_rows


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("p", None, "ann", 1, "traded with u/bob", None, None), ("c", "p", "bob", 1, None, None, None),
            ("x", "y", "ann", 1, "", None, None), ("y", "z", "ann", 1, "", None, None), ("z", "y", "ann", 1, "", None, None)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_both_sources_share_a_store_in_either_order(spark, sf001):
    first, second = (tempfile.mkdtemp(prefix="shared-") for _ in range(2))
    streams.sync_recent_threads(spark, sf001, None, first)
    one = streams.stream_reply_ingest(spark, sf001, first)
    streams.stream_reply_ingest(spark, sf001, second)
    two = streams.sync_recent_threads(spark, sf001, None, second)
    assert spark_rows(one, one.columns) == spark_rows(two, one.columns)
    users = [TableStore(spark, root).read("users") for root in (first, second)]
    assert spark_rows(users[0], ["user_key", "count_offset"]) == spark_rows(users[1], ["user_key", "count_offset"])
    ids = {r.message_id for r in one.select("message_id").collect()}
    for single in (ingest.ingest_thread_dumps(spark, sf001), ingest.ingest_reply_lists(spark, sf001)):
        assert {r.message_id for r in single.select("message_id").collect()} <= ids


def test_exported_comments_keep_missing_values(spark, messages):
    threads = spark.createDataFrame([(1, "t1", "c", "u/", None, "{}", True)], schemas.THREADS)
    users = spark.createDataFrame([("ann", "Ann", None)], schemas.USERS)
    document = json.loads(export_thread_dump(messages, threads, users).first()["document"])
    assert document["thread_title"] is None
    assert document["comments"][0]["replies"] == [
        {"id": "c", "author": "bob", "body": None, "score": 1, "created_utc": None, "replies": []}]


def test_descendants_of_no_ids_and_of_repeated_ids(spark, sf001):
    assert reports.descendants(spark, sf001, ids=[]).count() == 0
    root = reports.descendants(spark, sf001).first()["ancestor_id"]
    once, twice = (reports.descendants(spark, sf001, ids=[root] * n) for n in (1, 2))
    assert once.count() == twice.count() > 0


def test_counts_beyond_int_take_its_end(spark):
    row = spark.sql("SELECT 3000000000.5 AS n").select(half_up_int("n").alias("n")).first()
    assert row.n == 2 ** 31 - 1


def test_a_path_into_a_cycle_is_reported(spark, messages):
    with pytest.raises(trees.CycleError):
        trees.ancestor_paths(messages, messages.where("message_id = 'x'").select("message_id"))


def test_trader_groups_follow_partner_links(spark, sf001):
    edges = {(r.user_key, r.partner) for r in reports.partner_edges(spark, sf001).collect()
             if "[deleted]" not in (r.user_key, r.partner)}
    group = {u: u for u, _ in edges}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if group[b] < group[a]:
                group[a], changed = group[b], True
    rows = reports.trader_groups(spark, sf001).collect()
    assert {r.user_key: r.group_id for r in rows} == group
    sizes = {g: sum(v == g for v in group.values()) for g in set(group.values())}
    assert all(r.group_size == sizes[r.group_id] for r in rows)
    trades = reports.valid_trades(spark, sf001).where("poster != '[deleted]' AND confirmer != '[deleted]'").count()
    assert sum({r.group_id: r.group_trades for r in rows}.values()) == trades
