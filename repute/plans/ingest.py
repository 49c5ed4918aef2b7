"""Jobs that merge fetched data into the published tables.

Each job reads the current tables of a ``TableStore`` (seeded from a table
folder the first time), computes the merged tables and publishes them
together under one batch id.  Rerunning on the published output changes
nothing; replaying a batch id is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge as mg
from ..sources import dumps as du
from ..sources.flair_pages import latest_displayed_flair
from ..sources.store import TableStore
from ..sources.tables import Tables
from ..session import scratch_dir

STORE_TABLES = ["threads", "users", "messages", "thread_dumps", "fetched_replies", "flair",
                "flair_overrides", "flair_pages", "credits"]


def open_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> TableStore:
    """A store at ``store_dir`` (a fresh run folder when None), seeded from data_dir."""
    store = TableStore(spark, store_dir or scratch_dir(spark, "store"))
    store.seed(data_dir, STORE_TABLES)
    return store


def store_tables(spark: SparkSession, store: TableStore) -> Tables:
    """A Tables handle over the current published versions."""
    t = Tables(spark, store.root)
    return t.override(**{n: store.read(n) for n in store.current()})


def upsert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change set of merging valid dumps: insert, update or unchanged per comment."""
    t = Tables(spark, data_dir)
    winners = mg.winning_comments(mg.dump_comments(t.thread_dumps, t.threads))
    return mg.upsert_messages(t.messages, winners)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users table with the unseen authors of valid dumps added."""
    t = Tables(spark, data_dir)
    return mg.upsert_users(t.users, du.flatten_comment_tree(t.thread_dumps, t.threads))


def ingest_thread_dumps(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                        batch_id: str = "ingest_thread_dumps") -> DataFrame:
    """Full sync: merge every valid dump into messages and users, publish both.

    Returns the published messages table.
    """
    store = open_store(spark, data_dir, store_dir)
    t = store_tables(spark, store)
    parsed = du.parse_dumps(t.thread_dumps, t.threads)
    comments = du.comment_levels(du.valid_dumps(parsed), with_node=True)
    winners = mg.winning_comments(comments)
    store.publish(batch_id, {
        "messages": mg.merge_messages(t.messages, comments=winners),
        "users": mg.upsert_users(t.users, comments),
        "dump_quarantine": du.quarantine(parsed),
    })
    return store.read("messages")


def ingest_reply_lists(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       batch_id: str = "ingest_reply_lists") -> DataFrame:
    """Merge fetched replies into messages and users, publish both; returns messages."""
    store = open_store(spark, data_dir, store_dir)
    t = store_tables(spark, store)
    winners = mg.winning_replies(du.read_reply_list(t.fetched_replies))
    store.publish(batch_id, {
        "messages": mg.merge_messages(t.messages, replies=winners),
        "users": mg.reply_users(t.users, winners),
    })
    return store.read("messages")


def import_flair_snapshot(spark: SparkSession, data_dir: str, community: str = "cardswap",
                          as_of=None, store_dir: str | None = None,
                          batch_id: str | None = None) -> DataFrame:
    """Upsert one community's displayed counts into flair; rejects go to a side table."""
    store = open_store(spark, data_dir, store_dir)
    t = store_tables(spark, store)
    entries = latest_displayed_flair(t.flair_pages).filter(F.col("community") == community)
    new_flair, rejected = mg.import_flair_snapshot(t.flair, entries, t.users, as_of)
    store.publish(batch_id or f"import_flair_snapshot:{community}",
                  {"flair": new_flair, "flair_rejects": rejected})
    return store.read("flair")


def export_thread_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.export import export_thread_dump as _export
    t = Tables(spark, data_dir)
    return _export(t.messages, t.threads, t.users)


def write_thread_dumps(spark: SparkSession, data_dir: str, out_dir: str,
                       shards: int | None = None) -> str:
    """Write one JSON document per thread: folder ``thread_id=<id>`` of ordered parts.

    Concatenating a thread folder's part files in name order gives its
    document.  Lines are range-partitioned on the document order, so a large
    thread is written by many tasks and no task holds a whole thread.
    """
    from ..operators.export import thread_dump_lines
    t = Tables(spark, data_dir)
    lines = thread_dump_lines(t.messages, t.threads, t.users)
    order = ["thread_id", "section", "has_time", "created", "message_id"]
    n = shards or spark.sparkContext.defaultParallelism
    (lines.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .select("thread_id", "line").write.mode("errorifexists").partitionBy("thread_id")
     .text(out_dir))
    return out_dir
